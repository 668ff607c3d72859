"""Days lived per neighbourhood and calendar year, the denominator of yearly rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civreg.functions.addresses import join_postcode
from civreg.functions.timecodes import january_first, ts_literal
from civreg.operators.history import latest_per_key
from civreg.plans.addresses import lookup_each, unify_object_cycles
from civreg.plans.readers import address_intervals

DEFAULT_UNTIL = "2017-01-01 00:00:00"


def residence_stays(addresses: DataFrame, deaths: DataFrame, until=DEFAULT_UNTIL) -> DataFrame:
    """Address intervals that end by ``until`` and by the person's death, as last reported; empty ones are left out."""
    died = latest_per_key(deaths, ["person_id"], ["notified_at", "seq"], ["died_on"])
    stays = address_intervals(addresses).join(died, "person_id", "left")
    return stays.withColumn("ends_at", F.least("valid_to", "died_on", ts_literal(until))).where(
        "valid_from < ends_at").drop("valid_to", "died_on")


def residence_days_by_neighbourhood(addresses: DataFrame, deaths: DataFrame, numbers, streets, links, dwellings, berths,
                                    pitches, neighbourhoods, until=DEFAULT_UNTIL) -> DataFrame:
    """Days and persons per year and neighbourhood.

    A stay belongs to the neighbourhood of its address at its start; null gathers the stays without one.  Each stay is
    cut at the turns of the years, so it becomes one row per year and not one per day.
    """
    probes = residence_stays(addresses, deaths, until).select(
        "person_id", "valid_from", "ends_at", join_postcode("postcode4", "postcode2").alias("postcode"), "street_code",
        "house_no", "house_letter", "house_suffix", F.col("valid_from").alias("as_of"))
    cycles = unify_object_cycles(dwellings, berths, pitches)
    placed = lookup_each(probes, ("person_id", "valid_from", "ends_at"), numbers, streets, links, cycles, neighbourhoods)
    last_day = F.date_sub(F.to_date("ends_at"), 1)
    years = placed.withColumn("year", F.explode(F.sequence(F.year("valid_from"), F.year(last_day))))
    days = F.date_diff(F.least("ends_at", january_first(F.col("year") + 1)), F.greatest("valid_from", january_first("year")))
    return years.groupBy("year", "neighbourhood_id").agg(
        F.max("neighbourhood_code").alias("neighbourhood_code"), F.sum(days).alias("days"),
        F.count_distinct("person_id").alias("persons"))
