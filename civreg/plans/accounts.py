"""Yearly population accounts: what leads from one 1 January's population to the next."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civreg.functions.timecodes import january_first

#: What the accounts need to know of a person, by the history that tells it.
FACTS = {"birth": ["born_on"], "registration": ["municipality"], "settlement": ["direction", "settled_on"],
         "death": ["died_on"], "deletion": ["status"]}
EMIGRATED = 0
JOINERS = ["births", "immigrations", "moves_in", "other_in"]
LEAVERS = ["deaths", "emigrations", "moves_out", "other_out"]


def states_at_new_year(histories: Mapping[str, DataFrame], first_year: int, last_year: int) -> DataFrame:
    """Each person's facts and ``home`` as known on 1 January of every year from the first one known.

    ``home`` is null for persons who are dead, deleted, emigrated or registered nowhere.
    """
    # The first 1 January, 00:00, that knows of a message.
    told = F.year("notified_at") + F.when(F.col("notified_at") > january_first(F.year("notified_at")), 1).otherwise(0)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        histories[name].where(F.col("person_id").isNotNull()).withColumn("told", told).where(F.col("told") <= last_year).select(
            "person_id", "told", F.struct("notified_at", "seq", *columns).alias(name))
        for name, columns in FACTS.items()])
    years = F.explode(F.sequence(F.greatest("told", F.lit(first_year)), F.lit(last_year)))
    # The time and number come first in each struct, so the greatest one is the last row known.
    known = rows.withColumn("year", years).groupBy("person_id", "year").agg(*[F.max(name).alias(name) for name in FACTS])
    state = known.select("person_id", "year", *[f"{name}.{c}" for name, columns in FACTS.items() for c in columns])
    gone = (F.col("died_on") <= january_first("year")) | F.col("status") | (F.col("direction") == EMIGRATED)
    return state.withColumn("home", F.when(~F.coalesce(gone, F.lit(False)), F.col("municipality")))


def population_accounts(histories: Mapping[str, DataFrame], first_year: int = 2010, last_year: int = 2016) -> DataFrame:
    """Per year and municipality: the population at both ends of the year, and who joined and left by cause.

    ``histories`` holds those named in ``FACTS``.  Everybody who joins or leaves counts once, under the first cause that
    applies.  So the population at the start, plus joiners, minus leavers, is that at the end.
    """
    states = states_at_new_year(histories, first_year, last_year + 1)
    # A state ends one year and starts the next.
    turns = states.withColumn("side", F.explode(F.array(F.lit("start"), F.lit("end")))).withColumn(
        "year", F.col("year") - F.when(F.col("side") == "end", 1).otherwise(0)).where(
        F.col("year").between(first_year, last_year))

    def at(side: str, *columns: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.struct(*columns))).alias(side)

    years = turns.groupBy("person_id", "year").agg(
        at("start", "home"), at("end", "home", "born_on", "settled_on", "died_on", "direction"))
    before, after = F.col("start.home"), F.col("end.home")
    joined = F.when(before.isNotNull(), "moves_in").when(F.col("end.born_on") >= january_first("year"), "births").when(
        F.col("end.settled_on") >= january_first("year"), "immigrations").otherwise("other_in")
    left = F.when(after.isNotNull(), "moves_out").when(F.col("end.died_on") <= january_first(F.col("year") + 1), "deaths").when(
        F.col("end.direction") == EMIGRATED, "emigrations").otherwise("other_out")
    changed = ~before.eqNullSafe(after)

    def entry(municipality: Column, name: Column) -> Column:
        return F.struct(municipality.alias("municipality"), name.alias("entry"))

    entries = F.array(entry(before, F.lit("at_start")), entry(after, F.lit("at_end")),
                      entry(F.when(changed, after), joined), entry(F.when(changed, before), left))
    booked = years.select("year", F.explode(entries).alias("e")).select("year", "e.*").where("municipality IS NOT NULL")
    return booked.groupBy("year", "municipality").agg(*[
        F.count_if(F.col("entry") == name).alias(name) for name in ["at_start", *JOINERS, *LEAVERS, "at_end"]])
