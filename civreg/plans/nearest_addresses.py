"""Place addresses that the register lookup can't find at the nearest house number.

A mistyped house number or one that isn't registered yet still tells the part of
the street, and so the neighbourhood.  The nearest number in the same postcode
is taken, or else in the same street.

Probes aren't paired with all numbers of their street.  The search goes outwards
in rings: a probe first meets the numbers in its own block of 16 house numbers
and in the two beside it, and only those that find none within 16 go on with
blocks 16 times as wide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civreg.plans.addresses import IN_USE, lookup, object_links_of, pick_cycles, unify_object_cycles, usable_object_cycles
from civreg.sources.storage import cut_lineage

FIRST_REACH = 16
WIDEN_BY = 16


def periods_in_use(numbers: DataFrame, streets: DataFrame, links: DataFrame, cycles: DataFrame) -> DataFrame:
    """When each address number is in use and has an object: ``number_id, house_no, postcode, street_code, since, until``.

    A version holds until the number's next one.  Of versions from the same
    moment the preferred one comes last, which leaves the others no time at all.
    """
    versions = Window.partitionBy("number_id").orderBy(
        "valid_at", F.col("status").asc_nulls_first(), F.col("postcode").desc_nulls_first(),
        F.col("house_letter").desc_nulls_first(), F.col("house_suffix").desc_nulls_first(),
        F.col("street_id").desc(), F.col("house_no").desc())
    begun = object_links_of(links).join(cycles.groupBy("object_id").agg(F.min("valid_at").alias("begun")), "object_id").groupBy(
        "number_id").agg(F.min("begun").alias("begun"))
    street_codes = streets.select("street_id", "street_code").dropDuplicates(["street_id"])
    return (
        numbers.where("valid_at IS NOT NULL").withColumn("until", F.lead("valid_at").over(versions))
        .where(F.col("status").isin(*IN_USE)).join(begun, "number_id").join(street_codes, "street_id", "left")
        .select("number_id", "house_no", "postcode", "street_code", F.greatest("valid_at", "begun").alias("since"), "until")
        .where("until IS NULL OR since < until")
    )


def _by_way(rows: DataFrame) -> DataFrame:
    """``rows`` once for each key they have: the postcode without blanks in upper case, and the street code."""
    postcode = F.upper(F.regexp_replace("postcode", r"\s", ""))
    keys = F.create_map(F.lit("postcode"), postcode, F.lit("street"), F.col("street_code").cast("string"))
    return rows.select("*", F.explode(keys).alias("matched_by", "place")).where("place IS NOT NULL").drop(
        "postcode", "street_code")


def _block(reach: int) -> Column:
    return F.floor(F.col("house_no") / reach)


def nearest_numbers(probes: DataFrame, periods: DataFrame) -> DataFrame:
    """The nearest number in use for each probe and way to match: ``probe_id, as_of, matched_by, gap, number_id``.

    Ties go to the lowest house number, then the lowest number id.
    """
    numbers = cut_lineage(_by_way(periods))
    place = ["matched_by", "place"]
    # A probe can only find something where a number was in use by then.
    first = numbers.groupBy(*place).agg(F.min("since").alias("first"))
    seeking = cut_lineage(_by_way(probes).join(first, place).where("first <= as_of").drop("first"))
    low, high = numbers.select("house_no").unionByName(seeking.select("house_no")).agg(
        F.min("house_no"), F.max("house_no")).first()
    found, reach = [], FIRST_REACH
    while True:
        near = seeking.withColumn("block", F.explode(F.array(*[_block(reach) + i for i in (-1, 0, 1)])))
        there = numbers.select(*place, "number_id", "since", "until", F.col("house_no").alias("number"),
                               _block(reach).alias("block"))
        gap = F.abs(F.col("number").cast("long") - F.col("house_no"))
        nearest = near.join(there, [*place, "block"]).where(
            (F.col("since") <= F.col("as_of")) & (F.col("until").isNull() | (F.col("as_of") < F.col("until"))) & (gap <= reach)
        ).groupBy("probe_id", "as_of", "matched_by").agg(F.min(F.struct(gap.alias("gap"), "number", "number_id")).alias("nearest"))
        found.append(cut_lineage(nearest.select("probe_id", "as_of", "matched_by", "nearest.gap", "nearest.number_id")))
        if low is None or high - low <= reach:
            return reduce(DataFrame.unionByName, found)
        seeking = cut_lineage(seeking.join(found[-1], ["probe_id", "matched_by"], "left_anti"))
        if seeking.isEmpty():
            return reduce(DataFrame.unionByName, found)
        reach *= WIDEN_BY


def locate_unmatched_addresses(probes, numbers, streets, links, dwellings, berths, pitches, neighbourhoods) -> DataFrame:
    """The nearest number, its object and neighbourhood for each probe that the lookup doesn't find.

    Probes with no number in use in their postcode or street are left out.
    """
    cycles = unify_object_cycles(dwellings, berths, pitches)
    usable = usable_object_cycles(cycles, neighbourhoods)
    known = lookup(probes, numbers, streets, links, cycles, neighbourhoods)
    unmatched = probes.join(known, "probe_id", "left_anti").select("probe_id", "as_of", "house_no", "postcode", "street_code")
    nearest = nearest_numbers(unmatched, periods_in_use(numbers, streets, links, usable))
    # "postcode" sorts before "street", so it wins where both have a number.
    chosen = nearest.groupBy("probe_id", "as_of").agg(F.min(F.struct("matched_by", "gap", "number_id")).alias("chosen")).select(
        "probe_id", "as_of", "chosen.*", F.lit(None).alias("street_code"), F.lit(None).alias("postcode"))
    return pick_cycles(chosen, links, usable, ("probe_id", "matched_by", "gap")).select(
        "probe_id", "matched_by", "number_id", F.col("gap").cast("int").alias("gap"), "object_id", "neighbourhood_id",
        "neighbourhood_code")
