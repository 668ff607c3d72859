"""Registrations on both time axes: when they held, and when the register believed so.

A person's registration at a date ends at the next date that the register knows
of.  So a period of belief ends when a message changes the municipality of the
date, or when a message brings a date in between.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civreg.functions.timecodes import ts_literal
from civreg.sources import schemas


def successors(heard: list[int]) -> list[tuple[int, int, int | None]]:
    """Which date follows which, as dates become known: (date, since, next date), all as positions.

    ``heard[i]`` is the time at which the ``i``-th date was first heard of; ``since`` is the position of a date heard
    of at that time.  Dates of the same time come together.  A new date changes only what follows itself and the date
    before it, so there are at most twice as many results as dates.
    """
    known: list[int] = []
    found = []
    for _, group in groupby(sorted(range(len(heard)), key=heard.__getitem__), key=heard.__getitem__):
        new = list(group)
        for i in new:
            insort(known, i)
        places = {bisect_left(known, i) for i in new}
        for p in sorted(places | {p - 1 for p in places if p}):
            found.append((known[p], new[0], known[p + 1] if p + 1 < len(known) else None))
    return found


@F.pandas_udf(T.ArrayType(schemas._struct([(c, schemas.INT) for c in ("date", "since", "next")])))
def _successors(heard: pd.Series) -> pd.Series:
    return heard.map(lambda times: [dict(zip(("date", "since", "next"), s)) for s in successors(list(times))])


def bitemporal_registrations(registrations: DataFrame) -> DataFrame:
    """Every interval that ``registration_intervals`` gives at any moment, with the periods in which it does.

    ``known_to`` is null while the interval is still believed.  An interval that comes back after a while gets a
    further row.  A person's dates are gathered in one array, which holds at most one entry per calendar day.
    """
    notices = registrations.where(F.col("registered_on").isNotNull()).groupBy(
        "person_id", F.col("registered_on").alias("valid_from"), F.col("notified_at").alias("known_from")).agg(
        F.max_by(F.struct("municipality"), "seq").alias("home"))
    dates = notices.groupBy("person_id", "valid_from").agg(F.min("known_from").alias("heard_at")).groupBy("person_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "heard_at"))).alias("dates"))
    times = F.transform("dates", lambda d: F.timestamp_diff("MICROSECOND", ts_literal("2000-01-01"), d["heard_at"]))
    ends = dates.select("person_id", "dates", F.explode(_successors(times)).alias("s")).select(
        "person_id", F.get("dates", F.col("s.date"))["valid_from"].alias("valid_from"),
        F.get("dates", F.col("s.since"))["heard_at"].alias("known_from"),
        F.struct(F.get("dates", F.col("s.next"))["valid_from"].alias("valid_to")).alias("end"))
    key = ["person_id", "valid_from"]
    w = Window.partitionBy(*key).orderBy("known_from")
    # Each message or new date gives one of the two values; the other stays as it was.
    believed = notices.unionByName(ends, allowMissingColumns=True).groupBy(*key, "known_from").agg(
        F.max("home").alias("home"), F.max("end").alias("end")).select(
        *key, "known_from", F.struct(F.last("end", True).over(w)["valid_to"].alias("valid_to"),
                                     F.last("home", True).over(w)["municipality"].alias("municipality")).alias("belief"))
    changed = believed.withColumn("before", F.lag("belief").over(w)).where("NOT belief <=> before")
    return changed.select(*key, "belief.valid_to", "belief.municipality", "known_from",
                          F.lead("known_from").over(w).alias("known_to"))
