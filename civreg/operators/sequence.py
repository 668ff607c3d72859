"""Per-person ordered operations (predecessor values, row numbers) that survive skewed persons.

Most persons have a handful of rows, and a window partitioned by person is
the cheapest plan: one hash shuffle.  A person who appears in a large share of
all messages would put all of their rows into one task.  Such *heavy* persons
are routed through a second implementation:

* their rows are range-partitioned on ``(person, order...)``, so one person's
  rows are split over many tasks in order;
* inside each range a window partitioned by ``(range, person)`` computes the
  local predecessor and local row number (checkpointed, so that it runs once
  and a recomputation cannot move the bounds);
* a boundary table with one row per range (the last row of the range and the
  running count of its last person) fixes the first row of each person in the
  following ranges.  Its size is bounded by the number of ranges, so it is
  broadcast.

Both implementations expose the same two operations, so a load's per-person
logic is written once and run on the light and the heavy rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civreg.sources.storage import cut_lineage

# A person with more rows than this takes the range-partitioned path.
HEAVY_ROWS = 1_000_000


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


class HashSequencer:
    """Windows partitioned by the key: the plan for ordinary persons."""

    def __init__(self, key: str = "person_id"):
        self.key = key

    def lag(self, df: DataFrame, cols: Sequence[str], order: Sequence[str | Column],
            prefix: str = "_prev_") -> DataFrame:
        """Add ``<prefix><c>`` (the predecessor's value in ``order``) and ``_has_prev``."""
        w = Window.partitionBy(self.key).orderBy(*_cols(order))
        out = {f"{prefix}{c}": F.lag(c).over(w) for c in cols}
        out["_has_prev"] = F.lag(F.lit(True), 1, False).over(w)
        return df.withColumns(out)

    def number(self, df: DataFrame, order: Sequence[str | Column], out: str) -> DataFrame:
        """Add ``out`` = 1, 2, ... per key in ``order``."""
        w = Window.partitionBy(self.key).orderBy(*_cols(order))
        return df.withColumn(out, F.row_number().over(w).cast("long"))


class RangeSequencer:
    """Range-partitioned windows with boundary fix-up: the plan for heavy persons."""

    def __init__(self, key: str = "person_id", partitions: int | None = None):
        self.key = key
        self.partitions = partitions

    def _local(self, df: DataFrame, order: Sequence[str | Column], cols: Sequence[str] = ()) -> DataFrame:
        """The rows with their range, and their number, count and predecessor's ``cols`` within it."""
        n = self.partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranged = df.repartitionByRange(n, F.col(self.key), *_cols(order)).withColumn("_range", F.spark_partition_id())
        w = Window.partitionBy("_range", self.key).orderBy(*_cols(order))
        return cut_lineage(ranged.withColumns({
            **{f"_l_{c}": F.lag(c).over(w) for c in cols},
            "_lrn": F.row_number().over(w),
            "_lcnt": F.count(F.lit(1)).over(Window.partitionBy("_range", self.key)),
        }))

    def _tails(self, local: DataFrame, values: Sequence[str]) -> DataFrame:
        """Per range, the key of its last rows, their count and the last row's values, plus for every
        later range of the same key the values and count carried in from before (one row per range)."""
        last = local.where(F.col("_lrn") == F.col("_lcnt"))
        top = local.groupBy("_range").agg(F.max(self.key).alias("_top"))
        tails = last.join(F.broadcast(top), "_range").where(F.col(self.key) == F.col("_top")).select(
            "_range", self.key, F.col("_lcnt").alias("_n"), *[F.col(v).alias(f"_t_{v}") for v in values])
        return tails

    def _carry(self, local: DataFrame, values: Sequence[str]) -> DataFrame:
        """For the first row of each (range, key): the last values and total count of the same key in
        earlier ranges (null/0 when the key starts in this range)."""
        tails = self._tails(local, values)
        firsts = local.where(F.col("_lrn") == 1).select("_range", self.key)
        t = tails.select(F.col("_range").alias("_t_range"), self.key, "_n", *[f"_t_{v}" for v in values])
        matched = firsts.join(F.broadcast(t), self.key).where(F.col("_t_range") < F.col("_range"))
        return matched.groupBy("_range", self.key).agg(
            F.sum("_n").alias("_carried"),
            F.max_by(F.struct(*[F.col(f"_t_{v}").alias(v) for v in values]), F.col("_t_range")).alias("_cv"),
        )

    def lag(self, df: DataFrame, cols: Sequence[str], order: Sequence[str | Column],
            prefix: str = "_prev_") -> DataFrame:
        local = self._local(df, order, cols)
        carry = self._carry(local, cols)
        joined = local.join(F.broadcast(carry), ["_range", self.key], "left")
        first = F.col("_lrn") == 1
        out = {f"{prefix}{c}": F.when(first, F.col(f"_cv.{c}")).otherwise(F.col(f"_l_{c}")) for c in cols}
        out["_has_prev"] = ~first | F.col("_carried").isNotNull()
        return joined.withColumns(out).drop("_range", "_lrn", "_lcnt", "_carried", "_cv",
                                            *[f"_l_{c}" for c in cols])

    def number(self, df: DataFrame, order: Sequence[str | Column], out: str) -> DataFrame:
        local = self._local(df, order)
        carry = self._carry(local, [])
        joined = local.join(F.broadcast(carry), ["_range", self.key], "left")
        return joined.withColumn(out, (F.col("_lrn") + F.coalesce(F.col("_carried"), F.lit(0))).cast("long")).drop(
            "_range", "_lrn", "_lcnt", "_carried", "_cv")


def split_by_weight(df: DataFrame, key: str = "person_id", heavy_rows: int = HEAVY_ROWS) -> list[tuple[DataFrame, object]]:
    """``df`` split into (rows, sequencer) parts: ordinary keys with the hash sequencer and, only
    when some key has more than ``heavy_rows`` rows, those keys with the range sequencer.

    Counting rows per key is a map-side-combined aggregation; the heavy-key table holds at most
    rows / heavy_rows keys, so it is broadcast.  Meant for inputs that are already materialized.
    """
    heavy = cut_lineage(df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                        .where(F.col("_rows") > heavy_rows).select(key))
    if heavy.isEmpty():
        return [(df, HashSequencer(key))]
    marked = F.broadcast(heavy.withColumn("_heavy", F.lit(True)))
    tagged = df.join(marked, key, "left")
    light = tagged.where(F.col("_heavy").isNull()).drop("_heavy")
    hot = tagged.where(F.col("_heavy").isNotNull()).drop("_heavy")
    return [(light, HashSequencer(key)), (hot, RangeSequencer(key))]
