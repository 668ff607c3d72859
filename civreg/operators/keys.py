"""Consecutive surrogate keys without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are range-partitioned on the order, numbered inside each
partition, and shifted by the row counts of the partitions before them.  The
per-partition count table has one row per partition, so it is the only thing
small enough to broadcast, and its size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civreg.sources.storage import cut_lineage

_PARTITION_BITS = 33


def assign_consecutive_keys(
    rows: DataFrame, order: Sequence[str | Column], start: int, key: str, partitions: int | None = None
) -> DataFrame:
    """Add ``key`` = start + 1, start + 2, ... in ``order`` (which must be unique per row).

    The numbered rows are checkpointed so that a recomputation after a lost
    executor cannot renumber them.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).transform(cut_lineage)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _PARTITION_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    index = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_BITS)
    return joined.withColumn(key, (F.lit(start) + F.coalesce(F.col("_off"), F.lit(0)) + index + 1).cast("long")).drop(
        "_mid", "_part", "_off"
    )
