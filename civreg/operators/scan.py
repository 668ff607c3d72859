"""Running aggregates over a global order without a single-partition window.

A running maximum over the whole table ordered by a key would need an
unpartitioned window, which moves every row into one task.  Instead the rows
are range-partitioned on the key (checkpointed, so the ranges cannot change on
recomputation), each partition's maximum is computed, the exclusive prefix
maximum over partitions is taken on that tiny per-partition table, and inside
each partition a window partitioned by the range id finishes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civreg.sources.storage import cut_lineage


def running_max_before(df: DataFrame, order: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the maximum ``value`` over all rows whose ``order`` is strictly lower (null if none).

    ``order`` must be numeric.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order).withColumn("_range", F.spark_partition_id()).transform(cut_lineage)
    part_max = ranged.groupBy("_range").agg(F.max(value).alias("_pmax"), F.min(order).alias("_pmin"))
    prefix = part_max.select(
        "_range",
        F.max("_pmax").over(Window.orderBy("_pmin").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    inside = Window.partitionBy("_range").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_within", F.max(value).over(inside))
    return scanned.join(F.broadcast(prefix), "_range").withColumn(
        out, F.greatest(F.col("_before"), F.col("_within"))
    ).drop("_range", "_before", "_within")
