"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civreg.sources.storage import cut_lineage


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
    return row["n"], row["x"]


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another node; the component is its smallest node.

    Alternates the large-star and small-star steps: every node hooks its larger
    neighbours, then its smaller ones, onto the smallest node it sees.  The
    number of rounds grows with the logarithm of the longest chain.  Each step
    is a ``min`` per node, which combines before the shuffle, and an equi-join
    that AQE can split, so a node with very many edges does no harm.  Edges
    with a null end and loops are ignored.
    """
    pairs = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"),
                         F.col(left).alias("a"), F.col(right).alias("b"))
    stars = cut_lineage(pairs.where("a IS NOT NULL AND b IS NOT NULL AND u <> v").select("u", "v").distinct())
    before = None
    now = _fingerprint(stars)
    while now != before and now[0]:
        before = now
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        hooked = large.join(lowest, "u")
        small = (
            hooked.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.select("u", F.col("m").alias("v")))
            .distinct()
        )
        stars = cut_lineage(small)
        now = _fingerprint(stars)
    return (
        stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
    )
