"""Mix sources to target weights by min-cost flow.

A document may belong to several sources.  Documents with the same set of
sources form one pattern; the corpus enters the flow only as the words of each
pattern.  Words flow from patterns to the quotas of their sources.  The first
use of a pattern's words is free, every further use costs more than the last,
so repeats are spread evenly and used only where fresh text has run out.  The
documents of a pattern are then repeated, or chosen in a seeded random order,
until the pattern's share is met.

Only sums per pattern and per source reach the driver: their number follows
the sources that a corpus names, not its documents.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.llm.text import count_words, read_table, staged

MAX_REPEATS = 3
SEED = 17
#: Documents of a pattern are summed over so many ranges of their random order to find where a share ends.
RANGES = 4096


def quotas(sizes: dict, weights: dict, total: float, max_repeats: int = MAX_REPEATS) -> dict:
    """Share ``total`` by weight; a source never gets more than ``max_repeats`` times its size."""
    out, open_, left = {}, set(sizes), float(total)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit > max_repeats * sizes[s]}
        if not full:
            return out | {s: weights[s] * unit for s in open_}
        for s in full:
            out[s] = float(max_repeats * sizes[s])
            left -= out[s]
        open_ -= full
    return out


def route(patterns: dict[tuple, int], targets: dict, max_repeats: int = MAX_REPEATS) -> dict[tuple, float]:
    """How often the words of each pattern are used, so that sources meet their targets at least cost.

    Successive shortest paths: tier ``t`` of a pattern offers its words once
    more at cost ``t``; flow may be taken back from a source that another
    pattern can serve.
    """
    used = dict.fromkeys(patterns, 0.0)
    flow = {(p, s): 0.0 for p in patterns for s in p}
    need = dict(targets)
    holders: dict = {}
    for p in patterns:
        for s in p:
            holders.setdefault(s, []).append(p)
    tiny = 1e-9 * max(1.0, sum(targets.values()))
    for tier in range(1, max_repeats + 1):
        for start in patterns:
            while (room := tier * patterns[start] - used[start]) > tiny:
                came, queue, end = {start: None}, deque([start]), None
                while queue and end is None:
                    p = queue.popleft()
                    for s in p:
                        if ("to", s) in came:
                            continue
                        came["to", s] = p
                        if need.get(s, 0) > tiny:
                            end = s
                            break
                        for q in holders[s]:
                            if q not in came and flow[q, s] > tiny:
                                came[q] = s
                                queue.append(q)
                if end is None:
                    break
                path, s = [], end
                while True:
                    p = came["to", s]
                    path.append((p, s, came[p]))
                    if came[p] is None:
                        break
                    s = came[p]
                amount = min([room, need[end], *(flow[p, back] for p, _, back in path if back is not None)])
                for p, s, back in path:
                    flow[p, s] += amount
                    if back is not None:
                        flow[p, back] -= amount
                need[end] -= amount
                used[start] += amount
    return {p: used[p] / n if n else 0.0 for p, n in patterns.items()}


def mix_sources(
    docs: DataFrame, sources: Column, size: Column, weights, max_repeats: int = MAX_REPEATS, seed: int = SEED,
    id_col: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``size``, ``pattern``, ``taken`` (words the mix takes of a row) and, per source, quota columns.

    ``sources`` is an array with the sources of a row (null is a source of its
    own), ``size`` its words, and ``weights`` a function from the sources, in
    code-point order with null last, to their weights.  The mix has as many
    words as the corpus, or fewer if repeats run out.  Rows of size 0 are never
    taken.  Equal rows fall in the same place of the random order; nothing
    depends on partitions, so a rerun takes the same.  The added columns are
    ``mix_size``, ``mix_taken`` and the map ``mix_quotas`` (source to a struct
    of ``source_size`` and ``target``; the null source has the key given by
    ``NO_SOURCE``).
    """
    named = F.array_sort(F.array_distinct(F.transform(sources, _key)))
    rows = docs.withColumns({"mix_size": size.cast("long"), "mix_pattern": named})
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(RANGES)).cast("int")
    patterns = {tuple(r[0]): r[1] for r in rows.groupBy("mix_pattern").agg(F.sum("mix_size")).collect()}
    sizes: dict = {}
    for p, n in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + n
    order = sorted(sizes, key=lambda s: (s == NO_SOURCE, s))
    targets = quotas(sizes, dict(zip(order, weights(order))), sum(patterns.values()), max_repeats)
    uses = route(patterns, targets, max_repeats)

    spark = docs.sparkSession
    whole = {p: min(int(u + 1e-9), max_repeats) for p, u in uses.items()}
    plan = spark.createDataFrame(
        [(list(p), whole[p], (uses[p] - whole[p]) * patterns[p],
          {s: (sizes[s], targets[s]) for s in p}) for p in patterns],
        "mix_pattern array<string>, whole int, part double, "
        "mix_quotas map<string, struct<source_size: long, target: double>>")
    ranges = rows.groupBy("mix_pattern", place.alias("place")).agg(F.sum("mix_size").alias("words"))
    ends = {}
    for r in ranges.join(F.broadcast(plan.where("part > 0").select("mix_pattern", "part")), "mix_pattern").selectExpr(
            "mix_pattern", "part", "place",
            "sum(words) OVER (PARTITION BY mix_pattern ORDER BY place) AS reached").groupBy("mix_pattern").agg(
            F.min_by("place", F.struct(F.abs(F.col("reached") - F.col("part")), "place")).alias("end"),
            F.min(F.abs(F.col("reached") - F.col("part"))).alias("miss"), F.max("part").alias("part")).collect():
        ends[tuple(r["mix_pattern"])] = r["end"] if r["miss"] <= r["part"] else -1
    cuts = spark.createDataFrame([(list(p), ends.get(p, -1)) for p in patterns], "mix_pattern array<string>, last int")
    return (
        rows.join(F.broadcast(plan.join(cuts, "mix_pattern")), "mix_pattern")
        .withColumn("mix_taken", F.col("mix_size") * (F.col("whole") + (place <= F.col("last")).cast("int")))
        .drop("mix_pattern", "whole", "part", "last")
    )


#: The key of the null source; a source name cannot hold it, as names are prefixed.
NO_SOURCE = "none"


def _key(source: Column) -> Column:
    return F.when(source.isNull(), F.lit(NO_SOURCE)).otherwise(F.concat(F.lit("="), source))


def repeating_weights(order: list) -> list[int]:
    """Weights 1, 2, 3, 1, 2, 3, ... in the order of the sources."""
    return [1 + i % 3 for i in range(len(order))]


def mix_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)`` and the columns of ``mix_sources``, each document having one source.

    Texts are read once, to count their words; sources weigh 1, 2, 3, repeating.
    """
    texts = docs.select("doc_id", "source", F.col("text").cast("binary").alias("text"))
    sized = staged(texts.mapInArrow(count_words, "doc_id long, source string, size long"), "document-sizes")
    return mix_sources(sized, F.array("source"), F.col("size"), repeating_weights)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, with the size and the target of its source."""
    quota = F.element_at("mix_quotas", _key(F.col("source")))
    return mix_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", quota["source_size"].alias("source_size"), quota["target"].alias("target"),
        F.col("mix_taken").alias("taken"))
