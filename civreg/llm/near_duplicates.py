"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its distinct five-word shingles.  Its signature holds
``CHUNKS * PER_CHUNK`` MinHash values of 32 bits.  Two signatures that differ
in at most ``CHUNKS * (ERRORS + 1) - 1`` values have, by the pigeonhole
principle, a chunk that differs in at most ``ERRORS`` values; so every chunk is
indexed once per set of positions that may be wrong, and all pairs under that
distance meet in an index key.  A pair with similarity 0.75 stays under it
with probability 0.99998.  Pairs that meet are confirmed on their full sets.

Texts with equal words are one representative (the smallest id).  Within an
index key, all members are first compared with one pivot only; once the
confirmed links have been joined into components, only members of different
components are compared, so a large group of copies never yields all its pairs.
Two sketches leave out unlike pairs as part of the join.  One keeps, per bit,
whether an odd number of shingles fall on it: sets differ in at least as many
shingles as bits, so no link is lost.  It fills up with pairs of more than
``PARITY_SHINGLES`` shingles; for those, one-bit MinHash values must agree too,
where a link at the least similarity fails about twice in 100,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.llm.text import read_table, shingle_set, staged
from civreg.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
CHUNKS, PER_CHUNK, ERRORS = 6, 3, 1
SKETCH_BITS = 256
PARITY_BITS = 1024
PARITY_SHINGLES = 2000
_ROWS_AT_ONCE = 4096


def _signatures(words: int):
    size = CHUNKS * PER_CHUNK
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 31, size + SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 1 << 32, size + SKETCH_BITS, dtype=np.uint32)
    folds = rng.integers(1, 1 << 63, 2, dtype=np.uint64) | np.uint64(1)
    kept = [(c, [c * PER_CHUNK + i for i in pos])
            for c in range(CHUNKS) for pos in combinations(range(PER_CHUNK), PER_CHUNK - ERRORS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, content, keys, sketches, parities = [], [], [], [], []
            for text in batch.column("text"):
                s = shingle_set(text.as_py() or b"", words)
                n.append(len(s))
                if not len(s):
                    content.append(None)
                    keys.append([])
                    sketches.append(None)
                    parities.append(None)
                    continue
                content.append(b"".join(((s * f) >> np.uint64(7)).sum(dtype=np.uint64).tobytes() for f in folds))
                odd = np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
                parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64).tolist())
                short = (s >> np.uint64(32)).astype(np.uint32)[:, None]
                low = np.min([(short[i:i + _ROWS_AT_ONCE] * factors ^ masks).min(0)
                              for i in range(0, len(short), _ROWS_AT_ONCE)], 0)
                sketches.append(np.packbits((low[size:] * np.uint32(0x9E3779B1)) >> np.uint32(31)).view(np.int64).tolist())
                low = low[:size].astype(np.uint64)
                keys.append([int((low[p[0]] << np.uint64(32) | low[p[1]]).astype(np.int64)) ^ i
                             for i, (_, p) in enumerate(kept)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(content, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
                 pa.array(parities, pa.list_(pa.int64()))],
                names=["id", "n", "content", "keys", "sketch", "parity"])

    return run


def _confirm(words: int, percent: int):
    """Keep the pairs whose full shingle sets reach the similarity; ``text_a`` and ``text_b`` come with each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            good = []
            for a, ta, tb in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if a != last:
                    last, left = a, shingle_set(ta.as_py() or b"", words)
                right = shingle_set(tb.as_py() or b"", words)
                both = len(np.intersect1d(left, right, assume_unique=True))
                good.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when their shingle sets overlap by ``similarity`` or
    more (Jaccard); ``component_id`` is the smallest id reachable over links
    and that document is kept.  Null and wordless texts have no shingles, are
    linked with nothing and are kept.  Rows repeated with their id stay
    repeated, and rows without an id are kept.  Other columns of ``docs`` are ignored.
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = staged(texts.mapInArrow(
        _signatures(words), "id long, n long, content binary, keys array<long>, sketch array<long>, parity array<long>"),
        "signatures")
    distinct = signed.where("n > 0").groupBy("content").agg(
        F.min("id").alias("id"), F.min("n").alias("n"), F.min_by("keys", "id").alias("keys"),
        F.min_by("sketch", "id").alias("sketch"), F.min_by("parity", "id").alias("parity"))
    index = distinct.select("id", "n", F.explode("keys").alias("key"))
    pivots = index.groupBy("key").agg(F.min_by(F.struct("id", "n"), "id").alias("pivot"), F.count("*").alias("size"))
    index = staged(
        index.join(pivots.where("size > 1"), "key").select("key", "id", "n", "pivot"), "shared-keys")

    members = index.select("id").distinct()
    bodies = staged(texts.join(members, "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(bodies.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(bodies.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm(words, percent), "a long, b long")
        )

    def comparable(a: str, b: str):
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    unlike = SKETCH_BITS * (1 - similarity) / 2
    most = unlike + 4.5 * (unlike * (1 + similarity) / 2) ** 0.5

    def different_bits(name: str, bits: int):
        return sum((F.bit_count(F.col(name)[i].bitwiseXOR(F.col(f"{name}_x")[i])) for i in range(bits // 64)), F.lit(0))

    may_link = ((F.col("n") + F.col("nx") <= PARITY_SHINGLES) | (different_bits("sketch", SKETCH_BITS) <= most)) & (
        (100 + percent) * different_bits("parity", PARITY_BITS) <= (100 - percent) * (F.col("n") + F.col("nx")))

    stars = index.where((F.col("id") != F.col("pivot.id")) & comparable("n", "pivot.n")).select(
        F.col("pivot.id").alias("a"), F.col("id").alias("b")).distinct()
    links = staged(confirmed(stars), "pivot-links")
    first = connected_components(links, "a", "b")

    placed = staged(
        index.join(first.withColumnRenamed("node", "id"), "id", "left")
        .select("key", "id", "n", F.coalesce("component", "id").alias("part")), "placed-keys")
    shares = placed.groupBy("key", "part").agg(F.count("*").alias("size"))
    mixed = shares.groupBy("key").agg(
        F.max_by("part", F.struct("size", "part")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    rows = placed.join(mixed.select("key", "main"), "key").join(distinct.select("id", "sketch", "parity"), "id")
    small = rows.where("part <> main").select(
        "key", F.col("id").alias("x"), F.col("n").alias("nx"), F.col("part").alias("px"),
        F.col("sketch").alias("sketch_x"), F.col("parity").alias("parity_x"))
    rest = (
        small.join(rows, "key")
        .where((F.col("part") != F.col("px")) & ((F.col("part") == F.col("main")) | (F.col("px") < F.col("part")))
               & comparable("n", "nx") & may_link)
        .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b"))
        .distinct()
        .join(stars, ["a", "b"], "left_anti")
    )
    final = connected_components(links.unionByName(confirmed(rest)), "a", "b")
    classes = distinct.select("content", F.col("id").alias("first_id")).join(
        final.withColumnRenamed("node", "first_id"), "first_id", "left")
    return (
        signed.select("id", "n", "content")
        .join(classes.select("content", F.coalesce("component", "first_id").alias("component_id")), "content", "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
