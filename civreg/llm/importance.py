"""Draw the documents that read most like a target text, by importance resampling.

Features are runs of one to three words, counted in hashed buckets.  A bucket's
gain says how much more common it is in the target than in the corpus; a
document's weight is the sum over its features.  Random noise from a Gumbel
distribution turns the highest scores into a draw without replacement in
proportion to ``exp(weight / 1000)``.

Web text repeats many lines, so documents are cut at line ends: the features of
each distinct line are hashed once and count as often as the line occurs.  Runs
that cross a line end are added for each document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.llm.text import folded, read_table, staged, token_edges
from civreg.operators.keys import assign_consecutive_keys

LONGEST_RUN = 3
BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

#: Bytes of text that a worker hashes at a time.
_SLICE_BYTES = 4_000_000

#: Words of more bytes are hashed one by one.
_LONG_WORD = 48

#: CRC-32 of each single byte, from a state of zero.
_CRC = np.array([zlib.crc32(bytes([i]), 0xFFFFFFFF) ^ 0xFFFFFFFF for i in range(256)], dtype=np.uint32)


def _crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Checksums of the stretches of ``data``, each going on from the checksum ``before`` it."""
    order = np.argsort(starts - ends, kind="stable")
    at, size = starts[order], (ends - starts)[order]
    state = ~before[order]
    n_long = int(np.searchsorted(-size, -_LONG_WORD))
    for i in range(n_long):
        state[i] = ~np.uint32(zlib.crc32(data[at[i]:at[i] + size[i]], int(~state[i])))
    at, size, rest = at[n_long:], size[n_long:], state[n_long:]
    for i in range(int(size[0]) if len(size) else 0):
        n = int(np.searchsorted(-size, -i))
        now = rest[:n]
        rest[:n] = _CRC[(now ^ data[at[:n] + i]) & 0xFF] ^ (now >> 8)
    out = np.empty_like(state)
    out[order] = ~state
    return out


def _features(texts: list[bytes], across_lines: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner (its index) and bucket of each feature, and the number of words of each text.

    With ``across_lines`` only runs that cross a line end, else only runs that don't.
    """
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    starts, ends = token_edges(data)
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    line = np.searchsorted(np.flatnonzero(data == 10), starts) if across_lines else owner
    owners, buckets = [], []
    first = np.arange(len(starts))
    crc = np.zeros(len(starts), dtype=np.uint32)
    for n in range(LONGEST_RUN):
        if n:
            stays = first + n < len(starts)
            stays[stays] = owner[first[stays]] == owner[first[stays] + n]
            first, crc = first[stays], crc[stays]
            crc = ~(_CRC[(~crc ^ np.uint32(32)) & 0xFF] ^ (~crc >> 8))
        if across_lines and n + 1 < LONGEST_RUN:
            # Runs that can't grow over a line end need no checksum.
            last = np.minimum(first + LONGEST_RUN - 1, len(starts) - 1)
            near = line[first] != line[last]
            first, crc = first[near], crc[near]
        crc = _crc32(data, starts[first + n], ends[first + n], crc)
        wanted = line[first] != line[first + n] if across_lines else slice(None)
        owners.append(owner[first[wanted]])
        buckets.append((crc[wanted] % BUCKETS).astype(np.uint16))
    owners, buckets = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owners, kind="stable")
    return owners[order], buckets[order], np.bincount(owner, minlength=len(texts))


def _hash_features(batches: Iterator[pa.RecordBatch], across_lines: bool) -> Iterator[pa.RecordBatch]:
    """Replace the binary column ``text`` by ``n_words`` and ``buckets``, the features as 16-bit numbers."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        sizes = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(), dtype=np.int64) // _SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(sizes)]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            part = batch.slice(low, high - low)
            texts = part.column(at).to_pylist()
            owners, buckets, n_words = _features(texts, across_lines)
            ends = np.searchsorted(owners, np.arange(len(texts) + 1)) * 2
            values = pa.Array.from_buffers(
                pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(buckets)])
            yield part.remove_column(at).append_column("n_words", pa.array(n_words, pa.int64())).append_column("buckets", values)


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all rows in one array, and where each row ends."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16), np.cumsum(
        pc.binary_length(column).to_numpy() // 2, dtype=np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features per bucket in all ``buckets`` of a partition, each row counted ``times`` times."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        values, ends = _unpacked(batch.column("buckets"))
        times = np.repeat(batch.column("times").to_numpy(), np.diff(ends, prepend=0))
        total += np.bincount(values, times, minlength=BUCKETS).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])


def _sum_gains(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace ``buckets`` by ``n_features`` and ``weight``, the sum of their gains."""
    for batch in batches:
        at = batch.schema.get_field_index("buckets")
        values, ends = _unpacked(batch.column(at))
        weight = np.diff(np.append(0, np.cumsum(gains[values]))[ends], prepend=0)
        yield batch.remove_column(at).append_column("n_features", pa.array(np.diff(ends, prepend=0))).append_column(
            "weight", pa.array(weight))


def _line_key(line: str | Column) -> Column:
    """128 bits that tell lines apart."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def _hashed(docs: DataFrame, text_col: str, id_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Features of each distinct line with its occurrences, and those across line ends of each document."""
    name = F.monotonically_increasing_id() if id_col is None else F.col(id_col)
    texts = docs.select(name.alias("id"), folded(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").groupBy("line").agg(
        F.count("*").alias("times"))
    within = lines.select(_line_key("line").alias("k"), "times", F.encode("line", "UTF-8").alias("text")).select(
        "k.*", "times", "text").mapInArrow(
        partial(_hash_features, across_lines=False), "a long, b long, times long, n_words long, buckets binary")
    across = texts.select("id", F.lit(1).cast("long").alias("times"), F.encode("text", "UTF-8").alias("text")).mapInArrow(
        partial(_hash_features, across_lines=True), f"id {id_type}, times long, n_words long, buckets binary")
    return staged(within, "line-features"), staged(across, "seam-features")


def _bucket_counts(*hashed: DataFrame) -> np.ndarray:
    """Features per bucket; one number per bucket reaches the driver."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for part in hashed:
        counts = part.select("times", "buckets").mapInArrow(_count_buckets, "bucket long, n long")
        for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
            total[bucket] += n
    return total


def _gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's logarithm, in thousandths, of its share in the target over that in the corpus, both smoothed by one."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
) -> DataFrame:
    """``(id, n_words, n_features, weight, score, rank)`` of each document; ``rank`` is null if it isn't drawn.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    folded.  Of the documents with at least ``least_words`` words, ``percent``
    per cent are drawn, those with the highest scores; equal scores go by id.
    Null texts have no words and weigh 0.  Ids must be unique; rows without an
    id share one result and are never drawn.
    """
    lines, seams = _hashed(docs, text_col, id_col)
    gains = _gains(_bucket_counts(lines, seams), _bucket_counts(*_hashed(target, target_text_col)))
    weigh = partial(_sum_gains, gains=gains)
    id_type = docs.schema[id_col].dataType.simpleString()
    line_weights = lines.select("a", "b", "buckets").mapInArrow(weigh, "a long, b long, n_features long, weight long")
    own = seams.select("id", "n_words", "buckets").mapInArrow(
        weigh, f"id {id_type}, n_words long, n_features long, weight long")
    held = docs.select(F.col(id_col).alias("id"), F.explode(F.split(folded(text_col), "\n")).alias("line")).where(
        "line <> ''").select("id", _line_key("line").alias("k")).select("id", "k.*")
    weights = (
        held.join(line_weights, ["a", "b"]).select("id", F.lit(0).cast("long").alias("n_words"), "n_features", "weight")
        .unionByName(own).groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("n_features").alias("n_features"),
                                            F.sum("weight").alias("weight"))
    )
    number = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), F.lit(8)), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((number.cast("double") + 0.5) / F.lit(float(1 << 32)))))
    scored = staged(weights.withColumn("score", F.col("weight") + noise), "importance")
    able = scored.where((F.col("n_words") >= least_words) & F.col("id").isNotNull())
    n_drawn = percent * able.count() // 100
    ranked = assign_consecutive_keys(able.select("id", "score"), [F.desc("score"), F.col("id")], 0, "rank").where(
        F.col("rank") <= n_drawn).select("id", "rank")
    return scored.join(ranked, "id", "left")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its place in the draw."""
    found = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
