"""Text helpers shared by the corpus operators.

A word is a run of bytes other than the blank and the control characters tab
to carriage return; letters A-Z are folded, all other characters are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.sources.storage import fresh_work_dir

WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Odd multiplier of the polynomial hash, its inverse modulo 2**64, and one random value per byte.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def folded(text: str | Column) -> Column:
    """The text with A-Z in lower case; a null text is empty.

    ``lower`` is much faster than ``translate`` and does the same to pure ASCII.
    """
    ascii_only = F.octet_length(text) == F.length(text)
    return F.coalesce(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), F.lit(""))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared checkpoint folder, and read from there."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        out = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        out[0] = 1
        have = _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that comparisons of the values are random."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the hash of any stretch of ``data`` (bytes)."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches ``[start, end)``."""
    return (sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts]


_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


#: Bytes that end a token: all of ASCII but letters and digits.
_IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def token_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of letters, digits and non-ASCII characters in encoded text."""
    edges = np.flatnonzero(np.diff(~_IS_BREAK[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def _hashed_runs(text: bytes, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    edges = np.flatnonzero(np.diff(~breaks[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    return mix(span_hash(prefix_hash(data), starts, ends) + (ends - starts).astype(np.uint64)), starts


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of an encoded text, in order, after folding A-Z."""
    return _hashed_runs(text, _IS_SPACE)[0]


def token_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and byte offsets of the tokens of a text: its words without punctuation, Latin letters folded."""
    if b"\xc3" in text:
        data = np.frombuffer(text, dtype=np.uint8).copy()
        after = data[1:]
        after[(data[:-1] == 0xC3) & (after >= 0x80) & (after <= 0x9E)] += 0x20
        text = data.tobytes()
    return _hashed_runs(text, _IS_BREAK)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the binary column ``text`` by ``size``, its number of words; for ``mapInArrow``."""
    for batch in batches:
        size = []
        for text in batch.column("text"):
            inside = ~_IS_SPACE[np.frombuffer(text.as_py() or b"", dtype=np.uint8)]
            size.append(int(inside[:1].sum()) + int(np.count_nonzero(inside[1:] & ~inside[:-1])))
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "size", pa.array(size, pa.int64()))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run, no word gives none."""
    h = word_hashes(text)
    if not len(h):
        return h
    n = min(words, len(h))
    out = np.zeros(len(h) - n + 1, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + h[i:len(h) - n + 1 + i]
    return np.unique(mix(out + np.uint64(n)))
