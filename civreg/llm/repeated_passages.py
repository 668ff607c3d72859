"""Removal of passages that repeat across documents: depth-limited radix sort of suffixes.

Every byte position starts a suffix, of which only the first 50 bytes matter;
two positions repeat each other exactly when those bytes are equal.  Sorting
all suffixes in one place is impossible, so they are dealt out by content:

1. Each 50-byte window has an anchor, the run of ``ANCHOR`` bytes in it with
   the smallest hash.  Equal windows have equal anchors.  Successive windows
   that share an anchor travel together as one stretch of text.
2. Anchors that occur once in the whole corpus cannot start a repeated window.
   Shards of documents exchange only 4-byte anchor fingerprints to find them.
3. The remaining stretches go to the bucket of their anchor.  There, the
   suffixes are radix sorted by their first 25 bytes, and those that still
   have an equal go on to the next 25.  Groups left at depth 50 are the
   repeated windows; the smallest document id in a group keeps its text.
4. Each shard takes the verdicts on its own documents and cuts the bytes out.

A stretch that several documents of a shard share is sent once, by the
smallest id, so a passage found in a third of all documents costs its bucket
one short row per shard.  Shards and buckets have a set expected size, and
their number grows with the corpus.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.llm.text import mix, prefix_hash, read_table, span_hash

LENGTH = 50
ANCHOR = 20
SHARD_BYTES = 8 << 20
#: A bucket's suffixes take far more memory than a shard's text, so there are more buckets than shards.
BUCKETS_PER_SHARD = 4
_SLICE = 1 << 20


def _shard_texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, end offsets and joined bytes of a shard's documents, in an order that any rerun repeats."""
    table = table.select(["id", "text"]).sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = [t.as_py() for t in table.column("text")]
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64) if texts else np.empty(0, np.int64)
    return table.column("id").to_numpy(), ends, np.frombuffer(b"".join(texts), dtype=np.uint8)


def _stretches(data: np.ndarray, ends: np.ndarray, length: int, anchor: int):
    """``(start, windows, anchor hash, text hash)`` of the stretches of windows that share an anchor.

    Long data are worked through in slices; a stretch cut by a slice's end only becomes two.
    """
    found = []
    span = length - anchor + 1
    for at in range(0, max(0, len(data) - length + 1), _SLICE):
        part = data[at:at + _SLICE + length - 1]
        n = len(part) - length + 1
        sums = prefix_hash(part)
        first = np.arange(len(part) - anchor + 1)
        grams = mix(span_hash(sums, first, first + anchor))
        low = (grams & ~np.uint64((1 << 21) - 1)) | first.astype(np.uint64)
        width = 1
        while width < span:
            step = min(width, span - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        where = (low[:n] & np.uint64((1 << 21) - 1)).astype(np.int64)
        for end in ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(part), "left")]:
            where[max(0, end - at - length + 1):max(0, end - at)] = -1
        starts = np.flatnonzero(np.diff(where, prepend=-2))
        windows = np.diff(starts, append=n)
        inside = where[starts] >= 0
        starts, windows = starts[inside], windows[inside]
        found.append((starts + at, windows, grams[where[starts]],
                      mix(span_hash(sums, starts, starts + windows + length - 1) + windows.astype(np.uint64))))
    if not found:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    return tuple(np.concatenate(x) for x in zip(*found))


def _bucket_of(grams: np.ndarray, buckets: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _split(keys: np.ndarray):
    """Each distinct value of sorted ``keys`` with its slice."""
    cuts = np.flatnonzero(np.diff(keys, prepend=-1)) if len(keys) else np.empty(0, np.int64)
    for a, b in zip(cuts, np.append(cuts[1:], len(keys))):
        yield int(keys[a]), slice(a, b)


def _runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as disjoint runs; ``starts`` are sorted."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


_FINGERPRINTS = "bucket long, shard long, anchors binary, several binary"
_STRETCHES = "bucket long, shard long, ids binary, starts binary, windows binary, texts binary, cut_from binary, cut_to binary"


def _fingerprints(length: int, anchor: int, buckets: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, ends, data = _shard_texts(table)
        starts, _, grams, _ = _stretches(data, ends, length, anchor)
        doc = np.searchsorted(ends, starts, "right")
        order = np.lexsort((doc, grams))
        grams, doc = grams[order], doc[order]
        new = np.diff(grams, prepend=~grams[:1]) != 0 if len(grams) else np.empty(0, bool)
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(grams)) - 1
        several, grams = doc[last] != doc[at], grams[at]
        to = _bucket_of(grams, buckets)
        order = np.argsort(to, kind="stable")
        to, low, several = to[order], grams[order].astype(np.uint32), several[order]
        rows = [(b, key[0].as_py(), low[s].tobytes(), np.packbits(several[s]).tobytes()) for b, s in _split(to)]
        return _table(rows, _FINGERPRINTS)

    return run


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [f.split() for f in schema.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.table([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each shard of a bucket, a bit for each of its anchors: does it occur in another document?"""
    anchors = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("anchors")]
    several = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(a)).astype(bool)
               for x, a in zip(table.column("several"), anchors)]
    joined = np.concatenate(anchors)
    _, back, count = np.unique(joined, return_inverse=True, return_counts=True)
    shared = np.split((count > 1)[back], np.cumsum([len(a) for a in anchors])[:-1])
    rows = [(s.as_py(), a[m | o].tobytes(), b.as_py())
            for s, b, a, m, o in zip(table.column("shard"), table.column("bucket"), anchors, shared, several)]
    return _table([(b, s, a) for s, a, b in rows if a], "bucket long, shard long, anchors binary")


def _send_stretches(length: int, anchor: int, buckets: int):
    """From a shard's documents and its shared anchors, the stretches that need sorting, by bucket."""

    def run(key: tuple[pa.Scalar, ...], docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not docs.num_rows or not shared.num_rows:
            return _table([], _STRETCHES)
        shard = docs.column("shard")[0].as_py()
        ids, ends, data = _shard_texts(docs)
        starts, windows, grams, hashes = _stretches(data, ends, length, anchor)
        known = np.sort(np.concatenate([
            (np.frombuffer(a.as_py(), np.uint32).astype(np.uint64) | np.uint64(b.as_py()) << np.uint64(32))
            for a, b in zip(shared.column("anchors"), shared.column("bucket"))]))
        to = _bucket_of(grams, buckets)
        look = (grams & np.uint64(0xFFFFFFFF)) | to.astype(np.uint64) << np.uint64(32)
        at = np.minimum(np.searchsorted(known, look), len(known) - 1)
        keep = known[at] == look
        starts, windows, hashes, to = starts[keep], windows[keep], hashes[keep], to[keep]
        doc = np.searchsorted(ends, starts, "right")
        _, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        own = ids[doc] == ids[doc[first]][back]
        cut_from, cut_to = _runs(starts[~own], starts[~own] + windows[~own] + length - 1)
        starts, windows, to, doc = starts[own], windows[own], to[own], doc[own]
        order = np.argsort(to, kind="stable")
        starts, windows, to, doc = starts[order], windows[order], to[order], doc[order]
        rows = []
        for bucket, s in _split(to):
            sizes = windows[s] + length - 1
            picks = np.repeat(starts[s] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
            rows.append((bucket, shard, ids[doc[s]].astype(np.int64).tobytes(), starts[s].tobytes(),
                         windows[s].astype(np.uint8).tobytes(),
                         pa.compress(data[picks].tobytes(), "zstd", asbytes=True), b"", b""))
        if len(cut_from):
            rows.append((int(to[0]) if len(to) else 0, shard, b"", b"", b"", b"", cut_from.tobytes(), cut_to.tobytes()))
        return _table(rows, _STRETCHES)

    return run


def _sort_suffixes(length: int):
    """Radix sort a bucket's suffixes to the set depth; return what each shard must cut."""

    def run(table: pa.Table) -> pa.Table:
        out, parts = [], []
        for row in table.to_pylist():
            if row["cut_from"]:
                out.append((row["shard"], row["cut_from"], row["cut_to"]))
            if row["ids"]:
                parts.append(row)
        if not parts:
            return _table(out, "shard long, cut_from binary, cut_to binary")
        ids = np.concatenate([np.frombuffer(p["ids"], np.int64) for p in parts])
        starts = np.concatenate([np.frombuffer(p["starts"], np.int64) for p in parts])
        each = [np.frombuffer(p["windows"], np.uint8).astype(np.int64) for p in parts]
        windows = np.concatenate(each)
        data = np.frombuffer(b"".join(
            pa.decompress(p["texts"], int(w.sum() + len(w) * (length - 1)), "zstd", asbytes=True)
            for p, w in zip(parts, each)), np.uint8)
        sizes = windows + length - 1
        offset = np.cumsum(sizes) - sizes
        before = np.cumsum(windows) - windows
        stretch = np.repeat(np.arange(len(windows)), windows)
        suffix = np.arange(len(stretch)) - before[stretch] + offset[stretch]
        sums = prefix_hash(data)
        repeated = np.zeros(len(suffix), dtype=bool)
        left, group = np.arange(len(suffix)), np.zeros(len(suffix), dtype=np.uint64)
        half = (length + 1) // 2
        for depth in (0, length - half):
            digit = mix(span_hash(sums, suffix[left] + depth, suffix[left] + depth + half) ^ group)
            order = np.argsort(digit, kind="stable")
            left, digit = left[order], digit[order]
            edge = np.append(True, digit[1:] != digit[:-1]) if len(digit) else np.empty(0, bool)
            at = np.flatnonzero(edge)
            count = np.diff(at, append=len(digit))
            if depth:
                lowest = np.minimum.reduceat(ids[stretch[left]], at) if len(at) else ids[:0]
                repeated[left] = ids[stretch[left]] > np.repeat(lowest, count)
            again = np.repeat(count > 1, count)
            left, group = left[again], digit[again]
        hit = np.flatnonzero(repeated)
        begin = starts[stretch[hit]] + hit - before[stretch[hit]]
        shard = np.repeat([p["shard"] for p in parts], [len(w) for w in each])[stretch[hit]]
        order = np.lexsort((begin, shard))
        for s, piece in _split(shard[order]):
            a, b = _runs(begin[order][piece], begin[order][piece] + length)
            out.append((s, a.tobytes(), b.tobytes()))
        return _table(out, "shard long, cut_from binary, cut_to binary")

    return run


def _cut(key: tuple[pa.Scalar, ...], docs: pa.Table, cuts: pa.Table) -> pa.Table:
    ids, ends, data = _shard_texts(docs)
    joined = [np.frombuffer(b"".join(x.as_py() for x in cuts.column(c)), np.int64) for c in ("cut_from", "cut_to")]
    order = np.argsort(joined[0], kind="stable")
    a, b = _runs(joined[0][order], joined[1][order])
    rows, start = [], 0
    for i, end in zip(ids.tolist(), ends.tolist()):
        lo, hi = np.searchsorted(b, start, "right"), np.searchsorted(a, end, "left")
        edges = np.stack([np.clip(a[lo:hi], start, end), np.clip(b[lo:hi], start, end)], 1)
        kept, at = [], start
        for f, t in edges.tolist():
            kept.append(data[at:f].tobytes())
            at = t
        kept.append(data[at:end].tobytes())
        left = b"".join(kept)
        rows.append((i, end - start, end - start - len(left), len(edges), left))
        start = end
    return _table(rows, "id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, anchor: int = ANCHOR
) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept_bytes)``: each text without what a smaller id has said before.

    Texts are UTF-8 bytes; a null text is empty.  A byte goes when it lies in
    a string of ``length`` bytes that also starts in a row with a smaller id.
    Strings are judged on the input and never cross documents.  Rows repeated
    with their id count as one document, so they don't cut each other, and
    every row comes back.  Rows without an id stay whole and cut no others.
    ``kept_bytes`` may begin or end inside a character.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    size = F.octet_length("text").cast("long")
    nameless = texts.where("id IS NULL").select(
        "id", size.alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.col("text").alias("kept_bytes"))
    texts = texts.where("id IS NOT NULL")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_BYTES))
    texts = texts.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    by_shard = texts.groupBy("shard")
    buckets = BUCKETS_PER_SHARD * shards
    shared = (
        by_shard.applyInArrow(_fingerprints(length, anchor, buckets), _FINGERPRINTS)
        .groupBy("bucket").applyInArrow(_shared_anchors, "bucket long, shard long, anchors binary")
    )
    cuts = (
        by_shard.cogroup(shared.groupBy("shard"))
        .applyInArrow(_send_stretches(length, anchor, buckets), _STRETCHES)
        .groupBy("bucket").applyInArrow(_sort_suffixes(length), "shard long, cut_from binary, cut_to binary")
    )
    return by_shard.cogroup(cuts.groupBy("shard")).applyInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary").unionByName(nameless)


def passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages takes from every document, and the digest of what stays."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept_bytes", 256).alias("kept_sha256"))
