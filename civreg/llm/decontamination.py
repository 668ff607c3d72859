"""Find benchmark passages in a corpus, also when they are reworded, by latent semantic retrieval.

The corpus is read once, to note where it uses the benchmark's content words;
words that many benchmark items or passages share say little and are left out.  Passages
are TF-IDF vectors over these words.  A distributed randomised SVD gives their
main directions: every task multiplies its passages with a random matrix and
back, and only the sums per term are shuffled.  A passage close to a benchmark
item in that space is a candidate.  It is a leak when the longest common
subsequence of content words covers enough of the item, and the item's answer,
its last words, is there too.

The benchmark is a stated query set: it is read to the driver, in blocks of
``BLOCK_ITEMS``, and each block is searched in the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.llm.text import read_table, staged, token_hashes

RANK = 64
#: Passage lengths in words; an item is searched in passages of the first length that holds it, or the last.
LENGTHS = (16, 32, 64, 128)
#: Passages of this length train the SVD and count a word's frequency.
TRAINING_LENGTH = 32
MIN_COSINE = 0.5
MIN_COVER = 0.6
ANSWER_WORDS = 4
#: A content word occurs in at most this share of the items; an item's rarest words always count.
MAX_ITEM_SHARE = 0.03
RAREST_WORDS = 6
#: So does one that occurs in at most this share of the corpus's passages.
MAX_PASSAGE_SHARE = 0.002
BLOCK_ITEMS = 2000
_JOINED_BYTES = 1 << 20
_PASSAGES_AT_ONCE = 1 << 13


def content_words(items: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted vocabulary of content words, and each item as numbers of its content words in order."""
    held = Counter(h for item in items for h in np.unique(item).tolist())
    most = max(1, int(MAX_ITEM_SHARE * len(items)))
    chosen = {h for h, n in held.items() if n <= most}
    for item in items:
        chosen.update(sorted(set(item.tolist()), key=lambda h: (held[h], h))[:RAREST_WORDS])
    vocabulary = np.array(sorted(chosen), dtype=np.uint64)
    return vocabulary, [np.searchsorted(vocabulary, i[np.isin(i, vocabulary)]) for i in items]


def _mentions(vocabulary: np.ndarray):
    """Per text its number of words, and the numbers and places of the content words in it."""
    seen = np.zeros(1 << 20, dtype=bool)
    seen[(vocabulary >> np.uint64(44)).astype(np.int64)] = True

    def read(texts: list[bytes]) -> Iterator[tuple[int, bytes, bytes]]:
        hashes, at = token_hashes(b"\n".join(texts))
        begin = np.searchsorted(at, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        maybe = np.flatnonzero(seen[(hashes >> np.uint64(44)).astype(np.int64)])
        number = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
        found = vocabulary[number] == hashes[maybe]
        place, number = maybe[found], number[found].astype(np.int32)
        cuts = np.searchsorted(place, begin)
        for a, b, i, j in zip(begin[:-1], begin[1:], cuts[:-1], cuts[1:]):
            yield int(b - a), number[i:j].tobytes(), (place[i:j] - a).astype(np.int32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held, size = [], [], 0
            for text in batch.column("text"):
                held.append(text.as_py() or b"")
                size += len(held[-1])
                if size >= _JOINED_BYTES:
                    rows += read(held)
                    held, size = [], 0
            if held:
                rows += read(held)
            n, terms, places = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(terms, pa.binary()), pa.array(places, pa.binary())],
                names=["id", "n_words", "terms", "places"])

    return run


def _joined(batch: pa.RecordBatch, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and place of all mentions in a batch, or of those of ``used`` terms."""
    terms, places = ([np.frombuffer(x.as_py(), np.int32) for x in batch.column(c)] for c in ("terms", "places"))
    row = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    terms, places = (np.concatenate(x) if x else np.empty(0, np.int32) for x in (terms, places))
    kept = slice(None) if used is None else used[terms]
    return row[kept], terms[kept].astype(np.int64), places[kept].astype(np.int64)


def _passages(row: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first mention of each stretch of ``length`` words that has one, and each mention's stretch."""
    key = row << 32 | place // length
    new = np.diff(key, prepend=-1) != 0
    return np.flatnonzero(new), np.cumsum(new) - 1


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs; a rare word hardly ever comes twice in a passage, so this counts passages."""
    for batch in batches:
        count = np.bincount(_joined(batch)[1])
        number = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(count[number])], names=["term", "n"])


def rare_term_weights(seen: np.ndarray, passages: int, items: list[np.ndarray]) -> np.ndarray:
    """Inverse document frequency of each term; 0 for frequent terms that are not among an item's rarest."""
    used = seen <= MAX_PASSAGE_SHARE * passages
    for item in items:
        used[item[np.argsort(seen[item], kind="stable")][:RAREST_WORDS]] = True
    return np.where(used, np.log((1 + passages) / (1 + seen)) + 0.1, 0.0)


def _range_finder(idf: np.ndarray, random: np.ndarray):
    """Each term's row of ``A^T (A R)``, where the rows of ``A`` are the TF-IDF vectors of the passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(random.shape)
        weighted = (idf[:, None] * random).astype(np.float32)
        for batch in batches:
            row, term, place = _joined(batch, idf > 0)
            if len(row):
                first, passage = _passages(row, place, TRAINING_LENGTH)
                projected = np.add.reduceat(weighted[term], first)
                order = np.argsort(term, kind="stable")
                ends = np.flatnonzero(np.diff(term[order], prepend=-1))
                total[term[order][ends]] += np.add.reduceat(projected[passage[order]], ends)
        total *= idf[:, None]
        at = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), *(pa.array(total[at, j]) for j in range(total.shape[1]))],
            names=["term", *(f"r{j}" for j in range(total.shape[1]))])

    return run


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, one step per word over bits that stand for the item's words."""
    where: dict[int, int] = {}
    for i, w in enumerate(item):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        hit = row & where.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def _search(idf, basis, items: list[tuple[int, int, np.ndarray]], min_cosine: float, min_cover: float):
    """Candidates by cosine, then the checks on word order and answer; items are (id, words, content terms)."""
    directions = (idf[:, None] * basis).astype(np.float32)
    classes = []
    for k, length in enumerate(LENGTHS):
        low = LENGTHS[k - 1] if k else 0
        own = [(i, n, t.tolist(), set(t.tolist())) for i, n, t in items if low < n and (n <= length or length == LENGTHS[-1])]
        if own:
            vectors = np.stack([directions[t].sum(0) for _, _, t, _ in own])
            classes.append((length, own, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)))

    def leaks(row, term, place) -> Iterator[tuple[int, int, float]]:
        keys = row << 32 | place
        for length, own, vectors in classes:
            step = length // 4
            first, _ = _passages(row, place, step)
            at_step = row[first] << 32 | place[first] // step
            for at in range(0, len(first), _PASSAGES_AT_ONCE):
                some = first[at:at + _PASSAGES_AT_ONCE + 3]
                stop = first[at + len(some)] if at + len(some) < len(first) else len(term)
                parts = np.add.reduceat(directions[term[some[0]:stop]], some - some[0])
                passages = parts[:_PASSAGES_AT_ONCE].copy()
                for d in range(1, min(4, len(some))):
                    n = min(len(passages), len(some) - d)
                    near = at_step[at + d:at + d + n] - at_step[at:at + n] < 4
                    passages[:n] += parts[d:d + n] * near[:, None]
                close = passages @ vectors.T >= min_cosine * np.linalg.norm(passages, axis=1, keepdims=True)
                for p, j in zip(*np.nonzero(close)):
                    item_id, n, item, distinct = own[j]
                    r, start = row[some[p]], place[some[p]] // step * step
                    a, b = np.searchsorted(keys, [r << 32 | max(0, start - n), r << 32 | (start + length + n)])
                    if b - a < min_cover * len(item):
                        continue
                    region = term[a:b].tolist()
                    if len(distinct.difference(region)) > (1 - min_cover) * len(item):
                        continue
                    cover = common_subsequence(item, region) / len(item)
                    answer = item[-ANSWER_WORDS:]
                    if cover >= min_cover and 2 * common_subsequence(answer, region) >= len(answer):
                        yield int(r), item_id, cover

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(leaks(*_joined(batch, idf > 0)))
            r, i, c = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(r, pa.int64())), pa.array(i, pa.int64()), pa.array(c, pa.float64())],
                names=["id", "item_id", "cover"])

    return run


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_cosine: float = MIN_COSINE, min_cover: float = MIN_COVER, rank: int = RANK,
) -> DataFrame:
    """``(id, item_id, cover)``: the benchmark items in each text, and the share of the item's content words in order.

    ``benchmark`` has ``item_id`` and ``text``.  Texts and items that are null
    or have no word match nothing; rows repeated with their id give one row.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = "id long, item_id long, cover double"
    rows = [(r[0], token_hashes(r[1].encode())[0])
            for r in benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text")
            .distinct().orderBy("item_id", "text").toLocalIterator()]
    rows = [(i, h) for i, h in rows if len(h)]
    found = spark.createDataFrame([], schema)
    for at in range(0, len(rows), BLOCK_ITEMS):
        block = rows[at:at + BLOCK_ITEMS]
        vocabulary, terms = content_words([h for _, h in block])
        mentions = staged(
            texts.mapInArrow(_mentions(vocabulary), "id long, n_words long, terms binary, places binary"), "mentions")
        passages = mentions.agg(F.sum(F.ceil(F.col("n_words") / TRAINING_LENGTH))).first()[0] or 0
        seen = np.zeros(len(vocabulary))
        for term, n in mentions.mapInArrow(_term_counts, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
            seen[term] = n
        idf = rare_term_weights(seen, passages, terms)
        terms = [t[idf[t] > 0] for t in terms]
        random = np.random.default_rng(3).standard_normal((len(vocabulary), min(rank, len(vocabulary))))
        names = [f"r{j}" for j in range(random.shape[1])]
        # Terms that the corpus lacks keep a little of their random direction, which tells items apart there, too.
        ranges = 1e-6 * random
        for term, *row in mentions.mapInArrow(
                _range_finder(idf, random), ", ".join(["term long", *(f"{n} double" for n in names)])
        ).groupBy("term").agg(*[F.sum(n) for n in names]).collect():
            ranges[term] += row
        items = [(i, len(h), t) for (i, h), t in zip(block, terms)]
        found = found.unionByName(mentions.mapInArrow(
            _search(idf, np.linalg.qr(ranges)[0], items, min_cosine, min_cover), schema))
    return found.groupBy("id", "item_id").agg(F.max("cover").alias("cover"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item."""
    return benchmark_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")
