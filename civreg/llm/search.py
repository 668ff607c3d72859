"""Rank documents for text queries by their words, with an exact top list.

Each term of a query adds to a document's score by its rarity and its frequency
there, damped by the document's length.  To avoid scoring every document for
every query, a document's possible additions are folded into a small sketch:
each term has a hashed place, and a place keeps the largest addition.  The sum
over the places of a query's terms is then an upper bound of the score.  Per
query, documents are scored exactly from the highest bound down, until the next
bound is below the score of the last document on the list, so none is missed.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civreg.llm.text import read_table, staged

TOP = 20

#: Places in a document's sketch.
PLACES = 1024

#: Queries that are held at a time; each such block reads the documents once.
BLOCK_QUERIES = 5_000

#: Documents whose sketches are held at a time, and documents that a query scores exactly at a time.
_SKETCHES, _STEP = 2_048, 64

#: A term, in bytes with A-Z folded: letters, digits and non-ASCII characters.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def _count_terms(batches: Iterator[pa.RecordBatch], places: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Replace the binary column ``text`` by its number of terms, and the numbers and counts of those in ``places``."""
    for batch in batches:
        n, terms, counts = [], [], []
        for text in batch.column("text"):
            words = _TERM.findall((text.as_py() or b"").lower())
            found = np.array([places[w] for w in words if w in places], dtype=np.int32)
            distinct, times = np.unique(found, return_counts=True)
            n.append(len(words))
            terms.append(distinct)
            counts.append(times)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
            ["id", "n", "terms", "counts"])


class _TopList:
    """The best documents of one query so far."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def least(self) -> int:
        """A document with a lower score can't enter; one without any score never does."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least()
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        best = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[best], ids[best]


def _search(
    batches: Iterator[pa.RecordBatch], queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray,
    places: np.ndarray, n_docs: int, n_terms: int, top: int,
) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for each query, as ``(query, id, score)``."""
    lists = [_TopList(top) for _ in queries]
    for whole in batches:
        for low in range(0, whole.num_rows, _SKETCHES):
            batch = whole.slice(low, _SKETCHES)
            ids, n = batch.column("id").to_numpy(), batch.column("n").to_numpy()
            terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            doc = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
            damping = 75 + (25 * n * n_docs) // n_terms
            gain = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * damping[doc]))
            sketch = np.zeros((PLACES, len(ids)), dtype=np.int64)
            np.maximum.at(sketch, (places[terms], doc), gain)
            pair = doc * len(weights) + terms
            for (wanted, times), best in zip(queries, lists):
                bound = times @ sketch[places[wanted]]
                open_docs = np.flatnonzero(bound >= best.least())
                open_docs = open_docs[np.argsort(-bound[open_docs], kind="stable")]
                for i in range(0, len(open_docs), _STEP):
                    if bound[open_docs[i]] < best.least():
                        break
                    step = open_docs[i:i + _STEP]
                    key = step[:, None] * len(weights) + wanted
                    at = np.minimum(np.searchsorted(pair, key), len(pair) - 1)
                    best.add(np.where(pair[at] == key, gain[at], 0) @ times, ids[step])
    sizes = [len(best.ids) for best in lists]
    if sum(sizes):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(lists)), sizes)), pa.array(np.concatenate([b.ids for b in lists])),
             pa.array(np.concatenate([b.scores for b in lists]))], ["query", "id", "score"])


def _search_block(docs: DataFrame, block: list[tuple[object, bytes]], top: int) -> DataFrame:
    """``(query, id, score)``: the best ``top`` documents of each partition, by the query's number in the block."""
    words = [Counter(_TERM.findall(text.lower())) for _, text in block]
    number = {word: i for i, word in enumerate(sorted(set().union(*words)))}
    counted = staged(docs.mapInArrow(
        partial(_count_terms, places=number), "id long, n long, terms array<int>, counts array<long>"), "query-terms")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(number), dtype=np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    queries = [(np.array([number[w] for w in c], dtype=np.int64), np.array(list(c.values()), dtype=np.int64)) for c in words]
    places = np.array([zlib.crc32(word) % PLACES for word in number], dtype=np.int64)
    return counted.where(F.size("terms") > 0).mapInArrow(
        partial(_search, queries=queries, weights=weights, places=places, n_docs=n_docs, n_terms=n_terms, top=top),
        "query long, id long, score long")


def best_documents(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text", top: int = TOP,
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``top`` documents with the highest scores above 0 for each query.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z
    folded; a term that a query repeats counts each time.  Equal scores go by
    the smaller id.  Texts of equal query ids make one query.  Null texts have
    no terms.  Documents without an id are left out; ids are whole numbers.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    asked = queries.groupBy(F.col(query_id_col).alias("query_id")).agg(
        F.encode(F.array_join(F.array_sort(F.collect_set(query_text_col)), "\n"), "UTF-8").alias("text"))
    spark, source, parts = docs.sparkSession, asked.toLocalIterator(), []
    schema = f"query long, query_id {asked.schema['query_id'].dataType.simpleString()}"
    while block := [(query_id, bytes(text)) for query_id, text in islice(source, BLOCK_QUERIES)]:
        names = spark.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(block)], schema)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = _search_block(rows, block, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        parts.append(staged(ranked.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"), "search"))
    if not parts:
        return spark.createDataFrame([], f"query_id {schema.split()[-1]}, rank int, id long, score long")
    return reduce(DataFrame.unionByName, parts)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item, the 20 documents whose words fit it best."""
    found = best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
