"""Pack documents into training sequences of a fixed number of tokens.

Harmonic packing: a document of which ``k`` fit into a sequence, but not
``k + 1``, is of class ``k``, and a sequence of that class takes ``k`` of them.
So a worker needs no search and no word from other workers; it keeps one open
sequence per class.  What a closed sequence has left is a gap.  Once the gaps
can hold the next document, that one is cut up to fill them, so most documents
stay whole and hardly any padding is left.  Documents longer than a sequence
first fill whole sequences of their own.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civreg.llm.text import read_table

CAPACITY = 1024
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"

#: How byte-level BPE cuts a text into words before it merges their bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Gaps of fewer tokens are left as padding.
LEAST_GAP = 16

#: Tokens that a worker holds back before it hands on finished pieces.
_FLUSH_TOKENS = 4_000_000

#: A worker numbers its sequences from its partition number times this.
_PARTITION_STEP = 1 << 33


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: one token in base64 and its rank per line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


class _Packer:
    """The open sequences and gaps of one worker, and the pieces that it has placed."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next, self.least_gap = capacity, first, LEAST_GAP
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.gaps: deque[tuple[int, int, int]] = deque()
        self.room = 0
        self.pieces: list[tuple] = []
        self.placed = 0

    def _place(self, doc: tuple, start: int, end: int, sequence: int, offset: int) -> None:
        name, ids = doc
        self.pieces.append((name, start, end - start, len(ids), sequence, offset, ids[start:end].tobytes()))
        self.placed += end - start

    def _add_gap(self, offset: int, size: int) -> None:
        """Leave ``size`` tokens free in the newest sequence."""
        self.gaps.append((self.next - 1, offset, size))
        self.room += size

    def _fill_gaps(self, doc: tuple, start: int) -> int:
        """Cut the document from ``start`` on into gaps, and return how far they took it."""
        end = len(doc[1])
        while start < end and self.gaps:
            sequence, offset, size = self.gaps.popleft()
            taken = min(size, end - start)
            self._place(doc, start, start + taken, sequence, offset)
            start, left = start + taken, size - taken
            self.room -= size
            if left >= self.least_gap:
                self.gaps.appendleft((sequence, offset + taken, left))
                self.room += left
        return start

    def add(self, name: object, ids: np.ndarray) -> None:
        doc, start = (name, ids), 0
        while len(ids) - start >= self.capacity:
            self._place(doc, start, start + self.capacity, self.next, 0)
            start, self.next = start + self.capacity, self.next + 1
        size = len(ids) - start
        if not size:
            return
        if self.room >= size:
            self._fill_gaps(doc, start)
            return
        count = self.capacity // size
        group = self.open[count]
        group.append((doc, start))
        if len(group) == count:
            offset = 0
            for held, begin in group:
                self._place(held, begin, len(held[1]), self.next, offset)
                offset += len(held[1]) - begin
            self.next += 1
            if self.capacity - offset >= self.least_gap:
                self._add_gap(offset, self.capacity - offset)
            group.clear()

    def finish(self) -> None:
        """Cut the documents of unfinished sequences into the gaps, then into full sequences and powers of two."""
        held = [x for group in self.open.values() for x in group]
        self.open.clear()
        self.least_gap = 1
        left = sum(len(doc[1]) - start for doc, start in held)
        for doc, start in held:
            while start < len(doc[1]):
                if not self.gaps:
                    self.next += 1
                    self._add_gap(0, min(self.capacity, 1 << (left.bit_length() - 1)))
                end = self._fill_gaps(doc, start)
                start, left = end, left - (end - start)

    def flush(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.pieces)) or [()] * len(schema)
        self.pieces, self.placed = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(tokenizer_path)
    packer = _Packer(capacity, TaskContext.get().partitionId() * _PARTITION_STEP)
    schema = None
    for batch in batches:
        schema = pa.schema([("id", batch.schema.field(0).type)] + [(n, pa.int64()) for n in _NUMBERS] + [("ids", pa.binary())])
        for name, text in zip(batch.column(0), batch.column(1)):
            ids = tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all")
            packer.add(name.as_py(), np.append(ids, end_id).astype("<u4"))
            if packer.placed > _FLUSH_TOKENS:
                yield packer.flush(schema)
        yield packer.flush(schema)
    if schema:
        packer.finish()
        yield packer.flush(schema)


_NUMBERS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY, end_id: int = 0,
) -> DataFrame:
    """The pieces into which documents are cut, with their place in a sequence of at most ``capacity`` tokens.

    Each row of ``docs`` is its text's tokens and then ``end_id``; a null text
    is empty.  Columns: ``id``, ``start`` (the document's tokens before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence), ``ids`` (the token ids as little-endian 32-bit numbers).  The last sequences
    of each partition have a power of two as length.

    ``tokenizer_path`` names a rank file that every worker can open.  Packing
    follows the order of rows in a partition: write shuffled rows to a table
    first, so that a task that runs again packs them alike.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)] + [
        T.StructField(n, T.LongType()) for n in _NUMBERS] + [T.StructField("ids", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(
        partial(_pack, tokenizer_path=tokenizer_path, capacity=capacity, end_id=end_id), schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, each piece with a checksum of its token ids.

    The folder with the tokenizer's file is named by the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_table(spark, folder, "documents"), path).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
