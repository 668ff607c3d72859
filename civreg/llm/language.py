"""Language identification with a bidirectional gated recurrent network over bytes.

A text is read in pieces of ``PIECE`` bytes, many at once.  One gated recurrent
unit reads each piece forwards, another backwards; at every byte their states
give a probability for each language.  A document's probabilities are the mean
over all its bytes, so the whole text is used at any length.

The network is trained here, in numpy, by backpropagation through time, on a
bounded sample of labelled documents.  It has some thousand parameters, which
travel to the executors with the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.llm.text import read_table

PIECE = 64
HIDDEN = 8
#: At most about so many labelled documents, and so many characters of each, are used for training.
SAMPLE_DOCUMENTS = 3000
SAMPLE_CHARACTERS = 512
UNKNOWN = "und"
#: Pieces worked on at once; their states fit a processor's cache.
_COLUMNS = 1024


def _states(table, u, data) -> Iterator[np.ndarray]:
    """The hidden states (hidden x pieces) of one gated unit after each row of ``data`` (steps x pieces).

    Gates use ``sigmoid(x) = (1 + tanh(x / 2)) / 2`` with the half already in the weights.
    """
    k = u.shape[1]
    h = np.zeros((k, data.shape[1]), dtype=np.float32)
    x, a = (np.empty((3 * k, data.shape[1]), dtype=np.float32) for _ in range(2))
    gates, n = x[:2 * k], x[2 * k:]
    for row in data:
        np.take(table, row, axis=1, out=x, mode="clip")
        np.matmul(u, h, out=a)
        gates += a[:2 * k]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        a[2 * k:] *= gates[k:]
        n += a[2 * k:]
        np.tanh(n, out=n)
        h = (h - n) * gates[:k]
        h += n
        yield h


@dataclass
class LanguageModel:
    """Weights of both directions (``table`` 3H x 256, ``u`` 3H x H) and of the output layer."""

    languages: list[str]
    tables: list[np.ndarray]
    us: list[np.ndarray]
    outputs: np.ndarray
    bias: np.ndarray

    def piece_scores(self, data: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Sums of the byte probabilities of each piece; ``data`` and ``inside`` are steps x pieces."""
        k = self.us[0].shape[1]
        data = data.astype(np.intp)
        forward = list(_states(self.tables[0], self.us[0], data))
        total = np.zeros((len(self.languages), data.shape[1]), dtype=np.float32)
        for h, back, inside_now in zip(
                reversed(forward), _states(self.tables[1], self.us[1], data[::-1]), inside[::-1]):
            p = self.outputs[:, :k] @ h
            p += self.outputs[:, k:] @ back
            p += self.bias[:, None]
            np.exp(p, out=p)
            p *= inside_now / p.sum(0)
            total += p
        return total.T

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """The mean probabilities of each text; all zero for an empty one."""
        out = np.zeros((len(texts), len(self.languages)))
        waiting, owner = [], []
        size = 0

        def flush():
            data, inside = _pieces(waiting)
            np.add.at(out, np.concatenate(owner), self.piece_scores(data, inside))
            waiting.clear()
            owner.clear()

        for i, text in enumerate(texts):
            for at in range(0, len(text), PIECE * _COLUMNS):
                part = text[at:at + PIECE * _COLUMNS]
                waiting.append(part)
                owner.append(np.full(-(-len(part) // PIECE), i))
                size += len(owner[-1])
                if size >= _COLUMNS:
                    flush()
                    size = 0
        if waiting:
            flush()
        return out / np.maximum([[len(t)] for t in texts], 1) if texts else out


def _pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into columns of ``PIECE`` bytes, and which of them are text rather than filling."""
    filled = b"".join(t.ljust(-(-len(t) // PIECE) * PIECE, b"\0") for t in texts)
    data = np.frombuffer(filled, dtype=np.uint8).reshape(-1, PIECE).T
    lengths = np.concatenate([np.minimum(PIECE, len(t) - np.arange(0, len(t), PIECE)) for t in texts])
    return np.ascontiguousarray(data), (np.arange(PIECE)[:, None] < lengths).astype(np.float32)


def _forward(table, u, data):
    """As ``_states``, keeping what the way back needs."""
    k = u.shape[1]
    h = np.zeros((k, data.shape[1]), dtype=np.float32)
    states, kept = [], []
    for row in data:
        a = u @ h
        x = table[:, row]
        gates = (1 + np.tanh(x[:2 * k] + a[:2 * k])) / 2
        n = np.tanh(x[2 * k:] + gates[k:] * a[2 * k:])
        new = n + gates[:k] * (h - n)
        kept.append((h, a[2 * k:], gates, n))
        h = new
        states.append(h)
    return np.stack(states), kept


def _backward(u, data, kept, errors):
    """Gradients of a unit's table and recurrent weights from the errors at its states."""
    k = u.shape[1]
    d_table, d_u = np.zeros((3 * k, 256), dtype=np.float32), np.zeros_like(u)
    carry = np.zeros_like(errors[0])
    for t in range(len(data) - 1, -1, -1):
        h, an, gates, n = kept[t]
        z, r = gates[:k], gates[k:]
        d = errors[t] + carry
        dn = d * (1 - z) * (1 - n * n)
        da = np.concatenate([d * (h - n) * z * (1 - z) * 2, dn * an * r * (1 - r) * 2, dn])
        for j in range(3 * k):
            d_table[j] += np.bincount(data[t], da[j], 256)
        da[2 * k:] *= r
        d_u += da @ h.T
        carry = d * z + u.T @ da
    return d_table, d_u


def train(texts: list[bytes], labels: list[str], hidden: int = HIDDEN, steps: int = 200, batch: int = 256,
          rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Fit the network to labelled texts with Adam; every byte of a text carries the text's label."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data, inside = _pieces(texts)
    truth = np.repeat([languages.index(x) for x in labels], [-(-len(t) // PIECE) for t in texts])
    by_language = [np.flatnonzero(truth == i) for i in range(len(languages))]
    k = hidden

    def start(*shape):
        return (rng.standard_normal(shape) * 0.3).astype(np.float32)

    w = [start(3 * k, 256), start(3 * k, k), start(3 * k, 256), start(3 * k, k),
         start(len(languages), 2 * k), np.zeros(len(languages), dtype=np.float32)]
    m, v = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(own, batch // len(languages) + 1) for own in by_language])
        x, mask, y = data[:, pick], inside[:, pick], truth[pick]
        forward, kept_f = _forward(w[0], w[1], x)
        backward, kept_b = _forward(w[2], w[3], x[::-1])
        both = np.concatenate([forward, backward[::-1]], 1)
        p = np.matmul(w[4], both) + w[5][:, None]
        p = np.exp(p - p.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[:, y, np.arange(len(y))] -= 1
        p *= (mask / mask.sum())[:, None]
        errors = np.matmul(w[4].T, p)
        g = [*_backward(w[1], x, kept_f, errors[:, :k]), *_backward(w[3], x[::-1], kept_b, errors[::-1, k:]),
             np.einsum("tlp,thp->lh", p, both), p.sum((0, 2))]
        slow = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for i, grad in enumerate(g):
            m[i] = 0.9 * m[i] + 0.1 * grad
            v[i] = 0.99 * v[i] + 0.01 * grad * grad
            w[i] -= slow * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, [w[0], w[2]], [w[1], w[3]], w[4], w[5])


def training_sample(
    docs: DataFrame, usable: Column, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS,
) -> tuple[list[bytes], list[str]]:
    """Pieces of about ``documents`` labelled rows, the languages alike in number, chosen by a hash of the id."""
    labelled = docs.where(usable & F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return [], []
    share = documents / len(counts)
    wanted = F.lit(False)
    for lang, n in counts.items():
        wanted = wanted | ((F.col(lang_col) == lang) & (
            F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 20)) < int((1 << 20) * min(1.0, share / n))))
    spread = F.pmod(F.xxhash64(F.lit("piece"), id_col), F.greatest(F.length(text_col) - characters, F.lit(0)) + 1)
    rows = labelled.where(wanted & (F.length(text_col) > 0)).select(
        id_col, lang_col, F.substring(F.col(text_col), (spread + 1).cast("int"), F.lit(characters)).alias("piece")
    ).collect()
    rows.sort(key=lambda r: (r[0], r[1], r[2]))
    return [r["piece"].encode() for r in rows], [r[lang_col] for r in rows]


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its text but with ``lang_pred`` and ``score``, the language's share of the probability.

    Texts that are null or have no letter, and all texts if there is no model,
    are ``und`` with score 0.
    """
    known = F.col(text_col).rlike(r"\p{L}") if model else F.lit(False)
    rest = [c for c in docs.columns if c != text_col]
    rows = docs.select(*rest, F.when(known, F.col(text_col).cast("binary")).alias("identified_text"))
    schema = rows.drop("identified_text").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("identified_text")]
            known = np.array([t is not None for t in texts], dtype=bool)
            p = model.probabilities([t or b"" for t in texts]) if model else np.zeros((len(texts), 1))
            best = p.argmax(1)
            lang = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            score = np.where(known, np.clip(p.max(1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                names=[*rest, "lang_pred", "score"])

    return rows.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the rows, by checksum of the id, that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def fit(docs: DataFrame) -> LanguageModel | None:
    """A model trained on the labelled documents that are not held out; None if there are none."""
    texts, labels = training_sample(docs, ~held_out())
    return train(texts, labels) if texts else None


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs.select("doc_id", "text"), fit(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
