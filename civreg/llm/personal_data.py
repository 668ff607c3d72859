"""Find personal data: strict patterns, and boosted trees over what looser patterns propose.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers; what they find always counts.  Looser patterns propose further spans,
which may overlap.  Gradient boosted trees score each proposal by its form
(digits, groups, separators) and by the words before it, and the best of those
above a threshold are added where no span is yet.

The trees learn from the corpus itself.  In a bounded sample of pieces of text,
each strict match is written anew in looser forms, which are true, and made into
numbers that only look alike, such as amounts, order numbers and card numbers
with a wrong check digit, which are false.  So are all other proposals there.
The threshold is set on other pieces than the trees were trained on, at the
lowest score from which nearly all proposals are true.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civreg.llm.text import read_table

KINDS = ["email", "ip", "card", "phone"]
#: At most about so many documents are sampled for training, and of each a piece of at most so many characters.
SAMPLE_DOCUMENTS = 20000
PIECE = 1200
MIN_PRECISION = 0.99

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits, so the look-behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser forms of each kind; a proposal has the kind of its pattern.
_PROPOSALS = [
    ("email", re.compile(r"[\w.+-]+ ?(?:[(\[]at[)\]]|@) ?[\w-]+(?: ?(?:[(\[]dot[)\]]|\.) ?[\w-]+)+")),
    ("ip", re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?[.,\[\]()]{1,3} ?[0-9]{1,3}){3}(?![\w.])")),
    ("card", re.compile(r"(?<!\w)[0-9]{4}(?:[ ./-]{0,2}[0-9]{2,6}){2,4}(?!\w)")),
    ("phone", re.compile(r"(?<!\w)\(?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{3,4}[ ./-]?[0-9]{3,4}(?!\w)")),
]
#: Words that often stand before each kind of data.
_CUES = re.compile(r"(?i)(mail|write|contact)|(\bip\b|host|server|address)|(card|visa|pay|account)|(phone|tel|call|fax|mobile)")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from their at signs."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """All strict matches, by start and then kind; matches of one kind don't overlap."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def proposals(text: str) -> list[tuple[Span, list[float]]]:
    """Spans that may be personal data, with their features."""
    out = []
    for kind, pattern in _PROPOSALS:
        if kind == "email" and not ("@" in text or "(at)" in text or "[at]" in text):
            continue
        for m in pattern.finditer(text):
            span = m[0]
            groups = re.findall("[0-9]+", span)
            before = text[max(0, m.start() - 24):m.start()]
            cue = _CUES.search(before)
            out.append(((kind, m.start(), m.end()), [
                KINDS.index(kind), len(span), sum(map(len, groups)), len(groups), max(map(len, groups), default=0),
                min(map(len, groups), default=0), len(groups[-1]) if groups else 0,
                sum(c.isalpha() for c in span), *map(span.count, [".", " ", "-", "(", "[", ",", ". "]),
                kind == "card" and sum(map(len, groups)) < 20 and passes_luhn("".join(groups)),
                max((int(g[:6]) for g in groups), default=0), cue.lastindex if cue else 0,
                before[-1:].isspace() or not before, text[m.end():m.end() + 1].isspace() or m.end() == len(text)]))
    return out


@dataclass
class BoostedTrees:
    """Gradient boosting for the logistic loss, with trees of depth 2 in full form."""

    rounds: int = 40
    rate: float = 0.3
    start: float = 0.0
    threshold: float = 1.0
    trees: list = field(default_factory=list)

    def _split(self, x, residual, weight, rows):
        """The feature and value that part ``rows`` best."""
        best = (0.0, 0, np.inf)
        g, h = residual[rows], weight[rows]
        whole = g.sum() ** 2 / (h.sum() + 1)
        for j in range(x.shape[1]):
            order = np.argsort(x[rows, j], kind="stable")
            v, cg, ch = x[rows, j][order], np.cumsum(g[order]), np.cumsum(h[order])
            cut = np.flatnonzero(v[1:] > v[:-1])
            if len(cut):
                gain = cg[cut]**2 / (ch[cut] + 1) + (cg[-1] - cg[cut])**2 / (ch[-1] - ch[cut] + 1) - whole
                k = int(gain.argmax())
                if gain[k] > best[0] + 1e-9:
                    best = (float(gain[k]), j, float(v[cut[k]]))
        return best[1:]

    @staticmethod
    def _leaves(x, splits):
        (j, v), low, high = splits
        right = x[:, j] > v
        under = np.where(right, x[:, high[0]] > high[1], x[:, low[0]] > low[1])
        return 2 * right + under

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            residual, weight = y - p, p * (1 - p)
            top = self._split(x, residual, weight, np.arange(len(y)))
            right = x[:, top[0]] > top[1]
            splits = (top, *(self._split(x, residual, weight, np.flatnonzero(s)) if s.any() else (0, np.inf)
                             for s in (~right, right)))
            leaf = self._leaves(x, splits)
            values = self.rate * np.bincount(leaf, residual, 4) / (np.bincount(leaf, weight, 4) + 1)
            self.trees.append((splits, values))
            score = score + values[leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.start)
        for splits, values in self.trees:
            score += values[self._leaves(x, splits)]
        return 1 / (1 + np.exp(-score))

    def calibrate(self, x: np.ndarray, y: np.ndarray, precision: float) -> None:
        """Set the lowest threshold from which the share of true proposals is at least ``precision``."""
        p = self.predict(x)
        order = np.argsort(-p, kind="stable")
        good = np.cumsum(y[order]) >= precision * np.arange(1, len(y) + 1)
        last = np.append(p[order][1:] < p[order][:-1], True)
        usable = np.flatnonzero(good & last)
        self.threshold = float(p[order][usable[-1]]) if len(usable) else np.inf


def _rewritings(kind: str, span: str) -> list[tuple[str, bool]]:
    """Texts to put in the place of a strict match that no strict pattern finds, and whether they still tell the same."""
    if kind == "email":
        name, host = span.split("@")
        site, _, top = host.rpartition(".")
        return [(f"{name} [at] {host}", True), (f"{name}(at){site}(dot){top}", True), (f"{name} @ {host}", True),
                (f"{top} @ {site.split('.')[0]}. Then", False)]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    if kind == "ip":
        return [("[.]".join(groups), True), (" . ".join(groups), True), ("(.)".join(groups), True),
                (", ".join(groups), False), ("[.]".join([str(int(groups[0]) + 256), *groups[1:]]), False)]
    if kind == "card":
        wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        return [(mark.join(re.findall("[0-9]{1,4}", d)), d is digits) for mark in (".", "/", "  ") for d in (digits, wrong)]
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return [(f"({area}) {first}-{last}", True), (f"{area}-{first}-{last}", True), (f"{area}.{first}.{last}", True),
            (f"{area} {first} {last}", True), (f"20{last[:2]}-{area}{first}", False), (f"{area[:2]} {first} 000", False)]


def rewritten(text: str) -> Iterator[tuple[str, list[Span]]]:
    """The text with its strict matches in looser forms, once per form, and where true ones are now."""
    spans, at = [], 0
    for span in strict_spans(text):
        if span[1] >= at:
            spans.append((span, _rewritings(span[0], text[span[1]:span[2]])))
            at = span[2]
    for turn in range(max((len(forms) for _, forms in spans), default=1)):
        out, true, at, size = [], [], 0, 0
        for (kind, a, b), forms in spans:
            form, same = forms[turn % len(forms)]
            size += a - at
            out += [text[at:a], form]
            if same:
                true.append((kind, size, size + len(form)))
            size, at = size + len(form), b
        yield "".join([*out, text[at:]]), true


def train(texts: list[str], precision: float = MIN_PRECISION) -> BoostedTrees | None:
    """Trees for proposals that no strict match covers, learned from rewritten texts; None if there is nothing to learn."""
    x, y, part = [], [], []
    for i, text in enumerate(texts):
        for changed, true in rewritten(text):
            covered = strict_spans(changed)
            for (kind, a, b), features in proposals(changed):
                if not any(s < b and a < e for _, s, e in covered):
                    x.append(features)
                    y.append(any(k == kind and s < b and a < e for k, s, e in true))
                    part.append(i % 3 == 0)
    if len(set(y)) < 2:
        return None
    x, y, part = np.array(x, dtype=float), np.array(y, dtype=float), np.array(part)
    if not (part.any() and (~part).any()):
        return None
    model = BoostedTrees().fit(x[~part], y[~part])
    model.calibrate(x[part], y[part], precision)
    return model


def all_spans(text: str, strict: list[Span], found: list, scores: np.ndarray, threshold: float) -> list[Span]:
    """The strict spans and, best first, the proposals over the threshold that touch no span yet."""
    spans = list(strict)
    for k in np.argsort(-scores, kind="stable"):
        kind, a, b = found[k][0]
        if scores[k] >= threshold and not any(s < b and a < e for _, s, e in spans):
            spans.append((kind, a, b))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def personal_data(docs: DataFrame, model: BoostedTrees | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, strict, spans)`` per row: the strict matches, and all spans to redact.

    A span has its kind, start and end in characters, the end not included.
    Null texts are empty.  Without a model, ``spans`` are the strict matches.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, spans = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                strict.append(strict_spans(text))
                found = proposals(text) if model else []
                spans.append(all_spans(text, strict[-1], found, model.predict(np.array([f for _, f in found], float)),
                                       model.threshold) if found else strict[-1])
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(
                pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], kind)
                for rows in (strict, spans))], names=["id", "strict", "spans"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, strict {_SPANS}, spans {_SPANS}")


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", documents: int = SAMPLE_DOCUMENTS) -> BoostedTrees | None:
    """Trees trained on those of about ``documents`` documents, chosen by a hash of the id, that have a digit or at sign.

    Of each, the piece around the first of these is used.
    """
    total = docs.count()
    share = int((1 << 20) * min(1.0, documents / max(total, 1)))
    piece = F.regexp_extract(text_col, f"(?s).{{0,100}}[0-9@].{{0,{PIECE - 101}}}", 0)
    rows = docs.where((F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 20)) < share)
                      & F.col(text_col).rlike("[0-9@]")).select(id_col, piece).collect()
    return train([r[1] for r in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1]))])


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first names the gap."""
    out, at = [], 0
    for kind, a, b in spans:
        if a >= at:
            out += [text[at:a], f"[{kind}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Strict matches by kind, their digest, and all spans of personal data in every document."""
    docs = read_table(spark, folder, "documents")
    found = personal_data(docs, fit(docs))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *map(count, KINDS),
        F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))
