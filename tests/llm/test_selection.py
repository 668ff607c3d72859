"""Packing, importance resampling and ranked search against plain Python versions.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from civreg.llm import importance, packing, search

SCHEMA = "doc_id long, text string, id long, query long, times long, rank int"
WORDS = ["alpha", "Beta", "gamma", "delta", "épée", "zeta", "eta7", "theta", "42", "kappa", "ЖУК", "mu", "nu", "xi"]


def prose(seed, n, breaks=(" ", " ", " ", ", ", "\n", "\n\n", " - ")):
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + r.choice(breaks) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    odd = {1: None, 2: "", 3: " \n\t\n", 4: "one", 5: "x" * 5000, 6: "a" * 60 + " " + "b" * 49 + "\n" + "c" * 48, 7: "\n\nalpha\n\nBeta\n",
           8: prose(8, 9000), 9: "don't <|endoftext|> 12345 　 \r\n  日本語 🙂", 10: "alpha\nalpha\nalpha\n" * 30}
    same = prose(99, 60)
    return odd | {i: prose(i, i % 70 + 1) for i in range(11, 160)} | {i: same for i in range(160, 175)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2, 3, 4) for i, t in texts.items()], SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, prose(1001, 30)), (2, "alpha alpha Kappa"), (3, None), (4, "unheard of"), (5, prose(1002, 12)), (5, prose(1002, 12)), (6, "")]
    return spark.createDataFrame(rows, "item_id long, text string")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_packing(docs, texts):
    plain = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(docs, f"{TOKENIZERS}/{packing.VOCABULARY}").collect():
        pieces[p.id].append(p)
        sequences[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length > 0
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        own = sorted(pieces[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    padding = 0
    for sequence in sequences.values():
        sequence.sort(key=lambda p: p.offset)
        used = 0
        for p in sequence:
            assert p.offset == used
            used += p.length
        assert used <= packing.CAPACITY
        padding += 0 if used & (used - 1) == 0 else packing.CAPACITY - used
    assert padding < 0.02 * packing.CAPACITY * len(sequences) + 3 * packing.CAPACITY
    whole = [i for i in texts if len(pieces[i]) == 1]
    assert len(whole) > 0.6 * len(texts)


def features(text):
    w = words(text)
    return [" ".join(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def test_importance(docs, items, texts):
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    own = {i: [bucket(f) for f in features(t)] for i, t in texts.items()}
    s = Counter(b for f in own.values() for b in f)
    t = Counter(bucket(f) for r in items.collect() for f in features(r.text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    expected = {}
    for i in texts:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own[i]))
        expected[i] = (len(own[i]), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, x in texts.items() if len(words(x)) >= 20), key=lambda i: (-expected[i][2], i))
    drawn = {i: k + 1 for k, i in enumerate(able[:len(able) * 5 // 100])}
    got = {r.id: r for r in importance.resample(docs, items).collect()}
    assert {i: (r.n_features, r.weight, r.score) for i, r in got.items()} == expected
    assert drawn and {i: r.rank for i, r in got.items() if r["rank"]} == drawn


def test_search(docs, items, texts, monkeypatch):
    monkeypatch.setattr(search, "_STEP", 3)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 2)
    found = {i: Counter(words(t)) for i, t in texts.items() if words(t)}
    n_docs, n_terms = len(found), sum(c.total() for c in found.values())
    df = Counter(w for c in found.values() for w in c)
    asked = dict(items.collect())
    expected = []
    for item, text in asked.items():
        scores = []
        for i, c in found.items():
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                        for w in words(text) if w in c)
            scores.append((-score, i))
        expected += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:20])]
    got = search.best_documents(docs, items).collect()
    assert len(expected) > 40 and sorted(map(tuple, got)) == sorted(expected)


def test_empty_tables(docs, items):
    no_docs, no_items = docs.where("false"), items.where("false")
    assert packing.pack_documents(no_docs, f"{TOKENIZERS}/{packing.VOCABULARY}").count() == 0
    assert importance.resample(no_docs, items).count() == 0
    assert importance.resample(docs, no_items).where("rank > 0").count() > 0
    assert search.best_documents(no_docs, items).count() == 0
    assert search.best_documents(docs, no_items).count() == 0


def test_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, prose(1, 30)), (None, None), (7, prose(2, 30))], "doc_id long, text string")
    assert {p.id for p in packing.pack_documents(rows, f"{TOKENIZERS}/{packing.VOCABULARY}").collect()} == {None, 7}
    assert {r.id for r in importance.resample(rows, rows, percent=100).where("rank > 0").collect()} == {7}
    assert {r.id for r in search.best_documents(rows, rows, query_id_col="doc_id").collect()} == {7}
