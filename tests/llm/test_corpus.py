"""Corpus operators on small tables with nulls, empty texts, repeated rows and clashing column names.

All texts, addresses and numbers here are made up for the tests.
"""

import base64
import hashlib
import random
import re

import pytest

from civreg.llm import (
    decontamination, exact_duplicates, language, licences, mixing, near_duplicates, personal_data,
    repeated_passages, web_archives,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "re", "su", "ta", "vo") for b in ("den", "fil", "gor", "han", "jus", "mar", "pel")]
SCHEMA = "doc_id long, text string, lang string, source string, id long, key string, line string, size long, n int"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 80)
    shared = prose(2, 15)
    return {
        1: base, 2: base.upper(), 3: base.replace(base.split()[40], "changed", 1), 4: None, 5: "", 6: "  \n\t ",
        7: "two words", 8: "Two  words", 9: prose(3, 30) + "\n" + shared, 10: prose(4, 30) + "\n" + shared,
        11: prose(5, 10) + "\n" + shared[:-1] + "x", 12: "é" * 70, 13: "é" * 70, 14: "x" * 5000, 15: prose(6, 9000),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None if i == 9 else f"s{i % 3}", 7, "k", "l", 3, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, texts):
    got = {r.doc_id: r for r in exact_duplicates.mark_exact_duplicates(docs).collect()}
    for i, t in texts.items():
        group = [j for j, u in texts.items() if fold(u) == fold(t)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))
        assert got[i].text_sha256 == hashlib.sha256(fold(t).encode()).hexdigest()


def test_near_duplicates(docs, texts):
    got = {r.id: r for r in near_duplicates.near_duplicates(docs).collect()}
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", fold(t))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    for i, s in sets.items():
        linked = [j for j, o in sets.items() if s and 100 * len(s & o) >= 75 * len(s | o)]
        assert (got[i].n_shingles, got[i].component_id) == (len(s), min(linked, default=i))


def test_repeated_passages(docs, texts):
    got = {r.id: bytes(r.kept_bytes) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    seen = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 49):
            if seen.setdefault(data[a:a + 50], i) < i:
                gone[a:a + 50] = b"\1" * 50
        assert got[i] == bytes(b for b, g in zip(data, gone) if not g)


def test_mixing_meets_targets_and_repeats_evenly():
    assert mixing.quotas({"a": 10, "b": 90}, {"a": 3, "b": 1}, 100) == {"a": 30.0, "b": 70.0}
    uses = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 20, "b": 10})
    assert all(abs(u - 1) < 1e-6 for u in uses.values())
    assert mixing.route({("a",): 0}, {"a": 0}) == {("a",): 0.0}


def test_mix_of_documents(docs, texts):
    rows = {r.doc_id: r for r in mixing.mix_documents(docs).collect()}
    assert len(rows) == len(texts)
    for i, r in rows.items():
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")) and 0 <= r.mix_taken <= 3 * r.size


def test_language_learns_to_tell_alphabets(spark):
    a = [" ".join(random.Random(i).choices(["kak", "lok", "mak"], k=30)) for i in range(60)]
    b = [" ".join(random.Random(i).choices(["eset", "iter", "este"], k=30)) for i in range(60)]
    model = language.train([t.encode() for t in a[:50] + b[:50]], ["x"] * 50 + ["y"] * 50, steps=60)
    rows = [(i, t) for i, t in enumerate([a[55], b[55], None, "12 34", a[56] * 200])]
    got = language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["x", "y", "und", "und", "x"]
    assert all(0 <= r.score <= 1 for r in got)


def test_decontamination(spark, docs):
    item = prose(77, 40)
    rows = [(1, prose(8, 50) + " " + item + " " + prose(9, 50)), (2, prose(10, 200)), (3, None), (4, "")]
    bench = spark.createDataFrame([(5, item), (6, None), (7, prose(78, 30) + " only here")], "item_id long, text string")
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert (1, 5) in {(r.id, r.item_id) for r in found} and not {r.id for r in found} & {3, 4}
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).count() == 0
    assert decontamination.common_subsequence([1, 2, 3, 4], [2, 9, 4, 1]) == 2


def test_licences(spark):
    rows = [(1, "text\nReleased under the MIT License.\nmore"), (2, "Licensed under CC BY-NC 4.0"), (3, None), (4, "mit"),
            (5, "Licensed under the\nApache License,\nVersion 2.0")]
    got = {r.doc_id: [n.licence for n in r.notices]
           for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], 5: ["Apache-2.0"]}


def test_licences_inside_longer_lines_and_comments(spark):
    notice = {name: text for name, _, text in licences.TEMPLATES if len(text) > 100}
    wrapped = notice["GPL-3.0"].replace(" ", "\n# ", 8).replace("\n# ", " ", 4)
    rows = [
        (1, "(c) 2024 Example Ltd. All rights reserved. Call us for more about what we sell and where"),
        (2, "#!/bin/sh\n# Copyright 2020 Someone\n#\n# " + wrapped + "\nset -e\necho building the whole thing now " + "x y " * 50),
        (3, "/*\n * Copyright 2021 Someone\n * " + notice["MIT"].replace(", ", ",\n * ") + "\n */\nint main(void) { return run(); }"),
        (4, "Our tools are described below. This work is licensed\nunder the GNU General Public License, version 2. They are many."),
        (5, "We reserved all rooms. All guests have rights. Nobody is licensed to sing under the shower."),
    ]
    got = {r.doc_id: [n.licence for n in r.notices]
           for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["all-rights-reserved"], 2: ["GPL-3.0"], 3: ["MIT"], 4: ["GPL-2.0"], 5: []}


def test_the_best_template_names_the_licence(spark):
    rows = [(i, notice) for i, (_, _, notice) in enumerate(licences.TEMPLATES)]
    got = {r.doc_id: [n.licence for n in r.notices]
           for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: [name] for i, (name, _, _) in enumerate(licences.TEMPLATES)}


def test_personal_data():
    text = "a@b.co a@b.c_d@e.fr 1.2.3.4.5 300.1.1.1 and 4111 1111 1111 1111, +1 (555) 010-9999. @x.y"
    kinds = [(k, text[a:b]) for k, a, b in personal_data.strict_spans(text)]
    assert kinds == [("email", "a@b.co"), ("email", "a@b.c"), ("email", "_d@e.fr"), ("ip", "1.2.3.4"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_data.redact("to a@b.co!", [("email", 3, 9)]) == "to [email]!"
    assert personal_data.train(["no data"]) is None


def test_archives_round_trip(spark, tmp_path):
    head = b"HTTP/1.1 200 OK\r\nX-No: %d\r\n\r\n"
    bodies = [b"<p>one\n</p>", b"", b"<p>one\n</p>", "é\r\n\r\n".encode(), b""]
    block = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n\n"
    arc = b"filedesc://t.arc 0.0.0.0 20240101000000 text/plain %d\n" % len(block) + block
    for i, body in enumerate(bodies):
        arc += b"http://x/%d 192.0.2.1 20240102030405 text/html %d\n" % (i, len(head % i + body)) + head % i + body + b"\n"
    files = spark.createDataFrame([(bytearray(arc),), (None,), (bytearray(b""),)], "content binary")
    records = web_archives.to_warc(web_archives.read_arc(files), web_archives.http_field("X-No").cast("int"))
    web_archives.write_warc(records, str(tmp_path / "warc"))
    got = {r.uri[-1]: r for r in web_archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert [got[str(i)].record_type for i in range(5)] == ["revisit", "revisit", "response", "response", "response"]
    assert got["0"].refers_to_id == got["2"].record_id and bytes(got["3"].payload) == bodies[3]
    for i, body in enumerate(bodies):
        assert got[str(i)].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
