"""Personal data in looser forms.  All names, addresses and numbers here are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from civreg.llm import personal_data as pii

WORDS = "the of and river house letter paper green many people walked along with seven old lamps".split()


def made_up(seed: int) -> str:
    """A text with one strict match of each kind."""
    r = random.Random(seed)

    def digits(n):
        return "".join(r.choices("0123456789", k=n))

    card = "4" + digits(14)
    card += next(d for d in "0123456789" if pii.passes_luhn(card + d))
    data = [f"{r.choice(WORDS)}.{digits(2)}@mail{digits(1)}.example.com", ".".join(str(r.randrange(256)) for _ in range(4)), card,
            f"+1 ({r.randrange(200, 999)}) {r.randrange(200, 999)}-{digits(4)}", digits(16), f"{digits(3)}.{digits(2)}"]
    r.shuffle(data)
    return " ".join(w for d in data for w in [*r.choices(WORDS, k=6), d, *r.choices(WORDS, k=3)])


def added(model, text):
    strict, found = pii.strict_spans(text), pii.proposals(text)
    scores = model.predict(np.array([f for _, f in found], float))
    return [s for s in pii.all_spans(text, strict, found, scores, model.threshold) if s not in strict]


def test_looser_forms_are_found_in_other_texts():
    model = pii.train([made_up(i) for i in range(150)])
    wanted, caught, right, total = Counter(), Counter(), 0, 0
    for i in range(1000, 1060):
        for text, true in pii.rewritten(made_up(i)):
            extra = added(model, text)
            for kind, a, b in true:
                wanted[kind] += 1
                caught[kind] += any(k == kind and s < b and a < e for k, s, e in extra)
            right += sum(any(k == kind and s < b and a < e for k, s, e in true) for kind, a, b in extra)
            total += len(extra)
    assert all(caught[k] >= 0.9 * wanted[k] > 0 for k in pii.KINDS), (caught, wanted)
    assert right >= 0.97 * total, (right, total)
    text = "write to ann.lee [at] mail4.example.org or call (212) 555-0187; order 2023-004512 costs 12 500 000"
    assert [text[a:b] for _, a, b in added(model, text)] == ["ann.lee [at] mail4.example.org", "(212) 555-0187"]


def test_rewriting_keeps_the_rest():
    text = "a 10.1.2.3 b"
    forms = list(pii.rewritten(text))
    assert forms[0] == ("a 10[.]1[.]2[.]3 b", [("ip", 2, 16)]) and forms[3] == ("a 10, 1, 2, 3 b", [])
    assert list(pii.rewritten("no data")) == [("no data", [])]
