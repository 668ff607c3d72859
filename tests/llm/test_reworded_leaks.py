"""Benchmark items that a document holds in other words are found.  All texts are made up for the test."""

import random

from civreg.llm.decontamination import benchmark_leaks

SYLLABLES = ["ba", "den", "fil", "gor", "han", "jus", "ka", "lo", "mar", "pel", "ri", "sun", "te", "vo"]
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in SYLLABLES]


def _prose(rng, n):
    """Words of which some are much more frequent than others."""
    return [VOCABULARY[int(len(VOCABULARY) * rng.random() ** 3)] for _ in range(n)]


def _reworded(rng, words, changed=0.1, swapped=0.05):
    words = [_prose(rng, 1)[0] if rng.random() < changed else w for w in words]
    for i in range(len(words) - 1):
        if rng.random() < swapped:
            words[i], words[i + 1] = words[i + 1], words[i]
    return words


def test_items_with_changed_and_swapped_words_are_found(spark):
    rng = random.Random(11)
    items = [_prose(rng, rng.randrange(25, 60)) for _ in range(40)]
    rows, planted = [], set()
    for i in range(600):
        words = _prose(rng, 200)
        if i < 200:
            at = rng.randrange(200)
            words[at:at] = _reworded(rng, items[i % 40])
            planted.add((i, i % 40))
        rows.append((i, " ".join(words)))
    found = {(r.id, r.item_id) for r in benchmark_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()}
    assert len(found & planted) >= 0.9 * len(planted)
    assert len(found - planted) <= 0.01 * len(rows)
