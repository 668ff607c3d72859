"""Near duplicates among many short texts, and operators on rows without an id.  All texts are made up for the tests."""

import random

from civreg.llm import near_duplicates


def test_no_link_between_short_texts_is_lost(spark):
    r = random.Random(5)
    texts = []
    for _ in range(250):
        words = [f"w{r.randrange(10**6)}" for _ in range(r.randint(7, 14))]
        texts += [" ".join(words), " ".join([*words[:-1], "other"]), " ".join(["other", *words[1:]]), " ".join([*words, "more"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    part = list(range(len(texts)))
    for start in range(0, len(texts), 4):  # texts of different groups share no run of words
        for _ in range(4):
            for a in range(start, start + 4):
                for b in range(start, a):
                    if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                        part[a] = part[b] = min(part[a], part[b])
    assert len(set(part)) < 700
    assert {r.id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(part))
