import random

import pytest

from lodgestar.llm import jaccard_join


def brute_force(texts, n, percent):
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_matches_brute_force(spark, monkeypatch, n, percent):
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 3)
    monkeypatch.setattr(jaccard_join, "QUERIES_A_TASK", 5)
    rng = random.Random(7)
    word = lambda: "w%d" % rng.randint(0, 3000)
    texts = [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(40)]
    family = [word() for _ in range(60)]
    for _ in range(60):  # near copies, some similar enough and some not
        copy = list(family)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [texts[0], texts[1].upper(), None, "", "  ", "one two", "one  two", "a b c d e f g h i", "a b c d e f g h i j"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in jaccard_join.near_copies(docs, n, percent).collect()}
    assert got == brute_force(texts, n, percent)


def test_empty_table(spark):
    assert jaccard_join.near_copies(spark.createDataFrame([], "doc_id bigint, text string"), 4, 85).count() == 0
