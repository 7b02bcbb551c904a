"""Near-duplicate groups against all pairs of small documents made up for the tests."""

import random

import numpy as np

from huddle.llm import near_duplicates


def _expected(texts, words, percent):
    sets, root = {}, {i: i for i in texts}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in texts}


def test_groups_equal_all_pairs(spark):
    dice = random.Random(3)
    texts, at = {0: None, 1: "", 2: "one", 3: "ONE", 4: "one two"}, 10
    for size in [1] * 40 + [2] * 15 + [5] * 6 + [90]:
        base = dice.choices([f"w{k}" for k in range(300)], k=dice.randint(30, 200))
        for _ in range(size):
            copy = list(base)
            for _ in range(dice.choice([0, 0, 1, 2, 4])):
                copy[dice.randrange(len(copy))] = f"n{dice.randrange(10**6)}"
            texts[at] = " ".join(copy)
            at += dice.randint(1, 3)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id int, text string, node int").repartition(8)
    for words, percent in ((3, 85), (5, 80)):
        rows = near_duplicates.near_duplicates(docs, words, percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == _expected(texts, words, percent)


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, "other words only here"), (7, text + " end")], "doc_id long, text string")
    rows = sorted(near_duplicates.near_duplicates(docs).collect(), key=str)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [
        (0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []


def test_estimate_is_close():
    dice = np.random.default_rng(1)
    shared, a, b = (dice.integers(0, 1 << 63, n, np.uint64) for n in (900, 50, 50))
    left, right = (near_duplicates.registers(np.concatenate([shared, x]), 1024) for x in (a, b))
    assert abs(near_duplicates.estimated_similarity((left == right).mean(), 950, 950) - 0.9) < 0.04
    left, right = near_duplicates.registers(a, 4096), near_duplicates.registers(b, 4096)
    assert abs(near_duplicates.estimated_similarity((left == right).mean(), 50, 50)) < 0.01
