"""Near words and their forms against comparing all pairs, on words made up for the tests."""

import random
import re
from collections import Counter

import pytest

from huddle.llm import spelling_variants as spelling
from huddle.llm.staging import Scratch


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def _edited(dice, word, letters):
    k, c = dice.randrange(len(word) + 1), dice.choice(letters)
    return dice.choice([word[:k] + c + word[k:], word[:k] + word[k + 1:], word[:k] + c + word[k + 1:]])


@pytest.mark.parametrize("letters", ["ab", "abcdeéÿ×"])
def test_all_near_pairs_are_found(spark, letters):
    dice, words = random.Random(5), set()
    while len(words) < 250:
        word = "".join(dice.choices(letters, k=dice.randint(5, 12)))
        words |= {w for w in (word, _edited(dice, word, letters), _edited(dice, word, letters)) if len(w) >= 5}
    words |= {"a" * 5, "a" * 6, "a" * 7, "a" * 3000, "a" * 2999 + "b"}
    rows = spark.createDataFrame([(w, k) for k, w in enumerate(sorted(words))], "word string, n long")
    got = spelling.near_pairs(rows, Scratch(spark, "test")).select("word", "near").collect()
    want = {(a, b) for a in words for b in words if _near(a, b)}
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == want and len(want) > 300


def test_pivots_are_disjoint_and_rarest():
    dice = random.Random(2)
    for _ in range(300):
        places = sorted(dice.sample(range(12), dice.randint(3, 7)))
        prefix = [(dice.randint(0, 9), "xy", k) for k in places]
        uses = {k: n for n, _, k in prefix}
        a, b = sorted(spelling.pivots(prefix))
        assert b - a >= 2 and uses[a] + uses[b] == min(uses[i] + uses[j] for i in places for j in places if j - i >= 2)


def _expected(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    form = {w: next(iter(sorted((v for v in near[w] if n[v] >= 10 * n[w]), key=lambda v: (-n[v], v))), None) for w in n}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_forms_and_roots(spark):
    texts = [None, "", "123 -- 中", "Straßen STRAßEN straße", "shorts " * 9, "x" * 5000 + " " + "x" * 5000 + "y " + "x" * 5000,
             "touchdown " * 2500 + "touchdwn " * 200 + "tuchdwn " * 12 + "tuchdw " * 1 + "tuchdwnn, tuchdwnn;", "Étoiles ÉTOILES étoiles"]
    texts += ["Receiver. receivers " * 10, "recever recever"] * 2
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, n string").repartition(3)
    got = spelling.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == _expected(texts)
    assert ("tuchdwnn", "tuchdwn", "touchdown") not in {tuple(r)[:3] for r in got.collect()}     # only six times as common


def test_long_chains_end_at_the_root(spark):
    words = ["abcdefgh", "abcdefghi", "abcdefghij", "abcdefghijk", "abcdefghijkl", "abcdefghijklm"]
    forms = spark.createDataFrame(list(zip(words, words[1:])), "word string, form string")
    roots = spelling._roots(forms, 10 ** 6, 10, Scratch(spark, "test")).collect()
    assert {r.word: r.root for r in roots} == {w: words[-1] for w in words[:-1]}


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
