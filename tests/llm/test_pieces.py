"""Sampled piece segmentations of small texts made up for the tests."""

import itertools
from collections import Counter

import numpy as np
import pytest

from huddle.llm import piece_sampling


@pytest.fixture(scope="module")
def lattice():
    return piece_sampling.load(piece_sampling.DEFAULT_MODEL)


def test_decoding_is_lossless(spark, lattice):
    texts = [None, "", " ", "  two  spaces\n\ttabs \r\n", "mark ▁▁ itself", "中文 ң 🙂 \x00 é ﬁ", "x" * 5000, "word " * 3000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, pieces int")
    coded = piece_sampling.encode(docs)
    rows = piece_sampling.decode(coded).collect()
    assert len(rows) == 11 and all(r["decoded"] == r["text"] for r in rows)
    assert sorted(map(str, coded.collect())) == sorted(map(str, piece_sampling.encode(docs.repartition(5)).collect()))
    assert piece_sampling.encode(docs.limit(0)).collect() == []


def test_cuts_are_drawn_in_proportion(lattice):
    word = "there"
    expected = {}
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        edges = [0, *(k + 1 for k, cut in enumerate(cuts) if cut), len(word)]
        pieces = [word[a:b] for a, b in zip(edges, edges[1:])]
        if all(p in lattice.weights for p in pieces):
            share = 1.0
            for p in pieces:
                share *= lattice.weights[p]
            expected[tuple(lattice.ids[p] for p in pieces)] = share
    total = sum(expected.values())
    drawn = Counter(tuple(lattice.sample(word, key).tolist()) for key in range(20_000))
    assert set(drawn) <= set(expected)
    for pieces, share in expected.items():
        assert abs(drawn[pieces] / 20_000 - share / total) < 0.012


def test_pieces_cross_any_place_of_long_words(lattice):
    word, edges = "there" * 2000, Counter()     # far more places than a product of shares can span
    for key in range(20):
        ids = lattice.sample(word, key)
        assert lattice.decode(ids) == word
        edges.update(itertools.accumulate(len(lattice.pieces[i]) for i in ids))
    # Late places are cut as often as early ones.
    cuts = [sum(edges[k] for k in range(a, a + 1000)) for a in (1, 9000)]
    assert edges[32] < 20 and abs(cuts[0] - cuts[1]) < 0.06 * cuts[0]


def test_every_piece_is_found_at_every_place(lattice):
    text = f"{piece_sampling.MARK}there thüringen 中文 x\ud800🙂 aaaa "      # made up; two characters have no piece
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    places = np.flatnonzero(codes != 32)[::-1]
    ends, ids, _, lengths, counts = lattice._steps(codes, places)
    found = Counter(zip(ends.tolist(), ids.tolist(), lengths.tolist()))
    expected = Counter((b, lattice.ids[text[a:b + 1]], b + 1 - a) for a in range(len(text)) for b in range(a, len(text))
                       if text[a:b + 1] in lattice.ids)
    expected.update((k, -ord(c), 1) for k, c in enumerate(text) if c != " " and c not in lattice.ids)
    assert found == expected and expected[text.index("\ud800"), -0xd800, 1] == 1
    assert ends.tolist() == np.repeat(places, counts).tolist()
