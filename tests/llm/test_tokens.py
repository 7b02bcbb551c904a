"""Token counts and packing against the tokenizers library, on small texts made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.llm import byte_pairs, packing, token_counts

PARTS = ["the", " the", "  ", "\n", "\t", "'re", "'r", "'ll", "'", "don't", " 's", "\n's", "é", " über", "中文字", "🙂", "123", " 4",
         "!!", " ...", "<|endoftext|>", "<|end", "internationalization", "antidis", " ", " ", "ʼn", "²", "_", "\x1c", "꟒"]


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.load(byte_pairs.DEFAULT_TOKENIZER)


def _ids(pairs, text):
    return pairs.library.encode(text, add_special_tokens=False).ids


def _texts(n, longest=12):
    dice = random.Random(5)
    return ["".join(dice.choices(PARTS, k=dice.randint(0, longest))) for _ in range(n)]


def test_encode_equals_the_library(pairs):
    for text in [*_texts(500), " " * 30_000 + "a", "x" * 50_000]:
        assert pairs.encode(text).tolist() == _ids(pairs, text)


def test_every_prefix_count_is_exact(pairs):
    counter = token_counts.PrefixCounter(pairs)
    for text in _texts(400):
        counts = token_counts.prefix_counts(counter.steps(text).tobytes())
        assert counts.tolist() == [len(_ids(pairs, text[:k])) for k in range(len(text) + 1)], repr(text)


def test_count_tokens_and_budgets(spark, pairs):
    texts = [None, "", "one two  three\n\nfour", "one two  three\n\nfour", "ab" * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1)], "doc_id int, text string, n_tokens int")
    rows = (token_counts.count_tokens(docs)
            .withColumn("cut", token_counts.characters_in_budget("steps", F.lit(3)))
            .withColumn("head", token_counts.tokens_of_prefix("steps", F.lit(7))).collect())
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == 6 and by_id[None]["n_tokens"] == 1
    for i, text in enumerate(texts):
        text, row = text or "", by_id[i]
        assert (row["n_bytes"], row["n_tokens"]) == (len(text), len(_ids(pairs, text)))
        assert row["head"] == len(_ids(pairs, text[:7]))
        assert row["cut"] == max(k for k in range(min(len(text), 60) + 1) if len(_ids(pairs, text[:k])) <= 3)
    assert token_counts.count_tokens(docs.limit(0)).collect() == []


def test_fullest_equals_trying_all_combinations():
    dice = random.Random(2)
    for _ in range(200):
        counts = {dice.randint(1, 20): dice.randint(1, 3) for _ in range(dice.randint(0, 5))}
        room = dice.randint(0, 40)
        sums = {0}
        for length, copies in counts.items():
            sums = {s + k * length for s in sums for k in range(copies + 1)}
        chosen = packing.fullest(counts, room)
        assert all(copies <= counts[length] for length, copies in chosen.items())
        assert sum(length * copies for length, copies in chosen.items()) == max(s for s in sums if s <= room)


def test_pack_documents(spark, pairs):
    dice = random.Random(3)
    texts = {i: " ".join(dice.choices(["ball", "goal", "net", "run"], k=dice.randint(0, 90))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "long " * 1000, 303: "goal"}
    docs = spark.createDataFrame([(i, t, 9) for i, t in texts.items()] + [(303, "goal", 9)], "doc_id long, text string, offset int")
    packed = packing.pack_documents(docs, capacity=64)
    rows = packed.collect()
    expected = {i: [*_ids(pairs, t or ""), 0] for i, t in texts.items()}
    for r in rows:
        ids = expected[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(ids) == r["length"] and r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    pieces = {i: sorted((r["piece"], r["start"], r["length"]) for r in rows if r["doc_id"] == i) for i in texts if i != 303}
    for i, parts in pieces.items():
        assert [p[0] for p in parts] == list(range(len(parts)))
        assert sum(p[2] for p in parts) == len(expected[i]) and all(p[2] == 64 for p in parts[1:])
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r["length"] for r in rows)
    assert len(bins) <= 1.01 * -(-total // 64)
    assert packing.pack_documents(docs.limit(0), capacity=64).count() == 0

    unique = docs.where("doc_id <> 303")
    packed = packing.pack_documents(unique, capacity=64)
    joined = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.sequences(unique, packed, capacity=64).collect()}
    for r in packed.collect():
        assert joined[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == expected[r["doc_id"]][r["start"]:r["start"] + r["length"]]
