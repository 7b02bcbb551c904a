"""Quality rules, secret scans and repeated passages on small texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from huddle.llm import repeated_passages, secret_scan, text_quality

SPACE = re.compile("[^\x20\x09-\x0D]+")


def _words(dice, n):
    return ["".join(dice.choices(["ba", "lo", "ti", "ra", "ke", "mu", "so"], k=dice.randint(1, 4))) for _ in range(n)]


def _prose(dice, sentences):
    return " ".join(" ".join(_words(dice, dice.randint(1, 15))).capitalize() + "." for _ in range(sentences))


def _brute_counts(text):
    words = SPACE.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if SPACE.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(1)
    a = _prose(dice, 30)
    noise = "".join(dice.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=6000))
    noise = " ".join(noise[k:k + 60] for k in range(0, 6000, 60))
    return {0: None, 1: "", 2: "a b", 3: a, 4: a + "\n" + a, 5: "go " * 900, 6: "é ü ##\n\n x\x0by\r\nx\x0by\r\n" * 9,
            7: noise, 8: _prose(dice, 400), 9: a}


def test_quality_counts_and_verdict(spark, texts):
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, kept int")
    rows = {r["doc_id"]: r for r in text_quality.judge_quality(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        r, counts = rows[i], _brute_counts(text or "")
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    assert {i for i, r in rows.items() if r["kept"]} == {3, 8, 9}
    assert text_quality.judge_quality(docs.limit(0)).collect() == []


def test_rule_spans_equal_plain_patterns():
    dice = random.Random(4)
    parts = ["password", "PassWD", "token", "api_key", "APIkey", ":", "=", " ", "'", '"', "abc123", "x", "\n", "deadbeef", "AKIA",
             "ABCDEFGHIJ0123456789", "ſecret", "0" * 12, "İ", "secret"]
    for _ in range(3000):
        text = "".join(dice.choices(parts, k=dice.randint(0, 14)))
        expected = [(m.start(), 0, m.end()) for m in secret_scan.ASSIGN.finditer(text) if len(m[2]) >= 6]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secret_scan.rule_spans(text)[0] == sorted(expected), repr(text)


def test_random_strings_are_told_from_identifiers(spark):
    dice = random.Random(8)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(dice.choices(alphabet, k=32)) for _ in range(400)]       # not real credentials
    names = ["_".join(_words(dice, 5)) + "_value" for _ in range(400)]
    samples = spark.createDataFrame([(k, True) for k in keys[:200]] + [(n, False) for n in names[:200]] + [(None, True), ("x", None)],
                                    "word string, random boolean")
    ratios = secret_scan.train(samples)
    held_out = [f"see {w} there" for w in keys[200:] + names[200:]] + [None, "", "token = abcdef1, é"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(held_out)], "doc_id long, text string, spans int")
    found = secret_scan.find_secrets(docs, ratios)
    rows = sorted(found.collect())
    hits = [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in rows]
    assert sum(h == [("random", 4, 36)] for h in hits[:200]) >= 198 and sum(map(bool, hits[200:400])) <= 2
    assert hits[400:] == [[], [], [("assign", 0, 15)]]
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(found).collect()}
    assert clean[402] == "[secret], é" and clean[400] is None and clean[401] == ""
    empty = secret_scan.train(samples.limit(0))
    assert secret_scan.find_secrets(docs.limit(0), empty).collect() == []


def test_repeated_passages(spark):
    dice = random.Random(6)
    passage = _prose(dice, 9)
    own = [_prose(dice, 12) for _ in range(6)]
    texts = {1: f"{own[0]} {passage} {own[1]}", 2: f"{own[2]} so then {passage} and {own[3]}", 3: own[4], 4: None, 5: "",
             6: own[5], 7: own[5], 8: f"{passage}\n{own[0][:0]}", 9: "Of. The. Of."}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()] + [(None, own[4], 5), (3, own[4], 5)],
                                 "doc_id int, text string, removed int")
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    out = {r["doc_id"]: r for r in rows}
    assert len(rows) == 11
    assert all(out[i]["text"] == texts[i] and not out[i]["removed"] for i in (1, 3, 4, 5, 6, 9))
    assert out[7]["text"] == "" and out[8]["text"].strip() == "" and out[None]["text"] == ""
    left = out[2]["text"].split()
    assert len(left) <= len(f"{own[2]} so then and {own[3]}".split()) + 24
    assert " ".join(left).startswith(own[2]) and " ".join(left).endswith(own[3])
    cut = out[2]["removed"][0]
    assert out[2]["text"] == texts[2][:cut["start"]] + texts[2][cut["end"]:]
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).collect() == []


def test_copies_of_51_words_share_a_run_whatever_surrounds_them():
    dice = random.Random(12)
    words = lambda n: ["".join(dice.choices("abcdefghijklmnop", k=5)) for _ in range(n)]
    for turn in range(1500):
        passage, at = words(51), dice.randint(0, 20)
        while turn % 3 and at < 51:     # every third passage has no sentence ends
            passage[at] += "."
            at += dice.choice([10, 10, 11, dice.randint(1, 30)])
        around = [words(dice.randint(0, 30)) + passage + words(dice.randint(0, 30)) for _ in range(2)]
        one, other = (set(repeated_passages.sentence_runs(" ".join(w).encode())[2].tolist()) for w in around)
        assert one & other, " ".join(passage)


def _removed_words(texts):
    """Brute force: the words of each text that lie in a run of an earlier text, or of the same one further up."""
    seen, out = set(), []
    for text in texts:
        words = SPACE.findall(text)
        hashes = repeated_passages.mixed(repeated_passages.word_hashes([w.encode() for w in words])).tolist() if words else []
        width, ends, start = repeated_passages.CUT_WINDOW, {0, len(words)}, 0
        for i, word in enumerate(words):
            if word[-1] in ".!?" or i == len(words) - 1:
                ends.add(i + 1)
                if i + 1 - start > repeated_passages.LONG_SENTENCE:
                    ends |= {k + 1 for k in range(start, i + 1) if any(
                        hashes[k] == min(hashes[a:a + width]) for a in range(max(0, k - width + 1), min(k, len(words) - width) + 1))}
                start = i + 1
        places = sorted(ends)
        whole = lambda a, b: b - a >= repeated_passages.SENTENCES and places[b] - places[a] >= repeated_passages.WORDS
        runs = {(a, b) for a in range(len(places)) for b in range(a + 1, len(places))
                if whole(a, b) and not (whole(a + 1, b) and whole(a, b - 1))}
        gone, own = set(), set()
        for a, b in sorted(runs):
            run = tuple(words[places[a]:places[b]])
            if run in seen or run in own:
                gone |= set(range(places[a], places[b]))
            own.add(run)
        seen |= own
        out.append([w for i, w in enumerate(words) if i not in gone])
    return out


def test_repeated_passages_equal_brute_force(spark):
    dice = random.Random(21)
    parts = [_prose(dice, dice.randint(1, 8)) for _ in range(12)] + [" ".join(_words(dice, 70))]
    texts = [" ".join(dice.choice(parts) if dice.random() < 0.4 else _prose(dice, dice.randint(1, 4)) for _ in range(dice.randint(0, 9)))
             for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(7)
    left = {r.doc_id: SPACE.findall(r.text) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert [left[i] for i in range(60)] == _removed_words(texts)
    assert sum(map(len, left.values())) < sum(len(SPACE.findall(t)) for t in texts)


def test_a_shared_sentence_stays(spark):
    dice = random.Random(22)
    ended = lambda n: " ".join("".join(dice.choices("abcdefghijklmnop", k=5)) for _ in range(n)) + "."
    shared = [ended(n) for n in range(15, 30)]
    texts = [f"{ended(14)} {sentence} {ended(17)}" for sentence in shared * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(docs).collect()} == dict(enumerate(texts))
