"""Personal data by the plain rules and by what gives it away. All persons, addresses and numbers are made up for the tests."""

import hashlib
import random
import re

import pytest

from huddle.llm import personal_data

RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
}


def _luhn(digits):
    return sum(int(d) if k % 2 == 0 else int("0246813579"[int(d)]) for k, d in enumerate(reversed(digits))) % 10 == 0


def _plain(text):
    return sorted((m.start(), list(RULES).index(kind), m.end()) for kind, (rule, holds) in RULES.items()
                  for m in re.finditer(rule, text) if holds(m[0]))


def test_rules_equal_plain_patterns():
    dice, found = random.Random(4), set()
    for _ in range(20000):
        text = "".join(dice.choices(["a", "é", ".", "@", "+1", "4", "0", "25", "5555 5555", "-", " ", "(", "b.c", "@x.y", "1.2", "7" * 4],
                                    k=dice.randint(1, 14)))
        assert personal_data.rule_spans(text) == _plain(text), text
        found |= {kind for _, kind, _ in _plain(text)}
    assert found == {0, 1, 2, 3}


@pytest.mark.parametrize("text", ["9" * 200_000, "a" * 200_000 + "@", "a@" * 50_000, "+1" + " " * 200_000, "1." * 100_000])
def test_long_texts_are_quick(text):
    assert isinstance(personal_data.rule_spans(text), list)


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(6)
    word = lambda: "".join(dice.choices(["ba", "lo", "ti", "ra", "ke"], k=3))
    prose = lambda n: " ".join(word() for _ in range(n))
    texts = [None, "", "nothing here"]
    # The keeper's name leads to the address; one text in three that names the harbour doesn't mention it.
    texts += [f"{prose(30)} keeper Ozzymar of Port Quill, write to oz@quill.example.org {prose(30)} Ozzymar" for _ in range(8)]
    texts += [f"{prose(10)} Quill {prose(10)}" for _ in range(3)]
    texts += [f"{prose(40)} write to of Port keeper {prose(40)}" for _ in range(40)]
    texts += ["Copied: call Zebulon at +1 (555) 555-0100 now"] * 30       # one passage, copied
    return [(k, t, "old", k % 3) for k, t in enumerate(texts)]


def test_words_that_give_entities_away(spark, rows):
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, spans string, row int").repartition(4)
    out = personal_data.find_personal_data(docs)
    assert out.columns == ["doc_id", "text", "row", "spans"]
    got = out.collect()
    assert len(got) == len(rows) + 1
    told = {}
    for r in got:
        for s in r.spans:
            told.setdefault((r.text[s.start:s.end], s.kind), []).append(r.doc_id)
    assert {k for k in told} == {("oz@quill.example.org", "email"), ("+1 (555) 555-0100", "phone"), ("Ozzymar", "clue"), ("Quill", "hint")}
    assert len(told["Ozzymar", "clue"]) == 18 and len(told["Quill", "hint"]) == 9       # one row comes twice
    clean = {r.doc_id: r.text for r in personal_data.sanitise(out).collect()}
    assert "keeper  of Port [name], write to [email] " in clean[5] and clean[5].endswith(" ")
    assert clean[0] is None and clean[1] == "" and clean[max(clean)].endswith("call Zebulon at [phone] now")


def test_job_over_a_table(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, text string, spans string, row int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        spans = _plain(text or "")
        listed = ",".join(f"{list(RULES)[k]}:{a}:{b}" for a, k, b in spans)
        assert [got[doc_id][f"n_{k}"] for k in RULES] == [sum(s[1] == i for s in spans) for i in range(4)]
        assert got[doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert ",".join(s for s in got[doc_id].spans.split(",") if s.split(":")[0] in RULES) == listed


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
