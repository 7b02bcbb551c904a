"""Find personal data, and the words around it that give it away.

Fixed rules find e-mail and IP addresses, card and phone numbers. Masking these is
not enough where other words tell whom they belong to. So the corpus is asked how
much uncertainty about an entity is left for a reader who sees a word: if a share p
of the texts that hold the word mention the entity nearby, -log2(p) bits are left.
Words that leave next to nothing are clues and are removed; those that leave a
little are hints and are generalised to what kind of word they are.

Only words that stand near an entity in several different surroundings count, so a
passage that is copied often tells nothing. Texts that don't mention an entity stay
as they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.staging import Scratch
from huddle.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "clue", "hint")
NEAR = 20               # words on either side of an entity that may give it away
SURROUNDINGS = 3        # in how many different ones a word must stand near an entity
CLUE_BITS, HINT_BITS = 0.25, 0.6
WORDS_AT_HAND = 200_000 # words that a task counts before it passes them on

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; possessive repeats keep long runs cheap.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+((?:\.[0-9]++){3})")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){13,}+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W_]+")

Span = tuple[int, int, int]     # start, kind, end


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    ended = 0       # before it, no further address can begin
    for m in _DOMAIN.finditer(text):
        before = text[max(ended, text.rfind("@", ended, m.start()) + 1):m.start()]
        if local := len(before) - len(before.rstrip(_LOCAL)):
            yield m.start() - local, m.end()
            ended = m.end()


def rule_spans(text: str) -> list[Span]:
    """Spans that the fixed rules find, in order of start, then kind."""
    spans = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _number(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts)) - (1 << 63)


def surroundings(text: str, spans: list[Span], near: int = NEAR) -> tuple[list[dict], list[dict]]:
    """Words near each entity of ``spans``, and every place in the text of such words.

    A text's mentions of one entity are taken together. Words that touch a span are part of it.
    """
    terms, at = [], 0
    for m in _TERM.finditer(text):
        while at < len(spans) and spans[at][2] <= m.start():
            at += 1
        if not any(a < m.end() and m.start() < b for a, _, b in spans[at:at + len(KINDS)]):
            terms.append((m.start(), m.end(), m[0].lower()))
    found: dict[tuple[int, str], set[str]] = {}
    k = 0
    for start, kind, end in spans:
        while k < len(terms) and terms[k][0] < start:
            k += 1
        value = text[start:end].lower() if kind < 2 else _digits(text[start:end])
        found.setdefault((kind, value), set()).update(t for _, _, t in terms[max(0, k - near):k + near])
    numbers = {t: _number(t) for words in found.values() for t in words}
    contexts = [{"context": _number(str(kind), value, *sorted(words)), "entity": _number(str(kind), value),
                 "terms": [numbers[t] for t in sorted(words)]} for (kind, value), words in found.items()]
    return contexts, [{"term": numbers[t], "start": a, "end": b} for a, b, t in terms if t in numbers]


_SPAN = "struct<start:int,kind:int,end:int>"
_SCANNED = (f"row string, spans array<{_SPAN}>, contexts array<struct<context:long,entity:long,terms:array<long>>>, "
            "places array<struct<term:long,start:int,end:int>>")


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for row, text in zip(frame["row"], frame["text"]):
            if text and (spans := rule_spans(text)):
                rows.append((row, [dict(zip(("start", "kind", "end"), s)) for s in spans], *surroundings(text, spans)))
        if rows:
            yield pd.DataFrame(rows, columns=["row", "spans", "contexts", "places"])


def _count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: Counter = Counter()
    for frame in frames:
        for text in frame["text"].dropna():
            found.update({t.lower() for t in set(_TERM.findall(text))})
            if len(found) > WORDS_AT_HAND:
                yield pd.DataFrame({"term": [_number(t) for t in found], "texts": list(found.values())})
                found = Counter()
    if found:
        yield pd.DataFrame({"term": [_number(t) for t in found], "texts": list(found.values())})


def revealing_terms(docs: DataFrame, contexts: DataFrame, least: int = SURROUNDINGS, bits: float = HINT_BITS) -> DataFrame:
    """(entity, term, bits_left) for the words of ``contexts`` that leave at most ``bits`` of uncertainty.

    ``contexts`` has a row for each surrounding: ``entity``, ``terms``, and in how many ``texts`` it stands.
    """
    near = (contexts.select("entity", "texts", F.explode("terms").alias("term")).groupBy("entity", "term")
            .agg(F.sum("texts").alias("together"), F.count("*").alias("seen")).where(F.col("seen") >= least))
    uses = docs.select("text").mapInPandas(_count_terms, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    return (near.join(uses, "term").withColumn("bits_left", F.log2(F.col("texts") / F.col("together")))
            .where(F.col("bits_left") <= bits).select("entity", "term", "bits_left"))


def _row() -> Column:
    return F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), "text").cast("binary"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to ``docs`` (doc_id, text and any others), replacing a column of that name.

    Each span has ``kind``, ``start`` and ``end`` (characters, the end exclusive), in
    order of start, then kind as in ``KINDS``. Null and empty texts have no spans. Equal
    rows get equal spans, and count each when words are weighed.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    found = scratch.stage(docs.select(_row().alias("row"), "text").mapInPandas(_scan, _SCANNED))
    contexts = scratch.stage(found.select(F.explode("contexts").alias("c")).groupBy("c.context").agg(
        F.first("c.entity").alias("entity"), F.first("c.terms").alias("terms"), F.count("*").alias("texts")))
    revealing = scratch.stage(revealing_terms(docs, contexts))
    # The words that give an entity away, once for each surrounding; no more than it has.
    told = scratch.stage(contexts.select("context", "entity", F.explode("terms").alias("term")).join(revealing, ["entity", "term"])
                         .groupBy("context").agg(F.collect_list(F.struct("term", "bits_left")).alias("told")))
    rows = found.dropDuplicates(["row"])
    of_row = (rows.select("row", F.explode("contexts.context").alias("context")).join(told, "context")
              .groupBy("row").agg(F.flatten(F.collect_list("told")).alias("told")))
    clue, hint = KINDS.index("clue"), KINDS.index("hint")
    more = F.expr(f"""transform(filter(places, p -> exists(told, t -> t.term = p.term)), p -> named_struct('start', p.start,
        'kind', if(exists(told, t -> t.term = p.term and t.bits_left <= {CLUE_BITS}), {clue}, {hint}), 'end', p.end))""")
    spans = F.array_sort(F.concat("spans", F.coalesce(more, F.array().cast(f"array<{_SPAN}>"))))
    named = F.transform(spans, lambda s: F.struct(
        F.get(F.array(*map(F.lit, KINDS)), s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    every = scratch.stage(rows.join(of_row, "row", "left").select("row", named.alias("spans")))
    scratch.keep(every)
    kept = [c for c in docs.columns if c.lower() != "spans"]
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_doc"), _row().alias("row"))
    return keyed.join(every, "row", "left").select(
        *(F.col("_doc")[c].alias(c) for c in kept),
        F.coalesce("spans", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("spans"))


def _cover(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            word = text[span["start"]:span["end"]]
            general = "[number]" if word.isdecimal() else "[name]" if word[0].isupper() else "[word]"
            parts += [text[at:span["start"]], {"clue": "", "hint": general}.get(span["kind"], f"[{span['kind']}]")]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """Put the kind of data in place of each span of ``spans`` in ``text``; clues go, hints become [name], [number] or [word].

    Of spans that overlap, the first counts for all. Null texts stay null.
    """
    @F.pandas_udf("string")
    def cover(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or s is None or not len(s) else _cover(t, s) for t, s in zip(texts, spans)], dtype=object)

    return docs.withColumn("text", cover("text", "spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the spans by fixed rules, and all spans as text."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*KINDS[:4]))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
