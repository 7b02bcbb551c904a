"""Web archives, vector search, sharding and the pipeline on small rows made up for the tests."""

import hashlib
import io
import os
import random
import zipfile
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from huddle.llm import sharding, vector_search, web_archive


def test_archives_round_trip(spark, tmp_path):
    long = "<p>äöü</p>\n" * 300
    pages = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
             (9, "u", long), (-7, "u", "x" * 1000), (None, "u", long), (2**62 + 1, "u", "y" * 3_000_000)]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(3)
    web_archive.write_archives(df, str(tmp_path / "out"))
    rows = {r["page_id"]: r for r in web_archive.archived_payloads(spark, str(tmp_path / "out")).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        r, payload = rows[page_id], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if page_id in (1, 2) else ("response", None))
    for name in os.listdir(tmp_path / "out"):
        if name.startswith("part"):
            assert zipfile.ZipFile(tmp_path / "out" / name).testzip() is None
    read = web_archive.read_pages(spark, str(tmp_path / "out")).collect()
    assert {r["page_id"]: r["html"] for r in read} == {p: html or "" for p, _, html in pages} and all(r["intact"] for r in read)
    some = web_archive.read_pages(spark, str(tmp_path / "out"), df.where("page_id in (1, 5)")).collect()
    assert {(r["page_id"], r["html"], r["intact"]) for r in some} == {(1, long, True), (5, "short", True)}
    web_archive.write_archives(df.limit(0), str(tmp_path / "none"))
    assert web_archive.archived_payloads(spark, str(tmp_path / "none")).collect() == []


def test_archives_without_records_and_damaged_pages(spark, tmp_path):
    web_archive.write_archives(spark.range(1).selectExpr("id page_id", "'u' url", "'some text' html").repartition(1).union(
        spark.createDataFrame([], "page_id long, url string, html string")).coalesce(2), str(tmp_path / "gaps"))
    empty, wrong = b"".join(web_archive.archive([])), hashlib.sha1(b"other").hexdigest()
    (tmp_path / "gaps" / "part-empty.txt").write_bytes(empty)
    damaged = [(7, web_archive.record("7", "u", "made up", wrong, None)), (8, web_archive.record("8", "u", None, wrong, "7"))]
    (tmp_path / "gaps" / "part-damaged.txt").write_bytes(b"".join(web_archive.archive(damaged)))
    read = {r["page_id"]: r["intact"] for r in web_archive.read_pages(spark, str(tmp_path / "gaps")).collect()}
    assert read == {0: True, 7: False, 8: False}
    got = {r["page_id"]: r["payload_digest"] for r in web_archive.archived_payloads(spark, str(tmp_path / "gaps")).collect()}
    assert got == {0: hashlib.sha1(b"some text").hexdigest(), 7: hashlib.sha1(b"made up").hexdigest(), 8: None}


@pytest.mark.parametrize("limit", [web_archive.ZIP64_FROM, 10])
def test_members_with_and_without_zip64(tmp_path, limit):
    data = b"".join(web_archive.archive([(1, b"one"), (None, b"two\n")], zip64_from=limit))
    assert b"\n".join(web_archive.rows_of([data[:50], data[50:]])) + b"\n" == data
    assert zipfile.ZipFile(io.BytesIO(data)).read(web_archive.RECORDS) == b"onetwo\n"
    (tmp_path / "a.zip").write_bytes(data)
    with web_archive._open(str(tmp_path / "a.zip")) as file:
        start, size = web_archive.members(file)[web_archive.RECORDS]
    assert data[start:start + size] == b"onetwo\n"
    assert list(web_archive.index_entries(str(tmp_path / "a.zip"))) == [[(start, 3, 1), (start + 3, 4, None)]]


def test_search_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS", 1500)
    dice = np.random.default_rng(1)
    vectors = dice.normal(size=(4000, 32)).astype(np.float32)
    vectors[100:160] = vectors[50]
    odd = [(-1, None), (-2, []), (-3, [0.0] * 32), (-4, [float("nan")] * 32), (-5, [None] * 32), (None, [1.0] * 32)]
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(*o, 1) for o in odd] + [(7, vectors[7].tolist(), 1)],
                               "vec_id long, embedding array<float>, rank int")
    rows = vector_search.search(df, df.where("vec_id % 50 = 0")).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 4000, 50)) and all(len(f) == 5 for f in found.values())
    wide = vectors.astype(np.float64)
    cosine = wide @ wide.T / np.outer(np.linalg.norm(wide, axis=1), np.linalg.norm(wide, axis=1))
    hits = 0
    for q, near in found.items():
        best = [i for i in np.lexsort((np.arange(4000), -np.round(cosine[q], 12))) if i != q][:5]
        hits += len({i for i, _ in near} & set(best))
        assert all(abs(score - cosine[q, i]) < 1e-12 for i, score in near)
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[50]] == [100, 101, 102, 103, 104]
    few = df.where("vec_id in (0, 1)")
    assert len(vector_search.search(few, few.where("vec_id = 0")).collect()) == 1
    assert vector_search.search(df.limit(0), df.limit(0)).collect() == []


def test_shards_are_even_and_keep_equal_texts_together(spark):
    dice = random.Random(2)
    texts = [f"own {k}" for k in range(500)] + [f"pair {k // 4}" for k in range(200)] + ["hot"] * 300 + [None, "", None]
    dice.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1)] * 2, "doc_id long, text string, shard int")
    rows = sharding.shard_documents(docs).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) + 2 and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))
    where = {r["doc_id"]: r["shard"] for r in rows}
    groups = {}
    for i, t in enumerate(texts):
        if (t or "").startswith("pair"):
            groups.setdefault(t, set()).add(where[i])
    assert sum(len(g) == 1 for g in groups.values()) >= 40       # by chance, hardly one of the 50
    assert sharding.shard_documents(docs.limit(0)).collect() == []


def test_all_equal_texts_come_together_while_there_is_room(spark):
    texts = [f"pair {k % 2000}" for k in range(4000)] + [f"own {k}" for k in range(4000)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    shards = {}
    for r in rows:
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert [t for t, s in shards.items() if len(s) > 1] == []


def test_sharding_ends_when_only_linked_rows_could_change_places(spark):
    texts = ["a", "b"] * 8 + ["c"] * 3      # no text is unique, so no row can make room
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=3).collect()
    assert sorted(Counter(r["shard"] for r in rows).values()) == [6, 6, 7]


def test_pipeline_stages(spark, tmp_path):
    dice = random.Random(9)
    prose = lambda n: " ".join(("".join(dice.choices(["ba", "lo", "ti", "ra", "ke"], k=dice.randint(2, 5))) + dice.choice(["", "", "."])) for _ in range(n))
    passage, texts = prose(70) + ".", [prose(150) for _ in range(8)]
    texts += [texts[0], texts[1] + " end", texts[2] + " " + passage, prose(100) + ".\n" + passage, None, "", "go " * 500,
              prose(120) + " password = hunter2222 " + prose(9)]       # not a real credential
    # Other columns stay, also those named like what a stage adds.
    docs = spark.createDataFrame([(i, t, "en", str(i), None, i % 2 == 0, len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string, spans string, removed int, n_words boolean, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept, seen = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, str(tmp_path)).collect(), docs.schema)
        seen.append({r["doc_id"]: r["text"] for r in kept.collect()})
        assert kept.columns == docs.columns
        assert all(r[2:6] == ("en", str(r["doc_id"]), None, r["doc_id"] % 2 == 0) for r in kept.collect())
    assert set(seen[0]) == set(range(16)) - {12, 13, 14} and set(seen[1]) == set(seen[0]) - {8, 9}
    assert seen[2][3] == texts[3] and len(seen[2][11].split()) < 125 and "hunter2222" not in seen[3][15]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(seen[3])
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []
