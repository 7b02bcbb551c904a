"""Whitening against numpy and exact fractions, on small vectors made up for the tests."""

import random
from fractions import Fraction

import numpy as np
import pytest

from huddle.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, note string"


def _vectors(count=60, length=5):
    dice = random.Random(3)
    rows = []
    for k in range(count):
        base = dice.gauss(0, 1)
        rows.append((k, [float(np.float32(base * (j + 1) / 3 + dice.gauss(0, 0.4))) for j in range(length)], "mine", "x"))
    return rows


def _whole(rows):
    return [[int(np.floor(64 * c)) + 1_000_000 for c in r[1]] for r in rows]


def test_covariances_are_exact(spark):
    rows = _vectors()
    x = _whole(rows)
    found = whitening.moments(spark.createDataFrame(rows, SCHEMA).repartition(7))
    n, means = len(x), [Fraction(sum(c), len(x)) for c in zip(*x)]
    want = [[float(sum((r[i] - means[i]) * (r[j] - means[j]) for r in x) / n) for j in range(5)] for i in range(5)]
    assert (found.n, found.sums) == (n, [sum(c) for c in zip(*x)])
    assert whitening.covariance(found).tolist() == want


def test_whitened_rows(spark):
    rows = _vectors()
    odd = [(100, None, None, None), (101, [1.0, None, 1.0, 1.0, 1.0], None, None), (102, [float("nan")] * 5, None, None),
           (103, [float("inf")] * 5, None, None), (104, [], None, None), (105, [1.0, 2.0], None, None), rows[0]]
    out = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=3).toPandas()
    assert sorted(out["vec_id"].unique()) == list(range(60)) and set(out["note"]) == {"x"} and set(out["n"]) == {61}
    x = np.array(_whole(rows + [rows[0]]))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(3):
        part = out[out["component"] == k + 1].drop_duplicates("vec_id").sort_values("vec_id")
        want = (x[:60] - x.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        got = part["whitened"].to_numpy()
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-6
        assert part["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
        sums = x.sum(axis=0)
        assert [int(d) for d in part["deviation"]] == [int(((61 * r - sums) ** 2).sum()) for r in x[:60]]
    assert out["identity_error"].nunique() == 1 and out["identity_error"].iloc[0] < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(k, [float(s * 2 ** 36), 1.0], None, None) for k, s in enumerate([1, -1, 3])]
    found = whitening.moments(spark.createDataFrame(rows, SCHEMA))
    x = [r[0] for r in _whole(rows)]
    assert found.squares[0][0] == sum((3 * v - sum(x)) ** 2 for v in x)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_without_vectors(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_without_variance(spark):
    out = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], None, None)] * 2, SCHEMA)).collect()
    assert len(out) == 4 and all(r.whitened is None and r.explained is None and r.deviation == 0 for r in out)
    line = whitening.whiten(spark.createDataFrame([(k, [float(k), 1.0], None, None) for k in range(4)], SCHEMA)).collect()
    assert {(r.component, r.whitened is None) for r in line} == {(1, False), (2, True)}


def test_job_over_a_table(spark, tmp_path):
    spark.createDataFrame(_vectors(), SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = whitening.whitened_embeddings(spark, str(tmp_path))
    assert dict(out.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint",
                                "whitened": "double", "explained": "double", "identity_error": "double"}
    assert out.count() == 300
