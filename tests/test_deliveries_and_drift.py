"""Drift, partial dependence, form before a game, corrections and request bodies, against brute force. Small rows are made up for the tests."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from huddle.functions.features import FEATURES, LABEL
from huddle.ml import tree as T
from huddle.ml.dependence import partial_dependence
from huddle.operators.distribution import largest_gaps
from huddle.operators.running import running_totals
from huddle.plans import deliveries, model
from huddle.sources.tables import read_table
from oracle import data_dir


def _gap(a, b):
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})


def test_running_totals_of_a_large_group(spark):
    dice = random.Random(1)
    rows = [("hot", k, dice.choice([None, 1, 2, -3])) for k in range(3000)] + [("small", 5, 7), ("small", 4, 1)]
    out = running_totals(spark.createDataFrame(rows, "team string, day int, n int").repartition(5), ["team"], "day", ["n"])
    assert out.columns == ["team", "day", "n", "n_before", "n_upto"]
    got, total = {(r.team, r.day): (r.n_before, r.n_upto) for r in out.collect()}, defaultdict(int)
    for team, day, n in sorted(rows, key=lambda r: r[:2]):
        before, total[team] = total[team], total[team] + (n or 0)
        assert got[team, day] == (before, total[team])


def test_largest_gaps_equal_brute_force(spark):
    dice = random.Random(2)
    known = {"a": [dice.choice([0.0, 1.0, 2.0, 2.5, 9.0]) for _ in range(40)], "b": [5.0] * 7}
    sent = {(m, s): [dice.choice([-1.0, 0.5, 2.0, 2.5, 10.0][m:]) for _ in range(3 + 9 * m)] for m in range(4) for s in ("a", "b", "new")}
    sent[9, "a"] = known["a"] * 2
    frame = spark.createDataFrame([(m, s, v) for (m, s), values in sent.items() for v in values], "month int, feature string, value double")
    other = spark.createDataFrame([(s, v) for s, values in known.items() for v in values], "feature string, value double")
    got = {(r.month, r.feature): r for r in largest_gaps(frame, other, "month", "feature", "value").collect()}
    assert set(got) == set(sent)
    for (m, s), values in sent.items():
        r = got[m, s]
        assert (r["rows"], r.reference_rows) == (len(values), len(known.get(s, []))) and math.isclose(r["mean"], sum(values) / len(values))
        assert (r.distance is None and r.reference_mean is None) if s == "new" else math.isclose(r.distance, _gap(values, known[s]), abs_tol=1e-12)
    assert got[9, "a"].distance == 0
    assert all(r.distance is None and r.reference_rows == 0 for r in largest_gaps(frame, other.limit(0), "month", "feature", "value").collect())


def test_partial_dependence_equals_scoring_changed_rows(spark):
    frame = model.trainable_rows(read_table(spark, data_dir("sf0.001"), "game_stats")).cache()
    tree = T.fit_win_tree(frame)
    got = {(r.feature, r.value): r for r in partial_dependence(tree, frame).collect()}
    for f in FEATURES:
        values = frame.groupBy(f).agg(F.count("*").alias("n"), F.avg(LABEL).alias("label"))
        changed = frame.drop(f).crossJoin(values.select(f))     # brute force, on a small table
        want = {float(r[f]): r.p for r in tree.transform(changed).groupBy(f).agg(F.avg("prediction").alias("p")).collect()}
        own = {float(r[f]): r for r in values.collect()}
        assert {v for g, v in got if g == f} == set(want)
        for v, p in want.items():
            assert math.isclose(got[f, v].mean_prediction, p, abs_tol=1e-9)
            assert got[f, v]["rows"] == own[v].n and math.isclose(got[f, v].mean_label, own[v].label)
    leaf = T.fit_win_tree(frame.where(f"{LABEL} = 1"))       # a tree without splits
    assert {r.mean_prediction for r in partial_dependence(leaf, frame).collect()} == {1.0}


def test_form_ends_the_day_before(spark):
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "game_stats").where("team_id is not null").dropDuplicates(["game_id", "home_away"]).cache()
    rows = lines.collect()
    for r in deliveries.form_before(lines).collect():
        prior = [x for x in rows if (x.team_id, x.season) == (r.team_id, r.season) and x.game_date < r.game_date]
        assert r.prior_games == len(prior)
        for f in FEATURES:
            values = [x[f.lower()] for x in prior if x[f.lower()] is not None and not math.isnan(x[f.lower()])]
            assert r[f] is None if not values else math.isclose(r[f], sum(values) / len(values))


def test_forecast_ignores_the_games_own_figures(spark, tmp_path):
    stats = read_table(spark, data_dir("sf0.01"), "game_stats")
    last = stats.agg(F.max("game_date")).first()[0]
    changed = stats.withColumns({f.lower(): F.when(F.col("game_date") == last, F.col(f) * 3 + 1).otherwise(F.col(f)).cast(stats.schema[f.lower()].dataType)
                                 for f in FEATURES})
    found = []
    for name, table in (("as_is", stats), ("changed", changed), ("one_season", stats.where("season = 2020"))):
        table.write.parquet(f"{tmp_path}/{name}/game_stats.parquet")
        found.append({(r.game_id, r.home_away): r for r in deliveries.pregame_win_forecast(spark, f"{tmp_path}/{name}").collect()})
    assert found[0] == found[1] and any(k[0] // 10 ** 6 == int(last.strftime("%Y%m%d")) for k in found[0])
    assert len({r.prediction for r in found[0].values()}) <= 16 and found[2] == {}


def test_changed_values(spark):
    day, nan = dt.datetime(2024, 1, 1), float("nan")
    rows = [(1, "H", 10, day, "W", 7.6, 3), (1, "H", 11, day, "w", 5.0, 3), (1, "H", 12, day + dt.timedelta(1), None, nan, -2),
            (1, "H", 9, day + dt.timedelta(2), None, nan, None), (1, "H", 8, day + dt.timedelta(3), "", 1e-7, None),
            (1, "H", 7, day + dt.timedelta(4), "", 1.5e22, None), (2, "A", 1, day, "W", 1.0, 1)]
    frame = spark.createDataFrame(rows, "game_id long, home_away string, stat_id long, loaded_at timestamp, code string, yards double, punts int")
    got = deliveries.changed_values(frame, ["game_id", "home_away"], ["loaded_at", "stat_id"], "stat_id", ["code", "yards", "punts"])
    assert {tuple(r)[2:] for r in got.collect()} == {
        (10, 11, "code", "W", "w"), (10, 11, "yards", "7.6", "5.0"), (11, 12, "code", "w", None), (11, 12, "yards", "5.0", "NaN"),
        (11, 12, "punts", "3", "-2"), (12, 9, "punts", "-2", None), (9, 8, "code", None, ""), (9, 8, "yards", "NaN", "0.0000001"),
        (8, 7, "yards", "0.0000001", "15000000000000000000000.0")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_correction_log_matches_python(spark, scale):
    folder = data_dir(scale)
    games = defaultdict(dict)
    for r in read_table(spark, folder, "game_stats").collect():
        games[r.game_id, r.home_away][r.loaded_at, r.stat_id] = r
    want = set()
    for lines in games.values():
        ordered = [lines[k] for k in sorted(lines)]
        for a, b in zip(ordered, ordered[1:]):
            text = lambda v: None if v is None else "NaN" if v != v else str(v)
            want |= {(b.stat_id, c, text(a[c]), text(b[c])) for c in deliveries.CORRECTED if text(a[c]) != text(b[c])}
    got = [tuple(r) for r in deliveries.stat_correction_log(spark, folder).select("stat_id", "column_name", "old_value", "new_value").collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
