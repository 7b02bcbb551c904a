"""Clean star schema, player directory, ratings and model versions, against brute force. Small rows are made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.functions.features import LABEL
from huddle.functions.text import tidy_name_text
from huddle.ml import tree as T
from huddle.ml.registry import ModelRegistry
from huddle.plans import deliveries, model, ratings, versions, warehouse
from huddle.sources.tables import read_table
from oracle import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_warehouse_accounts_for_every_row(spark, scale):
    folder = data_dir(scale)
    report = {(r.table_name, r.season): tuple(r)[2:] for r in warehouse.league_warehouse_refresh(spark, folder, "clean").collect()}
    teams = read_table(spark, folder, "team_lookup").collect()
    known = {r.team_id for r in teams}
    assert report["team_lookup", None] == (len(teams), 0, 0, len(teams) - len(known), len(known))
    want = defaultdict(lambda: [0] * 5)
    kept = {}
    for name, key in (("player", "line_id"), ("game_stats", "stat_id")):
        rows, seen, games = read_table(spark, folder, name).collect(), {}, {}
        for r in rows:
            want[name, r.season][0] += 1
            want[name, r.season][1] += r[key] in seen
            seen[r[key]] = r
        for r in seen.values():
            game = (r.game_id, r.home_away) if name == "game_stats" else r[key]
            games[game] = max(games.get(game, r), r, key=lambda x: (x.loaded_at, x[key]))
        current = {r[key] for r in games.values()}
        for r in seen.values():
            want[name, r.season][2 if r[key] not in current else 4 if r.team_id in known else 3] += 1
        kept[name] = {r[key] for r in games.values() if r.team_id in known}
    assert report == {("team_lookup", None): report["team_lookup", None]} | {k: tuple(v) for k, v in want.items()}
    for name, key in (("player", "line_id"), ("game_stats", "stat_id")):
        table = spark.table(f"clean.{name}")
        assert table.columns == read_table(spark, folder, name).columns
        joined = [r[0] for r in table.join(spark.table("clean.team_lookup"), "team_id").select(key).collect()]
        assert len(joined) == len(kept[name]) and set(joined) == kept[name]
        aside = spark.table(f"clean.{name}_quarantine")
        assert aside.where("reason is null").count() == 0 and aside.count() == sum(v[3] for k, v in want.items() if k[0] == name)


def test_warehouse_of_empty_and_spotless_tables(spark, tmp_path):
    for name in ("team_lookup", "player", "game_stats"):
        table = read_table(spark, data_dir("sf0.001"), name)
        (table.dropDuplicates(["team_id"]) if name == "team_lookup" else table.limit(0)).write.parquet(f"{tmp_path}/{name}.parquet")
    report = warehouse.league_warehouse_refresh(spark, str(tmp_path), "spotless").collect()
    assert [(r.table_name, r.input_rows == r.stored) for r in report] == [("team_lookup", True)]
    assert spark.table("spotless.team_lookup").count() == report[0].stored
    assert spark.table("spotless.player").count() == spark.table("spotless.team_lookup_quarantine").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_player_directory(spark, scale):
    folder = data_dir(scale)
    players = defaultdict(dict)
    for r in read_table(spark, folder, "player").collect():
        players[r.player_id][r.line_id] = r

    def agreed(values):
        counts = Counter(v for v in values if v)
        return max(counts, key=lambda v: (counts[v], v)) if counts else None

    got = {r.player_id: tuple(r)[1:] for r in warehouse.player_directory(spark, folder, "clean").collect()}
    assert got == {player: (
        agreed(tidy_name_text(r.player_name) for r in lines.values()), agreed((r.field_position or "").strip().upper() for r in lines.values()),
        sorted({r.team_id for r in lines.values()} - {None}), len({r.game_id for r in lines.values()}),
        min(r.game_date for r in lines.values()), max(r.game_date for r in lines.values())) for player, lines in players.items()}
    assert spark.table("clean.player_directory").count() == len(got)


def test_ratings_solve_every_group_of_teams(spark):
    dice = random.Random(4)
    # Two leagues that never meet, a chain of teams, and a season with one game.
    games = [(1, *dice.sample(range(10), 2), dice.randint(-30, 30)) for _ in range(40)]
    games += [(1, *dice.sample(range(20, 26), 2), dice.randint(-30, 30)) for _ in range(30)]
    games += [(2, k, k + 1, dice.randint(-9, 9)) for k in range(60)] + [(3, 5, 4, 7), (4, 1, 2, 0)]
    frame = spark.createDataFrame(games, "season int, home int, away int, margin int")
    got = {(r.season, r.team_id): r for r in ratings.strength_ratings(frame).collect()}
    for season in (1, 2, 3, 4):
        played = [g[1:] for g in games if g[0] == season]
        teams = sorted({t for g in played for t in g[:2]})
        system, margins = np.zeros((len(teams),) * 2), np.zeros(len(teams))
        for home, away, margin in played:
            for team, other, m in ((home, away, margin), (away, home, -margin)):
                system[teams.index(team), teams.index(team)] += 1
                system[teams.index(team), teams.index(other)] -= 1
                margins[teams.index(team)] += m
        for team, want in zip(teams, np.linalg.lstsq(system, margins, rcond=None)[0]):
            r = got.pop((season, team))
            assert math.isclose(r.rating, want, abs_tol=2e-6) and math.isclose(r.rating, r.avg_margin + r.avg_opponent_rating, abs_tol=2e-6)
            assert r.games == sum(team in g[:2] for g in played)
    assert not got


def test_ratings_over_the_feed(spark):
    rows = ratings.team_strength_ratings(spark, data_dir("odd")).collect()
    rated = {(r.season, r.team_id): r for r in rows}
    assert len(rated) == len(rows) > 0 and all(r.team_id is not None for r in rows)
    current = deliveries.current_team_games(read_table(spark, data_dir("odd"), "game_stats")).collect()
    sides = {(r.game_id, r.home_away): r for r in current}
    met = defaultdict(list)
    for (game, side), r in sides.items():
        other = sides.get((game, "A" if side == "H" else "H"))
        if other and None not in (r.points_scored, other.points_scored, r.team_id, other.team_id) and r.team_id != other.team_id:
            met[sides[game, "H"].season, r.team_id].append((r.points_scored - other.points_scored, other.team_id))
    assert set(met) == set(rated)
    for (season, team), played in met.items():
        r = rated[season, team]
        assert r.games == len(played) and math.isclose(r.avg_margin, sum(m for m, _ in played) / len(played), abs_tol=1e-9)
        assert math.isclose(r.avg_opponent_rating, sum(rated[season, o].rating for _, o in played) / len(played), abs_tol=2e-6)


def _noisy(spark, seasons):
    """Rows whose label follows one feature, but for a season in which it is turned round."""
    dice = random.Random(3)
    rows = []
    for season in seasons:
        for _ in range(60):
            yards = dice.randint(0, 100)
            rows.append((season, 1, 1, 5.0, 0, yards, 0, 0, int((yards > 50) != (season == 2003))))
    return spark.createDataFrame(rows, "season int, TOTAL_FIRST_DOWNS int, PASSING_FIRST_DOWNS int, YARDS_PER_PLAY double, FUMBLES int, "
                                       f"TOTAL_YARDS int, INTERCEPTIONS int, PUNTS int, {LABEL} int")


def test_promotion_keeps_the_better_version(spark, tmp_path):
    rows = _noisy(spark, range(2001, 2006)).cache()
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.production() is None and registry.locations() == {}
    trained_for = versions.register_yearly(rows, registry)
    history = versions.promote_better(rows, registry, trained_for)
    assert trained_for == {1: 2002, 2: 2003, 3: 2004, 4: 2005} == {h[0]: h[1] for h in history}
    production = None
    for version, season, error, before, before_error, promoted in history:
        test = rows.where(F.col("season") == season).collect()

        def rmse(number):
            scored = T.fit_win_tree(rows.where(F.col("season") < trained_for[number])).transform(spark.createDataFrame(test)).collect()
            return math.sqrt(sum((r[LABEL] - r.prediction) ** 2 for r in scored) / len(scored))

        assert before == production and math.isclose(error, rmse(version), abs_tol=1e-9)
        assert before_error is None if before is None else math.isclose(before_error, rmse(before), abs_tol=1e-9)
        assert promoted == (before is None or error < before_error)
        production = version if promoted else production
    assert registry.production() == production and not all(h[5] for h in history)
    with pytest.raises(KeyError):
        registry.promote(9)
    with pytest.raises(Exception):
        registry.register(1, registry.load(2))


def test_promotion_history_over_the_feed(spark, tmp_path):
    rows = versions.model_promotion_history(spark, data_dir("sf0.001")).orderBy("version").collect()
    sizes = Counter(r.season for r in model.trainable_rows(read_table(spark, data_dir("sf0.001"), "game_stats"), "season").collect())
    assert [(r.test_season, r.test_rows) for r in rows] == sorted(sizes.items())[1:] and rows[0].promoted
    assert all(b.train_rows == a.train_rows + a.test_rows for a, b in zip(rows, rows[1:]))
    read_table(spark, data_dir("sf0.001"), "game_stats").limit(0).write.parquet(f"{tmp_path}/game_stats.parquet")
    assert versions.model_promotion_history(spark, str(tmp_path)).collect() == []


def test_team_win_probability(spark):
    folder = data_dir("odd")
    predicted = {r.stat_id: (r.label, r.prediction) for r in model.game_stats_scoring(spark, folder).collect()}
    want = defaultdict(list)
    for r in deliveries.current_team_games(read_table(spark, folder, "game_stats")).where("team_id is not null").collect():
        if r.stat_id in predicted:
            want[r.team_id, r.season].append(predicted[r.stat_id])
    got = {(r.team_id, r.season): r for r in model.team_win_probability_by_season(spark, folder).collect()}
    assert set(got) == set(want)
    for key, games in want.items():
        share, mean = (sum(x) / len(games) for x in zip(*games))
        assert got[key].games == len(games) and math.isclose(got[key].win_share, share, abs_tol=1e-9)
        assert math.isclose(got[key].mean_prediction, mean, abs_tol=1e-9) and math.isclose(got[key].gap, mean - share, abs_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivery_delays(spark, scale):
    assert_same(deliveries.delivery_delay_profile(spark, data_dir(scale)), data_dir(scale), deliveries.DELIVERY_DELAY_PROFILE_SQL)
