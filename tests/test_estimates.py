"""Approximate statistics against exact ones, and name spellings against plain Python."""

import bisect
import math
import unicodedata

import duckdb
import pytest

from huddle.plans import profiles, quality
from oracle import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _rows(folder, query):
    return duckdb.sql(query.format(player=f"'{folder}/player.parquet'", game_stats=f"'{folder}/game_stats.parquet'")).fetchall()


def _rank_is_near(values, value, share):
    """``values``, sorted, hold ``value`` at a rank within one hundredth of the wanted one."""
    first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
    wanted, slack = math.ceil(share * len(values)), 0.01 * len(values)
    return first <= last and first <= wanted + slack and last >= wanted - slack


def test_rushing_percentiles(spark, folder):
    groups = {}
    for position, yards in _rows(folder, "select field_position, rushing_yards from {player} "
                                         "where field_position is not null and rushing_yards is not null"):
        groups.setdefault(position.strip().upper(), []).append(yards)
    got = {r.field_position: r for r in profiles.approx_rushing_percentiles(spark, folder).collect()}
    assert {p: r.lines for p, r in got.items()} == {p: len(v) for p, v in groups.items()}
    for position, r in got.items():
        values = sorted(groups[position])
        assert all(_rank_is_near(values, v, p) for v, p in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)))
        assert r.p50 <= r.p90 <= r.p99


def test_total_yards_deciles(spark, folder):
    values = sorted(v for v, in _rows(folder, "select total_yards from {game_stats} where total_yards is not null"))
    got = sorted(map(tuple, profiles.approx_total_yards_deciles(spark, folder).collect()))
    assert [d for d, _ in got] == list(range(1, 10))
    assert all(_rank_is_near(values, v, d / 10) for d, v in got)


def test_distinct_players(spark, folder):
    exact = {(t, s): (lines, players) for t, s, lines, players in _rows(
        folder, "select team_id, season, count(*), count(distinct player_id) from {player} where team_id is not null group by all")}
    got = {(r.team_id, r.season): r for r in profiles.approx_distinct_players_by_team(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, (lines, players) in exact.items():
        assert got[key].lines == lines and abs(got[key].players - players) <= 0.05 * players


def test_player_name_variants(spark, folder):
    names = {}
    for player, name in _rows(folder, "select distinct player_id, player_name from {player} where player_name is not null"):
        clean = " ".join(unicodedata.normalize("NFC", name).split()).casefold()
        names.setdefault(player, []).append(clean)
    got = {r.player_id: (r.raw_names, r.clean_names) for r in quality.player_name_variants(spark, folder).collect()}
    assert got == {p: (len(v), len(set(v))) for p, v in names.items()}
