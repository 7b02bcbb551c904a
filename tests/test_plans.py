"""Physical plans: filters reach the scan, scans read only needed columns, skew-safe top-k."""

import re

import pytest

from huddle.operators.latest import distinct_lines
from huddle.plans import games, players
from huddle.sources.tables import read_table
from oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_team_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(players.team_rushing_top20(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(team_short), EqualTo(team_short,SF)" in plan
    # Columns the query never uses are not read.
    for unused in ("receiving_yards", "loaded_at", "game_date", "team_long", "division"):
        assert unused not in plan
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_team_limits_before_the_shuffle(spark):
    plan = _plan(players.top_rushing_games_each_team(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_grouped_averages_aggregate_partially(spark):
    plan = _plan(games.weekly_points(spark, data_dir("sf0.001")))
    assert "partial_avg" in plan
    for unused in ("total_yards", "win_loss", "team_id", "yards_per_play"):
        assert unused not in plan


@pytest.mark.parametrize("job", [
    lambda spark, folder: distinct_lines(read_table(spark, folder, "player")),
    players.player_season_totals, players.position_yards_profile], ids=["lines", "season totals", "positions"])
def test_resent_lines_are_dropped_without_sorting(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert re.search(r"HashAggregate\(keys=\[[^]]*line_id", plan)
    assert not re.search(r"SortAggregate\(key=\[[^]]*line_id", plan)


def test_bucketed_facts_join_without_a_shuffle(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(players.player_yards_by_result(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above, below = plan.split("SortMergeJoin")
    assert "Exchange" in above and "Exchange" not in below
