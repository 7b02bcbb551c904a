"""Relational jobs agree with their SQL statements run in DuckDB."""

import pytest

from huddle.plans import games, players, profiles, quality
from oracle import assert_same, data_dir

CASES = [
    (players.team_rushing_top20, players.TEAM_RUSHING_TOP20_SQL),
    (players.team_player_lines, players.TEAM_PLAYER_LINES_SQL),
    (players.top_rushing_games_each_team, players.TOP_RUSHING_GAMES_EACH_TEAM_SQL),
    (players.league_top_rushing_games, players.LEAGUE_TOP_RUSHING_GAMES_SQL),
    (players.player_season_totals, players.PLAYER_SEASON_TOTALS_SQL),
    (players.top_passers_per_season, players.TOP_PASSERS_PER_SEASON_SQL),
    (players.career_rushing_leaders, players.CAREER_RUSHING_LEADERS_SQL),
    (players.position_yards_profile, players.POSITION_YARDS_PROFILE_SQL),
    (games.game_points_with_team, games.GAME_POINTS_WITH_TEAM_SQL),
    (games.avg_points_per_game_by_team, games.AVG_POINTS_PER_GAME_BY_TEAM_SQL),
    (games.season_team_records, games.SEASON_TEAM_RECORDS_SQL),
    (games.division_points_by_season, games.DIVISION_POINTS_BY_SEASON_SQL),
    (games.team_feature_averages, games.TEAM_FEATURE_AVERAGES_SQL),
    (games.weekly_points, games.WEEKLY_POINTS_SQL),
    (games.home_away_points, games.HOME_AWAY_POINTS_SQL),
    (games.game_box_scores, games.GAME_BOX_SCORES_SQL),
    (games.game_result_conflicts, games.GAME_RESULT_CONFLICTS_SQL),
    (profiles.win_label_frame, profiles.WIN_LABEL_FRAME_SQL),
    (profiles.feature_vectors, profiles.FEATURE_VECTORS_SQL),
    (profiles.stat_histograms, profiles.STAT_HISTOGRAMS_SQL),
    (profiles.feature_profile, profiles.FEATURE_PROFILE_SQL),
    (profiles.feature_win_correlation, profiles.FEATURE_WIN_CORRELATION_SQL),
    (quality.orphan_team_rows, quality.ORPHAN_TEAM_ROWS_SQL),
    (quality.duplicate_team_keys, quality.DUPLICATE_TEAM_KEYS_SQL),
    (quality.win_loss_code_counts, quality.WIN_LOSS_CODE_COUNTS_SQL),
    (quality.training_frame_quarantine, quality.TRAINING_FRAME_QUARANTINE_SQL),
    (players.player_yards_by_result, players.PLAYER_YARDS_BY_RESULT_SQL),
    (quality.player_lines_dedup, players.PLAYER_LINES_DEDUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)
