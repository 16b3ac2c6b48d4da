"""Team roll-ups, form series and matchup tables against their reference SQL."""

from __future__ import annotations

import pytest

from courtline.plans import matchups, team_form
from tests.compare import assert_same_rows

CASES = [
    (team_form.team_game_stats, team_form.TEAM_GAME_STATS_SQL),
    (team_form.team_game_win_flags, team_form.TEAM_GAME_WIN_FLAGS_SQL),
    (team_form.team_points_ema_adjusted, team_form.TEAM_POINTS_EMA_ADJUSTED_SQL),
    (team_form.team_points_ema_recursive, team_form.TEAM_POINTS_EMA_RECURSIVE_SQL),
    (matchups.matchup_table, matchups.MATCHUP_TABLE_SQL),
    (matchups.matchup_features, matchups.MATCHUP_FEATURES_SQL),
    (matchups.pre_game_matchup_features, matchups.PRE_GAME_MATCHUP_FEATURES_SQL),
    (matchups.opponent_matchup_features, matchups.OPPONENT_MATCHUP_FEATURES_SQL),
    (matchups.recent_form_features, matchups.RECENT_FORM_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    n = assert_same_rows(job(spark, sf001), sql, sf001)
    assert n > 0
