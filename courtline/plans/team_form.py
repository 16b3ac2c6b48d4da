"""Team-game roll-ups and per-team form series.

Player lines (dated, with a team, team-total lines excluded, equal rows once)
are rolled up to one row per (game_date, team). The form series then runs per
team, oldest day first, on a window partitioned by team: the shuffle moves one
row per team-game, and every column of one series shares a single sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.aggregates import TEAM_STAT_NAMES, team_game_stats as roll_up
from courtline.operators.aggregates import team_win_flags
from courtline.operators.lines import team_game_lines
from courtline.operators.timeseries import with_emas, with_rest_days
from courtline.plans import sql_common
from courtline.sources.tables import box_scores

TEAM_ORDER = ["game_date"]


def team_stats_from_lines(lines: DataFrame, with_win: bool = False) -> DataFrame:
    return roll_up(lines, with_win=with_win)


def team_form(lines: DataFrame, adjusted: bool = True) -> DataFrame:
    """Per-team rows with the eight stats, win flag, ema5, ema10 and rest days."""
    stats = roll_up(lines, with_win=True)
    stats = with_emas(stats, "team", TEAM_ORDER, value="pts", adjusted=adjusted)
    return with_rest_days(stats, "team", TEAM_ORDER)


def team_form_from_box(box: DataFrame, adjusted: bool = True) -> DataFrame:
    return team_form(team_game_lines(box), adjusted=adjusted)


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of team totals per (game_date, team)."""
    stats = roll_up(team_game_lines(box_scores(spark, data_dir)))
    return stats.select("game_date", "team", *TEAM_STAT_NAMES)


def team_game_win_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority win flag of each team-game; a tie counts as no win."""
    return team_win_flags(team_game_lines(box_scores(spark, data_dir)))


def team_points_ema_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, adjusted EMAs of points (spans 5, 10) and the rest days before each game."""
    form = team_form_from_box(box_scores(spark, data_dir))
    return form.select("game_date", "team", "pts", "ema5", "ema10", "rest_days")


def team_points_ema_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, recursive EMAs of points (spans 5, 10)."""
    stats = roll_up(team_game_lines(box_scores(spark, data_dir)))
    stats = with_emas(stats, "team", TEAM_ORDER, value="pts", adjusted=False)
    return stats.select("game_date", "team", "pts", "ema5", "ema10")


TEAM_GAME_STATS_SQL = "WITH " + sql_common.TEAM_STATS + """
SELECT game_date, team, pts, ast, reb, tov, fg_pct, fg3_pct, ft_pct, plus_minus FROM team_stats
"""

TEAM_GAME_WIN_FLAGS_SQL = "WITH " + sql_common.TEAM_STATS + """
SELECT game_date, team, win FROM team_stats
"""

TEAM_POINTS_EMA_ADJUSTED_SQL = "WITH " + sql_common.TEAM_FORM + """
SELECT f.game_date, f.team, s.pts, f.ema5, f.ema10, f.rest_days
FROM team_form f JOIN team_stats s USING (game_date, team)
"""

TEAM_POINTS_EMA_RECURSIVE_SQL = "WITH " + sql_common.TEAM_STATS + """,
numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY team ORDER BY game_date) AS rn FROM team_stats)
SELECT t.game_date, t.team, t.pts,
       SUM(CASE WHEN s.rn = 1 THEN POW(2.0 / 3.0, t.rn - 1)
                ELSE (1.0 / 3.0) * POW(2.0 / 3.0, t.rn - s.rn) END * s.pts) AS ema5,
       SUM(CASE WHEN s.rn = 1 THEN POW(9.0 / 11.0, t.rn - 1)
                ELSE (2.0 / 11.0) * POW(9.0 / 11.0, t.rn - s.rn) END * s.pts) AS ema10
FROM numbered t JOIN numbered s ON s.team = t.team AND s.rn <= t.rn
GROUP BY t.game_date, t.team, t.pts
"""
