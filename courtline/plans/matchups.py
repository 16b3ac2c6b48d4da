"""Matchup tables: same-day team pairs with both sides' totals and form.

Plan shape: lines -> one aggregate per (game_date, team) -> one window pass
per team -> one self-join on (game_date, league). Per-team features are
computed before pairing, so each team-game is smoothed once, not once per
pair, and the pairing join carries every side column at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.flags import home_flag
from courtline.operators.aggregates import TEAM_STAT_NAMES, zero_sum
from courtline.operators.aggregates import team_game_stats as roll_up
from courtline.operators.lines import player_lines, team_game_lines
from courtline.operators.matchups import attach_sides, met_pairs, pair_same_day
from courtline.operators.timeseries import last_n_dates, series_window, with_emas, with_rest_days
from courtline.plans import sql_common
from courtline.plans.team_form import TEAM_ORDER, team_form
from courtline.session import output_root
from courtline.sources.files import replace_partitions
from courtline.sources.tables import box_scores, teams

FORM_COLUMNS = ["ema5", "ema10", "rest_days", "win"]
AS_OF = dt.date(2025, 6, 1)


def _stat_columns() -> list[str]:
    return ([f"{c}_a" for c in TEAM_STAT_NAMES] + [f"{c}_b" for c in TEAM_STAT_NAMES])


def matchup_columns(with_form: bool) -> list[str]:
    cols = ["game_date", "team_a", "team_b", *_stat_columns(), "total_points"]
    if with_form:
        cols += ["ema5_a", "ema5_b", "ema10_a", "ema10_b",
                 "rest_days_a", "rest_days_b", "win_a", "win_b"]
    return cols


def _with_total(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("total_points", F.col("pts_a") + F.col("pts_b"))


def matchup_table_from(box: DataFrame, team_rows: DataFrame) -> DataFrame:
    stats = roll_up(team_game_lines(box))
    pairs = pair_same_day(stats, team_rows, TEAM_STAT_NAMES)
    return _with_total(pairs).select(*matchup_columns(False))


def matchup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every same-day, same-league pair of teams with both sides' totals and combined points."""
    return matchup_table_from(box_scores(spark, data_dir), teams(spark, data_dir))


def matchup_features_from(box: DataFrame, team_rows: DataFrame) -> DataFrame:
    form = team_form(team_game_lines(box))
    pairs = pair_same_day(form, team_rows, TEAM_STAT_NAMES + FORM_COLUMNS)
    return _with_total(pairs).select(*matchup_columns(True))


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: same-day pairs with totals, adjusted EMAs, rest days, win flags and combined points."""
    return matchup_features_from(box_scores(spark, data_dir), teams(spark, data_dir))


def save_matchup_features(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write the flagship table as Parquet partitioned by game_date; returns its path.

    Dynamic partition overwrite replaces only the days present in this run.
    """
    path = path or f"{output_root(spark)}/matchup_features"
    replace_partitions(matchup_features(spark, data_dir), path, ["game_date"])
    return path


def pre_game_matchup_features_from(box: DataFrame, team_rows: DataFrame) -> DataFrame:
    w = series_window("team", TEAM_ORDER)
    form = (team_form(team_game_lines(box))
            .withColumn("ema5", F.lag("ema5").over(w))
            .withColumn("ema10", F.lag("ema10").over(w)))
    pairs = pair_same_day(form, team_rows, TEAM_STAT_NAMES + FORM_COLUMNS)
    return _with_total(pairs).select(*matchup_columns(True))


def pre_game_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matchup features whose EMAs stop at each team's previous game (no label leakage)."""
    return pre_game_matchup_features_from(box_scores(spark, data_dir), teams(spark, data_dir))


def opponent_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matchup features only for pairs that a line records as opponents that day."""
    lines = player_lines(box_scores(spark, data_dir))
    form = team_form(lines)
    pairs = attach_sides(met_pairs(lines), form, TEAM_STAT_NAMES + FORM_COLUMNS)
    return _with_total(pairs).select(*matchup_columns(True))


def recent_lines(box: DataFrame, as_of: dt.date = AS_OF, n: int | None = 10) -> DataFrame:
    """Player lines before ``as_of`` on each player's ``n`` most recent distinct dates."""
    lines = player_lines(box, distinct=False).where(F.col("game_date") < F.lit(as_of))
    return last_n_dates(lines, "player", n=n, distinct=True) if n else lines.dropDuplicates()


def recent_team_form(box: DataFrame, as_of: dt.date = AS_OF, n: int | None = 10) -> DataFrame:
    """Per (team, game_date) over the recent lines: points, home share, recursive EMAs, rest days."""
    kept = recent_lines(box, as_of, n)
    per_day = (kept.withColumn("home", home_flag(kept))
               .groupBy("game_date", "team")
               .agg(zero_sum("pts").alias("pts"), F.avg("home").alias("home")))
    form = with_emas(per_day, "team", TEAM_ORDER, value="pts", adjusted=False)
    return with_rest_days(form, "team", TEAM_ORDER)


def recent_form_features_from(box: DataFrame, team_rows: DataFrame,
                              as_of: dt.date = AS_OF, n: int | None = 10) -> DataFrame:
    form = recent_team_form(box, as_of, n)
    pairs = pair_same_day(form, team_rows, ["ema5", "ema10", "rest_days", "home"])
    return pairs.select("game_date", "team_a", "team_b", "ema5_a", "ema10_a", "ema5_b", "ema10_b",
                        "rest_days_a", "rest_days_b", "home_a", "home_b")


def recent_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-game form per same-day pair from each player's ten most recent games before 2025-06-01."""
    return recent_form_features_from(box_scores(spark, data_dir), teams(spark, data_dir))


MATCHUP_TABLE_SQL = "WITH " + sql_common.TEAM_STATS + sql_common.PAIRS + """
SELECT """ + sql_common.MATCHUP_STATS_SELECT + """
FROM pairs p
JOIN team_stats a ON a.game_date = p.game_date AND a.team = p.team_a
JOIN team_stats b ON b.game_date = p.game_date AND b.team = p.team_b
"""

MATCHUP_FEATURES_SQL = "WITH " + sql_common.TEAM_FORM + sql_common.PAIRS + """
SELECT """ + sql_common.MATCHUP_STATS_SELECT + """,
  fa.ema5 AS ema5_a, fb.ema5 AS ema5_b, fa.ema10 AS ema10_a, fb.ema10 AS ema10_b,
  fa.rest_days AS rest_days_a, fb.rest_days AS rest_days_b, fa.win AS win_a, fb.win AS win_b
FROM pairs p
JOIN team_stats a ON a.game_date = p.game_date AND a.team = p.team_a
JOIN team_stats b ON b.game_date = p.game_date AND b.team = p.team_b
JOIN team_form fa ON fa.game_date = p.game_date AND fa.team = p.team_a
JOIN team_form fb ON fb.game_date = p.game_date AND fb.team = p.team_b
"""

PRE_GAME_MATCHUP_FEATURES_SQL = "WITH " + sql_common.TEAM_FORM + sql_common.PAIRS + """,
prior AS (
  SELECT cur.game_date, cur.team, prev.ema5, prev.ema10
  FROM team_form cur LEFT JOIN team_form prev ON prev.team = cur.team AND prev.rn = cur.rn - 1)
SELECT """ + sql_common.MATCHUP_STATS_SELECT + """,
  pa.ema5 AS ema5_a, pb.ema5 AS ema5_b, pa.ema10 AS ema10_a, pb.ema10 AS ema10_b,
  fa.rest_days AS rest_days_a, fb.rest_days AS rest_days_b, fa.win AS win_a, fb.win AS win_b
FROM pairs p
JOIN team_stats a ON a.game_date = p.game_date AND a.team = p.team_a
JOIN team_stats b ON b.game_date = p.game_date AND b.team = p.team_b
JOIN team_form fa ON fa.game_date = p.game_date AND fa.team = p.team_a
JOIN team_form fb ON fb.game_date = p.game_date AND fb.team = p.team_b
JOIN prior pa ON pa.game_date = p.game_date AND pa.team = p.team_a
JOIN prior pb ON pb.game_date = p.game_date AND pb.team = p.team_b
"""

OPPONENT_MATCHUP_FEATURES_SQL = "WITH " + sql_common.TEAM_FORM + """,
pairs AS (
  SELECT DISTINCT game_date, least(team, opp) AS team_a, greatest(team, opp) AS team_b
  FROM lines WHERE opp IS NOT NULL AND team <> opp)
SELECT """ + sql_common.MATCHUP_STATS_SELECT + """,
  fa.ema5 AS ema5_a, fb.ema5 AS ema5_b, fa.ema10 AS ema10_a, fb.ema10 AS ema10_b,
  fa.rest_days AS rest_days_a, fb.rest_days AS rest_days_b, fa.win AS win_a, fb.win AS win_b
FROM pairs p
JOIN team_stats a ON a.game_date = p.game_date AND a.team = p.team_a
JOIN team_stats b ON b.game_date = p.game_date AND b.team = p.team_b
JOIN team_form fa ON fa.game_date = p.game_date AND fa.team = p.team_a
JOIN team_form fb ON fb.game_date = p.game_date AND fb.team = p.team_b
"""

# Recent-form lines: each player's ten most recent distinct dates before 2025-06-01.
RECENT_LINES = sql_common.LINES + """,
before_cut AS (SELECT * FROM lines WHERE game_date < DATE '2025-06-01'),
player_days AS (
  SELECT player, game_date, ROW_NUMBER() OVER (PARTITION BY player ORDER BY game_date DESC) AS k
  FROM (SELECT DISTINCT player, game_date FROM before_cut)),
kept AS (
  SELECT l.* FROM before_cut l JOIN player_days d USING (player, game_date) WHERE d.k <= 10)
"""

RECENT_FORM_FEATURES_SQL = "WITH " + RECENT_LINES + """,
team_stats AS (
  SELECT game_date, team, CAST(COALESCE(SUM(pts), 0) AS BIGINT) AS pts,
         AVG(CASE WHEN home_away = 'Home' THEN 1.0 ELSE 0.0 END) AS home
  FROM kept GROUP BY game_date, team),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY team ORDER BY game_date) AS rn,
         CAST(COALESCE(date_diff('day', LAG(game_date) OVER (PARTITION BY team ORDER BY game_date),
                                 game_date), 0) AS INTEGER) AS rest_days
  FROM team_stats),
form AS (
  SELECT t.game_date, t.team, t.rest_days, t.home,
         SUM(CASE WHEN s.rn = 1 THEN POW(2.0 / 3.0, t.rn - 1)
                  ELSE (1.0 / 3.0) * POW(2.0 / 3.0, t.rn - s.rn) END * s.pts) AS ema5,
         SUM(CASE WHEN s.rn = 1 THEN POW(9.0 / 11.0, t.rn - 1)
                  ELSE (2.0 / 11.0) * POW(9.0 / 11.0, t.rn - s.rn) END * s.pts) AS ema10
  FROM numbered t JOIN numbered s ON s.team = t.team AND s.rn <= t.rn
  GROUP BY t.game_date, t.team, t.rest_days, t.home)
""" + sql_common.PAIRS + """
SELECT p.game_date, p.team_a, p.team_b, a.ema5 AS ema5_a, a.ema10 AS ema10_a,
       b.ema5 AS ema5_b, b.ema10 AS ema10_b, a.rest_days AS rest_days_a, b.rest_days AS rest_days_b,
       a.home AS home_a, b.home AS home_b
FROM pairs p
JOIN form a ON a.game_date = p.game_date AND a.team = p.team_a
JOIN form b ON b.game_date = p.game_date AND b.team = p.team_b
"""
