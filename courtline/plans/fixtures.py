"""Prediction targets from the fixture schedule: the last scheduled day's teams and their form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans import sql_common
from courtline.plans.team_form import team_form_from_box
from courtline.sources.tables import box_scores, fixtures


def last_slate(fx: DataFrame) -> DataFrame:
    """Fixtures on the greatest game_day that are not postponed.

    The day comes from a one-row aggregate joined on game_day, an equi-join
    whose small side Spark broadcasts.
    """
    day = fx.agg(F.max("game_day").alias("game_day"))
    return fx.join(day, "game_day").where(F.col("status") != "postponed")


def fixture_slate_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fixture and side on the last scheduled day: team and opponent."""
    slate = last_slate(fixtures(spark, data_dir))
    home = slate.select("fixture_id", F.lit("home").alias("side"), F.col("home_team").alias("team"),
                        F.col("away_team").alias("opponent"))
    away = slate.where(F.col("away_team").isNotNull()).select(
        "fixture_id", F.lit("away").alias("side"), F.col("away_team").alias("team"),
        F.col("home_team").alias("opponent"))
    return home.unionByName(away)


def fixture_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' latest form before the last scheduled day, one row per fixture."""
    slate = last_slate(fixtures(spark, data_dir)).where(F.col("away_team").isNotNull())
    day = slate.select("game_day").distinct()
    form = team_form_from_box(box_scores(spark, data_dir))
    # The slate has a single day, so this range join pairs each team row with at most one day.
    before = form.join(day.withColumnRenamed("game_day", "_day"), F.col("game_date") < F.col("_day"))
    latest = (before.groupBy("team", "_day")
              .agg(F.max_by(F.struct("game_date", "ema5", "ema10"), "game_date").alias("_last"),
                   F.count(F.lit(1)).alias("games")))
    out = slate
    for side, code in (("home", "home_team"), ("away", "away_team")):
        s = latest.select(F.col("team").alias(code), F.col("_day").alias("game_day"),
                          F.col("_last.ema5").alias(f"ema5_{side}"), F.col("_last.ema10").alias(f"ema10_{side}"),
                          F.col("_last.game_date").alias(f"_last_{side}"), F.col("games").alias(f"games_{side}"))
        out = out.join(s, [code, "game_day"], "left")
    return out.select(
        "fixture_id", "game_day", "home_team", "away_team", "ema5_home", "ema10_home",
        F.datediff("game_day", "_last_home").cast("int").alias("rest_days_home"),
        F.coalesce("games_home", F.lit(0)).cast("bigint").alias("games_home"),
        "ema5_away", "ema10_away",
        F.datediff("game_day", "_last_away").cast("int").alias("rest_days_away"),
        F.coalesce("games_away", F.lit(0)).cast("bigint").alias("games_away"))


# ------------------------------------------------------------ reference SQL

FIXTURE_SLATE_TEAMS_SQL = """
WITH slate AS (
  SELECT * FROM fixtures WHERE game_day = (SELECT MAX(game_day) FROM fixtures) AND status <> 'postponed')
SELECT fixture_id, 'home' AS side, home_team AS team, away_team AS opponent FROM slate
UNION ALL
SELECT fixture_id, 'away', away_team, home_team FROM slate WHERE away_team IS NOT NULL
"""

FIXTURE_FORM_FEATURES_SQL = "WITH " + sql_common.TEAM_FORM + """,
slate AS (
  SELECT * FROM fixtures WHERE game_day = (SELECT MAX(game_day) FROM fixtures)
  AND status <> 'postponed' AND away_team IS NOT NULL),
side_form AS (
  SELECT s.fixture_id, s.game_day, side.team, side.side,
         arg_max(f.ema5, f.game_date) AS ema5, arg_max(f.ema10, f.game_date) AS ema10,
         MAX(f.game_date) AS last_day, COUNT(f.team) AS games
  FROM slate s
  CROSS JOIN LATERAL (SELECT s.home_team AS team, 'home' AS side UNION ALL SELECT s.away_team, 'away') side
  LEFT JOIN team_form f ON f.team = side.team AND f.game_date < s.game_day
  GROUP BY ALL)
SELECT s.fixture_id, s.game_day, s.home_team, s.away_team,
       h.ema5 AS ema5_home, h.ema10 AS ema10_home, CAST(date_diff('day', h.last_day, s.game_day) AS INTEGER)
       AS rest_days_home, CAST(h.games AS BIGINT) AS games_home,
       a.ema5 AS ema5_away, a.ema10 AS ema10_away, CAST(date_diff('day', a.last_day, s.game_day) AS INTEGER)
       AS rest_days_away, CAST(a.games AS BIGINT) AS games_away
FROM slate s
JOIN side_form h ON h.fixture_id = s.fixture_id AND h.side = 'home'
JOIN side_form a ON a.fixture_id = s.fixture_id AND a.side = 'away'
"""
