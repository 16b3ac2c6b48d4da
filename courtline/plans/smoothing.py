"""Which smoothing span best forecasts the next points of teams and of players."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.ema import decay
from courtline.operators.aggregates import team_game_stats
from courtline.operators.lines import team_game_lines
from courtline.plans import sql_common
from courtline.plans.player_form import daily_scores, newest_player_lines
from courtline.plans.quality import LATEST_BOX_SCORE_LINES_SQL
from courtline.sources.tables import box_scores

SPANS = range(2, 31)


def forecast_errors(series: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Errors of forecasting each value by the adjusted average of all earlier ones, per kind and span.

    ``series`` has kind, name, day and value, with one value a day at most. A series is thus no longer than the
    calendar, and one pass over it keeps two running sums per span instead of looking back from every value.
    """
    whole = series.groupBy("kind", "name").agg(F.array_sort(F.collect_list(F.struct(
        "day", F.col("value").cast("double").alias("value")))).alias("days")).where(F.size("days") > 1)
    per_span = whole.withColumn("rate", F.explode(F.array(*[
        F.struct(F.lit(s).alias("span"), F.lit(decay(s)).alias("r")) for s in spans])))
    r = F.col("rate.r")

    def step(sums, day):
        error = day["value"] - sums["total"] / sums["weight"]
        return F.struct((r * (sums["total"] + day["value"])).alias("total"), (r * (sums["weight"] + 1)).alias("weight"),
                        (sums["off"] + F.abs(error)).alias("off"), (sums["squares"] + error * error).alias("squares"))

    start = F.struct((r * F.col("days")[0]["value"]).alias("total"), r.alias("weight"),
                     F.lit(0.0).alias("off"), F.lit(0.0).alias("squares"))
    sums = F.aggregate(F.slice("days", F.lit(2), F.size("days") - 1), start, step)
    found = per_span.select("kind", "rate.span", (F.size("days") - 1).alias("rows"), sums.alias("sums"))
    rows = F.sum("rows")
    return found.groupBy("kind", "span").agg(
        rows.alias("rows"), (F.sum("sums.off") / rows).alias("mae"), F.sqrt(F.sum("sums.squares") / rows).alias("rmse"))


def points_series(box: DataFrame) -> DataFrame:
    """Points per game of every team, and per day of every player."""
    teams = team_game_stats(team_game_lines(box)).select(
        F.lit("team").alias("kind"), F.col("team").alias("name"), F.col("game_date").alias("day"),
        F.col("pts").alias("value"))
    players = daily_scores(newest_player_lines(box)).select(F.lit("player"), "player", "game_date", "score")
    return teams.union(players)


def smoothing_span_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast errors of each smoothing span from 2 to 30, for teams and for players."""
    return forecast_errors(points_series(box_scores(spark, data_dir))).withColumnRenamed("kind", "series")


SMOOTHING_SPAN_BACKTEST_SQL = "WITH newest AS (" + LATEST_BOX_SCORE_LINES_SQL + "), " + sql_common.TEAM_STATS + """,
points AS (
  SELECT 'team' AS series, team AS name, game_date, pts AS x FROM team_stats
  UNION ALL
  SELECT 'player', player, game_date, SUM(pts) FROM newest
  WHERE player <> 'Team Totals' AND game_date < DATE '2025-06-01' GROUP BY ALL HAVING SUM(pts) IS NOT NULL),
numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY series, name ORDER BY game_date) AS k FROM points),
spans AS (SELECT CAST(unnest(range(2, 31)) AS INTEGER) AS span),
forecasts AS (
  SELECT t.series, t.name, t.k, span, t.x,
         SUM(POW(1 - 2.0 / (span + 1), t.k - e.k) * e.x) / SUM(POW(1 - 2.0 / (span + 1), t.k - e.k)) AS f
  FROM numbered t JOIN numbered e ON e.series = t.series AND e.name = t.name AND e.k < t.k CROSS JOIN spans
  GROUP BY ALL)
SELECT series, span, COUNT(*) AS rows, AVG(ABS(x - f)) AS mae, SQRT(AVG((x - f) * (x - f))) AS rmse
FROM forecasts GROUP BY series, span
"""
