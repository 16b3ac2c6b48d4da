"""Point forecasts for the players expected in each scheduled fixture; summed, they give each team's total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.flags import home_flag
from courtline.ml.least_squares import LinearModel, moments
from courtline.operators.placement import partitions_for
from courtline.operators.timeseries import last_before
from courtline.plans.player_form import form_after, newest_player_lines
from courtline.session import dataset_root, materialize
from courtline.sources.tables import box_scores, fixtures

FEATURES = ["ema5", "ema10", "rest_days", "home"]


def with_player_features(rows: DataFrame, form: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ema5, ema10 and the days since the player's last score to rows of (player, game_date)."""
    states = form.withColumn("last_day", F.col("game_date"))
    return last_before(rows, states, "player", "game_date", ["ema5", "ema10", "last_day"], partitions).withColumn(
        "rest_days", F.datediff("game_date", "last_day")).drop("last_day")


def expected_players(fx: DataFrame, scored: DataFrame) -> DataFrame:
    """Per side of each scheduled fixture, the players who scored for its team on the team's last day before it.

    ``scored`` holds lines with points. A side without a team, or a team without such a day, gives no rows.
    """
    sides = [F.struct(F.lit(side).alias("side"), F.col(f"{side}_team").alias("team"), F.lit(home).alias("home"))
             for side, home in (("home", 1), ("away", 0))]
    games = fx.where(F.col("status") == "scheduled").select(
        "fixture_id", F.col("game_day").alias("game_date"), F.inline(F.array(*sides))).where(F.col("team").isNotNull())
    days = scored.select("team", "game_date").distinct().withColumn("last_day", F.col("game_date"))
    squads = scored.select("team", F.col("game_date").alias("last_day"), "player").distinct()
    return last_before(games, days, "team", "game_date", ["last_day"]).join(squads, ["team", "last_day"]).drop("last_day")


def forecast_player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each expected player of every scheduled fixture, from the form before the game.

    One least-squares model is fitted on all lines of players with an earlier score. It is saved under the
    dataset's output folder, and the forecasts come from the saved model. ``team_totals`` adds them up.
    """
    lines = newest_player_lines(box_scores(spark, data_dir))
    lines = materialize(lines.select("player", "team", "game_date", "pts", home_flag(lines).alias("home")))
    partitions = partitions_for(lines)
    scored, form = lines.where(F.col("pts").isNotNull()), form_after(lines.repartition(partitions, "player"))
    found = moments(with_player_features(scored, form, partitions).where(F.col("ema5").isNotNull()), FEATURES, "pts")
    points = F.lit(None).cast("double")
    if found:
        path = f"{dataset_root(spark, data_dir)}/models/player_forecast"
        found[None].fit(FEATURES).save(spark, path)
        points = LinearModel.load(spark, path).prediction()
    players = with_player_features(expected_players(fixtures(spark, data_dir), scored), form, partitions)
    return players.select("fixture_id", F.col("game_date").alias("game_day"), "side", "team", "player",
                          points.alias("points"))


def team_totals(forecast: DataFrame) -> DataFrame:
    """Each side's forecast: the sum over its players."""
    return forecast.groupBy("fixture_id", "game_day", "side", "team").agg(F.sum("points").alias("points"))
