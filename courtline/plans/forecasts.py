"""Point forecasts for scheduled fixtures from the teams' form before the game, and their test by season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.ml.least_squares import LinearModel, Moments, moments
from courtline.operators.timeseries import last_before
from courtline.plans.team_form import team_form_from_box
from courtline.session import dataset_root, materialize
from courtline.sources.tables import box_scores, fixtures

FORM = ["ema5", "ema10", "rest_days"]
FEATURES = [*FORM, *[f"opponent_{c}" for c in FORM], "home"]
#: A season is judged only if at least so many rows of earlier seasons were there to fit on.
LEAST_TRAIN_ROWS = 100


def fixture_form(fx: DataFrame, form: DataFrame) -> DataFrame:
    """Fixtures with both teams known, each side's form before the game and its points that day.

    ``home`` and ``away`` are structs of ema5, ema10, rest_days and pts, with nulls where a team has
    no earlier game or no lines that day.
    """
    ids = ["fixture_id", "game_day", "season", "status", "home_team", "away_team"]
    sides = fx.where(F.col("away_team").isNotNull()).select(
        *ids, F.inline(F.array(F.struct(F.lit(1).alias("home"), F.col("home_team").alias("team")),
                               F.struct(F.lit(0).alias("home"), F.col("away_team").alias("team")))))
    days = form.select("team", F.col("game_date").alias("game_day"), "ema5", "ema10", "pts",
                       F.col("game_date").alias("last_day"))
    known = last_before(sides, days, "team", "game_day", ["ema5", "ema10", "last_day"])
    scored = known.join(days.select("team", "game_day", "pts"), ["team", "game_day"], "left")
    side = F.struct("ema5", "ema10", F.datediff("game_day", "last_day").alias("rest_days"), "pts")
    return scored.groupBy(*ids).agg(F.max(F.when(F.col("home") == 1, side)).alias("home"),
                                    F.max(F.when(F.col("home") == 0, side)).alias("away"))


def _features(own: str, other: str, home: int) -> list:
    return ([F.col(own)[c].alias(c) for c in FORM] + [F.col(other)[c].alias(f"opponent_{c}") for c in FORM]
            + [F.lit(home).alias("home")])


def training_sides(games: DataFrame) -> DataFrame:
    """Both sides of each played fixture where both have form and points: season, features and label."""
    complete = [F.col(side)[c].isNotNull() for side in ("home", "away") for c in ("ema5", "pts")]
    played = games.where(F.col("status") == "final")
    for condition in complete:
        played = played.where(condition)
    sides = [F.struct(*_features(own, other, at_home), F.col(own)["pts"].cast("double").alias("label"))
             for own, other, at_home in (("home", "away", 1), ("away", "home", 0))]
    return played.select("season", F.inline(F.array(*sides)))


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(fixture_form(fixtures(spark, data_dir), team_form_from_box(box_scores(spark, data_dir))))


def forecast_games(games: DataFrame, model: LinearModel | None) -> DataFrame:
    """Points of each side of the scheduled fixtures and their sum; nulls without a model or without form."""
    scheduled = games.where(F.col("status") == "scheduled")
    both = F.col("home")["ema5"].isNotNull() & F.col("away")["ema5"].isNotNull()
    out = scheduled
    for own, other, at_home in (("home", "away", 1), ("away", "home", 0)):
        points = F.lit(None).cast("double")
        if model:
            points = F.when(both, model.prediction(dict(zip(FEATURES, _features(own, other, at_home), strict=True))))
        out = out.withColumn(f"{own}_points", points)
    return out.select("fixture_id", "game_day", "home_team", "away_team", "home_points", "away_points",
                      (F.col("home_points") + F.col("away_points")).alias("total_points"))


def forecast_fixture_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both sides' points of every scheduled fixture by least squares on all played ones.

    The model is saved under the dataset's output folder, and the forecasts come from the saved model.
    """
    games = _games(spark, data_dir)
    found = moments(training_sides(games), FEATURES, "label")
    model = None
    if found:
        path = f"{dataset_root(spark, data_dir)}/models/fixture_points"
        found[None].fit(FEATURES).save(spark, path)
        model = LinearModel.load(spark, path)
    return forecast_games(games, model)


def backtest(sides: DataFrame) -> DataFrame:
    """Errors of each season's sides under a model that is fitted on earlier seasons only.

    One pass takes the moments per season; adding them up in order gives every season's model. A second
    pass measures the errors.
    """
    spark = sides.sparkSession
    by_season = moments(sides, FEATURES, "label", by="season")
    fits, earlier = [], Moments(0, None, None)
    for season in sorted(by_season):
        if earlier.rows >= LEAST_TRAIN_ROWS:
            model = earlier.fit(FEATURES)
            fits.append((season, earlier.rows, model.coefficients, model.intercept, float(earlier.means[-1])))
        else:
            fits.append((season, earlier.rows, None, None, None))
        earlier = earlier + by_season[season]
    # One row a season, so Spark sends this table to the rows.
    models = spark.createDataFrame(fits, "season int, train_rows long, coefficients array<double>, "
                                         "intercept double, mean_label double")
    prediction = sum((F.col(f) * F.col("coefficients")[i] for i, f in enumerate(FEATURES)), F.col("intercept"))
    error = F.col("label") - prediction
    errors = sides.join(models, "season").groupBy("season").agg(
        F.max("train_rows").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(error)).alias("mae"),
        F.avg(error * error).alias("mse"), F.var_pop("label").alias("variance"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("mean_label"), F.lit(2)))).alias("mean_rmse"))
    return errors.select("season", "train_rows", "test_rows", "mae", F.sqrt("mse").alias("rmse"),
                         F.when(F.col("variance") > 0, 1 - F.col("mse") / F.col("variance")).alias("r2"), "mean_rmse")


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the fixture forecast season by season, each time fitted on earlier seasons only."""
    return backtest(materialize(training_sides(
        fixture_form(fixtures(spark, data_dir), team_form_from_box(box_scores(spark, data_dir))))))
