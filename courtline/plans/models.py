"""Model jobs: matchup split, scalers, baseline regressors, networks and team-point predictions.

Matchup models use the eight form features (ema5 and ema10 of both sides,
rest days, win flags) and combined points as the label, split by game day
with a seeded hash. Fitted statistics and models are saved under the
dataset's output folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.ml import regressors as R
from courtline.ml.bundle import NetworkBundle
from courtline.ml.features import assemble, with_split
from courtline.ml.metrics import regression_metrics
from courtline.ml.network import COMPACT, DEEP, NetworkSpec, NetworkTrainer, predict
from courtline.ml.scaler import PopulationScaler
from courtline.operators.lines import TEAM_TOTALS
from courtline.operators.aggregates import team_prediction_totals
from courtline.operators.cleaning import numeric_columns
from courtline.operators.profiling import binned_agreement
from courtline.plans.cleaning import CLEAN_BOX_SCORES_SQL, cleaned_box_scores
from courtline.schemas import BOX_SCORES
from courtline.plans.fixtures import fixture_slate_teams
from courtline.plans.matchups import (MATCHUP_FEATURES_SQL, RECENT_FORM_FEATURES_SQL, matchup_features,
                                      matchup_table_from, recent_form_features)
from courtline.plans.player_form import pre_game_recent_form_features
from courtline.session import dataset_root, materialize
from courtline.sources.files import exists
from courtline.sources.tables import box_scores, table_path, teams

KEYS = ["game_date", "team_a", "team_b"]
MATCHUP_FEATURES = ["ema5_a", "ema10_a", "ema5_b", "ema10_b", "rest_days_a", "rest_days_b", "win_a", "win_b"]
FORM_FEATURES = ["ema5_a", "ema10_a", "ema5_b", "ema10_b", "rest_days_a", "rest_days_b", "home_a", "home_b"]


#: What a network is trained on.
ROW = ["features", "label", "split"]


def _models_root(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_root(spark, data_dir)}/models"


# ------------------------------------------------------------------ matchups

def split_matchups(mf: DataFrame, features=MATCHUP_FEATURES, label: str = "total_points") -> DataFrame:
    rows = assemble(mf, features).withColumn("label", F.col(label).cast("double"))
    return with_split(rows, seed=42, test_percent=20).select(*KEYS, "split", "features", "label")


def matchup_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight matchup features and combined-points label, days split 80/20 by a seeded hash."""
    return split_matchups(matchup_features(spark, data_dir))


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def _test(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "test")


def matchup_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each matchup feature over the training rows."""
    split = matchup_train_test_split(spark, data_dir)
    return PopulationScaler(MATCHUP_FEATURES).fit(_train(split)).stats(spark)


def scaled_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matchup row standardised with the training statistics."""
    split = materialize(matchup_train_test_split(spark, data_dir))
    model = PopulationScaler(MATCHUP_FEATURES).fit(_train(split))
    return model.transform(split).select(*KEYS, "split", "scaled", "label")


def refit_form_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the recent-form scaler over all rows and save it in place of the previous one."""
    rows = assemble(recent_form_features(spark, data_dir), FORM_FEATURES)
    model = PopulationScaler(FORM_FEATURES).fit(rows)
    path = f"{_models_root(spark, data_dir)}/form_scaler"
    model.save(spark, path)
    return spark.read.parquet(path)


def _fit_linear(spark: SparkSession, data_dir: str):
    split = materialize(matchup_train_test_split(spark, data_dir))
    model = R.fit(R.least_squares(), _train(split))
    return split, model


def linear_total_points_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares intercept and coefficients of combined points on the eight features."""
    _, model = _fit_linear(spark, data_dir)
    rows = [("intercept", float(model.intercept))]
    rows += [(f, float(c)) for f, c in zip(MATCHUP_FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def linear_model_scored_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out matchups scored by the least-squares model, which is saved and reloaded first."""
    split, model = _fit_linear(spark, data_dir)
    path = f"{_models_root(spark, data_dir)}/linear_total_points"
    model.write().overwrite().save(path)
    reloaded = R.MODEL_CLASSES["linear"].load(path)
    return R.score(reloaded, _test(split)).select(*KEYS, "label", "prediction")


def linear_model_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R^2 of the least-squares model on the held-out matchups."""
    return regression_metrics(linear_model_scored_matchups(spark, data_dir), "linear")


def predicted_vs_actual_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out least-squares predictions against actual combined points, binned by 10 points."""
    return binned_agreement(linear_model_scored_matchups(spark, data_dir), "label", "prediction", 10.0)


def _scored_trees(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    split = materialize(matchup_train_test_split(spark, data_dir))
    model = R.fit(estimator, _train(split))
    return R.score(model, _test(split)).select(*KEYS, "label", "prediction")


def forest_total_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out matchups scored by a 100-tree random forest (seed 42, every feature per split)."""
    return _scored_trees(spark, data_dir, R.random_forest())


def boosted_total_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out matchups scored by 100 rounds of depth-4 boosted trees at learning rate 0.1."""
    return _scored_trees(spark, data_dir, R.boosted_trees())


def compare_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares, forest and boosting fitted on one split; held-out errors ranked by RMSE."""
    split = materialize(matchup_train_test_split(spark, data_dir))
    train, test = _train(split), _test(split)
    tables = []
    for name, estimator in (("linear", R.least_squares()), ("forest", R.random_forest()),
                            ("boosted", R.boosted_trees())):
        model = R.fit(estimator, train)
        scored = R.score(model, test)
        tables.append(regression_metrics(scored, name))
    metrics = tables[0].unionByName(tables[1]).unionByName(tables[2])
    # Three rows: ranking them in one window partition is free.
    return metrics.withColumn("rank", F.rank().over(Window.orderBy("rmse")).cast("int"))


# ------------------------------------------------------------------ networks

def player_feature_names(spark: SparkSession, data_dir: str) -> list[str]:
    schema = spark.read.parquet(table_path(data_dir, "box_scores")).schema
    return [f.name for f in numeric_columns(schema, exclude=("row_index", "pts"))]


def player_points_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler of the player-points features over all cleaned lines (fitted before the split)."""
    names = player_feature_names(spark, data_dir)
    model = PopulationScaler(names).fit(assemble(cleaned_box_scores(box_scores(spark, data_dir)), names))
    path = f"{_models_root(spark, data_dir)}/player_points_scaler"
    model.save(spark, path)
    return spark.read.parquet(path)


@dataclass(frozen=True)
class NetworkJob:
    """A network that is trained on a table's rows: its name, shape, and (rows, feature names) by data folder.

    Rows carry an array ``features``, a ``label`` and a ``split`` of train, stop or test. Test rows take no part in
    scaling, fitting or the decision to stop.
    """

    name: str
    shape: dict
    rows: Callable[[SparkSession, str], tuple[DataFrame, list[str]]]


def cleaned_player_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines without the totals of a team, which repeat what its players scored."""
    return cleaned_box_scores(box_scores(spark, data_dir)).where(F.col("player") != TEAM_TOTALS)


def _labelled(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    rows = assemble(rows, features).withColumn("label", F.col(label).cast("double"))
    return with_split(rows, seed=42, test_percent=20, stop_percent=10)


def player_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Player lines with their numeric columns as features and points as label."""
    names = player_feature_names(spark, data_dir)
    return _labelled(cleaned_player_lines(spark, data_dir), names, "pts"), names


def matchup_rows(spark: SparkSession, data_dir: str, label: str = "total_points") -> tuple[DataFrame, list[str]]:
    """Matchups whose features stop before the game; ``label`` is any column of the day's matchup table."""
    form = pre_game_recent_form_features(spark, data_dir)
    if label not in form.columns:
        day = matchup_table_from(box_scores(spark, data_dir), teams(spark, data_dir))
        form = form.join(day.select(*KEYS, label), KEYS)
    return _labelled(form.dropna(subset=FORM_FEATURES), FORM_FEATURES, label), FORM_FEATURES


PLAYER_NETWORK = NetworkJob("player_points_network", DEEP, player_rows)
MATCHUP_NETWORK = NetworkJob("matchup_points_network", COMPACT, matchup_rows)


def rows_fingerprint(rows: DataFrame, names: list[str]) -> DataFrame:
    """Count and sum of hashes of the training rows, in one row; their order does not matter."""
    hashed = F.xxhash64(F.lit(",".join(names)), "features", "label", "split").cast("decimal(38,0)")
    return rows.agg(F.count("*").alias("row_count"), F.sum(hashed).cast("string").alias("hash_sum"))


def history_table(spark: SparkSession, history) -> DataFrame:
    rows = [(e, tl, vl, e == history.best_epoch) for e, tl, vl in history.epochs]
    return spark.createDataFrame(rows, "epoch int, train_loss double, val_loss double, best boolean")


def train_network(spark: SparkSession, rows: DataFrame, names: list[str], shape: dict, path: str,
                  max_epochs: int = 300, patience: int = 15) -> None:
    """Train on the rows split as 'train', stop by those split as 'stop', and save everything under ``path``.

    The rows are read several times, so callers store those that take work to derive.
    """
    rows = rows.select(*ROW)
    scaler = PopulationScaler(names).fit(_train(rows))
    scaled = scaler.transform(rows)
    spec = NetworkSpec(inputs=len(names), **shape)
    params, history = NetworkTrainer(spec, max_epochs=max_epochs, patience=patience,
                                      order_cols=("features", "label")).fit(
        _train(scaled), scaled.where(F.col("split") == "stop"))
    NetworkBundle(scaler, spec, params).save(spark, path)
    history_table(spark, history).coalesce(1).write.mode("overwrite").parquet(f"{path}/history")
    # Written last: it vouches for the parts before it.
    rows_fingerprint(rows, names).coalesce(1).write.mode("overwrite").parquet(f"{path}/trained_on")


def current_network(spark: SparkSession, data_dir: str, job: NetworkJob,
                    stored: tuple[DataFrame, list[str]] | None = None) -> str:
    """Path of the job's network for the present rows; it is trained if none or one of other rows is saved.

    ``stored`` are the job's rows and feature names, if the caller has materialized them.
    """
    path = f"{_models_root(spark, data_dir)}/{job.name}"
    rows, names = stored or job.rows(spark, data_dir)
    if exists(spark, f"{path}/trained_on/_SUCCESS"):
        if spark.read.parquet(f"{path}/trained_on").first() == rows_fingerprint(rows, names).first():
            return path
    train_network(spark, rows if stored else materialize(rows.select(*ROW)), names, job.shape, path)
    return path


def _score_test_rows(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    bundle = NetworkBundle.load(spark, path)
    return predict(bundle.scaler.transform(_test(rows)), bundle.params, bundle.spec)


def _network_result(spark: SparkSession, name: str, rows: DataFrame, path: str) -> DataFrame:
    """One row: errors on the held-out rows, epochs, the best of them, and where the network is."""
    epochs, best = spark.read.parquet(f"{path}/history").agg(
        F.count("*"), F.max(F.when(F.col("best"), F.col("epoch")))).first()
    return regression_metrics(_score_test_rows(spark, rows, path), name).select(
        "*", F.lit(epochs).cast("int").alias("epochs"), F.lit(best).alias("best_epoch"), F.lit(path).alias("bundle"))


def train_player_points_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the deep player-points network; one row of held-out metrics and training facts."""
    path = f"{_models_root(spark, data_dir)}/{PLAYER_NETWORK.name}"
    rows, names = player_rows(spark, data_dir)
    rows = materialize(rows.select(*ROW))
    train_network(spark, rows, names, DEEP, path)
    return _network_result(spark, PLAYER_NETWORK.name, rows, path)


def train_matchup_points_network(spark: SparkSession, data_dir: str, label: str = "total_points") -> DataFrame:
    """Train and save the compact network for a label of the caller's choice; held-out metrics."""
    name = MATCHUP_NETWORK.name if label == "total_points" else f"{MATCHUP_NETWORK.name}_{label}"
    path = f"{_models_root(spark, data_dir)}/{name}"
    rows, names = matchup_rows(spark, data_dir, label)
    rows = materialize(rows.select(*ROW))
    train_network(spark, rows, names, COMPACT, path)
    return _network_result(spark, name, rows, path)


def network_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch training and validation loss of the player-points network; the best epoch flagged.

    The history is saved with the network bundle; it is read from there when
    the bundle was trained on the present rows, else the network is trained first.
    """
    return spark.read.parquet(f"{current_network(spark, data_dir, PLAYER_NETWORK)}/history")


def network_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows of both networks with the actual value and the prediction."""
    parts = []
    for job, name, sides in ((PLAYER_NETWORK, "player", ("player", "team")),
                             (MATCHUP_NETWORK, "matchup", ("team_a", "team_b"))):
        rows, names = job.rows(spark, data_dir)
        rows = materialize(rows.select(F.lit(name).alias("network"), "game_date", F.col(sides[0]).alias("side_a"),
                                       F.col(sides[1]).alias("side_b"), *ROW))
        parts.append(_score_test_rows(spark, rows, current_network(spark, data_dir, job, (rows, names))))
    return parts[0].unionByName(parts[1]).select("network", "game_date", "side_a", "side_b", "label", "prediction")


def network_agreement(predictions: DataFrame) -> DataFrame:
    """Held-out predictions of each network against actual values, binned by 10 points."""
    return binned_agreement(predictions, "label", "prediction", 10.0, by=("network",))


def score_lines(lines: DataFrame, bundle: NetworkBundle) -> DataFrame:
    """Align lines to the bundle's features, scale and score them."""
    missing = [f for f in bundle.features if f not in lines.columns]
    if missing:
        raise ValueError(f"lines lack the bundle's features: {missing}")
    rows = assemble(lines, bundle.features)
    return predict(bundle.scaler.transform(rows), bundle.params, bundle.spec)


def predict_team_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cleaned lines of the teams on the last scheduled day; total predictions per team.

    Uses the saved player-points bundle, training it first when none exists for the present rows.
    """
    bundle = NetworkBundle.load(spark, current_network(spark, data_dir, PLAYER_NETWORK))
    slate = fixture_slate_teams(spark, data_dir).select("team").distinct()
    lines = cleaned_player_lines(spark, data_dir).join(slate, "team", "left_semi")
    return team_prediction_totals(score_lines(lines, bundle))


def predict_points_of(spark: SparkSession, data_dir: str, codes: Sequence[str]) -> DataFrame:
    """Predicted and actual points per game day of the teams in ``codes``; a team without lines gives no row.

    ``team_prediction_totals`` adds the days up.
    """
    bundle = NetworkBundle.load(spark, current_network(spark, data_dir, PLAYER_NETWORK))
    lines = cleaned_player_lines(spark, data_dir).where(F.col("team").isin(*codes))
    return score_lines(lines, bundle).groupBy("team", "game_date").agg(
        F.count("*").alias("lines"), F.sum("pts").alias("actual_points"), F.sum("prediction").alias("predicted_points"))


def predict_points_for_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per game day of the three teams that come first in the alphabet."""
    first = teams(spark, data_dir).select("abbreviation").distinct().orderBy("abbreviation").limit(3)
    return predict_points_of(spark, data_dir, [r.abbreviation for r in first.collect()])


# ------------------------------------------------------------ reference SQL

def _features_list(names) -> str:
    return "[" + ", ".join(f"CAST({n} AS DOUBLE)" for n in names) + "]"


_SPLIT_CTE = ("mf AS (" + MATCHUP_FEATURES_SQL + """),
split AS (
  SELECT game_date, team_a, team_b,
         CASE WHEN CAST('0x' || substr(md5('42|' || strftime(game_date, '%Y-%m-%d')), 1, 8) AS BIGINT) % 100 < 20
              THEN 'test' ELSE 'train' END AS split,
         """ + _features_list(MATCHUP_FEATURES) + """ AS features, CAST(total_points AS DOUBLE) AS label
  FROM mf)
""")

MATCHUP_TRAIN_TEST_SPLIT_SQL = "WITH " + _SPLIT_CTE + "SELECT * FROM split"


def _stats_sql(source: str, names, array: str = "features", where: str = "") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS feature, {i} AS position, AVG({array}[{i + 1}]) AS mean, "
        f"CASE WHEN stddev_pop({array}[{i + 1}]) = 0 OR stddev_pop({array}[{i + 1}]) IS NULL THEN 1.0 "
        f"ELSE stddev_pop({array}[{i + 1}]) END AS scale FROM {source} {where}"
        for i, n in enumerate(names))


MATCHUP_FEATURE_SCALER_SQL = "WITH " + _SPLIT_CTE + _stats_sql("split", MATCHUP_FEATURES, where="WHERE split = 'train'")

SCALED_MATCHUP_FEATURES_SQL = "WITH " + _SPLIT_CTE + ", stats AS (" + _stats_sql(
    "split", MATCHUP_FEATURES, where="WHERE split = 'train'") + """)
SELECT game_date, team_a, team_b, split, [""" + ", ".join(
    f"(features[{i + 1}] - (SELECT mean FROM stats WHERE position = {i})) / "
    f"(SELECT scale FROM stats WHERE position = {i})" for i in range(len(MATCHUP_FEATURES))) + """] AS scaled,
       label
FROM split
"""

REFIT_FORM_SCALER_SQL = ("WITH rf AS (" + RECENT_FORM_FEATURES_SQL
                         + "), rows_ AS (SELECT " + _features_list(FORM_FEATURES) + " AS features FROM rf)\n"
                         + _stats_sql("rows_", FORM_FEATURES))


def _player_scaler_sql() -> str:
    names = [f.name for f in numeric_columns(BOX_SCORES, exclude=("row_index", "pts"))]
    return ("WITH cleaned AS (" + CLEAN_BOX_SCORES_SQL + "), rows_ AS (SELECT " + _features_list(names)
            + " AS features FROM cleaned)\n" + _stats_sql("rows_", names))


PLAYER_POINTS_SCALER_SQL = _player_scaler_sql()
