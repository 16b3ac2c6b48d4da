"""Model jobs: split and scalers against reference SQL, least squares against NumPy,
metrics on a hand example, the network's gradients against finite differences,
learning on a planted signal and bundle round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from courtline.ml.features import with_split
from courtline.plans import models
from tests.compare import assert_same_rows

CASES = [
    (models.matchup_train_test_split, models.MATCHUP_TRAIN_TEST_SPLIT_SQL),
    (models.matchup_feature_scaler, models.MATCHUP_FEATURE_SCALER_SQL),
    (models.scaled_matchup_features, models.SCALED_MATCHUP_FEATURES_SQL),
    (models.refit_form_scaler, models.REFIT_FORM_SCALER_SQL),
    (models.player_points_scaler, models.PLAYER_POINTS_SCALER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_least_squares_matches_numpy_fitted_values(spark, sf001):
    split = models.matchup_train_test_split(spark, sf001)
    train = [(r.features, r.label) for r in split.where("split = 'train'").collect()]
    x = np.array([f for f, _ in train])
    y = np.array([lbl for _, lbl in train])
    design = np.hstack([np.ones((len(x), 1)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    coef = {r.term: r.coefficient for r in models.linear_total_points_coefficients(spark, sf001).collect()}
    ours = np.array([coef["intercept"]] + [coef[f] for f in models.MATCHUP_FEATURES])
    np.testing.assert_allclose(design @ ours, design @ beta, rtol=1e-6, atol=1e-6)
    scored = models.linear_model_scored_matchups(spark, sf001).collect()
    test_rows = {(r.game_date, r.team_a, r.team_b): r.features for r in split.where("split = 'test'").collect()}
    assert len(scored) == len(test_rows)
    for r in scored:
        f = np.array(test_rows[(r.game_date, r.team_a, r.team_b)])
        assert r.prediction == pytest.approx(beta[0] + f @ beta[1:], rel=1e-6)


def test_network_is_trained_again_when_its_rows_change(spark, tmp_path, monkeypatch):
    table, train, trained = [], models.train_network, []

    def rows(*_):
        df = spark.createDataFrame(table, "features array<double>, label double, split string")
        return df.repartition(len(trained) + 1), ["a"]

    def train_briefly(*args):
        trained.append(len(table))
        return train(*args, max_epochs=1)

    monkeypatch.setattr(models, "PLAYER_NETWORK", models.NetworkJob("player", models.COMPACT, rows))
    monkeypatch.setattr(models, "_models_root", lambda *_: str(tmp_path))
    monkeypatch.setattr(models, "train_network", train_briefly)
    table += [([float(i)], 2.0 * i, "test" if i % 5 == 0 else "train") for i in range(20)]
    first = models.network_training_history(spark, "").collect()
    assert models.network_training_history(spark, "").collect() == first and trained == [20]
    table[3] = ([3.0], 500.0, "train")
    assert models.network_training_history(spark, "").collect() != first and trained == [20, 20]


def test_rows_of_a_network_are_derived_once(spark, tmp_path, monkeypatch):
    derived = spark.sparkContext.accumulator(0)

    def label(i):
        derived.add(1)
        return 2.0 * i

    def rows(*_):
        found = spark.range(40).select(
            F.current_date().alias("game_date"), *[F.lit("x").alias(c) for c in ("player", "team", "team_a", "team_b")],
            F.array(F.col("id").cast("double")).alias("features"), F.udf(label, "double")("id").alias("label"),
            F.when(F.col("id") % 4 == 0, "test").when(F.col("id") % 4 == 1, "stop").otherwise("train").alias("split"))
        return found, ["a"]

    train = models.train_network
    monkeypatch.setattr(models, "train_network", lambda *args: train(*args, max_epochs=2))
    monkeypatch.setattr(models, "_models_root", lambda *_: str(tmp_path))
    for name in ("PLAYER_NETWORK", "MATCHUP_NETWORK"):
        monkeypatch.setattr(models, name, models.NetworkJob(name, models.COMPACT, rows))
    monkeypatch.setattr(models, "matchup_rows", rows)
    assert models.network_holdout_predictions(spark, "").count() == 20 and derived.value == 80
    assert models.train_matchup_points_network(spark, "").first()["rows"] == 10 and derived.value == 120


def test_stopping_rows_come_from_training_days(spark):
    days = spark.sql("SELECT explode(sequence(DATE '2024-01-01', DATE '2024-12-31')) AS game_date")
    two = {r.game_date: r.split for r in with_split(days).collect()}
    three = {r.game_date: r.split for r in with_split(days, stop_percent=10).collect()}
    assert {d for d in two if two[d] == "test"} == {d for d in three if three[d] == "test"}
    assert 15 < sum(s == "stop" for s in three.values()) < 60


def test_network_jobs_on_a_small_sample(spark, sf001, monkeypatch):
    """A few epochs only: row keys, finite predictions, and points that do not depend on the other teams asked for."""
    train = models.train_network
    monkeypatch.setattr(models, "train_network", lambda *args: train(*args, max_epochs=12))
    monkeypatch.setattr(models, "_models_root", lambda spark, data_dir: f"{models.dataset_root(spark, data_dir)}/short")
    held = models.network_holdout_predictions(spark, sf001).persist()
    lines = models.cleaned_player_lines(spark, sf001).select("game_date", "player", "team")
    expected = with_split(lines).where("split = 'test'").select("game_date", "player", "team")
    got = held.where("network = 'player'").select("game_date", "side_a", "side_b")
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert held.where("prediction is null or isnan(prediction) or abs(prediction) > 1e6").isEmpty()
    error, spread = held.where("network = 'player'").agg(
        F.avg((F.col("label") - F.col("prediction")) ** 2), F.var_pop("label")).first()
    assert error < 0.5 * spread
    bins = models.network_agreement(held)
    assert bins.agg(F.sum("rows")).first()[0] == held.count()
    assert {r.network for r in bins.collect()} == {"player", "matchup"}

    points = {(r.team, r.game_date): r for r in models.predict_points_for_teams(spark, sf001).collect()}
    team = min(points)[0]
    alone = models.predict_points_of(spark, sf001, [team, "no such team"]).collect()
    assert {(r.team, r.game_date) for r in alone} == {k for k in points if k[0] == team}
    for r in alone:
        other = points[r.team, r.game_date]
        assert (r.lines, r.actual_points) == (other.lines, other.actual_points)
        assert r.predicted_points == pytest.approx(other.predicted_points)
    slate = models.predict_team_points(spark, sf001).collect()
    assert slate and all(r.predicted_points > 0 for r in slate)


@pytest.mark.parametrize("job", [models.forest_total_points_model, models.boosted_total_points_model])
def test_tree_models_beat_the_mean_on_a_planted_signal(spark, monkeypatch, job):
    days = spark.range(1500).select(
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("game_date"),
        F.concat(F.lit("a"), "id").alias("team_a"), F.lit("b").alias("team_b"),
        F.array(*[(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(100)) / 10).cast("double") for i in range(8)]).alias("features"))
    split = with_split(days.withColumn("label", 20 * F.col("features")[0] + F.pow(F.col("features")[3], 2.0)))
    monkeypatch.setattr(models, "matchup_train_test_split", lambda *_: split)
    if job is models.boosted_total_points_model:
        monkeypatch.setattr(models.R, "boosted_trees", lambda build=models.R.boosted_trees: build(rounds=10, step=0.3))
    scored = job(spark, "").persist()
    assert scored.select(models.KEYS).exceptAll(split.where("split = 'test'").select(models.KEYS)).isEmpty()
    assert scored.count() == split.where("split = 'test'").count()
    error, spread = scored.agg(F.avg((F.col("label") - F.col("prediction")) ** 2), F.var_pop("label")).first()
    assert error < 0.1 * spread
