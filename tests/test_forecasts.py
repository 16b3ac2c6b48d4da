"""Fixture forecasts and their backtest against brute-force lookups and NumPy fits."""

from __future__ import annotations

import bisect
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.ml.least_squares import LinearModel, moments
from courtline.operators.timeseries import last_before
from courtline.plans import forecasts
from courtline.plans.team_form import team_points_ema_adjusted
from courtline.sources.tables import fixtures


@pytest.fixture(scope="module")
def sides(spark, sf001):
    """All fixtures with form and points per side, looked up one by one."""
    form = defaultdict(list)
    for r in team_points_ema_adjusted(spark, sf001).orderBy("game_date").collect():
        form[r.team].append((r.game_date, r.ema5, r.ema10, r.pts))

    def known(team, day):
        days = [x[0] for x in form[team]]
        at = bisect.bisect_left(days, day)
        pts = form[team][at][3] if at < len(days) and days[at] == day else None
        return (*form[team][at - 1][1:3], (day - days[at - 1]).days, pts) if at else (None, None, None, pts)

    return [(r, known(r.home_team, r.game_day), known(r.away_team, r.game_day))
            for r in fixtures(spark, sf001).where("away_team is not null").collect()]


def training(sides):
    rows = []
    for r, home, away in sides:
        if r.status == "final" and None not in (home[0], away[0], home[3], away[3]):
            rows += [(r.season, [*home[:3], *away[:3], 1], home[3]), (r.season, [*away[:3], *home[:3], 0], away[3])]
    return rows


def fitted(rows):
    x = np.array([[1.0, *features] for _, features, _ in rows])
    return np.linalg.lstsq(x, np.array([float(label) for *_, label in rows]), rcond=None)[0]


def test_forecast_equals_brute_force(spark, sf001, sides):
    beta = fitted(training(sides))
    want = {}
    for r, home, away in sides:
        if r.status == "scheduled":
            both = home[0] is not None and away[0] is not None
            want[r.fixture_id] = both and (beta @ [1, *home[:3], *away[:3], 1], beta @ [1, *away[:3], *home[:3], 0])
    got = forecasts.forecast_fixture_points(spark, sf001).collect()
    assert len(got) == len(want) > 0
    for r in got:
        if want[r.fixture_id]:
            assert (r.home_points, r.away_points) == pytest.approx(want[r.fixture_id], rel=1e-6)
            assert r.total_points == pytest.approx(sum(want[r.fixture_id]), rel=1e-6)
        else:
            assert r.home_points is r.away_points is r.total_points is None


def test_backtest_equals_separate_fits_and_ignores_later_seasons(spark, sf001, sides):
    rows = training(sides)
    got = {r.season: r for r in forecasts.season_backtest(spark, sf001).collect()}
    assert sorted(got) == sorted({season for season, *_ in rows})
    judged = 0
    for season, r in got.items():
        train, test = [x for x in rows if x[0] < season], [x for x in rows if x[0] == season]
        assert (r.train_rows, r.test_rows) == (len(train), len(test))
        if len(train) < 100:
            assert r.mae is r.rmse is r.r2 is r.mean_rmse is None
            continue
        judged += 1
        label = np.array([x[2] for x in test], float)
        error = label - np.array([[1.0, *x[1]] for x in test]) @ fitted(train)
        mean = np.mean([x[2] for x in train])
        assert [r.mae, r.rmse, r.r2, r.mean_rmse] == pytest.approx(
            [np.abs(error).mean(), np.sqrt((error ** 2).mean()), 1 - (error ** 2).mean() / label.var(),
             np.sqrt(((label - mean) ** 2).mean())], rel=1e-6)
    assert judged > 3
    middle = sorted(got)[len(got) // 2]
    schema = "season int, " + ", ".join(f"{f} double" for f in forecasts.FEATURES) + ", label double"
    table = [(s, *map(float, x), float(y) if s <= middle else 1000.0) for s, x, y in rows]
    changed = {r.season: r for r in forecasts.backtest(spark.createDataFrame(table, schema)).collect()}
    assert changed[middle].rmse == pytest.approx(got[middle].rmse, rel=1e-9)
    assert changed[middle + 1].rmse != pytest.approx(got[middle + 1].rmse, rel=1e-3)


def test_moments_of_collinear_features_and_saved_model(spark, scratch):
    df = spark.range(50).select(F.col("id").cast("double").alias("a"), (2.0 * F.col("id")).alias("b"),
                                F.lit(1.0).alias("c"), (3.0 * F.col("id") + 4).alias("y"))
    model = moments(df, ["a", "b", "c"], "y")[None].fit(["a", "b", "c"])
    model.save(spark, f"{scratch}/linear")
    assert LinearModel.load(spark, f"{scratch}/linear") == model
    worst = df.agg(F.max(F.abs(model.prediction() - F.col("y")))).first()[0]
    assert worst < 1e-9
    assert moments(df.where("a < 0"), ["a"], "y") == {}


def test_last_before_skips_the_same_day(spark):
    states = spark.createDataFrame([("x", 1, 10), ("x", 3, 30), ("y", 2, 20)], "k string, d int, v int")
    points = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3), ("x", 4), ("x", 4), ("z", 9)], "k string, d int")
    got = sorted(last_before(points, states, "k", "d", ["v"]).collect(), key=str)
    assert [(r.k, r.d, r.v) for r in got] == [
        ("x", 1, None), ("x", 2, 10), ("x", 3, 10), ("x", 4, 30), ("x", 4, 30), ("z", 9, None)]
