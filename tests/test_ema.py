"""Smoothing and rest-day windows on small hand-made series, including nulls and gaps."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtline.functions.ema import ema_adjusted, ema_columns, ema_recursive, frame_rows
from courtline.operators.timeseries import last_n_dates, with_emas, with_rest_days


def _series(spark, values):
    rows = [("t", i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, i int, x double")


def _run(spark, values, span, adjusted):
    w = Window.partitionBy("k").orderBy("i")
    fn = ema_adjusted if adjusted else ema_recursive
    return [r.y for r in _series(spark, values).withColumn("y", fn("x", w, span)).orderBy("i").collect()]


@pytest.mark.parametrize("values,span,adjusted,expected", [
    ([100, 110, 90, 120], 5, True, [100, 106, 98.421053, 107.384615]),
    ([100, 110, 90, 120], 5, False, [100, 103.333333, 98.888889, 105.925926]),
    ([100, 110, 90, 120], 10, True, [100, 105.5, 99.269103, 106.09901]),
    ([100, 110, 90, 120], 10, False, [100, 101.818182, 99.669421, 103.36589]),
    ([None, 10, None, 20], 5, True, [None, 10, 10, 16.923077]),
    ([None, 10, None, 20], 5, False, [None, 10, 10, 14.285714]),
])
def test_known_vectors(spark, values, span, adjusted, expected):
    got = _run(spark, values, span, adjusted)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or g == pytest.approx(e, abs=1e-6)


def test_frame_sizes():
    assert frame_rows(5) == 97 and frame_rows(10) == 196


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 300)), min_size=1, max_size=260))
def test_matches_pandas_ewm(spark, values):
    w = Window.partitionBy("k").orderBy("i")
    df = _series(spark, values)
    cols = ema_columns("x", w, [5, 10], adjusted=True) + ema_columns("x", w, [5, 10], adjusted=False)
    got = df.select("i", *[c.alias(f"c{j}") for j, c in enumerate(cols)]).orderBy("i").collect()
    s = pd.Series([float("nan") if v is None else float(v) for v in values])
    want = [s.ewm(span=5, adjust=True).mean(), s.ewm(span=10, adjust=True).mean(),
            s.ewm(span=5, adjust=False).mean(), s.ewm(span=10, adjust=False).mean()]
    for j, series in enumerate(want):
        for row, e in zip(got, series):
            g = row[f"c{j}"]
            if pd.isna(e):
                assert g is None
            else:
                assert g == pytest.approx(e, rel=1e-9, abs=1e-9)


def test_adjusted_emas_of_long_series_do_not_look_back_from_each_row(spark):
    # Made-up points with gaps, longer than two blocks of running sums.
    values = [None if i % 7 == 3 else (i * 37) % 101 for i in range(500)]
    found = with_emas(_series(spark, values), "k", ["i"], value="x")
    assert "collect_list" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.orderBy("i").collect()
    series = pd.Series([float("nan") if v is None else float(v) for v in values])
    for span in (5, 10):
        assert [r[f"ema{span}"] for r in rows] == pytest.approx(series.ewm(span=span, adjust=True).mean().tolist(), rel=1e-12)
    assert found.columns == ["k", "i", "x", "ema5", "ema10"]


def test_rest_days_and_last_n(spark):
    d = dt.date
    rows = [("BOS", d(2024, 11, 1), 1), ("BOS", d(2024, 11, 3), 2), ("BOS", d(2024, 11, 3), 3),
            ("BOS", d(2024, 11, 8), 4), ("ORL", d(2024, 11, 2), 5)]
    df = spark.createDataFrame(rows, "team string, game_date date, n int")
    out = with_rest_days(df.dropDuplicates(["team", "game_date"]), "team", [F.col("game_date")])
    got = {(r.team, r.game_date): r.rest_days for r in out.collect()}
    assert got == {("BOS", d(2024, 11, 1)): 0, ("BOS", d(2024, 11, 3)): 2, ("BOS", d(2024, 11, 8)): 5,
                   ("ORL", d(2024, 11, 2)): 0}
    kept = last_n_dates(df, "team", n=2).collect()
    assert sorted(r.n for r in kept) == [2, 3, 4, 5]


@pytest.mark.parametrize("halo", [1, 2, 5])
def test_segmented_series_equals_whole_series_window(spark, halo):
    import random
    rng = random.Random(halo)
    rows = [(k, dt.date(2024, 1, 1 + d), i, float(rng.randint(0, 50)))
            for k in ("a", "b") for d in range(6) for i in range(rng.randint(1, 4))]
    df = spark.createDataFrame(rows, "k string, d date, i int, x double")
    whole = Window.partitionBy("k").orderBy(F.col("d").desc(), F.col("i").desc())
    frame = whole.rowsBetween(-halo, 0)
    want = {(r.k, r.d, r.i): (r.s, r.prev) for r in df.select(
        "k", "d", "i", F.sum("x").over(frame).alias("s"), F.lag("d").over(whole).alias("prev")).collect()}
    from courtline.operators.timeseries import segmented_series
    parts, w = segmented_series(df, "k", "d", [F.col("i").desc()], halo)
    got = parts.select("k", "d", "i", "_halo", F.sum("x").over(w.rowsBetween(-halo, 0)).alias("s"),
                       F.lag("d").over(w).alias("prev")).where(~F.col("_halo")).collect()
    assert {(r.k, r.d, r.i): (r.s, r.prev) for r in got} == want
