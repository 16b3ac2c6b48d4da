"""Team ratings against a NumPy fit, span backtests and the games of box-score lines against reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators.lines import player_lines
from courtline.plans import game_links, ratings, smoothing
from courtline.schemas import BOX_SCORES
from tests.compare import assert_same_rows
from tests.conftest import data_root

JOBS = [(game_links.link_box_scores_to_fixtures, game_links.LINK_BOX_SCORES_TO_FIXTURES_SQL),
        (smoothing.smoothing_span_backtest, smoothing.SMOOTHING_SPAN_BACKTEST_SQL)]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_match_reference_sql(spark, job, sql, sample):
    folder = os.path.join(data_root(), sample)
    if not os.path.isdir(folder):
        pytest.skip("no such sample")
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


def test_lines_find_their_game_without_date_or_team(spark):
    day = dt.date(2024, 11, 1)
    fx = spark.createDataFrame(
        [(1, day, "BOS", "ORL", "final"), (2, dt.date(2024, 11, 5), "BOS", "ORL", "final"),
         (3, dt.date(2024, 11, 3), "MIL", None, "final"), (4, day, "XXX", "YYY", "postponed")],
        "fixture_id long, game_day date, home_team string, away_team string, status string")
    cases = [  # team, opponent, day, result; fixture, side, link
        ("bos ", "ORL", "2024-11-01", "W 9-8", 1, "home", "direct"),
        (None, "BOS", "2024-11-01", "L 8-9", 1, "away", "direct"),
        ("BOS", "ORL", None, "w 9-8", 1, "home", "inferred"),
        ("BOS", "ORL", "TBD", "W 7-6", None, None, "none"),
        ("BOS", "ORL", None, None, None, None, "none"),
        ("XXX", "YYY", "2024-11-01", "W 1-0", None, None, "none"),
        ("MIL", "CHI", "2024-11-03", "W 1-0", 3, "home", "direct"),
        (None, None, None, "W 9-8", None, None, "none"),
        (None, None, "2024-11-01", "W 9-8", None, None, "none"),
        ("BOS", "MIL", "2024-11-05", "W 9-8", None, None, "none"),
    ]
    rows = [tuple({"row_index": i, "team": c[0], "opp": c[1], "game_date": c[2], "result": c[3]}.get(n)
                  for n in BOX_SCORES.fieldNames()) for i, c in enumerate(cases)]
    got = game_links.link_lines(spark.createDataFrame(rows, BOX_SCORES), fx).orderBy("row_index").collect()
    assert [(r.fixture_id, r.side, r.link) for r in got] == [c[4:] for c in cases]


def test_span_errors_of_a_known_series(spark):
    days = [("team", "a", dt.date(2024, 1, i + 1), x) for i, x in enumerate([100, 110, 90])]
    df = spark.createDataFrame([*days, ("player", "b", days[0][2], 5)], "kind string, name string, day date, value long")
    [row] = smoothing.forecast_errors(df, [5]).collect()
    assert (row.kind, row.span, row.rows, row.mae) == ("team", 5, 2, pytest.approx(13))
    assert row.rmse == pytest.approx(13.341664, abs=1e-6)


def solved(sides):
    """Ratings of one season by a dense fit."""
    names = sorted({s.team for s in sides})
    at, n = {t: i for i, t in enumerate(names)}, len(names)
    x = np.zeros((len(sides), 2 + 2 * n))
    for row, s in zip(x, sides, strict=True):
        row[:2] = 1, s.home
        row[2 + at[s.team]] += 1
        row[2 + n + at[s.opponent]] -= 1
    penalty = np.diag([0.0, 0.0] + [1.0] * (2 * n))
    beta = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([s.scored for s in sides]))
    return {t: (beta[2 + i], beta[2 + n + i]) for t, i in at.items()}


def test_ratings_equal_a_dense_fit(spark, sf001):
    stats = ratings.team_game_stats(player_lines(ratings.box_scores(spark, sf001)))
    sides = ratings.scored_sides(ratings.fixtures(spark, sf001), stats).cache()
    got = ratings.rate_teams(sides).collect()
    rows, want = sides.collect(), {}
    for season in {r.season for r in rows}:
        want |= {(season, t): v for t, v in solved([r for r in rows if r.season == season]).items()}
    assert {(r.season, r.team) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert (r.offence, r.defence) == pytest.approx(want[r.season, r.team], abs=1e-4)
        assert r.rating == pytest.approx(r.offence + r.defence)
    assert sum(r.games for r in got) == len(rows)


def test_ratings_ignore_a_shift_of_all_points(spark):
    # Made-up results of two leagues that never meet.
    sides = []
    for a, b, x, y in [("a", "b", 100, 90), ("b", "c", 95, 99), ("c", "a", 80, 110), ("d", "e", 70, 71)]:
        sides += [(2020, a, b, 1, float(x), float(y)), (2020, b, a, 0, float(y), float(x))]
    df = spark.createDataFrame(sides, "season int, team string, opponent string, home int, scored double, allowed double")
    base = {r.team: r.rating for r in ratings.rate_teams(df).collect()}
    more = df.withColumns({c: F.col(c) + 50 for c in ("scored", "allowed")})
    assert {r.team: r.rating for r in ratings.rate_teams(more).collect()} == pytest.approx(base, abs=1e-5)
    assert base["a"] == max(base.values())
    assert ratings.rate_teams(df.limit(0)).isEmpty()
