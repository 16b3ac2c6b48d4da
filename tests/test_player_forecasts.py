"""Player forecasts against look-ups and a NumPy fit done one row at a time."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from courtline.plans import player_forecasts
from courtline.plans.quality import latest_lines
from courtline.sources.tables import box_scores, fixtures


def test_forecast_equals_brute_force(spark, sf001):
    lines = [r for r in latest_lines(box_scores(spark, sf001)).collect()
             if r.player != "Team Totals" and r.game_date < dt.date(2025, 6, 1) and r.pts is not None]
    scores, squads = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: defaultdict(set))
    for r in lines:
        scores[r.player][r.game_date] += r.pts
        squads[r.team][r.game_date].add(r.player)

    def features(player, day, home):
        earlier = sorted(d for d in scores[player] if d < day)[-10:]
        if not earlier:
            return None
        emas = []
        for span in (5, 10):
            r, y = 1 - 2 / (span + 1), None
            for d in earlier:
                y = scores[player][d] if y is None else r * y + (1 - r) * scores[player][d]
            emas.append(y)
        return [1.0, *emas, (day - earlier[-1]).days, home]

    known = [(features(r.player, r.game_date, int(r.home_away == "Home")), r.pts) for r in lines]
    x, y = zip(*[(f, pts) for f, pts in known if f], strict=True)
    beta = np.linalg.lstsq(np.array(x), np.array(y, float), rcond=None)[0]
    want = {}
    for game in fixtures(spark, sf001).where("status = 'scheduled'").collect():
        for side, team, home in (("home", game.home_team, 1), ("away", game.away_team, 0)):
            days = [d for d in squads.get(team, ()) if d < game.game_day]
            for player in squads[team][max(days)] if days else ():
                want[game.fixture_id, side, player] = beta @ features(player, game.game_day, home)
    forecast = player_forecasts.forecast_player_points(spark, sf001).persist()
    got = {(r.fixture_id, r.side, r.player): r.points for r in forecast.collect()}
    assert forecast.count() == len(got) == len(want) > 0
    assert got == pytest.approx(want, rel=1e-6)
    totals = player_forecasts.team_totals(forecast).collect()
    assert sum(r.points for r in totals) == pytest.approx(sum(want.values()))
