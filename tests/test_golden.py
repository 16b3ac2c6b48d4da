"""Hand-checkable cases on tiny tables the tests build: matchup features and box-score cleaning.

The player names, teams and games below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from courtline.plans import matchups
from courtline.schemas import BOX_SCORES, TEAMS

STAMP = dt.datetime(2024, 12, 1, 12, 0, 0)


def _box_rows(records):
    names = BOX_SCORES.fieldNames()
    rows = []
    for i, rec in enumerate(records):
        row = {n: None for n in names}
        row.update(rec)
        row.setdefault("row_index", i)
        if row["ingested_at"] is None:
            row["ingested_at"] = STAMP
        rows.append(tuple(row[n] for n in names))
    return rows


def _write(spark, tables: dict) -> str:
    folder = tempfile.mkdtemp(prefix="golden-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _line(player, team, date, result, pts, ast, trb, tov, fg, fg3, ft, pm):
    return dict(player=player, team=team, game_date=date, result=result, pts=pts, ast=ast, trb=trb, tov=tov,
                fg_pct=fg, fg3_pct=fg3, ft_pct=ft, plus_minus=pm)


GAMES = [
    _line("b1", "BOS", "2024-11-01", "W 100-95", 60, 5, 7, 2, 0.5, 0.4, 0.8, 5),
    _line("b2", "BOS", "2024-11-01", "W 100-95", 40, 3, 4, 1, 0.25, None, 1.0, -2),
    _line("o1", "ORL", "2024-11-01", "L 95-100", 95, 6, 9, 4, 0.4, 0.3, 0.7, -5),
    _line("b1", "BOS", "2024-11-03", "W 110-105", 110, 8, 6, 3, 0.6, 0.5, 0.9, 5),
    _line("m1", "MIL", "2024-11-03", "L 105-110", 105, 7, 8, 2, 0.45, 0.35, 0.75, -5),
    _line("o1", "ORL", "2024-11-03", "W 99-90", 99, 4, 5, 1, 0.5, 0.2, 0.6, 9),
    _line("b1", "BOS", "2024-11-04", "L 90-97", 90, 2, 3, 5, 0.3, 0.1, 0.5, -7),
    _line("b1", "BOS", "2024-11-08", "W 120-101", 120, 9, 10, 0, 0.7, 0.6, 1.0, 19),
    _line("m1", "MIL", "2024-11-08", None, 101, 5, 6, 3, 0.4, 0.3, 0.8, -19),
]

TEAM_ROWS = [(1, "BOS", "Boston", "B", "East", None, "L1", 1946), (2, "ORL", "Orlando", "O", "East", None, "L1", 1989),
             (3, "MIL", "Milwaukee", "M", "East", None, "L1", 1968)]

EXPECTED = [
    (dt.date(2024, 11, 1), "BOS", "ORL", 100.0, 100.0, 95.0, 95.0, 0, 0, 1, 0, 195),
    (dt.date(2024, 11, 3), "BOS", "MIL", 106.0, 105.5, 105.0, 105.0, 2, 0, 1, 0, 215),
    (dt.date(2024, 11, 3), "BOS", "ORL", 106.0, 105.5, 97.4, 97.2, 2, 2, 1, 1, 209),
    (dt.date(2024, 11, 3), "MIL", "ORL", 105.0, 105.0, 97.4, 97.2, 0, 2, 0, 1, 204),
    (dt.date(2024, 11, 8), "BOS", "MIL", 107.384615, 106.09901, 102.6, 102.8, 4, 5, 1, 0, 221),
]


def test_matchup_features_golden(spark):
    folder = _write(spark, {"box_scores": (_box_rows(GAMES), BOX_SCORES), "teams": (TEAM_ROWS, TEAMS)})
    got = matchups.matchup_features(spark, folder).orderBy("game_date", "team_a", "team_b").collect()
    assert len(got) == len(EXPECTED)
    for row, want in zip(got, EXPECTED):
        vals = (row.game_date, row.team_a, row.team_b, row.ema5_a, row.ema10_a, row.ema5_b, row.ema10_b,
                row.rest_days_a, row.rest_days_b, row.win_a, row.win_b, row.total_points)
        assert vals[:3] == want[:3]
        assert list(vals[3:7]) == pytest.approx(list(want[3:7]), abs=1e-5)
        assert vals[7:] == want[7:]


def test_team_absent_from_teams_or_other_league_pairs_with_nobody(spark):
    extra = GAMES + [_line("x1", "XXX", "2024-11-03", "W 1-0", 10, 0, 0, 0, None, None, None, 0),
                     _line("y1", "YYY", "2024-11-03", "W 1-0", 12, 0, 0, 0, None, None, None, 0)]
    teams = TEAM_ROWS + [(4, "YYY", "Y", "Y", "West", None, "L2", 2000), (5, "BOS", "Boston", "B", "East", None, "L2", 1946)]
    folder = _write(spark, {"box_scores": (_box_rows(extra), BOX_SCORES), "teams": (teams, TEAMS)})
    pairs = {(r.game_date, r.team_a, r.team_b) for r in matchups.matchup_table(spark, folder).collect()}
    assert (dt.date(2024, 11, 3), "BOS", "YYY") in pairs
    assert not any("XXX" in p for p in pairs)
    assert len([p for p in pairs if p[0] == dt.date(2024, 11, 3)]) == 4


CLEANING = [
    dict(row_index=0, player="b1", team="BOS", game_date="2024-11-01", pts=60, fg3_pct=0.4),
    dict(row_index=0, player="b1", team="BOS", game_date="2024-11-01", pts=60, fg3_pct=0.4),
    dict(row_index=1, player="b1", team="BOS", game_date="2024-11-01", pts=60, fg3_pct=0.4),
    dict(row_index=2, player="b2", team="BOS", game_date="2024-11-01", pts=40, fg3_pct=None),
    dict(row_index=3, player="o1", team="ORL", game_date="2023-12-30", pts=95, fg3_pct=0.3),
    dict(row_index=3, player="o1", team="ORL", game_date="2023-12-30", pts=95, fg3_pct=0.3),
    dict(row_index=4, player="o2", team="ORL", game_date="not a date", pts=10, fg3_pct=0.1),
    dict(row_index=5, player="m1", team=None, game_date="2024-02-01", pts=12, fg3_pct=0.2),
]


def test_save_matchup_features_round_trip(spark, scratch):
    folder = _write(spark, {"box_scores": (_box_rows(GAMES), BOX_SCORES), "teams": (TEAM_ROWS, TEAMS)})
    path = matchups.save_matchup_features(spark, folder, os.path.join(scratch, "saved_matchups"))
    back = spark.read.parquet(path)
    assert back.count() == len(EXPECTED)
    assert sorted(os.listdir(path))[:1] == ["_written"] or any(n.startswith("game_date=") for n in os.listdir(path))
