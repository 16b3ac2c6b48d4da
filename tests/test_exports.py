"""Season exports: headers in any order, quoted values, strict dates and their cleaning."""

from __future__ import annotations

import csv
import datetime as dt
import os
import subprocess
import sys

import pytest
from courtline.schemas import BOX_SCORES
from courtline.session import source_tag
from courtline.sources.exports import HEADERS, read_season_exports

# Made-up lines; the names hold what a CSV reader may trip over.
FIRST = {"": "7", "Player": ' Ana "Bo", Jr.\nof X ', "Team": "BOS", "Date": "2024-11-01", "Home/Away": "Home", "PTS": "12",
         "3P%": "0.333", "ingested_at": "2024-11-02 03:04:05.000678"}
SECOND = {"": "8", "Player": "éa", "Team": "", "Date": "2019-02-31", "PTS": "n/a", "GmSc": "-1.5",
          "ingested_at": "2024-11-02 03:04:05"}


def write(folder, name: str, headers: list[str], rows: list[dict]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, headers, restval="")
        writer.writeheader()
        writer.writerows(rows)
    return path


@pytest.fixture
def exports(tmp_path):
    reverse = [h for h in reversed(HEADERS) if h != "Home/Away"]
    return [write(tmp_path, "a.csv", list(HEADERS), [FIRST]), write(tmp_path, "b.csv", reverse, [SECOND, SECOND])]


def test_columns_are_matched_by_header(spark, exports):
    rows = read_season_exports(spark, exports)
    assert rows.schema == BOX_SCORES
    first, *others = rows.orderBy("row_index").collect()
    assert (first.player, first.home_away, first.pts, first.fg3_pct) == (FIRST["Player"], "Home", 12, 0.333)
    assert first.ingested_at == dt.datetime(2024, 11, 2, 3, 4, 5, 678)
    assert len(others) == 2 and others[0] == others[1]
    assert (others[0].player, others[0].team, others[0].home_away, others[0].pts) == ("éa", None, None, None)
    assert others[0].game_date == "2019-02-31"


def test_strict_dates_stop_the_job(spark, exports):
    assert read_season_exports(spark, exports[:1], strict=True).count() == 1
    with pytest.raises(Exception, match="2019-02-31"):
        read_season_exports(spark, exports, strict=True).select("player").collect()


def test_unknown_header_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="Nickname"):
        read_season_exports(spark, [write(tmp_path, "c.csv", ["Player", "Nickname"], [])])


def test_state_of_a_folder_does_not_depend_on_the_working_folder(spark, tmp_path):
    code = ("import sys; from courtline.session import build_session, source_tag; "
            "print(source_tag(build_session('local[1]'), sys.argv[1]))")
    uri = "file:///data/basketball"
    run = subprocess.run([sys.executable, "-c", code, uri], cwd=tmp_path, capture_output=True, text=True, check=True,
                         env={**os.environ, "PYTHONPATH": os.pathsep.join(p or os.getcwd() for p in sys.path)})
    assert run.stdout.split()[-1] == source_tag(spark, uri) == source_tag(spark, "/data/basketball/")
