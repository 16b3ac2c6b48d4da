"""Selecting the box-score lines that the form jobs work on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.dates import iso_date
from courtline.operators.aggregates import STAT_SOURCES
from courtline.operators.cleaning import drop_placed_duplicates
from courtline.operators.placement import placed

TEAM_TOTALS = "Team Totals"
#: Columns that spread lines over tasks and are the same in equal lines.
LINE_PLACE = ["row_index", "player", "ingested_at"]


def with_game_day(box: DataFrame, column: str = "game_date") -> DataFrame:
    """Replace the raw date text by a date, null unless written exactly yyyy-MM-dd."""
    return box.withColumn(column, iso_date(column))


def dated_lines(box: DataFrame, distinct: bool = True) -> DataFrame:
    """Lines with a real ``yyyy-MM-dd`` game date, typed as a date.

    With ``distinct``, rows equal in every column count once. The exact-format
    date maps one to one onto its text, so deduplicating after parsing equals
    deduplicating the rows as stored; filtering first keeps bad rows out of the
    shuffle.
    """
    out = with_game_day(box).where(F.col("game_date").isNotNull())
    return out.dropDuplicates() if distinct else out


def player_lines(box: DataFrame, distinct: bool = True) -> DataFrame:
    """Dated lines of real players with a team: the input of every team roll-up."""
    out = (with_game_day(box)
           .where(F.col("game_date").isNotNull()
                  & F.col("team").isNotNull()
                  & (F.col("player") != F.lit(TEAM_TOTALS))))
    return out.dropDuplicates() if distinct else out


def team_game_lines(box: DataFrame, columns: Sequence[str] = STAT_SOURCES) -> DataFrame:
    """``columns`` of the distinct player lines, placed by team-game, so that a roll-up needs no further shuffle.

    Lines equal in every column count once. The other columns are compared by a hash of 128 bits and stay behind.
    """
    lines = player_lines(box, distinct=False)
    # Hashes skip nulls, so which values are null is hashed as well.
    whole = [*lines.columns, *[F.col(c).isNull() for c in lines.columns]]
    # The hashes lead, as copies are found by sorting: they tell most lines apart at once.
    kept = lines.select(*[F.xxhash64(F.lit(k), *whole).alias(f"_hash{k}") for k in (0, 1)], "game_date", "team", *columns)
    return drop_placed_duplicates(placed(kept, "game_date", "team", counted=box)).drop("_hash0", "_hash1")
