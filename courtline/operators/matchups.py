"""Pairing team rows into matchups.

Teams are paired within a game day and a league. The join key is
(game_date, league), so a day's pairs stay inside one league and the output
per key is bounded by the league size, n(n-1)/2 pairs for n teams; there is
no cross join. A code listed under several leagues pairs once: the pair is
kept only under the smallest league both codes share, which needs no extra
deduplicating shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_leagues(teams: DataFrame, code: str = "team") -> DataFrame:
    """One row per (team code, league) with the code's full league list."""
    per_code = (teams.where(F.col("abbreviation").isNotNull() & F.col("league").isNotNull())
                .groupBy(F.col("abbreviation").alias(code))
                .agg(F.array_sort(F.collect_set("league")).alias("_leagues")))
    return per_code.withColumn("league", F.explode("_leagues"))


def side_columns(df: DataFrame, columns: Sequence[str], suffix: str, code: str = "team") -> list:
    return ([F.col(code).alias(f"{code}{suffix}")]
            + [F.col(c).alias(f"{c}{suffix}") for c in columns])


def pair_same_day(sides: DataFrame, teams: DataFrame, columns: Sequence[str],
                  date: str = "game_date", code: str = "team") -> DataFrame:
    """Every pair of distinct teams that share ``date`` and a league.

    ``sides`` holds one row per (date, code); each output row carries the
    ``columns`` of the code-point-smaller team with suffix ``_a`` and of the
    other with ``_b``. Codes absent from ``teams`` pair with nobody.
    """
    # One shuffle on the join key feeds both sides: they are projections of the same
    # partitioned rows, so the upstream work runs once and the exchange is reused.
    members = sides.join(code_leagues(teams, code), code, "inner").repartition(date, "league")
    a = members.select(F.col(date), F.col("league"), F.col("_leagues").alias("_leagues_a"),
                       *side_columns(members, columns, "_a", code))
    b = members.select(F.col(date).alias("_date_b"), F.col("league").alias("_league_b"),
                       F.col("_leagues").alias("_leagues_b"),
                       *side_columns(members, columns, "_b", code))
    cond = ((F.col(date) == F.col("_date_b")) & (F.col("league") == F.col("_league_b"))
            & (F.col(f"{code}_a") < F.col(f"{code}_b")))
    pairs = a.join(b, cond, "inner")
    first_shared = F.array_min(F.array_intersect("_leagues_a", "_leagues_b"))
    return (pairs.where(F.col("league") == first_shared)
            .drop("_date_b", "_league_b", "_leagues_a", "_leagues_b", "league"))


def met_pairs(lines: DataFrame, date: str = "game_date", code: str = "team",
              opponent: str = "opp") -> DataFrame:
    """(date, team_a, team_b) for every line naming its opponent, mirror pairs merged."""
    named = lines.where(F.col(opponent).isNotNull() & (F.col(code) != F.col(opponent)))
    return (named.select(F.col(date),
                         F.least(code, opponent).alias(f"{code}_a"),
                         F.greatest(code, opponent).alias(f"{code}_b"))
            .distinct())


def attach_sides(pairs: DataFrame, sides: DataFrame, columns: Sequence[str],
                 date: str = "game_date", code: str = "team") -> DataFrame:
    """Inner-join each side's row of ``sides`` onto (date, team_a, team_b) pairs."""
    keyed = sides.repartition(date, code)
    out = pairs
    for suffix in ("_a", "_b"):
        side = keyed.select(F.col(date), *side_columns(keyed, columns, suffix, code))
        out = out.join(side, [date, f"{code}{suffix}"], "inner")
    return out
