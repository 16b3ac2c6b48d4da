"""Roll-ups of player lines to team-games and of predictions to teams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.flags import win_flag

# Team-game statistics: output name -> (line column, how it is combined).
TEAM_STATS = [
    ("pts", "pts", "sum"),
    ("ast", "ast", "sum"),
    ("reb", "trb", "sum"),
    ("tov", "tov", "sum"),
    ("fg_pct", "fg_pct", "mean"),
    ("fg3_pct", "fg3_pct", "mean"),
    ("ft_pct", "ft_pct", "mean"),
    ("plus_minus", "plus_minus", "sum"),
]
TEAM_STAT_NAMES = [name for name, _, _ in TEAM_STATS]
#: Line columns that the statistics and the win flag of a team-game are made of.
STAT_SOURCES = [*[source for _, source, _ in TEAM_STATS], "result"]


def zero_sum(column: str) -> Column:
    """Sum of the non-null values, 0 when there are none (as a counting total should be)."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def majority(flag: Column) -> Column:
    """Mean of a 0/1 flag rounded to the nearest integer, an exact half going to 0.

    Compared in integers (2 * wins > lines), so no rounding mode is involved.
    """
    return F.when(F.sum(flag) * 2 > F.count(F.lit(1)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def team_stat_columns() -> list[Column]:
    cols = []
    for name, source, how in TEAM_STATS:
        expr = zero_sum(source) if how == "sum" else F.avg(source)
        cols.append(expr.alias(name))
    return cols


def team_game_stats(lines: DataFrame, keys: Sequence[str] = ("game_date", "team"),
                    with_win: bool = False) -> DataFrame:
    """One row per team-game: summed counts and unweighted means of the shooting shares.

    Partial aggregation runs before the shuffle on ``keys``, so only one row
    per key and input partition moves. ``with_win`` adds the majority win flag
    in the same pass.
    """
    aggs = team_stat_columns()
    if with_win:
        aggs.append(majority(win_flag("result")).alias("win"))
    return lines.groupBy(*keys).agg(*aggs)


def team_win_flags(lines: DataFrame, keys: Sequence[str] = ("game_date", "team")) -> DataFrame:
    """Majority win flag per team-game from the result text of its lines."""
    return lines.groupBy(*keys).agg(majority(win_flag("result")).alias("win"))


def team_prediction_totals(scored: DataFrame, by: Sequence[str] = ("team",),
                           prediction: str = "prediction") -> DataFrame:
    """Sum of predictions per group (by default per team, over all its scored rows)."""
    return (scored.groupBy(*by)
            .agg(F.sum(prediction).alias("predicted_points"), F.count(F.lit(1)).alias("lines"))
            .orderBy(*by))
