"""Row flags derived from text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def win_flag(result: str | Column = "result") -> Column:
    """1 when the result text starts with an upper-case ``W``; 0 otherwise, nulls included."""
    c = F.col(result) if isinstance(result, str) else result
    return F.when(c.startswith("W"), F.lit(1)).otherwise(F.lit(0))


def home_flag(df: DataFrame, column: str = "home_away") -> Column:
    """1 when the venue column is exactly ``Home``; a constant 0 when the column is absent."""
    if column not in df.columns:
        return F.lit(0)
    return F.when(F.col(column) == "Home", F.lit(1)).otherwise(F.lit(0))
