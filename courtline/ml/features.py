"""Feature arrays and a reproducible, partitioning-independent train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, columns: Sequence[str], name: str = "features") -> DataFrame:
    """Add an array<double> column holding ``columns`` in order."""
    return df.withColumn(name, F.array(*[F.col(c).cast("double") for c in columns]))


def split_bucket(seed: int, *keys: Column) -> Column:
    """0-99 bucket from the first 8 hex digits of md5('<seed>|k1|k2...') read as a number.

    The bucket depends on the key values only, never on partitioning or row
    order, so every run and every engine agrees on the split.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(100)).cast("int")


def with_split(df: DataFrame, seed: int = 42, test_percent: int = 20, stop_percent: int = 0,
               keys: Sequence[str] = ("game_date",), name: str = "split") -> DataFrame:
    """Label rows 'test' when their key bucket is below ``test_percent``, else 'train'.

    With ``stop_percent``, that share is taken from the training rows as 'stop', to decide when training ends.
    Date keys enter the hash as yyyy-MM-dd text; splitting on the date keeps a
    day's matchups, which share team-games, on one side.
    """
    types = dict(df.dtypes)
    parts = [F.date_format(k, "yyyy-MM-dd") if types.get(k) == "date" else F.col(k) for k in keys]
    bucket = split_bucket(seed, *parts)
    return df.withColumn(name, F.when(bucket < test_percent, F.lit("test"))
                         .when(bucket < test_percent + stop_percent, F.lit("stop")).otherwise(F.lit("train")))
