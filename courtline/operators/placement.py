"""Shuffles whose partitions do not grow with the table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

#: Rows that one task sorts at most, unless they share a key.
TASK_ROWS = 500_000


def partitions_for(df: DataFrame) -> int:
    """As many partitions as the session sets for shuffles, or more if ``df`` has more rows than they should hold.

    The rows are counted, so ``df`` should be a table or little more.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / TASK_ROWS))


def placed(df: DataFrame, *columns: Column | str, counted: DataFrame | None = None) -> DataFrame:
    """Put rows equal in ``columns`` into one partition, with partitions for the rows of ``counted`` or else ``df``."""
    return df.repartition(partitions_for(df if counted is None else counted), *columns)
