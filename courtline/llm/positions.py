"""Row positions within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.corpus import cut_lineage


def with_positions(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``position``, counted from 0 along ``order`` within ``group``, and the group's ``size``.

    Rows are range-partitioned, so a large group spans tasks. Each piece of a group learns how many rows
    lie in the pieces before it, and no task ever holds a whole group. Equal rows are numbered in
    any order, and nulls come first. ``group`` must not be null. The rows are written once to the shared
    checkpoint folder, so their positions stay the same however often they are read.
    """
    tie = F.monotonically_increasing_id()  # lets copies of one row go to several tasks
    keys = [group, *order, "_tie"]
    rows = cut_lineage(
        df.withColumn("_tie", tie).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
        .withColumns({"_piece": F.spark_partition_id(), "_line": F.monotonically_increasing_id()}))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(group, "_piece").agg(F.min("_line").alias("_first"), F.count("*").alias("_rows"))
    pieces = pieces.select(group, "_piece", F.sum("_rows").over(whole).alias("size"),
                           (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(pieces, [group, "_piece"]).withColumn("position", F.col("_line") + F.col("_shift")).drop(
        "_piece", "_line", "_shift")
