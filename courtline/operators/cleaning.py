"""Table hygiene: duplicates, null fills and null counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each group of rows equal in every column (nulls compare equal)."""
    return df.dropDuplicates()


def drop_placed_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One of each group of rows equal in ``columns`` (all by default), where partitioning has put equal rows together.

    One sort by the columns in order finds the copies. ``dropDuplicates`` would hold the rows of a partition in two
    hash tables, of which large ones spill. As there, -0.0 equals 0.0 and becomes it.
    """
    columns = columns or df.columns
    df = df.withColumns({c: F.col(c) + F.lit(0.0) for c in columns if dict(df.dtypes)[c] == "double"})
    copies = Window.partitionBy(*columns).orderBy(columns[0])
    return df.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the listed columns; names absent from ``df`` are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def numeric_columns(schema: T.StructType, exclude: Sequence[str] = ()) -> list[T.StructField]:
    """Integer and floating columns of ``schema`` in table order."""
    kinds = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    return [f for f in schema.fields if isinstance(f.dataType, kinds) and f.name not in exclude]


def fill_nulls(df: DataFrame, number: float = 0, text: str = "0",
               subset: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with ``number`` in numeric columns and ``text`` in string columns.

    Dates, timestamps and structs are left as they are.
    """
    cols = list(subset) if subset is not None else df.columns
    numeric = [f.name for f in numeric_columns(df.schema) if f.name in cols]
    strings = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.StringType) and f.name in cols]
    out = df
    if numeric:
        out = out.na.fill(number, subset=numeric)
    if strings:
        out = out.na.fill(text, subset=strings)
    return out


def null_cells(columns: Sequence[str]) -> Column:
    """Number of null cells among ``columns`` in the current row."""
    total = F.lit(0).cast("bigint")
    for c in columns:
        total = total + F.col(c).isNull().cast("bigint")
    return total


def null_total(df: DataFrame) -> DataFrame:
    """One row: the number of null cells in the whole table."""
    return df.agg(F.coalesce(F.sum(null_cells(df.columns)), F.lit(0)).cast("bigint").alias("nulls"))


def duplicate_groups(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Every group of rows equal in every column, with its size."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first of each group of identical rows."""
    groups = duplicate_groups(df)
    return groups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint")
                      .alias("duplicates"))


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and share per column in table order, plus a '*' row for the whole table.

    One aggregation pass computes every column's count; the one-row result is
    then unpivoted, so the work does not grow with the number of columns.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                        F.col(f"_n{i}").cast("bigint").alias("nulls"))
               for i, c in enumerate(cols)]
    total = sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0)).cast("bigint")
    entries.append(F.struct(F.lit("*").alias("column_name"), F.lit(-1).alias("position"),
                            total.alias("nulls")))
    long = counts.select(F.col("_rows"), F.inline(F.array(*entries)))
    denom = F.when(F.col("column_name") == "*", F.col("_rows") * F.lit(len(cols))).otherwise(F.col("_rows"))
    return long.select("column_name", "position", "nulls",
                       F.when(denom > 0, F.col("nulls") / denom).alias("share"))
