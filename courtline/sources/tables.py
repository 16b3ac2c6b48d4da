"""Read the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtline.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one table of ``data_dir`` as Parquet with its declared schema.

    The scan is lazy: filters and projections applied later reach the Parquet
    reader (pushed filters, pruned read schema).
    """
    schema = schema or TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_scores")


def game_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_feeds")


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams")


def fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixtures")
