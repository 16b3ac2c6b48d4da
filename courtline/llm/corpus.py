"""Helpers that the corpus operators share: table scans, Arrow batch bounds and cut lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import ensure_checkpoint_dir
from courtline.sources.tables import table_path

ARROW_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and bound the bytes of an Arrow batch.

    Rows hold whole texts, so a batch of a fixed row count could outgrow a Python worker; a bound
    in bytes holds for texts of any length.
    """
    bound_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def bound_arrow_batches(spark: SparkSession, max_bytes: int = ARROW_BATCH_BYTES) -> None:
    """Lower the session's Arrow batch size to ``max_bytes``; a smaller setting is kept."""
    digits = "".join(c for c in str(spark.conf.get(ARROW_BYTES_CONF)) if c.isdigit())
    if not digits or int(digits) > max_bytes:
        spark.conf.set(ARROW_BYTES_CONF, str(max_bytes))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def distinct_sample(df: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` distinct rows of ``df``, and at least one if it has any.

    Those with the smallest hashes are taken, so the choice does not depend on the order of the rows, and copies
    of a row count once. Only one hash reaches the driver.
    """
    key = F.xxhash64(*[f"`{c}`" for c in df.columns])
    cut = df.select(key.alias("key")).distinct().orderBy("key").limit(rows).agg(F.max("key")).first()[0]
    return df.where(key <= F.lit(cut)).distinct()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_of(column: str) -> Column:
    """The column as text, null counting as empty."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))
