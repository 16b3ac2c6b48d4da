"""Streamed box-score cleaning: repeats dropped, dates typed, bad dates quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.dates import iso_date
from courtline.operators.cleaning import drop_placed_duplicates
from courtline.operators.lines import LINE_PLACE
from courtline.schemas import BOX_SCORES
from courtline.session import dataset_root
from courtline.sources.files import child_folders
from courtline.streaming.common import (file_stream, run_until_caught_up, stream_checkpoint, table_files,
                                        write_batch)

COLUMNS = BOX_SCORES.fieldNames()


def unseen_rows(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Distinct ``rows`` that no other batch has written to ``path``, however late they arrive.

    Repeats share their ``ingested_at``, so only stored rows of the batch's own span are compared;
    the filter reaches the scan. Rows of an earlier attempt at the same batch do not count.
    """
    spark = rows.sparkSession
    if not child_folders(spark, path):
        return drop_placed_duplicates(rows.repartition(*LINE_PLACE))
    first, last = rows.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    stored = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path).where(
        (F.col("batch_id") != batch_id) & F.col("ingested_at").between(F.lit(first), F.lit(last)))
    return rows.subtract(stored.select(*rows.columns))


def clean_box_score_stream(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                           glob: str = "box_scores*.parquet", max_files: int | None = None) -> tuple[str, str]:
    """Run the stream over what has landed; returns the clean and quarantine table paths."""
    clean_path, quarantine_path = f"{out_root}/clean", f"{out_root}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_day", iso_date("game_date"))
        good = batch.where(F.col("_day").isNotNull()).withColumn("game_date", F.col("_day")).drop("_day")
        bad = batch.where(F.col("_day").isNull()).drop("_day")
        write_batch(unseen_rows(good, clean_path, batch_id), clean_path, batch_id)
        write_batch(unseen_rows(bad, quarantine_path, batch_id), quarantine_path, batch_id)

    stream = file_stream(spark, source_dir, BOX_SCORES, glob, max_files)
    run_until_caught_up(stream, handle, checkpoint, None)
    return clean_path, quarantine_path


def streaming_box_score_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the box scores of ``data_dir`` through cleaning; return the clean table's content."""
    out = f"{dataset_root(spark, data_dir)}/stream_box_scores"
    source, glob = table_files(spark, data_dir, "box_scores")
    clean, _ = clean_box_score_stream(spark, source, out,
                                      stream_checkpoint(spark, "box_score_cleaning", data_dir), glob)
    return spark.read.parquet(clean).select(*COLUMNS)


STREAMING_BOX_SCORE_CLEANING_SQL = """
SELECT DISTINCT * REPLACE (CAST(try_strptime(game_date, '%Y-%m-%d') AS DATE) AS game_date)
FROM box_scores
WHERE regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(game_date, '%Y-%m-%d') IS NOT NULL
"""
