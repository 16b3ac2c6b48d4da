"""Feed responses merged into the current-games table as they arrive.

Each micro-batch of responses sends failed calls and responses without data
to a quarantine table, flattens the records of successful calls and merges
them by game id, a version replacing the stored one only when it was fetched
later (ties: greater response id, then lower position). The merge keeps the
greatest version, so replaying a batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.quality import GAME_COLUMNS, game_order, game_versions
from courtline.schemas import GAME_FEEDS
from courtline.session import dataset_root
from courtline.sources.merge import merge_latest, read_current
from courtline.streaming.common import file_stream, run_until_caught_up, stream_checkpoint, table_files, write_batch


def merge_feed_stream(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                      glob: str = "game_feeds*.parquet", max_files: int | None = None) -> str:
    """Run the merge over the responses that have landed; returns the current-games table path."""
    games, quarantine = f"{out_root}/current_games", f"{out_root}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        failed = batch.where((F.col("status_code") != 200) | F.col("data").isNull())
        write_batch(failed.select("response_id", "fetched_at", "request_path", "status_code"),
                    quarantine, batch_id)
        versions = game_versions(batch)
        merge_latest(spark, games, versions, ["id"], game_order())

    run_until_caught_up(file_stream(spark, source_dir, GAME_FEEDS, glob, max_files), handle, checkpoint)
    return games


def incremental_game_records_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed responses of ``data_dir`` into the current-games table; return it."""
    out = f"{dataset_root(spark, data_dir)}/stream_games"
    source, glob = table_files(spark, data_dir, "game_feeds")
    path = merge_feed_stream(spark, source, out, stream_checkpoint(spark, "game_records_merge", data_dir), glob)
    current = read_current(spark, path)
    return current.select(*GAME_COLUMNS)
