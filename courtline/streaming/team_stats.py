"""Live team-game totals: lines stream in and the touched team-games are rewritten in place.

A line counts while it lands before midnight of game day + 31; later lines go
to a late-lines table. Counted lines are kept, deduplicated, in an
append-only store partitioned by month: a batch appends only the lines
the store lacks. The totals of the touched days are then recomputed from the
store and their month partitions of the totals table rewritten. Both steps
are idempotent, so a batch replayed after a failure changes nothing, and no
stream state grows with the number of team-games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.dates import month_label
from courtline.operators.aggregates import TEAM_STAT_NAMES, team_game_stats
from courtline.operators.lines import player_lines
from courtline.schemas import BOX_SCORES
from courtline.session import dataset_root, ensure_checkpoint_dir, materialize
from courtline.sources.files import is_written
from courtline.streaming.common import (append_partitions, file_stream, overwrite_partitions, read_or_empty,
                                        run_until_caught_up, stream_checkpoint, table_files, touched, write_batch)

ACCEPT_DAYS = 31
LINE_SCHEMA = T.StructType([f if f.name != "game_date" else T.StructField("game_date", T.DateType())
                            for f in BOX_SCORES.fields])
STORED_LINE_SCHEMA = T.StructType([*LINE_SCHEMA.fields, T.StructField("game_month", T.StringType())])


def accepted(lines: DataFrame, days: int = ACCEPT_DAYS) -> F.Column:
    """True when the line landed before midnight of game_date + ``days``."""
    deadline = F.date_add("game_date", days).cast("timestamp_ntz")
    return F.col("ingested_at") < deadline


def merge_lines(spark: SparkSession, store: str, new_lines: DataFrame) -> DataFrame:
    """Append the lines the store lacks; return every stored line of the touched days.

    Only the months of the batch are read, and of their files, which are sorted by day, the parts with
    touched days. Set difference compares rows with nulls equal, so a replayed batch appends nothing.
    """
    new_lines = with_month(new_lines.select(*LINE_SCHEMA.fieldNames()))
    days = touched(new_lines, "game_month") & touched(new_lines, "game_date")
    columns = STORED_LINE_SCHEMA.fieldNames()
    if is_written(spark, store):
        current = spark.read.schema(STORED_LINE_SCHEMA).parquet(store).where(days)
        new_lines = new_lines.select(*columns).subtract(current.select(*columns))
    append_partitions(new_lines, store, ["game_month"], ["game_date", "team", "player"])
    return read_or_empty(spark, store, STORED_LINE_SCHEMA).where(days).select(*LINE_SCHEMA.fieldNames())


def with_month(df: DataFrame) -> DataFrame:
    """Add the yyyy-MM partition column."""
    return df.withColumn("game_month", month_label("game_date"))


def replace_rows(spark: SparkSession, path: str, schema: T.StructType, fresh: DataFrame,
                 keys: list[str]) -> DataFrame:
    """Put ``fresh`` rows (with game_month) in place of same-key rows; rewrite their months only.

    The derived tables hold one row per team-game or pair, so a month
    partition stays small at any scale; untouched months are not read.
    """
    fresh = materialize(fresh)
    old = read_or_empty(spark, path, schema).where(touched(fresh, "game_month"))
    kept = old.join(fresh.select(*keys), keys, "left_anti")
    new_months = materialize(kept.unionByName(fresh.select(*schema.fieldNames())))
    overwrite_partitions(new_months, path, ["game_month"])
    return new_months


TOTALS_SCHEMA = T.StructType(
    [T.StructField("game_date", T.DateType()), T.StructField("team", T.StringType())]
    + [T.StructField(c, T.DoubleType() if c.endswith("_pct") else T.LongType()) for c in TEAM_STAT_NAMES]
    + [T.StructField("game_month", T.StringType())])


def team_stats_stream(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                      glob: str = "box_scores*.parquet", max_files: int | None = None) -> str:
    """Run the live totals over what has landed; returns the totals table path."""
    store, totals, late_path = f"{out_root}/counted_lines", f"{out_root}/team_game_stats", f"{out_root}/late_lines"
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = player_lines(batch, distinct=False)
        write_batch(lines.where(~accepted(lines)).distinct(), late_path, batch_id)
        counted = lines.where(accepted(lines))
        merged = merge_lines(spark, store, counted)
        fresh = with_month(team_game_stats(merged).select("game_date", "team", *TEAM_STAT_NAMES))
        replace_rows(spark, totals, TOTALS_SCHEMA, fresh, ["game_date", "team"])

    run_until_caught_up(file_stream(spark, source_dir, BOX_SCORES, glob, max_files), handle, checkpoint)
    return totals


def streaming_team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the box scores of ``data_dir`` into live team-game totals; return the totals table."""
    out = f"{dataset_root(spark, data_dir)}/stream_team_stats"
    source, glob = table_files(spark, data_dir, "box_scores")
    path = team_stats_stream(spark, source, out, stream_checkpoint(spark, "team_game_stats", data_dir), glob)
    return spark.read.parquet(path).select("game_date", "team", *TEAM_STAT_NAMES)


def _accepted_stats_sql() -> str:
    from courtline.plans import sql_common
    stats = sql_common.TEAM_STATS.replace(
        "FROM lines GROUP BY game_date, team",
        "FROM lines WHERE ingested_at < CAST(game_date + INTERVAL 31 DAY AS TIMESTAMP) GROUP BY game_date, team")
    return "WITH " + stats + """
SELECT game_date, team, pts, ast, reb, tov, fg_pct, fg3_pct, ft_pct, plus_minus FROM team_stats
"""


STREAMING_TEAM_GAME_STATS_SQL = _accepted_stats_sql()
