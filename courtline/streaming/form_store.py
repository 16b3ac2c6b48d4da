"""Incrementally maintained team form and matchup tables.

Lines arrive in batches (one per ingest day when files land daily). For each
batch the store

1. appends the player lines it lacks to a deduplicated line store
   partitioned by month, reading only the batch's days;
2. recomputes the touched team-games (totals and win flag);
3. recomputes the form series (adjusted EMAs, rest days) of every team with a
   touched team-game, from its earliest touched day onward, reading the
   team's earlier rows so the smoothing continues exactly;
4. rewrites only the month partitions whose team rows changed, in the side
   table and, when kept, in the matchup table (all pairs of those months);
   both hold one row per team-game or pair, so a month stays small.

Every step recomputes values from stored lines, so replaying a batch writes
the same rows again; progress comes from the stream checkpoint, so a restart
resumes at the first unprocessed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.aggregates import TEAM_STAT_NAMES, team_game_stats
from courtline.operators.lines import player_lines
from courtline.operators.matchups import pair_same_day
from courtline.operators.timeseries import with_emas, with_rest_days
from courtline.plans.matchups import FORM_COLUMNS, matchup_columns
from courtline.schemas import BOX_SCORES
from courtline.session import dataset_root, ensure_checkpoint_dir, materialize
from courtline.sources.tables import teams as read_teams
from courtline.streaming.common import (file_stream, overwrite_partitions, read_or_empty,
                                        run_until_caught_up, stream_checkpoint, table_files)
from courtline.streaming.team_stats import merge_lines, replace_rows, with_month

SIDE_SCHEMA = T.StructType(
    [T.StructField("team", T.StringType())]
    + [T.StructField(c, T.LongType() if c in ("pts", "ast", "reb", "tov", "plus_minus") else T.DoubleType())
       for c in TEAM_STAT_NAMES]
    + [T.StructField("win", T.IntegerType()), T.StructField("ema5", T.DoubleType()),
       T.StructField("ema10", T.DoubleType()), T.StructField("rest_days", T.IntegerType()),
       T.StructField("game_date", T.DateType()), T.StructField("game_month", T.StringType())])
SIDE_COLUMNS = SIDE_SCHEMA.fieldNames()[:-1]


def _pair_schema() -> T.StructType:
    types = {f.name: f.dataType for f in SIDE_SCHEMA.fields}
    fields = []
    for c in matchup_columns(True):
        if c == "game_date":
            continue
        base = c[:-2] if c.endswith(("_a", "_b")) else c
        kind = T.StringType() if base == "team" else (T.LongType() if c == "total_points" else types[base])
        fields.append(T.StructField(c, kind))
    return T.StructType(fields + [T.StructField("game_date", T.DateType()),
                                  T.StructField("game_month", T.StringType())])


class FormStore:
    """Line store, side table (one row per team-game) and optionally the matchup table."""

    def __init__(self, spark: SparkSession, root: str, teams: DataFrame | None = None):
        self.spark, self.root, self.teams = spark, root, teams
        self.lines, self.sides, self.pairs = f"{root}/lines", f"{root}/sides", f"{root}/matchups"

    def side_table(self) -> DataFrame:
        return read_or_empty(self.spark, self.sides, SIDE_SCHEMA)

    def pair_table(self) -> DataFrame:
        return read_or_empty(self.spark, self.pairs, _pair_schema())

    def merge(self, batch: DataFrame) -> None:
        ensure_checkpoint_dir(self.spark)
        new_lines = player_lines(batch, distinct=False)
        merged = merge_lines(self.spark, self.lines, new_lines)
        fresh = team_game_stats(merged, with_win=True)
        start = fresh.groupBy("team").agg(F.min("game_date").alias("_from"))
        old = self.side_table()
        # Earlier rows of the touched teams, with the recomputed team-games in place of stale ones.
        kept = (old.join(start, "team", "left_semi")
                .join(fresh.select("game_date", "team"), ["game_date", "team"], "left_anti")
                .select("game_date", "team", *TEAM_STAT_NAMES, "win"))
        series = kept.unionByName(fresh.select("game_date", "team", *TEAM_STAT_NAMES, "win"))
        series = with_rest_days(with_emas(series, "team", ["game_date"]), "team", ["game_date"])
        changed = materialize(series.join(start, "team").where(F.col("game_date") >= F.col("_from"))
                              .drop("_from"))
        new_months = replace_rows(self.spark, self.sides, SIDE_SCHEMA, with_month(changed.select(*SIDE_COLUMNS)),
                                  ["game_date", "team"])
        if self.teams is not None:
            pairs = pair_same_day(new_months, self.teams, TEAM_STAT_NAMES + FORM_COLUMNS + ["game_month"])
            pairs = (pairs.withColumn("total_points", F.col("pts_a") + F.col("pts_b"))
                     .withColumnRenamed("game_month_a", "game_month").drop("game_month_b"))
            overwrite_partitions(pairs.select(*_pair_schema().fieldNames()), self.pairs, ["game_month"])


def maintain(spark: SparkSession, source_dir: str, root: str, checkpoint: str, teams: DataFrame | None,
             glob: str = "box_scores*.parquet", max_files: int | None = None) -> FormStore:
    """Merge every batch that has landed into the store, in arrival order."""
    store = FormStore(spark, root, teams)
    run_until_caught_up(file_stream(spark, source_dir, BOX_SCORES, glob, max_files),
                        lambda batch, _id: store.merge(batch), checkpoint)
    return store


def upsert_team_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team form table (pts, adjusted EMAs, rest days per team-game) merged batch by batch."""
    root = f"{dataset_root(spark, data_dir)}/team_form_store"
    source, glob = table_files(spark, data_dir, "box_scores")
    store = maintain(spark, source, root, stream_checkpoint(spark, "team_form_store", data_dir), None, glob)
    return store.side_table().select("game_date", "team", "pts", "ema5", "ema10", "rest_days")


def incremental_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship matchup table kept current batch by batch, rewriting only touched days."""
    root = f"{dataset_root(spark, data_dir)}/matchup_store"
    source, glob = table_files(spark, data_dir, "box_scores")
    store = maintain(spark, source, root, stream_checkpoint(spark, "matchup_store", data_dir),
                     read_teams(spark, data_dir), glob)
    return store.pair_table().select(*matchup_columns(True))
