"""Keyed upserts into Parquet tables without a table format.

``merge_latest`` folds new versions of rows into a table keyed by ``keys``,
keeping per key the version with the greatest ``order`` tuple. The merge is
idempotent: applying the same updates twice leaves the table unchanged.

* With ``partition_by``, only the partitions in which a row is new or newer are
  merged and rewritten (dynamic partition overwrite); the merged rows are
  checkpointed first, so the rewrite never reads the files it replaces. A
  merge that changes nothing writes nothing.
* Without it, each merge writes a new numbered version folder; readers take
  the newest version whose write committed, so a failed merge leaves the
  previous version in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.versions import latest_by
from courtline.session import ensure_checkpoint_dir, materialize
from courtline.sources.files import child_folders, exists, is_complete, is_written, replace_partitions

VERSION = "version="


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    nums = [int(n[len(VERSION):]) for n in child_folders(spark, path) if n.startswith(VERSION)]
    return sorted(n for n in nums if is_complete(spark, f"{path}/{VERSION}{n}"))


def read_current(spark: SparkSession, path: str, partitioned: bool = False) -> DataFrame | None:
    """The table's current rows, or None when nothing has been written yet."""
    if partitioned:
        return spark.read.parquet(path) if is_written(spark, path) else None
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/{VERSION}{versions[-1]}")


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[Column], partition_by: Sequence[str] | None = None) -> DataFrame:
    """Upsert ``updates`` into the table at ``path``; returns the table's new current rows."""
    partitioned = bool(partition_by)
    current = read_current(spark, path, partitioned)
    columns = updates.columns
    if current is not None:
        current = current.select(*columns)
        if partitioned:
            updates = materialize(latest_by(updates, keys, order))
            held = current.select(*keys, F.struct(*order).alias("_held"))
            changed = updates.join(held, list(keys), "left").where(
                F.col("_held").isNull() | (F.struct(*order) > F.col("_held")))
            touched = materialize(changed.select(*partition_by).distinct())
            current, updates = (df.join(touched, list(partition_by), "left_semi").select(*columns)
                                for df in (current, updates))
        updates = current.unionByName(updates)
    ensure_checkpoint_dir(spark)
    merged = materialize(latest_by(updates, keys, order))
    if partitioned:
        replace_partitions(merged, path, partition_by)
        return spark.read.parquet(path).select(*columns)
    versions = committed_versions(spark, path) if exists(spark, path) else []
    target = f"{path}/{VERSION}{(versions[-1] + 1) if versions else 0}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
