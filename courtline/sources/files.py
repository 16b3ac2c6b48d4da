"""Folder listing through Spark's Hadoop file system, so paths may be on any shared store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record finished batches)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


WRITTEN = "_written"


def is_written(spark: SparkSession, path: str) -> bool:
    """True once a partitioned table at ``path`` has completed at least one write."""
    return exists(spark, f"{path.rstrip('/')}/{WRITTEN}") or is_complete(spark, path)


def replace_partitions(df, path: str, columns) -> None:
    """Overwrite the partitions present in ``df`` (dynamic overwrite) and mark the table written.

    Rows are range-partitioned on the partition columns plus a row hash before
    writing, so each task covers a contiguous run of partition values (few
    files per partition) while a very large partition value still spreads
    over several tasks. Dynamic overwrite leaves no _SUCCESS file at the table
    root, so a marker records that a write finished.
    """
    from pyspark.sql import functions as F

    from courtline.operators.placement import partitions_for

    spread = df.repartitionByRange(partitions_for(df), *[F.col(c) for c in columns], F.xxhash64(*df.columns))
    (spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))
    write_marker(df.sparkSession, f"{path.rstrip('/')}/{WRITTEN}")
