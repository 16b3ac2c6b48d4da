"""Session helpers: sensible defaults for local runs and shared output folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "courtline.output.dir"


def build_session(master: str = "local[*]", app_name: str = "courtline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Folder for the tables that jobs write (snapshots, quarantine, merged tables).

    Uses ``courtline.output.dir`` when set, else the session's warehouse folder,
    which on a cluster names shared storage.
    """
    return (_conf(spark, OUTPUT_DIR_CONF) or _conf(spark, "spark.sql.warehouse.dir")
            or "spark-warehouse").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a folder inside the output root is used so
    that progress still lands on shared storage rather than a local disk.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    return output_root(spark) + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def source_tag(spark: SparkSession, path: str) -> str:
    """Short stable tag for a source folder, so each input gets its own state.

    The path is completed by its own file system, so the tag of an absolute path or URI does not depend on the
    folder that the driver was started in.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    whole = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return hashlib.sha1(whole.encode("utf-8")).hexdigest()[:12]


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output folder for the tables derived from one input folder."""
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{output_root(spark)}/{name}-{source_tag(spark, data_dir)}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used where several passes (a fit and a scoring, a statistics pass and a
    counting pass) read the same derived table: each pass then scans the
    checkpoint instead of recomputing the lineage, and a lost executor
    recomputes nothing upstream.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Cached while the checkpoint is written, so the lineage is computed once, not twice.
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
