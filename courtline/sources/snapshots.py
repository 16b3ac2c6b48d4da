"""Dated snapshots: one folder per run date under a dataset root.

A snapshot is written as ``<root>/snapshot_date=yyyy-MM-dd/``. A rerun on the
same day replaces only that day's folder, older
snapshots stay. Readers take the newest snapshot or a named one; listing the
folder names is a metadata call, so no data is scanned to find the latest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtline.sources.files import child_folders

PARTITION = "snapshot_date"


def run_date(value: dt.date | str | None = None) -> str:
    if value is None:
        return dt.date.today().isoformat()
    return value.isoformat() if isinstance(value, dt.date) else str(value)


def write_snapshot(df: DataFrame, root: str, date: dt.date | str | None = None,
                   fmt: str = "parquet", header: bool = True) -> str:
    """Write ``df`` as the snapshot of ``date`` (today by default); returns its folder."""
    day = run_date(date)
    folder = f"{root.rstrip('/')}/{PARTITION}={day}"
    # The day's own folder is the target, so a rerun without rows replaces it too.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", str(header).lower())
    writer.save(folder)
    return folder


def snapshot_dates(spark: SparkSession, root: str) -> list[str]:
    prefix = PARTITION + "="
    return sorted(name[len(prefix):] for name in child_folders(spark, root) if name.startswith(prefix))


def read_snapshot(spark: SparkSession, root: str, date: dt.date | str | None = None,
                  fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the snapshot of ``date``, or the newest one when ``date`` is None."""
    if date is None:
        dates = snapshot_dates(spark, root)
        if not dates:
            raise FileNotFoundError(f"no snapshot under {root}")
        day = dates[-1]
    else:
        day = run_date(date)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(f"{root.rstrip('/')}/{PARTITION}={day}")
