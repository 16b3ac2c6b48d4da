"""What the writing jobs leave behind: snapshots, clean and quarantine tables, merged tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from courtline.plans import quality
from courtline.sources.snapshots import read_snapshot, snapshot_dates, write_snapshot


def test_snapshots_replace_same_day_and_keep_others(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    write_snapshot(spark.range(3), root, "2025-01-01")
    write_snapshot(spark.range(5), root, "2025-01-02")
    write_snapshot(spark.range(2), root, "2025-01-02")
    assert snapshot_dates(spark, root) == ["2025-01-01", "2025-01-02"]
    assert read_snapshot(spark, root).count() == 2
    assert read_snapshot(spark, root, "2025-01-01").count() == 3
    write_snapshot(spark.range(4), root, "2025-01-03", fmt="csv")
    assert read_snapshot(spark, root, "2025-01-03", fmt="csv", schema="id long").count() == 4


def test_validation_splits_clean_and_quarantine(spark, sf0001):
    failures = quality.validate_box_scores(spark, sf0001)
    n_failed_rows = failures.select(*[c for c in failures.columns if c != "rule"]).distinct().count()
    distinct_rows = spark.read.parquet(os.path.join(sf0001, "box_scores.parquet")).distinct().count()
    from courtline.session import dataset_root
    written = spark.read.parquet(f"{dataset_root(spark, sf0001)}/box_score_validation")
    counts = {r.outcome: r["count"] for r in written.groupBy("outcome").count().collect()}
    assert counts["quarantine"] == n_failed_rows
    assert counts.get("clean", 0) + counts["quarantine"] == distinct_rows


def test_latest_lines_merge_is_idempotent(spark, sf0001):
    first = quality.latest_box_score_lines(spark, sf0001)
    before = first.columns, sorted(first.collect())
    again = quality.latest_box_score_lines(spark, sf0001)
    assert (again.columns, sorted(again.collect())) == before
    assert again.groupBy("player", "team", "game_date").count().where(F.col("count") > 1).count() == 0


def test_a_rerun_without_rows_replaces_the_days_snapshot(spark, tmp_path):
    from courtline.sources.snapshots import read_snapshot, write_snapshot
    rows = spark.range(3)
    write_snapshot(rows, str(tmp_path), "2024-01-01")
    write_snapshot(rows, str(tmp_path), "2024-01-02")
    write_snapshot(rows.limit(0), str(tmp_path), "2024-01-02")
    assert read_snapshot(spark, str(tmp_path)).count() == 0
    assert read_snapshot(spark, str(tmp_path), "2024-01-01").count() == 3


def test_feed_dates_take_only_real_times(spark):
    from courtline.functions.dates import feed_date
    texts = ["2024-01-01", "2024-01-01T00:00:00.000Z", "2024-01-01T", "2024-01-01Tnonsense", "2024-01-01T25:00"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    assert [r[0] is not None for r in df.select(feed_date("d")).collect()] == [True, True, False, False, False]
