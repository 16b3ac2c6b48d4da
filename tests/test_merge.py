"""Keyed merges into a partitioned table: newer rows replace, older and repeated ones write nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from courtline.sources.merge import merge_latest


def test_only_partitions_with_newer_rows_are_rewritten(spark, tmp_path):
    path = f"{tmp_path}/table"

    def merge(*rows):
        df = spark.createDataFrame(rows, "k string, v int, at int, month string")
        merged = merge_latest(spark, path, df, ["k", "month"], [F.col("at")], partition_by=["month"])
        files = {m: sorted(os.listdir(f"{path}/{m}")) for m in os.listdir(path) if m.startswith("month=")}
        return sorted(tuple(r) for r in merged.collect()), files

    rows, first = merge(("a", 1, 1, "2024-01"), ("a", 2, 2, "2024-01"), ("b", 3, 1, "2024-02"))
    assert rows == [("a", 2, 2, "2024-01"), ("b", 3, 1, "2024-02")]
    rows, again = merge(("a", 1, 1, "2024-01"), ("b", 3, 1, "2024-02"))
    assert rows == [("a", 2, 2, "2024-01"), ("b", 3, 1, "2024-02")] and again == first
    rows, third = merge(("b", 4, 2, "2024-02"), ("c", 5, 1, "2024-02"), ("a", 0, 0, "2024-01"))
    assert rows == [("a", 2, 2, "2024-01"), ("b", 4, 2, "2024-02"), ("c", 5, 1, "2024-02")]
    assert third["month=2024-01"] == first["month=2024-01"] and third["month=2024-02"] != first["month=2024-02"]
