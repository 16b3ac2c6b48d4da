"""What jobs move between tasks: lines are shuffled once, and no name, task or driver gets a growing share."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F
from courtline.operators.aggregates import STAT_SOURCES, team_game_stats
from courtline.operators.cleaning import drop_placed_duplicates
from courtline.operators import placement
from courtline.operators.lines import team_game_lines
from courtline.operators.timeseries import last_before
from courtline.plans import names, quality
from courtline.schemas import BOX_SCORES
from courtline.streaming import cleaning, common
from courtline.streaming.common import append_partitions

# Plans as they are for tables too large to broadcast.
LARGE = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}


def planned(spark, make):
    """The result of ``make``, planned as for large tables."""
    before = {key: spark.conf.get(key) for key in LARGE}
    try:
        for key, value in LARGE.items():
            spark.conf.set(key, value)
        return make()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lines(spark, *changes: dict):
    """Made-up lines of one team-game that differ as ``changes`` say."""
    base = {"row_index": 1, "player": "Ana Bo", "team": "BOS", "game_date": "2024-01-02", "pts": 5,
            "ingested_at": dt.datetime(2024, 1, 3)}
    return spark.createDataFrame([tuple((base | change).get(c) for c in BOX_SCORES.fieldNames()) for change in changes],
                                 BOX_SCORES)


def test_roll_up_counts_equal_lines_once_and_shuffles_once(spark):
    # The second and third differ only in which of two columns holds the value.
    box = lines(spark, {}, {"stl": 1}, {"blk": 1}, {"blk": 1})
    stats = planned(spark, lambda: (plan_of(s := team_game_stats(team_game_lines(box, STAT_SOURCES))), s.first().pts))
    assert stats[0].count("Exchange") == 1
    assert stats[1] == 15


def test_lines_of_one_name_are_joined_by_many_tasks(spark):
    box = spark.range(2000).withColumn("player", F.lit("Team Totals"))
    tasks = planned(spark, lambda: names.resolve_spellings(box, "player").select(
        F.spark_partition_id()).distinct().count())
    assert tasks > 1


def test_repeated_rows_are_appended_once(spark, tmp_path):
    rows = spark.createDataFrame([("2024-01", 1, None), ("2024-01", 1, None), ("2024-02", 1, "a")],
                                 "month string, day int, note string")
    append_partitions(rows, str(tmp_path / "rows"), ["month"], ["day"])
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 2


def test_copies_are_found_with_one_sort_and_no_hash_table(spark):
    # Made-up lines; the second and third are copies of each other.
    box = lines(spark, {}, {"stl": 1, "fg_pct": 0.0}, {"stl": 1, "fg_pct": -0.0}, {"stl": None, "fg_pct": 0.0})
    plan, rows = planned(spark, lambda: (plan_of(df := quality.checked_box_scores(box)), df.count()))
    assert rows == 3
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan and plan.count("Sort [") == 1


def test_appended_rows_are_sorted_once_and_not_hashed(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(common, "drop_placed_duplicates", lambda df: plans.append(found := drop_placed_duplicates(df)) or found)
    rows = spark.createDataFrame([("2024-01", 1, -0.0), ("2024-01", 1, 0.0), ("2024-01", 1, None)], "month string, day int, share double")
    append_partitions(rows, str(tmp_path / "rows"), ["month"], ["day"])
    plan = planned(spark, lambda: plan_of(plans[0].sortWithinPartitions("month", "day")))
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 2


def test_lines_of_a_roll_up_are_sorted_and_not_hashed(spark):
    box = lines(spark, {}, {}, {"stl": 1})
    plan, rows = planned(spark, lambda: (plan_of(df := team_game_lines(box)), df.count()))
    assert rows == 2 and "Aggregate" not in plan


def test_streamed_lines_are_cleaned_with_one_shuffle_and_no_hash_table(spark, tmp_path):
    box = lines(spark, {}, {}, {"stl": 1})
    plan, rows = planned(spark, lambda: (plan_of(df := cleaning.unseen_rows(box, str(tmp_path / "none"), 0)), df.count()))
    assert rows == 2 and plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_partitions_of_a_roll_up_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(placement, "TASK_ROWS", 1)
    box = lines(spark, *[{"row_index": i} for i in range(30)])
    assert team_game_lines(box).rdd.getNumPartitions() == 30


def test_partitions_of_appended_rows_grow_in_number_not_in_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(placement, "TASK_ROWS", 10)
    rows = spark.createDataFrame([("2024-01", day) for day in range(200)], "month string, day int")
    append_partitions(rows, str(tmp_path / "rows"), ["month"], ["day"])
    assert len(list((tmp_path / "rows" / "month=2024-01").glob("*.parquet"))) == 20


def test_partitions_of_a_search_for_earlier_states_can_be_set(spark):
    points = spark.createDataFrame([("a", 2), ("b", 1)], "key string, day int")
    states = spark.createDataFrame([("a", 1, 7), ("b", 1, 8)], "key string, day int, state int")
    found = last_before(points, states, "key", "day", ["state"], 30)
    assert found.rdd.getNumPartitions() == 30 and sorted(found.collect()) == [("a", 2, 7), ("b", 1, None)]
