"""Streamed and incremental jobs: final tables against reference SQL, then arrival in several
batches, replays and restarts against the batch results over the same lines."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courtline.plans import matchups, quality, team_form
from courtline.operators.lines import dated_lines
from courtline.plans.team_form import TEAM_POINTS_EMA_ADJUSTED_SQL
from courtline.streaming import cleaning, form_store, games, team_stats
from tests.compare import assert_frames_close, assert_same_rows

CASES = [
    (cleaning.streaming_box_score_cleaning, cleaning.STREAMING_BOX_SCORE_CLEANING_SQL),
    (team_stats.streaming_team_game_stats, team_stats.STREAMING_TEAM_GAME_STATS_SQL),
    (form_store.upsert_team_form_table, TEAM_POINTS_EMA_ADJUSTED_SQL),
    (games.incremental_game_records_merge, quality.LATEST_GAME_RECORDS_SQL),
    (form_store.incremental_matchup_features, matchups.MATCHUP_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_table_matches_reference_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001)
    # A second run resumes from the checkpoint, finds nothing new and leaves the table as it was.
    assert_same_rows(job(spark, sf0001), sql, sf0001)


def land_in_batches(spark, data_dir: str, parts: int) -> str:
    """Split box_scores by ingest day into ``parts`` files landing in order (oldest first)."""
    landing = tempfile.mkdtemp(prefix="landing-")
    box = spark.read.parquet(os.path.join(data_dir, "box_scores.parquet"))
    days = sorted(r[0] for r in box.select(F.to_date("ingested_at")).distinct().collect())
    cuts = [days[(len(days) * i) // parts] for i in range(1, parts)]
    bounds = [None, *cuts, None]
    for i in range(parts):
        day = F.to_date("ingested_at")
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (day >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (day < F.lit(bounds[i + 1]))
        target = os.path.join(landing, f"tmp-{i}")
        box.where(cond).coalesce(1).write.parquet(target)
        src = [f for f in os.listdir(target) if f.endswith(".parquet")][0]
        final = os.path.join(landing, f"box_scores-{i:03d}.parquet")
        os.rename(os.path.join(target, src), final)
        os.utime(final, (1_700_000_000 + i, 1_700_000_000 + i))
    return landing


def test_form_store_matches_batch_after_each_batch(spark, sf0001):
    landing = land_in_batches(spark, sf0001, 3)
    files = sorted(f for f in os.listdir(landing) if f.startswith("box_scores-"))
    root, ck = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="ck-")
    teams = spark.read.parquet(os.path.join(sf0001, "teams.parquet"))
    box = spark.read.parquet(os.path.join(sf0001, "box_scores.parquet"))
    store = form_store.maintain(spark, landing, root, ck, teams, max_files=1)
    assert len(files) == 3
    expected = matchups.matchup_features_from(box, teams)
    assert assert_frames_close(store.pair_table(), expected) > 0
    form = team_form.team_form_from_box(box).select("game_date", "team", "pts", "ema5", "ema10", "rest_days")
    assert_frames_close(store.side_table(), form)


def test_form_store_prefix_equals_batch_over_prefix(spark, sf0001):
    landing = land_in_batches(spark, sf0001, 3)
    root = tempfile.mkdtemp(prefix="store-")
    store = form_store.FormStore(spark, root, None)
    seen = None
    for name in sorted(f for f in os.listdir(landing) if f.startswith("box_scores-"))[:2]:
        batch = spark.read.parquet(os.path.join(landing, name))
        store.merge(batch)
        seen = batch if seen is None else seen.unionByName(batch)
        form = team_form.team_form_from_box(seen).select("game_date", "team", "pts", "ema5", "ema10", "rest_days")
        assert_frames_close(store.side_table(), form)


def test_form_store_batch_replay_changes_nothing(spark, sf0001):
    landing = land_in_batches(spark, sf0001, 2)
    root = tempfile.mkdtemp(prefix="store-")
    store = form_store.FormStore(spark, root, None)
    first = spark.read.parquet(os.path.join(landing, "box_scores-000.parquet"))
    store.merge(first)
    before = sorted(store.side_table().collect())
    store.merge(first)
    assert sorted(store.side_table().collect()) == before
    box = spark.read.parquet(os.path.join(landing, "box_scores-000.parquet"))
    expected = team_form.team_form_from_box(box).select("game_date", "team", "pts", "rest_days")
    assert_frames_close(store.side_table(), expected)


def _copy_file(src: str, landing: str, name: str, stamp: int) -> None:
    with open(src, "rb") as f_in, open(os.path.join(landing, name), "wb") as f_out:
        f_out.write(f_in.read())
    os.utime(os.path.join(landing, name), (stamp, stamp))


def test_streams_resume_after_restart_without_loss_or_repeats(spark, sf0001):
    parts = land_in_batches(spark, sf0001, 3)
    files = sorted(f for f in os.listdir(parts) if f.startswith("box_scores-"))
    landing, out, ck = (tempfile.mkdtemp(prefix=p) for p in ("land-", "out-", "ck-"))
    clean_out, clean_ck = tempfile.mkdtemp(prefix="clean-"), tempfile.mkdtemp(prefix="cleanck-")
    for k, name in enumerate(files):
        _copy_file(os.path.join(parts, name), landing, name, 1_700_000_000 + k)
        # Each run is a restart: it resumes from the checkpoint and takes only the new file.
        totals = team_stats.team_stats_stream(spark, landing, out, ck)
        clean, _ = cleaning.clean_box_score_stream(spark, landing, clean_out, clean_ck)
    box = spark.read.parquet(os.path.join(sf0001, "box_scores.parquet"))
    lines = team_stats.player_lines(box)
    expected = team_stats.team_game_stats(lines.where(team_stats.accepted(lines))).select(
        "game_date", "team", *team_stats.TEAM_STAT_NAMES)
    assert_frames_close(spark.read.parquet(totals).select(*expected.columns), expected)
    assert_frames_close(spark.read.parquet(clean).select(*box.columns), dated_lines(box))


def test_feed_merge_resumes_and_replays_without_change(spark, sf0001):
    landing, out, ck = (tempfile.mkdtemp(prefix=p) for p in ("fland-", "fout-", "fck-"))
    feeds = spark.read.parquet(os.path.join(sf0001, "game_feeds.parquet"))
    cut = feeds.selectExpr("percentile_approx(response_id, 0.5)").first()[0]
    for k, part in enumerate([feeds.where(F.col("response_id") <= cut), feeds.where(F.col("response_id") > cut)]):
        target = os.path.join(landing, f"tmp-{k}")
        part.coalesce(1).write.parquet(target)
        src = [f for f in os.listdir(target) if f.endswith(".parquet")][0]
        _copy_file(os.path.join(target, src), landing, f"game_feeds-{k}.parquet", 1_700_000_000 + k)
        path = games.merge_feed_stream(spark, landing, out, ck)
    from courtline.sources.merge import read_current
    got = read_current(spark, path).select(*quality.GAME_COLUMNS)
    assert_same_rows(got, quality.LATEST_GAME_RECORDS_SQL, sf0001)
    again = games.merge_feed_stream(spark, landing, out, ck)
    assert_same_rows(read_current(spark, again).select(*quality.GAME_COLUMNS), quality.LATEST_GAME_RECORDS_SQL,
                     sf0001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tables_of_many_files_are_read_whole(spark, sf0001, tmp_path, job, sql):
    for name in ("box_scores", "game_feeds", "teams"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), sql, sf0001)


def test_streamed_cleaning_keeps_rows_that_land_last(spark, sf0001):
    landing = land_in_batches(spark, sf0001, 3)
    files = sorted(f for f in os.listdir(landing) if f.startswith("box_scores-"))
    for age, name in enumerate(reversed(files)):  # the oldest rows land last
        os.utime(os.path.join(landing, name), (1_700_000_000 + age, 1_700_000_000 + age))
    root, checkpoint = tempfile.mkdtemp(prefix="clean-"), tempfile.mkdtemp(prefix="ck-")
    for _ in range(2):
        clean, _ = cleaning.clean_box_score_stream(spark, landing, root, checkpoint, max_files=1)
        assert_same_rows(spark.read.parquet(clean).select(*cleaning.COLUMNS),
                         cleaning.STREAMING_BOX_SCORE_CLEANING_SQL, sf0001)
