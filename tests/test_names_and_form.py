"""Resolved names and leak-free recent form: reference SQL, small examples and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.plans import names
from courtline.sources.tables import box_scores, teams
from tests.compare import assert_frames_close, assert_same_rows


def test_names_of_made_up_lines(spark):
    # Made-up players and codes.
    lines = spark.createDataFrame(
        [("Ana Bo", "bos"), ("Ana Bo", " BOS "), ("ANA BO", "Bos"), ("Ana Bo ", "xyz "), ("Éa", "orl"), ("éa", None),
         (None, "BOS")], "player string, team string").withColumn("opp", F.lit("ORL"))
    codes = spark.createDataFrame([("BOS",), ("Orl",), ("ORL",), (None,)], "abbreviation string")
    resolved = names.resolve_names(lines, codes)
    got = sorted(map(tuple, resolved.collect()), key=str)
    assert got == sorted([("Ana Bo", "BOS", "ORL")] * 3 + [("Ana Bo", "xyz ", "ORL"), ("Éa", "ORL", "ORL"),
                                                          ("Éa", None, "ORL"), (None, "BOS", "ORL")], key=str)
    assert_frames_close(names.resolve_names(resolved, codes), resolved)


def test_second_run_changes_nothing(spark, sf0001):
    once = names.resolve_box_score_names(spark, sf0001)
    assert once.exceptAll(names.resolve_names(once, teams(spark, sf0001))).isEmpty()
