"""Declared schemas of the raw inputs.

Raw files are read with these schemas instead of inference, so a malformed
value becomes a typed null or an unparsed string, never a silently widened
column, and the scan can prune columns from the declared list.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Counting stats of a box-score line, in table order.
COUNT_COLUMNS = ["fg", "fga", "fg3", "fg3a", "ft", "fta", "orb", "drb", "trb",
                 "ast", "stl", "blk", "tov", "pf", "pts"]

BOX_SCORES = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("player", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("opp", T.StringType()),
    T.StructField("game_date", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("home_away", T.StringType()),
    T.StructField("mp", T.DoubleType()),
    T.StructField("fg", T.LongType()),
    T.StructField("fga", T.LongType()),
    T.StructField("fg_pct", T.DoubleType()),
    T.StructField("fg3", T.LongType()),
    T.StructField("fg3a", T.LongType()),
    T.StructField("fg3_pct", T.DoubleType()),
    T.StructField("ft", T.LongType()),
    T.StructField("fta", T.LongType()),
    T.StructField("ft_pct", T.DoubleType()),
    T.StructField("orb", T.LongType()),
    T.StructField("drb", T.LongType()),
    T.StructField("trb", T.LongType()),
    T.StructField("ast", T.LongType()),
    T.StructField("stl", T.LongType()),
    T.StructField("blk", T.LongType()),
    T.StructField("tov", T.LongType()),
    T.StructField("pf", T.LongType()),
    T.StructField("pts", T.LongType()),
    T.StructField("plus_minus", T.LongType()),
    T.StructField("game_score", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

FEED_TEAM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("conference", T.StringType()),
])

GAME_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("postseason", T.BooleanType()),
    T.StructField("home_team", FEED_TEAM),
    T.StructField("visitor_team", FEED_TEAM),
    T.StructField("home_team_score", T.LongType()),
    T.StructField("visitor_team_score", T.LongType()),
    T.StructField("score", T.LongType()),
])

GAME_FEEDS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("request_path", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("data", T.ArrayType(GAME_RECORD)),
    T.StructField("meta", T.StructType([
        T.StructField("per_page", T.IntegerType()),
        T.StructField("next_cursor", T.LongType()),
    ])),
])

TEAMS = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("conference", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("league", T.StringType()),
    T.StructField("founded_year", T.IntegerType()),
])

FIXTURES = T.StructType([
    T.StructField("fixture_id", T.LongType()),
    T.StructField("game_day", T.DateType()),
    T.StructField("tipoff", T.TimestampNTZType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("away_team_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

TABLES = {
    "box_scores": BOX_SCORES,
    "game_feeds": GAME_FEEDS,
    "teams": TEAMS,
    "fixtures": FIXTURES,
}
