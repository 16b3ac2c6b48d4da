"""Game-feed responses: from raw responses to one row per game record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.dates import feed_date

RECORD_FIELDS = ["id", "date", "season", "status", "period", "postseason"]
SCORE_FIELDS = ["home_team_score", "visitor_team_score", "score"]


def records(feeds: DataFrame, context: tuple[str, ...] = ("response_id", "fetched_at")) -> DataFrame:
    """One row per element of every ``data`` array, with its 0-based ``position``.

    Null and empty arrays give no rows. The record stays a struct ``rec``.
    """
    return feeds.select(*context, F.posexplode("data").alias("position", "rec"))


def flat_record_columns(rec: str = "rec") -> list:
    r = F.col(rec)
    return ([r[f].alias(f) for f in RECORD_FIELDS]
            + [r["home_team"]["id"].alias("home_team_id"),
               r["home_team"]["abbreviation"].alias("home_team_abbreviation"),
               r["visitor_team"]["id"].alias("visitor_team_id"),
               r["visitor_team"]["abbreviation"].alias("visitor_team_abbreviation")]
            + [r[f].alias(f) for f in SCORE_FIELDS])


def flatten(feeds: DataFrame) -> DataFrame:
    """Records with their response context and every field as stored (date stays text)."""
    recs = records(feeds)
    return recs.select("response_id", "fetched_at", F.col("position").cast("int").alias("position"),
                       *flat_record_columns())


def current_game_columns(rec: str = "rec") -> list:
    """Record fields of the current-games table: date parsed, teams reduced to id and code."""
    r = F.col(rec)
    return ([r["id"].alias("id"), feed_date(r["date"]).alias("date")]
            + [r[f].alias(f) for f in ("season", "status", "period", "postseason")]
            + flat_record_columns(rec)[6:])
