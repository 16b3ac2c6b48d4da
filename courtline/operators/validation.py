"""Rule checks that route failing rows to quarantine with the names of the rules they break.

Each rule is a boolean column; a row's failures are gathered into an array in
one projection, so checking costs a single pass with no joins, and the row
explodes into one quarantine row per failed rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.dates import FEED_DATE_PATTERN, feed_date, iso_date
from courtline.schemas import COUNT_COLUMNS

RESULT_PATTERN = r"^[WL] [0-9]+-[0-9]+( \((OT|2OT)\))?\z"


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition is true (null conditions pass)."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def _any(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def box_score_rules() -> list[tuple[str, Column]]:
    """Format and arithmetic rules of a box-score line (as stored, case-sensitive)."""
    c = F.col
    made = [c("fg") > c("fga"), c("fg3") > c("fg3a"), c("ft") > c("fta")]
    negative = [c(x) < 0 for x in COUNT_COLUMNS]
    return [
        ("bad_date", iso_date("game_date").isNull()),
        ("missing_team", c("team").isNull()),
        ("bad_result", c("result").isNull() | ~c("result").rlike(RESULT_PATTERN)),
        ("bad_home_away", ~F.coalesce(c("home_away").isin("Home", "Away"), F.lit(False))),
        ("made_over_attempted", _any(made)),
        ("negative_count", _any(negative)),
        ("points_mismatch", c("pts") != 2 * c("fg") + c("fg3") + c("ft")),
    ]


def record_rules(rec: str = "rec") -> list[tuple[str, Column]]:
    """Checks of one game record inside a feed response."""
    r = F.col(rec)
    home, visitor = r["home_team_score"], r["visitor_team_score"]
    return [
        ("bad_date", r["date"].isNull() | ~r["date"].rlike(FEED_DATE_PATTERN) | feed_date(r["date"]).isNull()),
        ("missing_score", (r["status"] == "Final") & (home.isNull() | visitor.isNull())),
        ("score_mismatch", r["score"] != home + visitor),
        ("missing_team", r["home_team"].isNull() | r["home_team"]["id"].isNull()
         | r["visitor_team"].isNull() | r["visitor_team"]["id"].isNull()),
    ]


def response_rules() -> list[tuple[str, Column]]:
    """Checks of a feed response as a whole."""
    c = F.col
    return [
        ("failed_call", c("status_code") != 200),
        ("missing_data", (c("status_code") == 200) & c("data").isNull()),
        ("empty_page", F.size("data") == 0),
    ]


def with_failures(df: DataFrame, rules: Sequence[tuple[str, Column]], name: str = "rules") -> DataFrame:
    return df.withColumn(name, failed_rules(rules))


def explode_failures(df: DataFrame, name: str = "rules", rule: str = "rule") -> DataFrame:
    """One row per failed rule; rows that pass every rule vanish."""
    return df.select(*[c for c in df.columns if c != name], F.explode(name).alias(rule))
