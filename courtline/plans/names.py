"""One spelling for every player and team, so that nobody loses points to a misspelt name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.sources.tables import box_scores, teams

#: Tasks that share the rows of one name; a tenth of all lines are named "Team Totals".
SHARES = 32


def resolve_codes(df: DataFrame, column: str, team_rows: DataFrame) -> DataFrame:
    """Replace team codes by the abbreviation they equal without outer spaces, if need be in any case.

    Of several that differ in case only, the least is taken. Codes that match none stay as they are.
    """
    codes = team_rows.where("abbreviation is not null").groupBy(F.lower("abbreviation").alias("_folded")).agg(
        F.array_sort(F.collect_set("abbreviation")).alias("_codes"))
    stripped = F.trim(column)
    exact = F.when(F.array_contains("_codes", stripped), stripped)
    return df.join(codes, F.lower(stripped) == F.col("_folded"), "left").withColumn(
        column, F.coalesce(exact, F.col("_codes")[0], column)).drop("_folded", "_codes")


def resolve_spellings(df: DataFrame, column: str) -> DataFrame:
    """Replace names that are equal without outer spaces and case by their most frequent spelling.

    On a tie the least spelling is taken. Names are counted before they are shuffled, so a name that many rows
    share costs one row a task. The rows of a name are spread over ``SHARES`` tasks when they are joined.
    """
    folded = F.lower(F.trim(column))
    counts = df.groupBy(folded.alias("_folded"), F.trim(column).alias("_spelling")).agg(F.count("*").alias("_uses"))
    chosen = counts.groupBy("_folded").agg(F.min(F.struct(-F.col("_uses"), "_spelling"))["_spelling"].alias("_chosen"))
    chosen = chosen.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    share = F.pmod(F.xxhash64(*df.columns), F.lit(SHARES))
    return df.join(chosen, (folded == F.col("_folded")) & (share == F.col("_share")), "left").withColumn(
        column, F.col("_chosen")).drop("_folded", "_chosen", "_share")


def resolve_names(box: DataFrame, team_rows: DataFrame) -> DataFrame:
    """The lines with player, team and opponent in one spelling each; other columns and repeated rows stay.

    Null names stay null, and a second run changes nothing.
    """
    resolved = resolve_spellings(box, "player")
    for column in ("team", "opp"):
        resolved = resolve_codes(resolved, column, team_rows)
    return resolved.select(*box.columns)


def resolve_box_score_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every box-score line with one spelling for each player and team."""
    return resolve_names(box_scores(spark, data_dir), teams(spark, data_dir))


def _code_sql(column: str) -> str:
    return f"""CASE
    WHEN trim({column}, ' ') IN (SELECT abbreviation FROM teams) THEN trim({column}, ' ')
    ELSE COALESCE((SELECT MIN(abbreviation) FROM teams WHERE lower(abbreviation) = lower(trim(b.{column}, ' '))), {column})
  END AS {column}"""


RESOLVE_BOX_SCORE_NAMES_SQL = """
WITH uses AS (
  SELECT lower(trim(player, ' ')) AS folded, trim(player, ' ') AS spelling, COUNT(*) AS n
  FROM box_scores GROUP BY ALL),
chosen AS (
  SELECT folded, spelling FROM uses
  QUALIFY ROW_NUMBER() OVER (PARTITION BY folded ORDER BY n DESC, spelling) = 1)
SELECT b.* REPLACE (c.spelling AS player,
  """ + _code_sql("team") + """,
  """ + _code_sql("opp") + """)
FROM box_scores b LEFT JOIN chosen c ON c.folded = lower(trim(b.player, ' '))
"""
