"""Season exports: CSV files whose columns differ in order and presence, read into one typed table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.dates import require_iso_date
from courtline.schemas import BOX_SCORES

#: Headers of an export and the columns they stand for. The export's own row number has no header.
HEADERS = {
    "": "row_index", "Player": "player", "Team": "team", "Opp": "opp", "Date": "game_date", "Result": "result",
    "Home/Away": "home_away", "MP": "mp", "FG": "fg", "FGA": "fga", "FG%": "fg_pct", "3P": "fg3", "3PA": "fg3a",
    "3P%": "fg3_pct", "FT": "ft", "FTA": "fta", "FT%": "ft_pct", "ORB": "orb", "DRB": "drb", "TRB": "trb",
    "AST": "ast", "STL": "stl", "BLK": "blk", "TOV": "tov", "PF": "pf", "PTS": "pts", "+/-": "plus_minus",
    "GmSc": "game_score", "ingested_at": "ingested_at",
}
#: Quotes are doubled inside quoted values, which may hold line breaks; white space is kept.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns of an export in its own order, found by its headers."""
    first = spark.read.options(**{**CSV_OPTIONS, "header": "false"}).csv(path).first()
    headers = [header or "" for header in first or []]
    unknown = [header for header in headers if header not in HEADERS]
    if unknown or len(set(headers)) < len(headers):
        raise ValueError(f"{path}: headers are unknown or repeated: {unknown or headers}")
    return [HEADERS[header] for header in headers]


def read_season_exports(spark: SparkSession, paths: Sequence[str], strict: bool = False) -> DataFrame:
    """Read exports together, one row per record, with the columns and types of the box scores.

    Each path is one export: a file, or a folder of files that share one header. A column that an export
    lacks is null in its rows, and so are empty texts and numbers that cannot be read. Dates stay text; with
    ``strict``, a date that is no real day written yyyy-MM-dd stops the job.
    """
    tables = []
    for path in paths:
        present = export_columns(spark, path)
        schema = T.StructType([BOX_SCORES[name] for name in present])
        rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
        tables.append(rows.select(*[
            (F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
            if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in BOX_SCORES.fields]))
    table = reduce(DataFrame.unionByName, tables)
    if strict:
        # Checked in a filter, so the job also stops when the date is not among the columns it uses.
        table = table.where(require_iso_date("game_date"))
    return table
