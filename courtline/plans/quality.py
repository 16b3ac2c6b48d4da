"""Data-quality jobs: rule checks with quarantine, newest versions, profiles and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.dates import feed_date, iso_date, month_label
from courtline.operators import validation as V
from courtline.operators.cleaning import drop_placed_duplicates, duplicate_groups, null_profile, numeric_columns
from courtline.operators.lines import LINE_PLACE, TEAM_TOTALS, dated_lines
from courtline.operators.versions import latest_by
from courtline.schemas import BOX_SCORES, COUNT_COLUMNS
from courtline.session import dataset_root
from courtline.sources import feeds as feed_ops
from courtline.sources.merge import merge_latest
from courtline.sources.tables import box_scores, game_feeds, table_path

LINE_KEYS = ["player", "team", "game_date"]
GAME_COLUMNS = ["id", "date", "season", "status", "period", "postseason", "home_team_id",
                "home_team_abbreviation", "visitor_team_id", "visitor_team_abbreviation",
                "home_team_score", "visitor_team_score", "score", "fetched_at"]


# ---------------------------------------------------------------- validation

def with_outcome(checked: DataFrame) -> DataFrame:
    return checked.withColumn("outcome", F.when(F.size("rules") == 0, "clean").otherwise("quarantine"))


def checked_box_scores(box: DataFrame) -> DataFrame:
    """Distinct rows with the array of rules each breaks (empty when clean) and the outcome.

    Rows are checked before copies are dropped, so that one sort serves both that and writing by outcome.
    """
    checked = with_outcome(V.with_failures(box.repartition(*LINE_PLACE), V.box_score_rules()))
    return drop_placed_duplicates(checked, ["outcome", *box.columns])


def write_validated(df: DataFrame, path: str) -> None:
    """Write checked rows once, split into outcome=clean and outcome=quarantine folders."""
    df.write.mode("overwrite").partitionBy("outcome").parquet(path)


def validate_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each distinct line; write clean and quarantined lines; return one row per failed rule."""
    path = f"{dataset_root(spark, data_dir)}/box_score_validation"
    write_validated(checked_box_scores(box_scores(spark, data_dir)), path)
    quarantine = spark.read.parquet(path).where(F.col("outcome") == "quarantine").drop("outcome")
    return V.explode_failures(quarantine).select(*BOX_SCORES.fieldNames(), "rule")


def feed_failures(feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(response-level failures, records with their failed record rules)."""
    responses = (V.with_failures(feeds, V.response_rules())
                 .select("response_id", F.lit(None).cast("int").alias("position"),
                         F.lit(None).cast("bigint").alias("record_id"), "rules"))
    recs = feed_ops.records(feeds, context=("response_id", "fetched_at"))
    recs = V.with_failures(recs, V.record_rules())
    return responses, recs


def validate_game_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per failed response or record check; records are written as clean or quarantine."""
    responses, recs = feed_failures(game_feeds(spark, data_dir))
    path = f"{dataset_root(spark, data_dir)}/game_feed_validation"
    write_validated(with_outcome(recs.select("response_id", "fetched_at", F.col("position").cast("int"),
                                             "rec", "rules")), path)
    quarantined = spark.read.parquet(path).where(F.col("outcome") == "quarantine")
    record_rows = quarantined.select("response_id", "position", F.col("rec.id").alias("record_id"), "rules")
    return (V.explode_failures(responses).unionByName(V.explode_failures(record_rows))
            .select("response_id", "position", "record_id", "rule"))


# ---------------------------------------------------------- newest versions

def line_order() -> list:
    """Version order of a line: landed later, then greater row number."""
    return [F.col("ingested_at"), F.col("row_index")]


def team_lines(box: DataFrame) -> DataFrame:
    """Lines with a team and a real date, all versions."""
    return box.withColumn("game_date", iso_date("game_date")).where(
        F.col("game_date").isNotNull() & F.col("team").isNotNull())


def latest_lines(box: DataFrame) -> DataFrame:
    """Newest delivered version of each (player, team, game_date) line."""
    return latest_by(team_lines(box), LINE_KEYS, line_order())


def latest_box_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newest line versions into a table keyed by player, team and game_date.

    Late lines reach back over months, so a delivery touches most days of a month it touches at all; the table is
    partitioned by month and has a thirtieth of the folders and files.
    """
    path = f"{dataset_root(spark, data_dir)}/latest_box_score_lines"
    updates = team_lines(box_scores(spark, data_dir)).withColumn("game_month", month_label("game_date"))
    merged = merge_latest(spark, path, updates, LINE_KEYS, line_order(), partition_by=["game_month"])
    return merged.drop("game_month")


def game_versions(feeds: DataFrame) -> DataFrame:
    """Records of successful calls, one row per version, with the version's ordering columns."""
    recs = feed_ops.records(feeds.where(F.col("status_code") == 200),
                            context=("response_id", "fetched_at"))
    return (recs.where(F.col("rec.id").isNotNull())
            .select(*feed_ops.current_game_columns(), "fetched_at", "response_id",
                    F.col("position").cast("int").alias("position")))


def game_order() -> list:
    """Version order of a game record: fetched later, then greater response id, then lower position."""
    return [F.col("fetched_at"), F.col("response_id"), -F.col("position")]


def latest_games(feeds: DataFrame) -> DataFrame:
    """One row per game id: the newest version of its record."""
    return latest_by(game_versions(feeds), ["id"], game_order()).select(*GAME_COLUMNS)


def latest_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge feed records into the current-games table keyed by id; reruns change nothing."""
    path = f"{dataset_root(spark, data_dir)}/current_games"
    versions = game_versions(game_feeds(spark, data_dir))
    merged = merge_latest(spark, path, versions, ["id"], game_order())
    return merged.select(*GAME_COLUMNS)


# --------------------------------------------------------------- profiles

def box_score_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once, identical in every column, with their copy counts."""
    groups = duplicate_groups(box_scores(spark, data_dir))
    return groups.where(F.col("copies") >= 2)


def box_score_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per column of the raw box scores, with a table-wide '*' row."""
    return null_profile(box_scores(spark, data_dir))


def available_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct team codes as stored, with the number of lines carrying each."""
    box = box_scores(spark, data_dir)
    return (box.where(F.col("team").isNotNull())
            .groupBy("team").agg(F.count(F.lit(1)).alias("lines")))


def numeric_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of the box-score table (its own schema), minus row_index and pts, in order."""
    schema = spark.read.parquet(table_path(data_dir, "box_scores")).schema
    fields = numeric_columns(schema, exclude=("row_index", "pts"))
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, type string")


def late_box_score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game month: lines, lines landing more than two days late, and the worst lateness."""
    box = box_scores(spark, data_dir).select("game_date", "ingested_at")
    dated = box.withColumn("game_date", iso_date("game_date")).where(F.col("game_date").isNotNull())
    micros = F.expr("timestampdiff(MICROSECOND, CAST(game_date AS TIMESTAMP_NTZ), ingested_at)")
    late = dated.withColumn("lateness_days", F.floor(micros / F.lit(86_400_000_000)).cast("bigint"))
    return (late.groupBy(F.date_format("game_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("lateness_days") > 2).alias("late_lines"),
                 F.max("lateness_days").alias("max_lateness_days")))


# ----------------------------------------------------------- reconciliation

def team_totals_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-totals lines whose stats differ from the sum of that team-game's player lines.

    Player lines are summed per (game_date, team) with partial aggregation, so
    the join pairs one sum row with each distinct totals line; the fifteen
    stats are then unpivoted and compared.
    """
    rows = dated_lines(box_scores(spark, data_dir)).where(F.col("team").isNotNull())
    totals = rows.where(F.col("player") == TEAM_TOTALS)
    sums = (rows.where(F.col("player") != TEAM_TOTALS).groupBy("game_date", "team")
            .agg(*[F.sum(c).alias(f"_sum_{c}") for c in COUNT_COLUMNS]))
    joined = totals.join(sums, ["game_date", "team"], "left")
    entries = F.array(*[F.struct(F.lit(c).alias("stat"), F.col(c).alias("totals_value"),
                                 F.coalesce(F.col(f"_sum_{c}"), F.lit(0)).cast("bigint").alias("lines_sum"))
                        for c in COUNT_COLUMNS])
    long = joined.select("game_date", "team", "row_index", "ingested_at", F.inline(entries))
    return long.where(F.col("totals_value").isNull() | (F.col("totals_value") != F.col("lines_sum")))


def box_score_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final games whose feed scores disagree with points summed from the box-score lines."""
    games = (latest_games(game_feeds(spark, data_dir))
             .where((F.col("status") == "Final") & F.col("date").isNotNull()))
    lines = latest_lines(box_scores(spark, data_dir)).where(F.col("player") != TEAM_TOTALS)
    points = lines.groupBy("team", "game_date").agg(F.coalesce(F.sum("pts"), F.lit(0)).alias("box"))
    home = points.select(F.col("team").alias("home_team"), F.col("game_date").alias("date"),
                         F.col("box").alias("box_home"))
    visitor = points.select(F.col("team").alias("visitor_team"), F.col("game_date").alias("date"),
                            F.col("box").alias("box_visitor"))
    g = games.select("id", "date", F.col("home_team_abbreviation").alias("home_team"),
                     F.col("visitor_team_abbreviation").alias("visitor_team"),
                     F.col("home_team_score").alias("feed_home"),
                     F.col("visitor_team_score").alias("feed_visitor"))
    joined = g.join(home, ["home_team", "date"], "left").join(visitor, ["visitor_team", "date"], "left")
    agree_home = F.coalesce(F.col("feed_home") == F.col("box_home"), F.lit(False))
    agree_visitor = F.coalesce(F.col("feed_visitor") == F.col("box_visitor"), F.lit(False))
    issue = (F.when(F.col("box_home").isNull() | F.col("box_visitor").isNull(), "missing_in_box")
             .when(F.col("feed_home").isNull() | F.col("feed_visitor").isNull(), "missing_in_feed")
             .otherwise("points_differ"))
    return (joined.where(~(agree_home & agree_visitor))
            .select("id", "date", "home_team", "visitor_team", "feed_home", "box_home",
                    "feed_visitor", "box_visitor", issue.alias("issue")))


# ------------------------------------------------------------ reference SQL

_ISO = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
_DATE = ("CASE WHEN " + _ISO + " THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")
_FEED_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T.*)?') "
              "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END")
_RAW = BOX_SCORES.fieldNames()

VALIDATE_BOX_SCORES_SQL = f"""
WITH checked AS (
  SELECT *, list_filter([
    CASE WHEN ({_DATE.format(c='game_date')}) IS NULL THEN 'bad_date' END,
    CASE WHEN team IS NULL THEN 'missing_team' END,
    CASE WHEN result IS NULL OR NOT regexp_full_match(result, '[WL] [0-9]+-[0-9]+( [(](OT|2OT)[)])?')
         THEN 'bad_result' END,
    CASE WHEN home_away IS NULL OR home_away NOT IN ('Home', 'Away') THEN 'bad_home_away' END,
    CASE WHEN fg > fga OR fg3 > fg3a OR ft > fta THEN 'made_over_attempted' END,
    CASE WHEN {' OR '.join(f'{c} < 0' for c in COUNT_COLUMNS)} THEN 'negative_count' END,
    CASE WHEN pts <> 2 * fg + fg3 + ft THEN 'points_mismatch' END], lambda x: x IS NOT NULL) AS rules
  FROM (SELECT DISTINCT * FROM box_scores))
SELECT * EXCLUDE (rules), UNNEST(rules) AS rule FROM checked
"""

VALIDATE_GAME_FEEDS_SQL = f"""
WITH responses AS (
  SELECT response_id, list_filter([
    CASE WHEN status_code <> 200 THEN 'failed_call' END,
    CASE WHEN status_code = 200 AND data IS NULL THEN 'missing_data' END,
    CASE WHEN len(data) = 0 THEN 'empty_page' END], lambda x: x IS NOT NULL) AS rules
  FROM game_feeds),
recs AS (
  SELECT response_id, UNNEST(data) AS rec, UNNEST(generate_series(0, len(data) - 1)) AS position
  FROM game_feeds WHERE len(data) > 0),
rec_checks AS (
  SELECT response_id, CAST(position AS INTEGER) AS position, rec.id AS record_id, list_filter([
    CASE WHEN ({_FEED_DATE.format(c='rec.date')}) IS NULL THEN 'bad_date' END,
    CASE WHEN rec.status = 'Final' AND (rec.home_team_score IS NULL OR rec.visitor_team_score IS NULL)
         THEN 'missing_score' END,
    CASE WHEN rec.score <> rec.home_team_score + rec.visitor_team_score THEN 'score_mismatch' END,
    CASE WHEN rec.home_team IS NULL OR rec.home_team.id IS NULL OR rec.visitor_team IS NULL
              OR rec.visitor_team.id IS NULL THEN 'missing_team' END], lambda x: x IS NOT NULL) AS rules
  FROM recs)
SELECT response_id, CAST(NULL AS INTEGER) AS position, CAST(NULL AS BIGINT) AS record_id,
       UNNEST(rules) AS rule FROM responses
UNION ALL
SELECT response_id, position, record_id, UNNEST(rules) AS rule FROM rec_checks
"""

# Distinct versions tied on ingested_at and row_index: the greatest in table column order wins.
_LINE_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in _RAW if c not in ("player", "team", "game_date"))

_LATEST_LINES_CTE = f"""
latest_lines AS (
  SELECT * FROM (SELECT * REPLACE ({_DATE.format(c='game_date')} AS game_date) FROM box_scores)
  WHERE game_date IS NOT NULL AND team IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY player, team, game_date
                             ORDER BY ingested_at DESC, row_index DESC, {_LINE_TIES}) = 1)
"""

LATEST_BOX_SCORE_LINES_SQL = "WITH " + _LATEST_LINES_CTE + "SELECT * FROM latest_lines"

_LATEST_GAMES_CTE = f"""
feed_recs AS (
  SELECT response_id, fetched_at, UNNEST(data) AS rec, UNNEST(generate_series(0, len(data) - 1)) AS position
  FROM game_feeds WHERE status_code = 200 AND len(data) > 0),
latest_games AS (
  SELECT rec.id AS id, {_FEED_DATE.format(c='rec.date')} AS date, rec.season AS season,
         rec.status AS status, rec.period AS period, rec.postseason AS postseason,
         rec.home_team.id AS home_team_id, rec.home_team.abbreviation AS home_team_abbreviation,
         rec.visitor_team.id AS visitor_team_id, rec.visitor_team.abbreviation AS visitor_team_abbreviation,
         rec.home_team_score AS home_team_score, rec.visitor_team_score AS visitor_team_score,
         rec.score AS score, fetched_at
  FROM feed_recs WHERE rec.id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY rec.id ORDER BY fetched_at DESC, response_id DESC, position ASC) = 1)
"""

LATEST_GAME_RECORDS_SQL = "WITH " + _LATEST_GAMES_CTE + "SELECT * FROM latest_games"

BOX_SCORE_DUPLICATE_GROUPS_SQL = """
SELECT *, COUNT(*) AS copies FROM box_scores GROUP BY ALL HAVING COUNT(*) >= 2
"""

BOX_SCORE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, {i} AS position, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
     f"COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*) AS share FROM box_scores" for i, c in enumerate(_RAW)]
    + ["SELECT '*' AS column_name, -1 AS position, CAST(SUM(" + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _RAW)
       + f") AS BIGINT) AS nulls, SUM(" + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _RAW)
       + f") / (COUNT(*) * {len(_RAW)}) AS share FROM box_scores"])

AVAILABLE_TEAMS_SQL = """
SELECT team, COUNT(*) AS lines FROM box_scores WHERE team IS NOT NULL GROUP BY team
"""

LATE_BOX_SCORE_ARRIVALS_SQL = f"""
WITH dated AS (
  SELECT {_DATE.format(c='game_date')} AS d, ingested_at FROM box_scores),
late AS (
  SELECT d, CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(d AS TIMESTAMP))) / 86400000000.0) AS BIGINT)
         AS lateness FROM dated WHERE d IS NOT NULL)
SELECT strftime(d, '%Y-%m') AS month, COUNT(*) AS lines, COUNT(*) FILTER (WHERE lateness > 2) AS late_lines,
       MAX(lateness) AS max_lateness_days
FROM late GROUP BY 1
"""

TEAM_TOTALS_CONSISTENCY_SQL = f"""
WITH rows_ AS (
  SELECT * FROM (SELECT DISTINCT * REPLACE ({_DATE.format(c='game_date')} AS game_date) FROM box_scores)
  WHERE game_date IS NOT NULL AND team IS NOT NULL),
totals AS (SELECT * FROM rows_ WHERE player = 'Team Totals'),
sums AS (
  SELECT game_date, team, {', '.join(f'SUM({c}) AS {c}' for c in COUNT_COLUMNS)}
  FROM rows_ WHERE player <> 'Team Totals' GROUP BY game_date, team)
""" + "\nUNION ALL\n".join(
    f"SELECT t.game_date, t.team, t.row_index, t.ingested_at, '{c}' AS stat, t.{c} AS totals_value, "
    f"CAST(COALESCE(s.{c}, 0) AS BIGINT) AS lines_sum FROM totals t LEFT JOIN sums s USING (game_date, team) "
    f"WHERE t.{c} IS NULL OR t.{c} <> COALESCE(s.{c}, 0)" for c in COUNT_COLUMNS)

BOX_SCORE_FEED_RECONCILIATION_SQL = "WITH " + _LATEST_GAMES_CTE + "," + _LATEST_LINES_CTE + """,
points AS (
  SELECT team, game_date, CAST(COALESCE(SUM(pts), 0) AS BIGINT) AS box
  FROM latest_lines WHERE player <> 'Team Totals' GROUP BY team, game_date)
SELECT g.id, g.date, g.home_team_abbreviation AS home_team, g.visitor_team_abbreviation AS visitor_team,
       g.home_team_score AS feed_home, h.box AS box_home, g.visitor_team_score AS feed_visitor,
       v.box AS box_visitor,
       CASE WHEN h.box IS NULL OR v.box IS NULL THEN 'missing_in_box'
            WHEN g.home_team_score IS NULL OR g.visitor_team_score IS NULL THEN 'missing_in_feed'
            ELSE 'points_differ' END AS issue
FROM latest_games g
LEFT JOIN points h ON h.team = g.home_team_abbreviation AND h.game_date = g.date
LEFT JOIN points v ON v.team = g.visitor_team_abbreviation AND v.game_date = g.date
WHERE g.status = 'Final' AND g.date IS NOT NULL
  AND NOT (COALESCE(g.home_team_score = h.box, FALSE) AND COALESCE(g.visitor_team_score = v.box, FALSE))
"""
