"""The game of every box-score line, also where its date or team is missing.

A line names its game by day, team and opponent, and any of them may be missing. A missing value agrees with
everything, so lines and fixtures cannot meet in one plain join. Each side of a fixture is therefore filed under every
subset of the values that it has, with the least and the greatest side of each file. A line looks up the values that
both have, and fits one side only if the two are the same in all it finds. No line is ever paired with many fixtures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.dates import iso_date
from courtline.schemas import BOX_SCORES
from courtline.sources.tables import box_scores, fixtures

NAMED_BY = ["_day", "_own", "_opposing"]
#: Every way to have at least one of the three values, as bits.
SUBSETS = range(1, 1 << len(NAMED_BY))


def folded(column: str) -> Column:
    """Text without outer spaces and case."""
    return F.upper(F.trim(column))


def final_sides(fx: DataFrame) -> DataFrame:
    """Both sides of each final fixture: ``_place`` (fixture_id and side), day, own and opposing code."""
    sides = [F.struct(F.struct("fixture_id", F.lit(side).alias("side")).alias("_place"),
                      F.col("game_day").alias("_day"), folded(own).alias("_own"), folded(other).alias("_opposing"))
             for side, own, other in (("home", "home_team", "away_team"), ("away", "away_team", "home_team"))]
    return fx.where("status = 'final'").select(F.inline(F.array(*sides)))


def _only(subset: int) -> list[Column]:
    """The values of a subset, the others null."""
    return [(F.col(c) if subset >> i & 1 else F.lit(None).cast("date" if c == "_day" else "string")).alias(c)
            for i, c in enumerate(NAMED_BY)]


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def fitting_sides(keys: DataFrame, sides: DataFrame) -> DataFrame:
    """The keys (day, own and opposing code) that agree with exactly one side, with its ``_place``."""
    known = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") * (1 << i) for i, c in enumerate(NAMED_BY)])
    files = sides.withColumn("_known", known).select("_place", F.inline(F.filter(F.array(*[
        F.struct((F.col("_known").bitwiseAND(F.lit(s)) == s).alias("_filed"), "_known", *_only(s)) for s in SUBSETS]),
        lambda x: x["_filed"]))).groupBy("_known", *NAMED_BY).agg(
            F.min("_place").alias("_least"), F.max("_place").alias("_greatest"))
    key = F.struct(*NAMED_BY).alias("_key")
    asked = keys.select(key, F.inline(F.array(*[F.struct(F.lit(s).alias("_known"), *_only(s)) for s in SUBSETS])))
    asked = asked.where(F.coalesce(*[F.col(c).cast("string") for c in NAMED_BY]).isNotNull())
    found = asked.join(files, (asked["_known"] == files["_known"]) & _same(asked, files, NAMED_BY))
    return found.groupBy("_key").agg(F.min("_least").alias("_place"), F.max("_greatest").alias("_last")).where(
        "_place = _last").select("_key.*", "_place")


def link_lines(box: DataFrame, fx: DataFrame) -> DataFrame:
    """Every line as it is, with the fixture and side it belongs to and how that is known.

    ``link`` is 'direct' if day, team and opponent fit one side of a final fixture; dates that are not written
    yyyy-MM-dd count as missing. It is 'inferred' for a line without a date if all direct lines with its team, opponent
    and result are from one side; else it is 'none', without a fixture. Repeated lines stay.
    """
    lines = box.withColumns({"_day": iso_date("game_date"), "_own": folded("team"), "_opposing": folded("opp"),
                             "_result": folded("result")})
    # One row a team-game goes on, not one a line.
    keys = lines.groupBy(*NAMED_BY, "_result").agg(F.count(F.lit(1)).alias("_lines"))
    fits = fitting_sides(keys.select(*NAMED_BY).distinct(), final_sides(fx))
    direct = keys.join(fits, _same(keys, fits, NAMED_BY), "left").select(
        *[keys[c] for c in (*NAMED_BY, "_result")], "_place")
    game = ["_own", "_opposing", "_result"]
    hints = direct.where("_place is not null").groupBy(*game).agg(
        F.min("_place").alias("_hint"), F.max("_place").alias("_last")).where("_hint = _last").drop("_last")
    # An undated key without a team, opponent or result equals no hint.
    links = direct.join(hints, game, "left").withColumn("_hint", F.when(F.col("_day").isNull(), F.col("_hint")))
    links = links.select(*NAMED_BY, "_result", F.coalesce("_place", "_hint").alias("_place"),
                         F.when(F.col("_place").isNotNull(), "direct").otherwise("inferred").alias("_link"))
    links = links.where("_place is not null")
    out = lines.join(links, _same(lines, links, [*NAMED_BY, "_result"]), "left")
    return out.select(*[lines[c] for c in box.columns], F.col("_place.fixture_id").alias("fixture_id"),
                      F.col("_place.side").alias("side"), F.coalesce("_link", F.lit("none")).alias("link"))


def link_box_scores_to_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every box-score line with its fixture and side, so that no game loses points."""
    return link_lines(box_scores(spark, data_dir), fixtures(spark, data_dir))


LINK_BOX_SCORES_TO_FIXTURES_SQL = """
WITH lines AS (
  SELECT *, CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(game_date, '%Y-%m-%d') AS DATE) END AS d,
         upper(trim(team, ' ')) AS t, upper(trim(opp, ' ')) AS o, upper(trim(result, ' ')) AS r
  FROM box_scores),
sides AS (
  SELECT fixture_id, 'home' AS side, game_day, upper(trim(home_team, ' ')) AS own, upper(trim(away_team, ' ')) AS other
  FROM fixtures WHERE status = 'final'
  UNION ALL
  SELECT fixture_id, 'away', game_day, upper(trim(away_team, ' ')), upper(trim(home_team, ' '))
  FROM fixtures WHERE status = 'final'),
fits AS (
  SELECT d, t, o, MIN(fixture_id) AS fixture_id, MIN(side) AS side
  FROM (SELECT DISTINCT d, t, o FROM lines) k JOIN sides s
    ON COALESCE(d = game_day, TRUE) AND COALESCE(t = own, TRUE) AND COALESCE(o = other, TRUE)
       AND COALESCE(d = game_day, t = own, o = other) IS NOT NULL
  GROUP BY d, t, o HAVING COUNT(*) = 1),
direct AS (
  SELECT l.*, f.fixture_id, f.side FROM lines l LEFT JOIN fits f
    ON l.d IS NOT DISTINCT FROM f.d AND l.t IS NOT DISTINCT FROM f.t AND l.o IS NOT DISTINCT FROM f.o),
hints AS (
  SELECT t, o, r, MIN(fixture_id) AS fixture_id, MIN(side) AS side FROM direct WHERE fixture_id IS NOT NULL
  GROUP BY t, o, r HAVING COUNT(DISTINCT (fixture_id, side)) = 1)
SELECT """ + ", ".join(f"x.{c}" for c in BOX_SCORES.fieldNames()) + """,
       COALESCE(x.fixture_id, h.fixture_id) AS fixture_id, COALESCE(x.side, h.side) AS side,
       CASE WHEN x.fixture_id IS NOT NULL THEN 'direct' WHEN h.fixture_id IS NOT NULL THEN 'inferred'
            ELSE 'none' END AS link
FROM direct x LEFT JOIN hints h ON x.d IS NULL AND x.t = h.t AND x.o = h.o AND x.r = h.r
"""
