"""Offence and defence of each team per season, allowing for opponents and home advantage.

A side's points are explained by a level, a home advantage, its own offence and the opponent's defence. The best fit
solves one linear equation per team and season for each of the two. Conjugate gradients solve all seasons together:
a step is one join of the pairs that met with the teams' current values. Only four numbers a season reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.aggregates import team_game_stats
from courtline.operators.lines import team_game_lines
from courtline.session import materialize
from courtline.sources.tables import box_scores, fixtures

#: The search ends when no equation is off by more points than this.
TOLERANCE = 1e-6
MOST_STEPS = 1000


def scored_sides(fx: DataFrame, stats: DataFrame) -> DataFrame:
    """Both sides of every final fixture whose teams both have points that day."""
    points = stats.select("team", F.col("game_date").alias("game_day"), "pts")
    games = fx.where("status = 'final'").select("season", "game_day", "home_team", "away_team")
    for side in ("home", "away"):
        games = games.join(points.withColumnsRenamed({"team": f"{side}_team", "pts": f"{side}_pts"}),
                           ["game_day", f"{side}_team"])
    sides = [F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{other}_team").alias("opponent"),
                      F.lit(at_home).alias("home"), F.col(f"{own}_pts").cast("double").alias("scored"),
                      F.col(f"{other}_pts").cast("double").alias("allowed"))
             for own, other, at_home in (("home", "away", 1), ("away", "home", 0))]
    return games.select("season", F.inline(F.array(*sides)))


def _by_season(spark: SparkSession, columns: dict[str, np.ndarray], seasons: list[int]) -> DataFrame:
    """One row a season, so Spark sends this table to the rows."""
    rows = [(s, *map(float, values)) for s, *values in zip(seasons, *columns.values(), strict=True)]
    return spark.createDataFrame(rows, "season int, " + ", ".join(f"{c} double" for c in columns))


def rate_teams(sides: DataFrame) -> DataFrame:
    """Season, team, games, offence, defence and their sum, the rating.

    The least squares of ``sides`` (season, team, opponent, home, scored, allowed) with a penalty of one on each
    squared offence and defence, which makes the answer unique. Seasons are independent. No sides give no rows.
    """
    spark = sides.sparkSession
    pairs = materialize(sides.groupBy("season", "team", "opponent").agg(
        F.count(F.lit(1)).alias("games"), F.sum("home").alias("home"), F.sum("scored").alias("scored"),
        F.sum("allowed").alias("allowed"), F.sum(F.col("home") * F.col("scored")).alias("home_scored")))
    # x is the answer so far, r what each equation still lacks, p the direction of the next step.
    teams = materialize(pairs.groupBy("season", "team").agg(
        *[F.sum(c).alias(c) for c in ("games", "home", "scored", "allowed", "home_scored")]))
    totals = sorted(teams.groupBy("season").agg(F.sum("games"), F.sum("home"), F.sum("scored"),
                                                F.sum("home_scored")).collect())
    seasons = [row[0] for row in totals]
    if not seasons:
        return teams.select("season", "team", "games", *[F.lit(0.0).alias(c) for c in ("offence", "defence", "rating")])
    # Level and home advantage, one column each.
    weight = np.array([row[1:3] for row in totals], dtype=float)
    r = np.array([row[3:5] for row in totals], dtype=float)
    p = r / weight
    scale = F.col("games") + 1
    teams = teams.select(
        "season", "team", "games", "home", F.lit(0.0).alias("x_o"), F.lit(0.0).alias("x_d"), F.col("scored").alias("r_o"),
        (-F.col("allowed")).alias("r_d"), (F.col("scored") / scale).alias("p_o"), (-F.col("allowed") / scale).alias("p_d"))

    away = F.col("games") - F.col("home")
    for _ in range(MOST_STEPS):
        met = pairs.select("season", "team", F.col("opponent"), F.col("games").alias("met")).join(
            teams.select("season", F.col("team").alias("opponent"), "p_o", "p_d"), ["season", "opponent"])
        met = met.groupBy("season", "team").agg(F.sum(F.col("met") * F.col("p_o")).alias("met_o"),
                                                F.sum(F.col("met") * F.col("p_d")).alias("met_d"))
        level = _by_season(spark, {"level": p[:, 0], "advantage": p[:, 1]}, seasons)
        teams = materialize(teams.join(met, ["season", "team"]).join(level, "season").withColumns({
            "q_o": F.col("games") * (F.col("level") + F.col("p_o")) + F.col("home") * F.col("advantage")
            - F.col("met_d") + F.col("p_o"),
            "q_d": F.col("games") * (F.col("p_d") - F.col("level")) - away * F.col("advantage")
            - F.col("met_o") + F.col("p_d")}).drop("met_o", "met_d"))

        def dot(a: str, b: str, over=F.lit(1.0)):
            return F.sum((F.col(f"{a}_o") * F.col(f"{b}_o") + F.col(f"{a}_d") * F.col(f"{b}_d")) / over)

        sums = np.array([row[1:] for row in sorted(teams.groupBy("season").agg(
            dot("p", "q"), dot("r", "r", scale), dot("r", "q", scale), dot("q", "q", scale),
            F.sum(F.col("q_o") - F.col("p_o")),
            F.sum(F.col("home") * (F.col("level") + F.col("advantage") + F.col("p_o")) - away * F.col("p_d")),
            F.max(F.greatest(F.abs("r_o"), F.abs("r_d")))).collect())], dtype=float)
        if max(sums[:, 6].max(), np.abs(r).max()) <= TOLERANCE:
            return teams.select("season", "team", "games", F.col("x_o").alias("offence"), F.col("x_d").alias("defence"),
                                (F.col("x_o") + F.col("x_d")).alias("rating"))
        q = sums[:, 4:6]
        pq = sums[:, 0] + (p * q).sum(axis=1)
        rr, rq, qq = (sums[:, i] + (a * b / weight).sum(axis=1) for i, a, b in ((1, r, r), (2, r, q), (3, q, q)))
        step = np.divide(rr, pq, out=np.zeros_like(rr), where=pq > 0)
        left = np.maximum(rr - 2 * step * rq + step * step * qq, 0)
        keep = np.divide(left, rr, out=np.zeros_like(rr), where=rr > 0)
        r = r - step[:, None] * q
        p = r / weight + keep[:, None] * p
        steps = _by_season(spark, {"step": step, "keep": keep}, seasons)
        moved = teams.join(steps, "season").withColumns(
            {f"{v}_{k}": F.col(f"{v}_{k}") + sign * F.col("step") * F.col(f"{by}_{k}")
             for k in "od" for v, sign, by in (("x", 1, "p"), ("r", -1, "q"))})
        teams = moved.withColumns({f"p_{k}": F.col(f"r_{k}") / scale + F.col("keep") * F.col(f"p_{k}") for k in "od"}).drop(
            "level", "advantage", "step", "keep", "q_o", "q_d")
    raise RuntimeError(f"no ratings within {MOST_STEPS} steps")


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's offence and defence per season from its results."""
    stats = team_game_stats(team_game_lines(box_scores(spark, data_dir)))
    return rate_teams(scored_sides(fixtures(spark, data_dir), stats))
