"""Shared DuckDB SQL fragments for the reference SQL of the jobs.

Each job module states, as a top-level constant, the SQL that computes its
result over the raw tables registered as views; the tests compare the Spark
job with it. These fragments hold the steps that many of them share.
"""

# Rows as stored, equal rows once; game_date parsed when written exactly yyyy-MM-dd.
DATED_ROWS = """
raw_rows AS (SELECT DISTINCT * FROM box_scores),
dated AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(game_date, '%Y-%m-%d') AS DATE) END AS game_date)
  FROM raw_rows),
dated_rows AS (SELECT * FROM dated WHERE game_date IS NOT NULL)
"""

# Player lines of the team roll-ups: dated, team present, no team-total lines.
LINES = DATED_ROWS + """,
lines AS (SELECT * FROM dated_rows WHERE team IS NOT NULL AND player <> 'Team Totals')
"""

# One row per (game_date, team) with the eight stats and the majority win flag.
TEAM_STATS = LINES + """,
team_stats AS (
  SELECT game_date, team,
         CAST(COALESCE(SUM(pts), 0) AS BIGINT) AS pts,
         CAST(COALESCE(SUM(ast), 0) AS BIGINT) AS ast,
         CAST(COALESCE(SUM(trb), 0) AS BIGINT) AS reb,
         CAST(COALESCE(SUM(tov), 0) AS BIGINT) AS tov,
         AVG(fg_pct) AS fg_pct, AVG(fg3_pct) AS fg3_pct, AVG(ft_pct) AS ft_pct,
         CAST(COALESCE(SUM(plus_minus), 0) AS BIGINT) AS plus_minus,
         CASE WHEN 2 * SUM(CASE WHEN starts_with(result, 'W') THEN 1 ELSE 0 END) > COUNT(*)
              THEN 1 ELSE 0 END AS win
  FROM lines GROUP BY game_date, team)
"""

# Exact adjusted EMAs (spans 5 and 10) over each team's full history, plus rest days.
TEAM_FORM = TEAM_STATS + """,
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY team ORDER BY game_date) AS rn,
         CAST(COALESCE(date_diff('day', LAG(game_date) OVER (PARTITION BY team ORDER BY game_date),
                                 game_date), 0) AS INTEGER) AS rest_days
  FROM team_stats),
team_form AS (
  SELECT t.game_date, t.team, t.rn, t.rest_days, t.win,
         SUM(POW(2.0 / 3.0, t.rn - s.rn) * s.pts) / SUM(POW(2.0 / 3.0, t.rn - s.rn)) AS ema5,
         SUM(POW(9.0 / 11.0, t.rn - s.rn) * s.pts) / SUM(POW(9.0 / 11.0, t.rn - s.rn)) AS ema10
  FROM numbered t JOIN numbered s ON s.team = t.team AND s.rn <= t.rn
  GROUP BY t.game_date, t.team, t.rn, t.rest_days, t.win)
"""

# Pairs of distinct teams sharing a day and a league (DISTINCT over every shared league).
PAIRS = """,
code_leagues AS (
  SELECT DISTINCT abbreviation AS team, league FROM teams
  WHERE abbreviation IS NOT NULL AND league IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.game_date, a.team AS team_a, b.team AS team_b
  FROM team_stats a
  JOIN code_leagues la ON la.team = a.team
  JOIN team_stats b ON b.game_date = a.game_date AND a.team < b.team
  JOIN code_leagues lb ON lb.team = b.team AND lb.league = la.league)
"""

MATCHUP_STATS_SELECT = """
  p.game_date, p.team_a, p.team_b,
  a.pts AS pts_a, a.ast AS ast_a, a.reb AS reb_a, a.tov AS tov_a,
  a.fg_pct AS fg_pct_a, a.fg3_pct AS fg3_pct_a, a.ft_pct AS ft_pct_a, a.plus_minus AS plus_minus_a,
  b.pts AS pts_b, b.ast AS ast_b, b.reb AS reb_b, b.tov AS tov_b,
  b.fg_pct AS fg_pct_b, b.fg3_pct AS fg3_pct_b, b.ft_pct AS ft_pct_b, b.plus_minus AS plus_minus_b,
  a.pts + b.pts AS total_points
"""
