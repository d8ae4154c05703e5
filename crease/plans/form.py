"""Players' recent figures as they stood before each match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.relations import player_match_roles
from crease.plans.sqlparts import EVENTS
from crease.sources.tables import CricketTables

FIGURES = ["matches", "runs", "balls_faced", "balls_bowled", "runs_conceded", "wickets"]


def form_before_match(t: CricketTables, days: int = 90) -> DataFrame:
    """Per player named for a match: figures over the matches of the ``days`` days before it, up to the day before.

    Other matches of the same day don't count, so a row never depends on what happened in its own match or
    later. Balls count even in matches that a player wasn't named for. Players without any have zeros.
    """
    def where(role: str, value: str) -> Column:
        return F.when(F.col("role") == role, F.col(value)).otherwise(0)

    played = player_match_roles(t).select(
        "match_id", "player_id", F.lit(0).alias("matches"), where("bat", "runs").alias("runs"), where("bat", "balls").alias("balls_faced"),
        where("bowl", "balls").alias("balls_bowled"), where("bowl", "runs").alias("runs_conceded"), where("bowl", "wickets").alias("wickets"))
    named = t["player_match"].select("match_id", "player_id", F.lit(1).alias("matches"), *(F.lit(0).alias(f) for f in FIGURES[1:])).distinct()
    day = F.unix_date("match_date").alias("day")
    # one row per player and match; windows hold one player's matches
    figures = played.unionByName(named).groupBy("player_id", "match_id").agg(*(F.sum(f).cast("bigint").alias(f) for f in FIGURES))
    recent = Window.partitionBy("player_id").orderBy("day").rangeBetween(-days, -1)
    before = figures.join(t["matches"].select("match_id", day), "match_id").select(
        "match_id", "player_id", F.col("matches").alias("named"), *(F.coalesce(F.sum(f).over(recent), F.lit(0)).alias(f) for f in FIGURES))
    return before.filter("named > 0").drop("named")


FORM_BEFORE_MATCH_SQL = f"""
WITH {EVENTS},
pm AS (SELECT DISTINCT match_id, player_id, match_date FROM player_match JOIN matches USING (match_id)),
f AS (SELECT match_id, player_id, 1 AS matches, 0 AS runs, 0 AS balls_faced, 0 AS balls_bowled, 0 AS runs_conceded, 0 AS wickets FROM pm
      UNION ALL SELECT match_id, striker, 0, runs_scored, 1, 0, 0, 0 FROM bb
      UNION ALL SELECT match_id, bowler, 0, 0, 0, 1, runs_scored, CAST(coalesce(credited, false) AS INTEGER)
      FROM bb LEFT JOIN wk USING (match_id, innings_no, over_id, ball_id)),
g AS (SELECT player_id, match_date, sum(matches) AS matches, sum(runs) AS runs, sum(balls_faced) AS balls_faced,
             sum(balls_bowled) AS balls_bowled, sum(runs_conceded) AS runs_conceded, sum(wickets) AS wickets
      FROM f JOIN matches USING (match_id) GROUP BY ALL)
SELECT pm.match_id, pm.player_id, CAST(coalesce(sum(g.matches), 0) AS BIGINT) AS matches, CAST(coalesce(sum(g.runs), 0) AS BIGINT) AS runs,
       CAST(coalesce(sum(g.balls_faced), 0) AS BIGINT) AS balls_faced, CAST(coalesce(sum(g.balls_bowled), 0) AS BIGINT) AS balls_bowled,
       CAST(coalesce(sum(g.runs_conceded), 0) AS BIGINT) AS runs_conceded, CAST(coalesce(sum(g.wickets), 0) AS BIGINT) AS wickets
FROM pm LEFT JOIN g ON g.player_id = pm.player_id AND g.match_date BETWEEN pm.match_date - 90 AND pm.match_date - 1
GROUP BY pm.match_id, pm.player_id
"""
