"""Faulty matches: line-ups, deliveries and results that don't fit together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.relations import innings_balls
from crease.plans.sqlparts import EVENTS
from crease.sources.tables import CricketTables


def match_record_audit(t: CricketTables, players: int = 11, legal_balls: int = 120, wickets: int = 10) -> DataFrame:
    """Per match, whether its records agree with each other; checks over deliveries hold if there are none.

    line_ups_complete: ``players`` named for either side. sides_agree: every ball is between the match's two
    teams. players_agree: whoever bats or bowls was named for that side. length_allowed: no innings has more
    than ``legal_balls`` legal deliveries or ``wickets`` dismissals. result_agrees: a decided match's winner has more
    runs than the other side, and a tie's sides have equally many.

    Balls are summed up by innings and side first, and all else happens on a few rows per match.
    """
    def member(team: Column | str, player: Column | str) -> Column:
        return F.struct(F.col(team).alias("team_id") if isinstance(team, str) else team.alias("team_id"), player.alias("player_id"))

    people = ["striker", "non_striker", "bowler"]
    balls = innings_balls(t, "team_batting", "team_bowling", *people)
    sides = balls.groupBy("match_id", "innings_no", "team_batting", "team_bowling").agg(
        F.sum("runs").alias("runs"), F.sum("legal").alias("legal"), F.sum("dismissed").alias("outs"),
        *(F.collect_set(p).alias(p) for p in people), F.max(F.greatest(*(F.col(p).isNull() for p in people))).alias("nameless"))
    innings = Window.partitionBy("match_id", "innings_no")
    long = (F.sum("legal").over(innings) > legal_balls) | (F.sum("outs").over(innings) > wickets)
    batting = F.transform(F.array_union("striker", "non_striker"), lambda p: member("team_batting", p))
    bowling = F.transform("bowler", lambda p: member("team_bowling", p))
    played = sides.withColumn("long", long).groupBy("match_id").agg(
        F.max("long").alias("long"), F.max("nameless").alias("nameless"),
        F.collect_set(F.struct("team_batting", "team_bowling")).alias("sides"),
        F.flatten(F.collect_list(F.concat(batting, bowling))).alias("played"),
        F.collect_list(F.struct("team_batting", "runs")).alias("scores"))
    named = t["player_match"].groupBy("match_id").agg(F.collect_set(F.struct("team_id", "player_id")).alias("named"))
    games = t["matches"].join(named, "match_id", "left").join(played, "match_id", "left")

    def size(team: str) -> Column:
        return F.coalesce(F.size(F.filter("named", lambda m: m["team_id"] == F.col(team))), F.lit(0))

    def runs(team: Column) -> Column:
        own = F.filter("scores", lambda s: s["team_batting"] == team)
        return F.coalesce(F.aggregate(own, F.lit(0).cast("bigint"), lambda total, s: total + s["runs"]), F.lit(0))

    def sure(check: Column, otherwise: bool = False) -> Column:
        return F.coalesce(check, F.lit(otherwise))

    one, two, winner = F.col("team_1"), F.col("team_2"), F.col("match_winner")
    won = F.when(winner == one, runs(one) > runs(two)).when(winner == two, runs(two) > runs(one))
    between = F.forall("sides", lambda s: sure(((s["team_batting"] == one) & (s["team_bowling"] == two)) | ((s["team_batting"] == two) & (s["team_bowling"] == one))))
    unnamed = F.size(F.array_except("played", F.coalesce("named", F.array().cast("array<struct<team_id: bigint, player_id: bigint>>"))))
    return games.select(
        "match_id", ((size("team_1") == players) & (size("team_2") == players)).alias("line_ups_complete"),
        sure(between, True).alias("sides_agree"), sure((unnamed == 0) & ~F.col("nameless"), True).alias("players_agree"),
        sure(~F.col("long"), True).alias("length_allowed"),
        F.when(F.col("outcome_type") == 1, sure(won)).when(F.col("outcome_type") == 3, runs(one) == runs(two)).otherwise(True).alias("result_agrees"))


MATCH_RECORD_AUDIT_SQL = f"""
WITH {EVENTS},
pm AS (SELECT DISTINCT match_id, team_id, player_id FROM player_match),
b AS (SELECT bb.*, coalesce(x.runs, 0) AS extras, NOT coalesce(x.illegal, false) AS legal, wk.player_out IS NOT NULL AS dismissed
      FROM bb LEFT JOIN (SELECT match_id, innings_no, over_id, ball_id, sum(extra_runs) AS runs,
                                bool_or(lower(trim(extra_type)) IN ('wides', 'noballs')) AS illegal FROM ex GROUP BY ALL) x
      USING (match_id, innings_no, over_id, ball_id) LEFT JOIN wk USING (match_id, innings_no, over_id, ball_id)),
s AS (SELECT match_id, team_batting AS team_id, sum(runs_scored + extras) AS runs FROM b GROUP BY ALL),
r AS (SELECT m.*, coalesce(a.runs, 0) AS runs_1, coalesce(c.runs, 0) AS runs_2
      FROM matches m LEFT JOIN s a ON m.match_id = a.match_id AND m.team_1 = a.team_id LEFT JOIN s c ON m.match_id = c.match_id AND m.team_2 = c.team_id)
SELECT match_id,
       (SELECT count(*) FROM pm WHERE pm.match_id = r.match_id AND pm.team_id = r.team_1) = 11
         AND (SELECT count(*) FROM pm WHERE pm.match_id = r.match_id AND pm.team_id = r.team_2) = 11 AS line_ups_complete,
       match_id NOT IN (SELECT b.match_id FROM b JOIN matches m USING (match_id)
         WHERE NOT ((team_batting = team_1 AND team_bowling = team_2) OR (team_batting = team_2 AND team_bowling = team_1))) AS sides_agree,
       match_id NOT IN (SELECT match_id FROM (
         SELECT match_id, team_batting AS team_id, striker AS player_id FROM b UNION SELECT match_id, team_batting, non_striker FROM b
         UNION SELECT match_id, team_bowling, bowler FROM b) p ANTI JOIN pm USING (match_id, team_id, player_id)) AS players_agree,
       match_id NOT IN (SELECT match_id FROM b GROUP BY match_id, innings_no
         HAVING count(*) FILTER (WHERE legal) > 120 OR count(*) FILTER (WHERE dismissed) > 10) AS length_allowed,
       CASE outcome_type WHEN 1 THEN coalesce((match_winner = team_1 AND runs_1 > runs_2) OR (match_winner = team_2 AND runs_2 > runs_1), false)
            WHEN 3 THEN runs_1 = runs_2 ELSE true END AS result_agrees
FROM r
"""
