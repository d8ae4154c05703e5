"""What happens ball by ball within an innings: wickets after dot balls, and runs gained or saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crease.operators.relations import innings_balls
from crease.plans.sqlparts import EVENTS
from crease.sources.tables import CricketTables


def balls_before() -> WindowSpec:
    """The balls of an innings before each ball."""
    return Window.partitionBy("match_id", "innings_no").orderBy("over_id", "ball_id").rowsBetween(Window.unboundedPreceding, -1)


def pressure_wickets(t: CricketTables) -> DataFrame:
    """How often a wicket falls after a run of dot balls, by the length of the run.

    dots_before is the number of balls without bat runs directly before a ball in its innings, across
    overs, bowlers and batters. Wickets are those credited to the bowler; wicket_pct isn't rounded.
    """
    number = F.count("*").over(balls_before()).cast("int")
    numbered = innings_balls(t).select("match_id", "innings_no", "over_id", "ball_id", "runs_scored", "credited", number.alias("number"))
    scored = F.max(F.when(F.col("runs_scored") != 0, F.col("number") + 1)).over(balls_before())
    return numbered.withColumn("dots_before", F.col("number") - F.coalesce(scored, F.lit(0))).groupBy("dots_before").agg(
        F.count("*").alias("balls"), F.sum("credited").alias("wickets")).withColumn("wicket_pct", 100 * F.col("wickets") / F.col("balls"))


PRESSURE_WICKETS_SQL = f"""
WITH {EVENTS},
b AS (SELECT bb.*, coalesce(credited, false) AS credited, row_number() OVER i AS n,
             count(*) FILTER (WHERE runs_scored <> 0) OVER (i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
      FROM bb LEFT JOIN wk USING (match_id, innings_no, over_id, ball_id)
      WINDOW i AS (PARTITION BY match_id, innings_no ORDER BY over_id, ball_id)),
d AS (SELECT credited, CAST(row_number() OVER (PARTITION BY match_id, innings_no, stretch ORDER BY n) - 1 AS INTEGER) AS dots_before FROM b)
SELECT dots_before, count(*) AS balls, count(*) FILTER (WHERE credited) AS wickets, 100 * count(*) FILTER (WHERE credited) / count(*) AS wicket_pct
FROM d GROUP BY dots_before
"""

STATE = ["balls", "outs"]


def state_worths(moves: DataFrame) -> dict[tuple[int, int], float]:
    """What sides add on average from each state of an innings on.

    ``moves``: balls and outs (legal deliveries and dismissals before), legal, dismissed, n and runs. Every move but
    an illegal ball without a dismissal leads to a later state, so the states are worked out from the last one back.
    An innings has 120 legal balls and ten wickets, so there are few states, however many innings there were.
    """
    states: dict[tuple[int, int], list] = {}
    for r in moves.collect():
        states.setdefault((r.balls, r.outs), []).append(r)
    worth: dict[tuple[int, int], float] = {}
    for (balls, outs), rows in sorted(states.items(), reverse=True):
        total = sum(r.runs + r.n * worth.get((balls + r.legal, outs + r.dismissed), 0.0) for r in rows)
        moved = sum(r.n for r in rows if r.legal or r.dismissed)
        worth[balls, outs] = total / moved if any(r.legal for r in rows) else 0.0
    return worth


def player_run_value(t: CricketTables, path: str) -> DataFrame:
    """Runs that each batter gained and each bowler saved against what sides average from the same state.

    A state is the number of legal deliveries and of dismissals of any kind so far. Its worth is the mean, over all
    balls bowled in it, of their runs plus the worth of the state after them; 0 if no legal ball was. A ball's gain
    is its runs and what it changed the worth by. The balls are stored with their states at ``path``, which must not
    exist yet: once the worths are known, each ball's gain is summed up where the ball is read.
    """
    def so_far(column: str):
        return F.coalesce(F.sum(column).over(balls_before()), F.lit(0))

    balls = innings_balls(t, "striker", "bowler").select(
        "striker", "bowler", "runs", "legal", "dismissed", so_far("legal").alias("balls"), so_far("dismissed").alias("outs"))
    balls.write.parquet(path)
    balls, move = t.spark.read.parquet(path), [*STATE, "legal", "dismissed"]
    worth = state_worths(balls.groupBy(*move).agg(F.count("*").alias("n"), F.sum("runs").alias("runs")))
    known = F.broadcast(t.spark.createDataFrame([(*state, w) for state, w in worth.items()], "balls long, outs long, worth double"))
    after = known.select(F.col("balls").alias("next_balls"), F.col("outs").alias("next_outs"), F.col("worth").alias("next_worth"))
    there = (F.col("balls") + F.col("legal") == F.col("next_balls")) & (F.col("outs") + F.col("dismissed") == F.col("next_outs"))
    gain = F.col("runs") + F.coalesce("next_worth", F.lit(0.0)) - F.col("worth")
    sides = F.explode(F.array(F.struct(F.lit(True).alias("bats"), F.col("striker").alias("player_id")), F.struct(F.lit(False).alias("bats"), F.col("bowler").alias("player_id"))))
    gains = balls.join(known, STATE).join(after, there, "left").select(gain.alias("gain"), sides.alias("side")).select("side.*", "gain")

    def gained(bats: bool):
        return F.coalesce(F.sum(F.when(F.col("bats") == bats, F.col("gain"))), F.lit(0.0))

    return gains.filter("player_id is not null").groupBy("player_id").agg(
        F.count_if("bats").alias("balls_faced"), gained(True).alias("runs_gained"),
        F.count_if(~F.col("bats")).alias("balls_bowled"), (0.0 - gained(False)).alias("runs_saved"))
