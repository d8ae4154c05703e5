"""How much each player's presence changes their side's chance of winning."""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.tables import CricketTables


def adjusted_player_influence(t: CricketTables, path: str, penalty: float = 10.0) -> DataFrame:
    """Each player's effect on winning, apart from the team-mates and opponents they happened to play with.

    All effects are estimated together: a match's result is explained by the players of the first side minus
    those of the second, with ``penalty`` on the squares of the effects. Only decided matches that one of the
    two sides won count. win_effect_pct is in percentage points; players with equal line-ups throughout
    have equal effects. The line-ups are stored at ``path``, which must not exist yet, since the search reads them
    many times.
    """
    won = t["matches"].filter((F.col("outcome_type") == 1) & ((F.col("match_winner") == F.col("team_1")) | (F.col("match_winner") == F.col("team_2"))))
    named = t["player_match"].select("match_id", "team_id", "player_id").distinct().join(won, "match_id")
    side = F.when(F.col("team_id") == F.col("team_1"), 1).otherwise(0) - F.when(F.col("team_id") == F.col("team_2"), 1).otherwise(0)
    played = named.select("match_id", "player_id", side.alias("side"), (F.col("match_winner") == F.col("team_1")).cast("double").alias("won"))
    players = played.groupBy("player_id").agg(F.count_distinct("match_id").alias("matches"))
    # a number for each player; the model has an effect for each in memory, so the players can be numbered in one task
    players.withColumn("number", F.row_number().over(Window.orderBy("player_id")) - 1).write.parquet(f"{path}/players")
    players = t.spark.read.parquet(f"{path}/players")
    size = players.count()

    @F.udf(VectorUDT())
    def line_up(sides):
        return SparseVector(size, {s.number: float(s.side) for s in sides})

    per_player = played.join(players, "player_id").groupBy("match_id", "won", "number").agg(F.sum("side").alias("side"))
    line_ups = per_player.groupBy("match_id", "won").agg(F.collect_list(F.struct("number", "side")).alias("sides"))
    line_ups.select("won", line_up("sides").alias("line_up")).write.parquet(f"{path}/line-ups")
    matches = t.spark.read.parquet(f"{path}/line-ups")
    number, spread = matches.agg(F.count("*"), F.stddev("won")).first()
    if not spread:  # no match, or the first side always won: nothing to tell players apart by
        return players.select("player_id", "matches", F.lit(0.0).alias("win_effect_pct"))
    # the search divides the penalty by the number of matches and by the spread of the results
    search = LinearRegression(featuresCol="line_up", labelCol="won", regParam=penalty / number * spread, elasticNetParam=0.0,
                              standardization=False, solver="l-bfgs", maxIter=1000, tol=1e-12)
    effects = search.fit(matches).coefficients.toArray()

    @F.pandas_udf("double")
    def effect(number):
        return number.map(lambda n: 100 * float(effects[n])).astype(float)

    return players.select("player_id", "matches", effect("number").alias("win_effect_pct"))
