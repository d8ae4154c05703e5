"""The players most like each player, with bat and ball."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from crease.functions.measures import count_when, is_boundary
from crease.operators.ranking import top_k_per_group
from crease.operators.relations import player_roles
from crease.sources.tables import CricketTables

#: Players in a cell, about.
CELL = 1000
MEASURES = ["faced", "runs", "boundaries", "dots", "bowled", "conceded", "dots_bowled", "wickets"]


def player_rates(t: CricketTables, min_matches: int) -> DataFrame:
    """Per player named for ``min_matches`` matches or more: eight figures per match."""
    bats, bowls, runs = F.col("role") == "bat", F.col("role") == "bowl", F.col("runs_scored")
    sums = [count_when(bats), F.sum(F.when(bats, runs)), count_when(bats & is_boundary(runs)), count_when(bats & (runs == 0)),
            count_when(bowls), F.sum(F.when(bowls, runs)), count_when(bowls & (runs == 0)), F.sum("credited")]
    figures = player_roles(t).groupBy("player_id").agg(*(s.alias(m) for s, m in zip(sums, MEASURES, strict=True)))
    named = t["player_match"].groupBy("player_id").agg(F.count_distinct("match_id").alias("matches")).filter(F.col("matches") >= min_matches)
    return named.join(figures, "player_id", "left").select("player_id", *((F.coalesce(m, F.lit(0)) / F.col("matches")).alias(m) for m in MEASURES))


def scaled(rates: DataFrame) -> DataFrame:
    """The figures of ``rates`` as one profile per player, each figure scaled by its spread over all players. Reads ``rates`` twice."""
    spread = rates.agg(*(F.stddev_pop(m).alias(m) for m in MEASURES)).first()
    return rates.select("player_id", F.array(*(F.col(m) / F.lit(spread[m]) if spread[m] else F.lit(0.0) for m in MEASURES)).alias("profile"))


def player_profiles(t: CricketTables, min_matches: int) -> DataFrame:
    """Per player named for ``min_matches`` matches or more: eight figures per match, each scaled by its spread over these players."""
    return scaled(player_rates(t, min_matches))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b) ** 2).sum(axis=2))


def nearest(asking: pd.DataFrame, asked: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` players of ``asked`` closest to each of ``asking``, other than themselves."""
    ids, profiles = asked["player_id"].to_numpy(), np.stack(asked["profile"])
    for first in range(0, len(asking), 256):
        some = asking.iloc[first : first + 256]
        own = some["player_id"].to_numpy()
        away = distances(np.stack(some["profile"]), profiles)
        away[own[:, None] == ids] = np.inf
        best = np.lexsort((np.broadcast_to(ids, away.shape), away))[:, :k]
        found = pd.DataFrame({"player_id": np.repeat(own, best.shape[1]), "similar_id": ids[best].ravel(), "distance": np.take_along_axis(away, best, 1).ravel()})
        yield found[np.isfinite(found["distance"])]


def similar_players(t: CricketTables, path: str, k: int = 5, min_matches: int = 20) -> DataFrame:
    """The ``k`` players closest to each established one, nearest first; equal distances go by the smaller id.

    The distance is the straight line between two profiles (see ``player_profiles``). The search is exact, but
    doesn't compare everyone with everyone: players are dealt out to cells around some of them. A cell
    only asks other cells that can hold someone closer than those it found among its own. Figures and profiles are
    stored at ``path``, which must not exist yet.
    """
    spark = t.spark
    # stored first, so that the deliveries are summed up once for both the spread and the profiles
    player_rates(t, min_matches).write.parquet(f"{path}/rates")
    scaled(spark.read.parquet(f"{path}/rates")).write.parquet(f"{path}/profiles")
    profiles = spark.read.parquet(f"{path}/profiles")
    centres = profiles.orderBy(F.xxhash64("player_id")).limit(max(profiles.count() // CELL, 1)).collect()
    centres = np.array([r.profile for r in centres]).reshape(-1, len(MEASURES))

    @F.pandas_udf("int")
    def cell_of(profile: pd.Series) -> pd.Series:
        return pd.Series([int(((centres - p) ** 2).sum(axis=1).argmin()) for p in profile], dtype="int32")

    profiles.withColumn("cell", cell_of("profile")).write.parquet(f"{path}/cells")
    dealt = spark.read.parquet(f"{path}/cells")

    def reach(cell: pd.DataFrame) -> pd.DataFrame:
        """The cell's radius, and how far its players must look at most."""
        number, own = int(cell["cell"].iloc[0]), pd.concat(nearest(cell, cell, k))
        radius = distances(centres[number : number + 1], np.stack(cell["profile"])).max()
        return pd.DataFrame({"cell": [number], "radius": [radius], "look": [own["distance"].max() if len(cell) > k else np.inf]})

    cells = dealt.groupBy("cell").applyInPandas(reach, "cell int, radius double, look double").toPandas()
    numbers, radius = cells["cell"].to_numpy(), cells["radius"].to_numpy()
    pairs = []
    for number, own, look in cells.itertuples(index=False):
        gap = distances(centres[number : number + 1], centres[numbers])[0] - own - radius
        pairs += [(int(number), int(other)) for other in numbers[(gap <= look + 1e-9) | (numbers == number)]]

    def players_of(side: str) -> GroupedData:
        visits = F.broadcast(spark.createDataFrame(pairs, "asking int, asked int"))
        return spark.read.parquet(f"{path}/cells").join(visits, F.col("cell") == F.col(side)).groupBy("asking", "asked")

    def meet(asking: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(nearest(asking, asked, k))

    met = players_of("asking").cogroup(players_of("asked")).applyInPandas(meet, "player_id long, similar_id long, distance double")
    return top_k_per_group(met, ["player_id"], [F.col("distance"), F.col("similar_id")], k).select("player_id", "position", "similar_id", "distance")
