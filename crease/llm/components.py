"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.stored import stored


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("low", "high").toDF("high", "low")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.join(least, "node").filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).filter("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each node that isn't the smallest of its component, that smallest one: node, component.

    ``links`` has two columns of ids. The two star steps alternate until nothing changes, which
    takes few rounds even for long chains. Each round is written out, so a lost executor costs
    one round at most.
    """
    a, b = links.columns
    now = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high > low").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.toDF("node", "component")
        seen = state
        now = stored(small_star(large_star(now)), "links")
