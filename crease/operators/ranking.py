"""Top-k, per-group top-k and dense ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a single TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """Up to ``k`` rows per group, numbered 1..k in ``order``.

    Spark plans the filter on ``row_number`` as a partial group limit before
    the shuffle and a final one after it, so a hot group ships only k rows
    per task instead of all its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= k)


def dense_rank_of_distinct(df: DataFrame, value: str, rank: str, group: Sequence[str] = ()) -> DataFrame:
    """Dense rank of a value with few levels, highest first, over all rows or within each group,
    without sorting every row of a group in one task.

    A dense rank depends only on the set of distinct values in the group. The values
    here are season totals or ratios rounded to two places, in a bounded range, so that set stays small
    however many rows a group has: rank the distinct (group, value) pairs, then join
    the ranks back on them. A hot group (a venue with a third of all matches) costs
    no more than any other.
    """
    keys = list(group) + [value]
    values = df.select(*keys).where(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(*group).orderBy(F.col(value).desc()) if group else Window.orderBy(F.col(value).desc())
    ranked = values.withColumn(rank, F.dense_rank().over(w))
    return df.join(ranked, keys, "left")
