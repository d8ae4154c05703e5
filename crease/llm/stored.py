"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crease.session import fresh_location


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = fresh_location(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
