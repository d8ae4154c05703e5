"""Inspecting and correcting tables: column types, profiles, name lookups and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    TimestampType,
)

from crease.sources.schemas import SCHEMAS
from crease.sources.store import update_where
from crease.sources.tables import CricketTables


def column_types(df: DataFrame) -> DataFrame:
    """Name and Spark SQL type name of each column of ``df``, in column order."""
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")


COLUMN_TYPES_SQL = """
SELECT * FROM (VALUES ('match_id', 'bigint'), ('innings_no', 'int'), ('over_id', 'int'), ('ball_id', 'int'),
  ('team_batting', 'bigint'), ('team_bowling', 'bigint'), ('striker_batting_position', 'int'), ('striker', 'bigint'),
  ('non_striker', 'bigint'), ('bowler', 'bigint'), ('runs_scored', 'int'), ('bowled_at', 'timestamp'))
  AS c(column_name, data_type)
"""


def _profile_value(field: StructField) -> tuple[Column, Column]:
    """A column's value as (number, text): exactly one is set for a non-NULL value."""
    c, kind = F.col(field.name), field.dataType
    if isinstance(kind, (ByteType, ShortType, IntegerType, LongType)):
        number = c.cast("bigint")
    elif isinstance(kind, TimestampType):
        number = F.unix_micros(c)
    elif isinstance(kind, DateType):
        number = F.unix_date(c).cast("bigint")
    elif isinstance(kind, BooleanType):
        number = c.cast("bigint")
    else:
        return F.lit(None).cast("bigint").alias("number"), c.cast("string").alias("text")
    return number.alias("number"), F.lit(None).cast("string").alias("text")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: stored rows, NULLs and distinct non-NULL values.

    Each row is unpivoted into (column, value) pairs and counted per pair, so one
    shuffle serves every column and the map-side partial counts collapse
    low-cardinality columns before anything moves. Integer, date, timestamp and
    boolean values travel as one exact 64-bit number (no text formatting); other
    types as their text form.
    """
    names = df.columns
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), *_profile_value(f)) for f in df.schema.fields]))
    per_value = df.select(pairs.alias("p")).select("p.*").groupBy("column_name", "number", "text").agg(
        F.count(F.lit(1)).alias("n"))
    is_null = F.col("number").isNull() & F.col("text").isNull()
    per_col = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.count(F.when(~is_null, 1)).alias("distinct_count"))
    order = df.sparkSession.createDataFrame(list(enumerate(names)), "pos int, column_name string")
    counted = order.join(per_col, "column_name", "left").fillna(0, ["row_count", "null_count", "distinct_count"])
    return counted.orderBy("pos").drop("pos")


TABLE_PROFILE_SQL = "\n UNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM ball_by_ball"
    for c in SCHEMAS["ball_by_ball"].fieldNames())


def find_teams(t: CricketTables, pattern: str) -> DataFrame:
    """Team rows whose name fits the SQL LIKE ``pattern``, case ignored."""
    return t["team"].filter(F.col("team_name").ilike(pattern)).select("team_id", "team_name")


FIND_TEAMS_SQL = "SELECT team_id, team_name FROM team WHERE team_name ILIKE '%Capitals%'"


def rename_team(t: CricketTables, old: str | Column, new: str) -> DataFrame:
    """The team table with every name equal to ``old`` (exactly; case and white space count)
    replaced by ``new``. ``old`` may be a scalar Column such as a subquery."""
    old_value = old if isinstance(old, Column) else F.lit(old)
    team = t["team"].select("team_id", "team_name")
    return update_where(team, F.col("team_name") == old_value, {"team_name": F.lit(new)})


RENAME_TEAM_SQL = """
SELECT team_id, CASE WHEN team_name = (SELECT team_name FROM team WHERE team_id = 100001)
                     THEN 'Corrected Name' ELSE team_name END AS team_name
FROM team
"""


def replace_in_column(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """``df`` with every occurrence of ``old`` in ``column`` replaced by ``new`` (case-sensitive)."""
    return df.withColumn(column, F.replace(F.col(column), F.lit(old), F.lit(new)))


REPLACE_IN_COLUMN_SQL = "SELECT team_id, replace(team_name, 'Capitals', 'Daredevils') AS team_name FROM team"
