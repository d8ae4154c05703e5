"""Declared schemas of the twelve feed tables.

Reading with a declared schema (rather than inferring one) makes a type change
in the feed fail loudly at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The delivery key: one ball of one innings of one match.
KEY = ["match_id", "innings_no", "over_id", "ball_id"]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "ball_by_ball": _schema(
        ("match_id", LongType()),
        ("innings_no", IntegerType()),
        ("over_id", IntegerType()),
        ("ball_id", IntegerType()),
        ("team_batting", LongType()),
        ("team_bowling", LongType()),
        ("striker_batting_position", IntegerType()),
        ("striker", LongType()),
        ("non_striker", LongType()),
        ("bowler", LongType()),
        ("runs_scored", IntegerType()),
        ("bowled_at", TimestampType()),
    ),
    "extra_runs": _schema(
        ("match_id", LongType()),
        ("innings_no", IntegerType()),
        ("over_id", IntegerType()),
        ("ball_id", IntegerType()),
        ("extra_type", StringType()),
        ("extra_runs", IntegerType()),
    ),
    "wicket_taken": _schema(
        ("match_id", LongType()),
        ("innings_no", IntegerType()),
        ("over_id", IntegerType()),
        ("ball_id", IntegerType()),
        ("player_out", LongType()),
        ("kind_out", LongType()),
        ("fielders", LongType()),
    ),
    "matches": _schema(
        ("match_id", LongType()),
        ("team_1", LongType()),
        ("team_2", LongType()),
        ("match_date", DateType()),
        ("season_id", LongType()),
        ("venue_id", LongType()),
        ("toss_winner", LongType()),
        ("toss_decide", LongType()),
        ("win_type", StringType()),
        ("win_margin", IntegerType()),
        ("outcome_type", IntegerType()),
        ("match_winner", LongType()),
        ("man_of_the_match", LongType()),
    ),
    "player_match": _schema(
        ("match_id", LongType()),
        ("player_id", LongType()),
        ("team_id", LongType()),
        ("role_desc", StringType()),
    ),
    "player": _schema(
        ("player_id", LongType()),
        ("player_name", StringType()),
        ("dob", DateType()),
        ("batting_hand", StringType()),
        ("bowling_skill", LongType()),
        ("country_name", StringType()),
    ),
    "team": _schema(("team_id", LongType()), ("team_name", StringType())),
    "season": _schema(("season_id", LongType()), ("season_year", IntegerType())),
    "venue": _schema(
        ("venue_id", LongType()),
        ("venue_name", StringType()),
        ("city_name", StringType()),
        ("country_name", StringType()),
    ),
    "out_type": _schema(("out_id", LongType()), ("out_name", StringType())),
    "bowling_style": _schema(("bowling_id", LongType()), ("bowling_skill", StringType())),
    "toss_decision": _schema(("toss_id", LongType()), ("toss_name", StringType())),
}

TABLE_NAMES = list(SCHEMAS)

# Columns whose equality makes two rows copies of one another in the event tables.
DEDUP_KEYS: dict[str, list[str]] = {
    "ball_by_ball": KEY,
    "extra_runs": KEY + ["extra_type"],
    "wicket_taken": KEY,
}

# Small lookup tables whose size does not grow with the number of matches.
FIXED_LOOKUPS = ("season", "venue", "out_type", "bowling_style", "toss_decision")
