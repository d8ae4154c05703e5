"""Small hand-built feed tables for edge-case tests. All names and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt

from crease.sources.schemas import SCHEMAS
from crease.sources.tables import CricketTables

OUT_TYPES = [(1, "Caught"), (2, "Bowled"), (3, "Run Out"), (4, " LBW "), (5, "Retired Hurt"), (6, "Stumped"),
             (7, "caught and bowled"), (8, "Hit Wicket "), (9, "Obstructing the Field")]


def ball(match, innings, over, number, striker, bowler, runs, batting=1, bowling=2, non_striker=99, at=None):
    return (match, innings, over, number, batting, bowling, 1, striker, non_striker, bowler, runs, at)


def match(match_id, team_1=1, team_2=2, date=dt.date(2014, 4, 1), season=1, venue=1, toss_winner=1, decide=1,
          outcome=1, winner=1, award=None):
    win_type = {1: "runs", 2: "no result", 3: "tie"}[outcome]
    return (match_id, team_1, team_2, date, season, venue, toss_winner, decide, win_type, None, outcome, winner, award)


def tables(spark, **rows) -> CricketTables:
    """Feed tables from row lists; tables not given are empty, except the fixed lookups."""
    defaults = {
        "out_type": OUT_TYPES,
        "season": [(1, 2014), (2, 2015), (3, 2016)],
        "toss_decision": [(1, "field"), (2, "bat")],
        "venue": [(1, "Home Oval", "Town", "Land"), (2, "Away Park", None, "Land")],
        "team": [(1, "Harbourside Kestrels"), (2, "Rivals XI")],
        "bowling_style": [(1, "Right-arm fast"), (2, "Legbreak")],
    }
    frames = {}
    for name, schema in SCHEMAS.items():
        data = rows.get(name, defaults.get(name, []))
        frames[name] = spark.createDataFrame(data, schema)
    return CricketTables.from_frames(spark, frames)
