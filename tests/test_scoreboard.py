"""Scores of innings from events in any order. The events are made up for the test."""

import datetime as dt

from crease.streaming.feeds import innings_scores


def test_scores_count_each_event_once_and_only_on_bowled_balls(spark):
    at = dt.datetime(2014, 4, 1, 10, 0)
    events = [
        (1, 1, 1, 1, "ball", None, 4, at), (1, 1, 1, 1, "ball", None, 4, at),  # stored twice
        (1, 1, 1, 2, "ball", None, 0, None), (1, 1, 1, 2, "wicket", None, 0, None),
        (1, 1, 1, 2, "extra", "wides", 1, None), (1, 1, 1, 2, "extra", "byes", 1, None),
        (1, 1, 9, 9, "extra", "byes", 5, None), (1, 1, 9, 9, "wicket", None, 0, None),  # no such ball
        (2, 1, 1, 1, "wicket", None, 0, None),  # an innings without a ball
    ]
    kinds = "match_id long, innings_no int, over_id int, ball_id int, event string, extra_type string, runs int, bowled_at timestamp"
    got = [tuple(r) for r in innings_scores(spark.createDataFrame(events, kinds)).collect()]
    assert got == [(1, 1, 2, 4, 2, 6, 1, at)]
