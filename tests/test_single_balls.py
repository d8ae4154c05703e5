"""Analyses that follow an innings ball by ball, audits and recent form, on small built tables. All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from crease.plans import audit, form, pressure
from tests.builders import ball, match, tables


def test_wickets_after_dot_balls(spark):
    # 4 . . W . 1 . across two overs; the wide counts as a dot
    runs = [(1, 1, 4), (1, 2, 0), (1, 3, 0), (1, 4, 0), (2, 1, 0), (2, 2, 1), (2, 3, 0)]
    balls = [ball(1, 1, over, n, 10, 20, r) for over, n, r in runs] + [ball(1, 1, 1, 2, 10, 20, 0), ball(1, 2, 1, 1, 20, 10, 0)]
    outs = [(1, 1, 1, 4, 10, 1, None), (1, 1, 1, 4, 10, 1, None), (1, 1, 2, 3, 10, 3, None)]  # caught, stored twice; run out
    t = tables(spark, ball_by_ball=balls, wicket_taken=outs, extra_runs=[(1, 1, 1, 2, "wides", 1)])
    got = {r.dots_before: (r.balls, r.wickets, r.wicket_pct) for r in pressure.pressure_wickets(t).collect()}
    assert got == {0: (4, 0, 0.0), 1: (1, 0, 0.0), 2: (1, 1, 100.0), 3: (1, 0, 0.0), 4: (1, 0, 0.0)}


def plain_run_values(balls, extras, outs):
    """Run values by following each innings in a loop and solving the states from the last one back."""
    innings = defaultdict(dict)
    for b in balls:
        innings[b[0], b[1]][b[2], b[3]] = b
    extra = {(e[0], e[1], e[2], e[3], e[4]): e[5] for e in extras}
    out = {o[:4] for o in outs}
    moves = []
    for key, bowled in innings.items():
        state = (0, 0)
        for place in sorted(bowled):
            b = bowled[place]
            kinds = [k[4] for k in extra if k[:4] == (*key, *place)]
            runs = b[10] + sum(extra[(*key, *place, k)] for k in kinds)
            after = state[0] + (not {"wides", "noballs"} & set(kinds)), state[1] + ((*key, *place) in out)
            moves.append((state, after, runs, b[7], b[9]))
            state = after
    worth = {}
    for state in sorted({m[0] for m in moves}, reverse=True):
        own = [m for m in moves if m[0] == state]
        left = [m for m in own if m[1] != state]
        legal = any(m[1][0] > state[0] for m in own)
        worth[state] = (sum(m[2] for m in own) + sum(worth.get(m[1], 0) for m in left)) / len(left) if legal else 0
    totals = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for state, after, runs, striker, bowler in moves:
        gain = runs + worth.get(after, 0) - worth[state]
        totals[striker][0] += 1
        totals[striker][1] += gain
        totals[bowler][2] += 1
        totals[bowler][3] -= gain
    return totals


def test_run_values_equal_a_plain_version(spark, scratch):
    rng = random.Random(4)
    balls, extras, outs = [], [], []
    for m in range(1, 13):
        for over in range(1, 4):
            for n in range(1, rng.randrange(4, 8)):
                balls.append(ball(m, 1, over, n, rng.randrange(10, 14), rng.randrange(12, 16), rng.choice([0, 0, 1, 4])))
                if rng.random() < 0.3:
                    extras.append((m, 1, over, n, rng.choice(["wides", "noballs", "byes"]), rng.randrange(1, 3)))
                if rng.random() < 0.15:
                    outs.append((m, 1, over, n, 10, rng.randrange(1, 4), None))
    t = tables(spark, ball_by_ball=balls + balls[:9], extra_runs=extras + extras[:5], wicket_taken=outs + outs[:2])
    got = {r.player_id: tuple(r)[1:] for r in pressure.player_run_value(t, f"{scratch}/moves").collect()}
    want = plain_run_values(balls, extras, outs)
    assert got.keys() == want.keys()
    for player, figures in want.items():
        assert got[player] == pytest.approx(tuple(figures))
    assert sum(g[1] + g[3] for g in got.values()) == pytest.approx(0)


def test_run_values_store_every_ball_once_and_skip_unknown_players(spark, scratch):
    balls = [ball(m, 1, 1, n, 10 if n % 2 else None, 20 if n < 5 else None, n % 3) for m in (1, 2, 3) for n in range(1, 7)]
    t = tables(spark, ball_by_ball=balls + balls[:4])
    got = {r.player_id: tuple(r)[1:] for r in pressure.player_run_value(t, f"{scratch}/balls").collect()}
    want = plain_run_values(balls, [], [])
    del want[None]
    assert got == {player: pytest.approx(tuple(figures)) for player, figures in want.items()}
    assert spark.read.parquet(f"{scratch}/balls").count() == len(balls)
    assert pressure.player_run_value(tables(spark), f"{scratch}/none").collect() == []


def test_form_before_a_match_looks_back_ninety_days(spark):
    dates = {1: dt.date(2014, 1, 1), 2: dt.date(2014, 4, 1), 3: dt.date(2014, 4, 1), 4: dt.date(2014, 4, 2)}
    named = [(m, 10, 1, "Player") for m in (1, 2, 4)] + [(4, 20, 2, "Player"), (9, 10, 1, "Player")]
    balls = [ball(m, 1, 1, n, 10, 20, m) for m in (1, 2, 3, 4) for n in (1, 2)] + [ball(3, 1, 1, 1, 10, 20, 3)]
    outs = [(3, 1, 1, 1, 10, 2, None), (3, 1, 1, 2, 10, 3, None)]  # the second is a run-out
    t = tables(spark, matches=[match(m, date=d) for m, d in dates.items()], player_match=named, ball_by_ball=balls, wicket_taken=outs)
    got = {(r.match_id, r.player_id): tuple(r)[2:] for r in form.form_before_match(t).collect()}
    assert got == {
        (1, 10): (0, 0, 0, 0, 0, 0),
        (2, 10): (1, 2, 2, 0, 0, 0),  # match 1 was 90 days ago; match 3 is on the same day
        (4, 10): (1, 10, 4, 0, 0, 0),  # match 3 counts though the player wasn't named for it
        (4, 20): (0, 0, 0, 4, 10, 1),
    }


def test_audit_names_what_does_not_fit(spark):
    def eleven(m, team, first):
        return [(m, p, team, "Player") for p in range(first, first + 11)]

    games = [match(1), match(2), match(3), match(4, winner=2), match(5, outcome=3, winner=None), match(6, outcome=2, winner=None), match(7)]
    named = [row for m in range(1, 7) for row in eleven(m, 1, 10) + eleven(m, 2, 40)][:-1]
    good = [ball(1, 1, 1, 1, 10, 40, 4, non_striker=11), ball(1, 2, 1, 1, 41, 12, 1, batting=2, bowling=1, non_striker=42)]
    balls = good + [
        ball(2, 1, 1, 1, 10, 40, 4, batting=1, bowling=3, non_striker=11),  # a third team bowls, and its bowler wasn't named for it
        *(ball(3, 1, 1, n, 10, 40, 1, non_striker=99) for n in range(1, 122)),  # 121 legal balls; the non-striker wasn't named
        ball(4, 1, 1, 1, 10, 40, 4, non_striker=11),  # the side without runs is down as the winner
        ball(5, 1, 1, 1, 10, 40, 0, non_striker=11), ball(5, 2, 1, 1, 41, 12, 1, batting=2, bowling=1, non_striker=42),
    ]
    t = tables(spark, matches=games, player_match=named, ball_by_ball=balls, extra_runs=[(5, 1, 1, 1, "byes", 1)])
    got = {r.match_id: tuple(r)[1:] for r in audit.match_record_audit(t).collect()}
    yes, no = True, False
    assert got == {
        1: (yes, yes, yes, yes, yes), 2: (yes, no, no, yes, yes), 3: (yes, yes, no, no, yes), 4: (yes, yes, yes, yes, no),
        5: (yes, yes, yes, yes, yes), 6: (no, yes, yes, yes, yes), 7: (no, yes, yes, yes, no),
    }
