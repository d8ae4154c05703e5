"""Name corrections, the toss interval, players' influence and similar players against plain versions."""

import random

import numpy as np
import pytest

from crease import jobs
from crease.plans import influence, names, similar, toss
from crease.sources.tables import CricketTables, load_tables
from tests.builders import ball, match, tables
from tests.conftest import data_dir


def edits(a, b):
    """The fewest characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_corrections_by_hand(spark):
    teams = [(1, "Harbour Kings"), (2, "harbour kings "), (3, "Harbor King"), (4, "Harbour Wings"), (5, "Hérbour Kings"), (6, "Rivals"), (7, "")]
    games = [match(k, 1, 6) for k in range(5)] + [match(10, 4, 6), match(11, 4, 2), match(12, 3, 3)]
    venues = [(1, "Home Oval", None, "Land"), (2, "Home 0val", None, "Land"), (3, "Home Oval", None, "Land")]
    got = {(r.kind, r.name): tuple(r)[2:] for r in names.name_corrections(tables(spark, team=teams, matches=games, venue=venues)).collect()}
    assert got == {
        ("team", "harbour kings "): (1, "Harbour Kings", 5, 0),
        ("team", "Harbor King"): (1, "Harbour Kings", 5, 2),
        ("team", "Harbour Wings"): (2, "Harbour Kings", 5, 1),
        ("team", "Hérbour Kings"): (0, "Harbour Kings", 5, 1),
        ("venue", "Home 0val"): (0, "Home Oval", 8, 1),
    }


def test_close_names_share_a_shortened_form(spark):
    rng = random.Random(6)
    some = ["".join(rng.choices("abé", k=rng.randrange(7))) for _ in range(60)]
    forms = spark.createDataFrame([(x,) for x in set(some)], "name string").select("name", names.shortened(names.F.col("name"), 2).alias("forms")).collect()
    for a in forms:
        for b in forms:
            assert edits(a.name, b.name) > 2 or set(a.forms) & set(b.forms), (a.name, b.name)


def test_toss_interval_covers_what_redrawn_matches_give():
    counts = (12, 9, 14, 6)
    rng = np.random.default_rng(5)
    kinds = rng.choice(np.repeat(np.arange(4), counts), (20_000, sum(counts)))
    bat_won, bat_lost, field_won, field_lost = ((kinds == k).sum(axis=1) for k in range(4))
    edges = 100 * (field_won / (field_won + field_lost) - bat_won / (bat_won + bat_lost))
    low, high = toss.edge_bounds(*counts, draws=20_000, seed=1)
    assert 0.015 < (edges < low).mean() < 0.035 and 0.015 < (edges > high).mean() < 0.035


def test_toss_interval_rows(spark):
    games = [match(k, venue=1, decide=1 + k % 2, winner=None if k == 3 else 1 + (k % 3 == 0)) for k in range(12)] + [match(20, venue=2, decide=1)]
    t = tables(spark, matches=games + [match(30, outcome=3)], toss_decision=[(1, " Field"), (2, "bat")])
    got = {r.venue_name: r for r in toss.toss_effect_interval(t).collect()}
    assert set(got) == {"Home Oval", None} and (got["Home Oval"].matches, got[None].matches) == (12, 13)
    # fielded: matches 0, 2, .. 10, lost 0 and 6; batted: 1, 3, .. 11, lost 3 (no winner) and 9
    assert got["Home Oval"].edge_pct == pytest.approx(0) and got[None].edge_pct == pytest.approx(100 * (5 / 7 - 4 / 6))
    assert got[None].low_pct < got[None].edge_pct < got[None].high_pct
    assert toss.toss_effect_interval(tables(spark)).isEmpty()


def plain_influence(t, penalty):
    """The exact minimum, by solving the normal equations."""
    games = {r.match_id: r for r in t["matches"].filter("outcome_type = 1 and match_winner in (team_1, team_2)").collect()}
    named = {(r.match_id, r.player_id, r.team_id) for r in t["player_match"].collect() if r.match_id in games}
    players, order = sorted({p for _, p, _ in named}), {m: k for k, m in enumerate(games)}
    x = np.zeros((len(games), len(players) + 1))
    x[:, -1] = 1
    for m, p, team in named:
        x[order[m], players.index(p)] += (team == games[m].team_1) - (team == games[m].team_2)
    won = np.array([g.match_winner == g.team_1 for g in games.values()], float)
    weights = np.diag([penalty] * len(players) + [0.0])
    effects = np.linalg.solve(x.T @ x + weights, x.T @ won)
    return {p: 100 * e for p, e in zip(players, effects, strict=False)}


def test_influence_is_the_exact_minimum(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    want = plain_influence(t, 10)
    got = {r.player_id: r.win_effect_pct for r in jobs.adjusted_player_influence(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == want.keys() and max(abs(got[p] - want[p]) for p in want) < 0.001


def test_influence_without_a_loser(spark, scratch):
    t = tables(spark, matches=[match(1), match(2)], player_match=[(1, 10, 1, "Player"), (2, 10, 1, "Player"), (2, 20, 2, "Player")])
    got = {r.player_id: (r.matches, r.win_effect_pct) for r in influence.adjusted_player_influence(t, scratch + "/a").collect()}
    assert got == {10: (2, 0.0), 20: (1, 0.0)}


@pytest.mark.parametrize("cell", [7, 1000])
def test_similar_players_are_the_closest(spark, scratch, monkeypatch, cell):
    monkeypatch.setattr(similar, "CELL", cell)
    found = similar.similar_players(load_tables(spark, data_dir("sf0.01")), f"{scratch}/cells").collect()
    profiles = {r.player_id: np.array(r.profile) for r in spark.read.parquet(f"{scratch}/cells/profiles").collect()}
    want = []
    for p, own in profiles.items():
        near = sorted((float(np.sqrt(((own - other) ** 2).sum())), o) for o, other in profiles.items() if o != p)[:5]
        want += [(p, k, o, d) for k, (d, o) in enumerate(near, 1)]
    assert len(profiles) > 50
    for got, (p, k, o, d) in zip(sorted(map(tuple, found)), sorted(want), strict=True):
        assert got[:3] == (p, k, o) and got[3] == pytest.approx(d)


def test_profiles_by_hand(spark, scratch):
    named = [(m, p, 1, "Player") for m in (1, 2) for p in (10, 20, 30)] + [(1, 40, 1, "Player")]
    balls = [ball(1, 1, 1, 1, 10, 20, 4), ball(1, 1, 1, 2, 10, 20, 0), ball(1, 1, 1, 2, 10, 20, 0)]
    t = tables(spark, player_match=named, ball_by_ball=balls, wicket_taken=[(1, 1, 1, 2, 10, 4, None)])
    got = {r.player_id: list(r.profile) for r in similar.player_profiles(t, 2).collect()}
    one = 3 / 2**0.5  # of three players one has a figure: its spread is sqrt(2) / 3 of it
    assert got == {10: pytest.approx([one] * 4 + [0] * 4), 20: pytest.approx([0] * 4 + [one] * 4), 30: [0] * 8}
    few = similar.similar_players(t, f"{scratch}/cells", min_matches=2).collect()
    assert sorted((r.player_id, r.position) for r in few) == [(p, k) for p in (10, 20, 30) for k in (1, 2)]


def test_similar_players_take_the_deliveries_once(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    balls, read = t["ball_by_ball"], spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    seen = CricketTables.from_frames(spark, {**t, "ball_by_ball": balls.mapInArrow(counted, balls.schema)})
    similar.similar_players(seen, f"{scratch}/cells", min_matches=2).collect()
    assert read.value == balls.count()
