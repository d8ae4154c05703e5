"""Player roles, match figures, par scores and chase ratings on small built tables and on the feed tables."""

import numpy as np
from pyspark.sql import functions as F

from crease import jobs
from crease.plans import  selection
from crease.sources.tables import load_tables
from tests.builders import ball, match, tables
from tests.conftest import data_dir


def test_match_figures_by_hand(spark):
    balls = [ball(1, 1, 1, 1, 10, 20, 4), ball(1, 1, 1, 1, 10, 20, 4), ball(1, 1, 1, 2, 10, 20, 0)]
    outs = [(1, 1, 1, 2, 99, 1, 21), (1, 1, 9, 9, 10, 2, None)]  # the second has no delivery
    named = [(1, 10, 1, "Player"), (1, 11, 1, "Captain")]
    t = tables(spark, ball_by_ball=balls, wicket_taken=spark.createDataFrame(outs, "a long, b int, c int, d int, e long, f long, g long").collect(), player_match=named)
    got = {r.player_id: tuple(r)[2:] for r in selection.match_figures(t).collect()}
    assert got == {
        10: (None, 1, 4, 2, 1, 0, False, 0, 0, 0, 0),
        11: (None, 1, 0, 0, 0, 0, False, 0, 0, 0, 0),
        20: (None, None, 0, 0, 0, 0, False, 2, 4, 1, 0),
        21: (None, None, 0, 0, 0, 0, False, 0, 0, 0, 1),
        99: (None, None, 0, 0, 0, 0, True, 0, 0, 0, 0),
    }


def test_player_roles_are_close_groups(spark):
    rows = jobs.player_roles(spark, data_dir("sf0.01")).toPandas()
    profiles, roles = rows[selection.PROFILE].to_numpy(), rows["role"].to_numpy()
    assert set(roles) == set(range(1, 7)) and rows["player_id"].is_unique
    means = np.stack([profiles[roles == k].mean(axis=0) for k in range(1, 7)])
    away = ((profiles[:, None] - means) ** 2).sum(axis=2)
    assert (away.argmin(axis=1) + 1 != roles).mean() <= 0.01
    assert rows.groupby(selection.PROFILE)["role"].nunique().max() == 1


def test_few_profiles_have_a_role_each(spark, scratch):
    named = [(1, p, 1, "Player") for p in (10, 11, 12)]
    t = tables(spark, player_match=named, ball_by_ball=[ball(1, 1, 1, 1, 10, 20, 4)])
    got = {r.player_id: r.role for r in selection.player_roles(t, f"{scratch}/profiles").collect()}
    assert got[11] == got[12] != got[10]


def test_every_role_is_filled_from_any_start(spark):
    rng = np.random.default_rng(3)
    groups = np.array([[9, 0, 0, 0, 0, 0], [0, 9, 0, 0, 0, 0], [0, 0, 9, 0, 0, 0], [0, 0, 0, 9, 0, 0], [0, 0, 0, 0, 9, 0], [0, 0, 0, 0, 0, 9.0]])
    rows = (np.repeat(groups, 30, axis=0) + rng.uniform(0, 1, (180, 6))).tolist()
    profiles = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], ["player_id", *selection.PROFILE]).cache()
    for start in ([rows[0]] * 6, [rows[0], rows[1], rows[2], rows[3], rows[40], rows[70]]):
        centres = selection.settled_centres(profiles, [tuple(x) for x in start], 6)
        roles = [r.at for r in profiles.select("player_id", selection.nearest_centre(centres)["at"].alias("at")).orderBy("player_id").collect()]
        assert set(roles) == set(range(6))
    # from six equal centres, each move to the farthest profile finds another group
    centres = selection.settled_centres(profiles, [tuple(rows[0])] * 6, 6)
    roles = [r.at for r in profiles.select("player_id", selection.nearest_centre(centres)["at"].alias("at")).orderBy("player_id").collect()]
    assert [len(set(roles[k : k + 30])) for k in range(0, 180, 30)] == [1] * 6


def test_roles_cost_little_more_than_the_best_grouping(spark, scratch):
    # six far groups of players: 1 to 6 balls faced or bowled in one phase each, ten times over
    balls, named = [], []
    for p in range(60):
        over, bats = (1, 10, 18)[p % 3], p % 6 < 3
        named.append((1, p, 1, "Player"))
        balls += [ball(p, 1, over, n, p if bats else 900, 901 if bats else p, 1) for n in range(40 + p // 6)]
    found = selection.player_roles(tables(spark, player_match=named, ball_by_ball=balls), f"{scratch}/roles").toPandas()
    best = found.assign(group=found["player_id"] % 6)

    def cost(by):
        return sum(((x - x.mean()) ** 2).to_numpy().sum() for _, x in best.groupby(by)[selection.PROFILE])

    assert found["role"].nunique() == 6 and cost("role") <= 1.5 * cost("group")
