"""Team play, rings, the classifier and style clusters: brute force and laws."""

from __future__ import annotations

import itertools

from pitboss.operators import teams
from pitboss.operators.graph import connected_components
from tests.helpers import wagers_df


def test_components_of_a_small_graph(spark):
    # made-up graph: a chain 1-2-3, a pair 10-11 and a lone edge 20-21
    edges = spark.createDataFrame([(1, 2), (2, 3), (10, 11), (21, 20)], "player_a long, player_b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 20: 20, 21: 20}
    alerted = spark.createDataFrame([(3,), (21,)], "player_id long")
    rings = {r.player_id: tuple(r)[1:] for r in teams.counter_rings(edges, alerted).collect()}
    assert rings == {1: (1, 3, 1), 2: (1, 3, 1), 3: (1, 3, 1), 20: (20, 2, 1), 21: (20, 2, 1)}


def test_pairs_need_fifty_shared_deals(spark):
    # made-up wagers: players 1 and 2 share 50 deals, players 1 and 3 share 49
    rows = [(i, i, 1, 10) for i in range(60)]
    rows += [(100 + i, i, 2, 10) for i in range(50)]
    rows += [(200 + i, i, 3, 10) for i in range(49)] + [(300 + i, 1000 + i, 3, 10) for i in range(5)]
    got = [tuple(r) for r in teams.team_play_pairs(wagers_df(spark, rows)).collect()]
    assert got == [(1, 2, 50, 1)]
