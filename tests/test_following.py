"""Players who follow the count of the shoe, on small made-up logs."""

from __future__ import annotations

from pitboss.model import FLOOR_TABLES
from pitboss.operators import following
from tests.helpers import T0, cards_df, wagers_df


def _floor(spark, bets):
    """Made-up logs: a shoe whose count is 10 after ten cards, so that a counter stakes 20 at a table from 10."""
    wagers = wagers_df(spark, bets)
    shoes = spark.createDataFrame([(b[0], 1) for b in bets], "wager_id long, shoe_id long")
    tables = spark.createDataFrame([(1, "Pit A", "blackjack", 6, 10, 500, 7, T0, "BJ-1")], FLOOR_TABLES)
    return cards_df(spark, [(n, "5") for n in range(12)]), wagers, shoes, tables


def test_stretch_of_a_player_who_starts_late_and_stops(spark):
    counting = 24  # min_bet * 12 / 5 once all twelve cards are dealt
    stakes = [50] * 5 + [counting] * 4 + [50] + [counting] * 3 + [50] * 6
    cards, wagers, shoes, tables = _floor(spark, [(n, 20 + n, 7, stake) for n, stake in enumerate(stakes)])
    rows = following.counting_stretches(cards, wagers.unionByName(wagers), shoes, tables).collect()
    assert [(r.player_id, r.score, r.n_bets, r.first_wager_id, r.last_wager_id) for r in rows] == [(7, 6, 8, 5, 12)]


def test_level_stakes_have_no_stretch(spark):
    cards, wagers, shoes, tables = _floor(spark, [(n, 20 + n, 7, 50) for n in range(30)])
    assert following.counting_stretches(cards, wagers, shoes, tables).count() == 0


def test_carded_bets_end_a_sitting(spark):
    players = [None, None, 3, None, None, None]
    cards, wagers, shoes, tables = _floor(spark, [(n, 20 + n, player, 24) for n, player in enumerate(players)])
    rows = following.uncarded_counters(cards, wagers, shoes, tables).orderBy("first_wager_id").collect()
    assert [(r.first_wager_id, r.n_bets, r.total_amount, r.score) for r in rows] == [(0, 2, 48, 2), (3, 3, 72, 3)]


def test_carded_bets_pass_one_window(spark):
    cards, wagers, shoes, tables = _floor(spark, [(n, 20 + n, 3 if n == 2 else None, 24) for n in range(6)])
    plan = following.uncarded_sittings(wagers)._jdf.queryExecution().optimizedPlan().toString()
    # The second window numbers the sittings, without the carded bets.
    assert plan.count("Window [") == 2


def test_planted_call_is_found_once(spark):
    # Player 1 bets small from the start, 2 joins the rich shoe with a large stake, 3 with a small one.
    bets = [(1, 1, 1, 10), (2, 15, 1, 10), (3, 20, 2, 100), (4, 21, 3, 10)]
    rows = following.called_in_players(*_floor(spark, bets)).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 1, 1)]
