"""Hand-worked detection cases, scopes, as-of edges and physical independence."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pitboss.model import Tuning
from pitboss.operators import alerts as A
from pitboss.operators import scoring as S
from tests.helpers import cards_df, spark_rows, wagers_df


def _scored(spark, cards, bets, scope="table", tuning=Tuning()):
    return S.scored_bets(cards_df(spark, cards), wagers_df(spark, bets), scope=scope, tuning=tuning)


def test_opening_of_the_printed_transcript(spark):
    cards = [(1, "7"), (2, "K"), (3, "A"), (4, "8")]
    stakes = {1: [10, 10, 10, 10], 2: [15, 18, 24, 10], 3: [10, 10, 18, 10]}
    bets = [(p * 100 + s, s, p, stakes[p][s - 1]) for p in stakes for s in range(1, 5)]
    rows = {(r.player_id, r.seq): r for r in _scored(spark, cards, bets).collect()}
    assert [rows[(1, s)].running_count for s in range(1, 5)] == [0, -1, -2, -2]
    assert [rows[(2, s)].avg_bet for s in range(1, 5)] == [15, 16, 19, 16]
    assert [rows[(3, s)].avg_bet for s in range(1, 5)] == [10, 10, 12, 12]
    suspicious = sorted((p, s) for (p, s), r in rows.items() if r.is_suspicious)
    assert suspicious == [(2, 4)]


def test_threshold_and_ratio_alerts_after_51_suspicious_bets(spark):
    amounts = [1000] + [10] * 51 + [1000]
    bets = [(i + 1, i + 1, 1, a) for i, a in enumerate(amounts)]
    scored = _scored(spark, [], bets)
    sus = sorted(r.seq for r in scored.where("is_suspicious").collect())
    assert sus == list(range(2, 53))
    assert sorted(r.seq for r in A.threshold_alerts(scored).collect()) == [52, 53]
    assert sorted(r.seq for r in A.ratio_alerts(scored).collect()) == [51, 52, 53]


def test_count_scope_decides_who_sees_the_count(spark):
    cards = [(s, "2") for s in range(1, 12)]
    bets = [(1, 11, 1, 10), (2, 12, 1, 30), (3, 11, 2, 10), (4, 12, 2, 30)]
    table = {r.wager_id: r.is_suspicious for r in _scored(spark, cards, bets, "table").collect()}
    key = {r.wager_id: r.is_suspicious for r in _scored(spark, cards, bets, "key").collect()}
    assert table == {1: False, 2: True, 3: False, 4: True}
    assert key == {1: False, 2: True, 3: False, 4: False}


def test_asof_edges_gaps_and_bets_before_the_first_card(spark):
    cards = [(10, "2"), (20, "3")]
    bets = [(1, 5, 1, 10), (2, 10, 1, 10), (3, 15, 1, 10), (4, 25, 1, 10)]
    got = sorted((r.seq, r.running_count) for r in _scored(spark, cards, bets).collect())
    assert got == [(5, 0), (10, 1), (15, 1), (25, 2)]
    counts = S.running_count(S.card_rows(cards_df(spark, cards)))
    asof = S.asof_counts(
        counts, S.bet_rows(wagers_df(spark, bets)), F.col("table_id"), F.col("table_id")
    )
    assert sorted((r.seq, r.running_count) for r in asof.collect()) == got


def test_full_shoe_returns_to_zero_and_peaks_at_200(spark):
    faces = ["2", "3", "4", "5", "6", "7", "8", "9", "10", "J", "Q", "K", "A"]
    cards = [(i + 1, f) for i, f in enumerate(f for f in faces for _ in range(40))]
    counts = S.running_count(S.card_rows(cards_df(spark, cards))).orderBy("seq").collect()
    assert len(counts) == 520
    assert counts[-1].running_count == 0
    assert max(r.running_count for r in counts) == 200


def _random_floor(seed: int, n_cards: int = 600, n_bets: int = 1500):
    rnd = random.Random(seed)
    faces = ["2", "3", "4", "5", "6", "7", "8", "9", "10", "J", "Q", "K", "A", None, "k", " 5"]
    cards = [(s, rnd.choice(faces), rnd.choice([1, 1, 1, 2, 3])) for s in range(0, n_cards * 3, 3)]
    bets = []
    for w in range(n_bets):
        seq = rnd.randrange(-5, n_cards * 3 + 5)
        player = rnd.choice([1, 1, 1, 2, 2, 3, 4, 5, 6])
        bets.append((w + 1, seq, player, rnd.choice([0, 5, 10, 10, 20, 40, 80]), rnd.choice([1, 1, 2, 3])))
    return cards, bets


def test_range_split_equals_the_plain_window(spark):
    cards, bets = _random_floor(7)
    for scope in ("table", "key"):
        plain = spark_rows(_scored(spark, cards, bets, scope))
        split = spark_rows(_scored(spark, cards, bets, scope, Tuning(rows_per_task=40)))
        assert plain == split


def test_row_order_repeats_and_partitioning_do_not_matter(spark):
    cards, bets = _random_floor(11)
    base = spark_rows(_scored(spark, cards, bets))
    rnd = random.Random(3)
    noisy_cards = cards + rnd.sample(cards, 40)
    noisy_bets = bets + rnd.sample(bets, 60)
    rnd.shuffle(noisy_cards)
    rnd.shuffle(noisy_bets)
    c = cards_df(spark, noisy_cards).repartition(7)
    w = wagers_df(spark, noisy_bets).repartition(5)
    assert spark_rows(S.scored_bets(c, w)) == base


def test_laws_of_scored_bets(spark):
    cards, bets = _random_floor(5)
    scored = _scored(spark, cards, bets)
    rows = scored.collect()
    assert all(r.sus_actions + r.non_sus_actions == r.n_bets for r in rows)
    by_player = {}
    for r in sorted(rows, key=lambda r: (r.seq, r.table_id, r.wager_id)):
        by_player.setdefault(r.player_id, []).append(r)
    for bets_of_player in by_player.values():
        assert [r.n_bets for r in bets_of_player] == list(range(1, len(bets_of_player) + 1))
        assert not bets_of_player[0].is_suspicious
    alerts = A.threshold_alerts(scored, 5).collect()
    alerted = {(r.player_id, r.seq, r.table_id, r.wager_id) for r in alerts}
    for player, seq_rows in by_player.items():
        flags = [(player, r.seq, r.table_id, r.wager_id) in alerted for r in seq_rows]
        if True in flags:
            first = flags.index(True)
            assert all(flags[first:])


def test_flagship_plan_stays_in_the_jvm(spark):
    cards, bets = _random_floor(2)
    plan = A.threshold_alerts(_scored(spark, cards, bets))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "SinglePartition" not in plan


def test_ranges_stay_within_budget_for_a_bursty_key(spark):
    from pitboss.operators.ordered import RANGE_COL, plan_splits, with_range

    # made-up key 1: 9,000 rows packed into seq 0..999, 1,000 rows spread to 1,000,000
    dense = spark.range(9000).select(F.lit(1).alias("k"), (F.col("id") % 1000).alias("seq"))
    sparse = spark.range(1000).select(F.lit(1).alias("k"), (1000 + F.col("id") * 999).alias("seq"))
    rows = dense.unionByName(sparse)
    split = plan_splits({"s": (rows, ["k"], "seq")}, 500)["s"]
    assert split is not None
    sizes = with_range(rows, split).groupBy("k", RANGE_COL).count().collect()
    assert max(r["count"] for r in sizes) <= 2 * 500
