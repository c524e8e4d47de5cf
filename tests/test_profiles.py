"""Profile dimension: merges in any order and split, history intervals, tiers at a bet."""

from __future__ import annotations

import datetime as dt

from pitboss.model import PLAYER_UPDATES
from pitboss.operators import profiles as P
from tests.helpers import T0, spark_rows, wagers_df


def _updates(spark):
    # made-up profile snapshots
    def t(h):
        return T0 + dt.timedelta(hours=h)

    rows = [
        (1, 10, t(0), "L1", "Ann ", "gold", "FR", None, "active", False),
        (2, 10, t(5), "L1", "Ann", "GOLD", "FR", None, "active", False),
        (3, 11, t(1), "L2", "Bo", "silver", "GB", None, "active", False),
        (4, 11, t(3), "L2", "Bo", "silver", "GB", None, "closed", True),
        (5, 12, t(2), "L3", "Cy", "bronze", "ES", None, "active", False),
        (6, 12, t(2), "L3", "Cy", "platinum", "ES", None, "active", False),
        (6, 12, t(2), "L3", "Cy", "platinum", "ES", None, "active", False),
    ]
    return spark.createDataFrame(rows, PLAYER_UPDATES)


def test_merge_is_order_and_split_independent(spark):
    updates = _updates(spark)
    whole = spark_rows(P.current_profiles(P.merge_profiles(None, updates)))
    newer = updates.where("change_id IN (2, 4, 6)")
    older = updates.where("change_id IN (1, 3, 5)")
    late_old = P.merge_profiles(P.merge_profiles(None, newer), older)
    assert spark_rows(P.current_profiles(late_old)) == whole
    again = P.merge_profiles(P.merge_profiles(None, updates), updates)
    assert spark_rows(P.current_profiles(again)) == whole
    assert sorted(r[0] for r in whole) == [10, 12]


def test_history_intervals_and_tier_at_bet(spark):
    history = {r.change_id: r for r in P.profile_history(_updates(spark)).collect()}
    assert history[1].valid_to == history[2].valid_from and history[2].is_current
    assert history[5].valid_to == history[5].valid_from and history[6].is_current
    bets = wagers_df(spark, [(1, 2 * 3600, 10, 5), (2, 6 * 3600, 10, 5), (3, 4 * 3600, 11, 5), (4, -60, 12, 5)])
    tiers = {r.wager_id: (r.tier, r.change_id) for r in P.tier_at_bet(bets, _updates(spark)).collect()}
    assert tiers == {1: ("gold", 1), 2: ("gold", 2), 3: (None, None), 4: (None, None)}


def test_versioned_dimension_merges_idempotently(spark, tmp_path):
    updates = _updates(spark)
    folder = str(tmp_path / "dimension")
    first = spark_rows(P.current_profiles(P.merge_into(spark, updates.where("change_id <= 3"), folder)))
    second = spark_rows(P.current_profiles(P.merge_into(spark, updates, folder)))
    third = spark_rows(P.current_profiles(P.merge_into(spark, updates, folder)))
    assert [r[0] for r in first] == [10, 11]
    assert second == third == spark_rows(P.current_profiles(P.merge_profiles(None, updates)))
    assert sorted(p.name for p in (tmp_path / "dimension").iterdir()) == ["v000001", "v000002", "v000003"]
