"""Each job equals its reference SQL (DuckDB) on the given tables."""

from __future__ import annotations

import pytest

from pitboss.plans import (
    detection,
    detection_sql,
    ingest,
    ingest_sql,
    reports,
    reports_sql,
    shoes,
    shoes_sql,
)
from tests.helpers import duck, duck_rows, spark_rows

JOBS = {
    "card_scan": (detection.card_scan, detection_sql.CARD_SCAN),
    "bet_scan": (detection.bet_scan, detection_sql.BET_SCAN),
    "hi_lo_value": (detection.hi_lo_value, detection_sql.HI_LO_VALUE),
    "default_table_key": (detection.default_table_key, detection_sql.DEFAULT_TABLE_KEY),
    "running_count": (detection.running_count, detection_sql.RUNNING_COUNT),
    "strategy_bets": (detection.strategy_bets, detection_sql.STRATEGY_BETS),
    "connect_streams": (detection.connect_streams, detection_sql.CONNECT_STREAMS),
    "asof_count_by_table": (detection.asof_count_by_table, detection_sql.ASOF_COUNT_BY_TABLE),
    "asof_count_by_key": (detection.asof_count_by_key, detection_sql.ASOF_COUNT_BY_KEY),
    "running_bet_totals": (detection.running_bet_totals, detection_sql.RUNNING_BET_TOTALS),
    "running_avg_bet": (detection.running_avg_bet, detection_sql.RUNNING_AVG_BET),
    "scored_bets": (detection.scored_bets, detection_sql.SCORED_BETS),
    "scored_bets_key_scope": (detection.scored_bets_key_scope, detection_sql.SCORED_BETS_KEY_SCOPE),
    "suspicious_bet": (detection.suspicious_bet, detection_sql.SUSPICIOUS_BET),
    "running_action_tallies": (detection.running_action_tallies, detection_sql.RUNNING_ACTION_TALLIES),
    "player_trace": (detection.player_trace, detection_sql.PLAYER_TRACE),
    "threshold_alerts": (detection.threshold_alerts, detection_sql.THRESHOLD_ALERTS),
    "ratio_alerts": (detection.ratio_alerts, detection_sql.RATIO_ALERTS),
    "detect_batch": (detection.detect_batch, detection_sql.DETECT_BATCH),
    "detect_batch_key_scope": (detection.detect_batch_key_scope, detection_sql.DETECT_BATCH_KEY_SCOPE),
    "first_alert_per_player": (detection.first_alert_per_player, detection_sql.FIRST_ALERT_PER_PLAYER),
    "player_alert_summary": (detection.player_alert_summary, detection_sql.PLAYER_ALERT_SUMMARY),
    "daily_alert_counts": (detection.daily_alert_counts, detection_sql.DAILY_ALERT_COUNTS),
    "count_lines": (detection.count_lines, detection_sql.COUNT_LINES),
    "bet_lines": (detection.bet_lines, detection_sql.BET_LINES),
    "alert_lines": (detection.alert_lines, detection_sql.ALERT_LINES),
    "multi_sink": (detection.multi_sink, detection_sql.MULTI_SINK),
    "ingest_dealt_cards": (ingest.ingest_dealt_cards, ingest_sql.INGEST_DEALT_CARDS),
    "ingest_wagers": (ingest.ingest_wagers, ingest_sql.INGEST_WAGERS),
    "ingest_feed_cards": (ingest.ingest_feed_cards, ingest_sql.INGEST_FEED_CARDS),
    "ingest_feed_bets": (ingest.ingest_feed_bets, ingest_sql.INGEST_FEED_BETS),
    "feed_quarantine": (ingest.feed_quarantine, ingest_sql.FEED_QUARANTINE),
    "detect_feed_batch": (ingest.detect_feed_batch, ingest_sql.DETECT_FEED_BATCH),
    "union_bets": (ingest.union_bets, ingest_sql.UNION_BETS),
}
JOBS.update(
    {
        name: (getattr(reports, name), getattr(reports_sql, name.upper()))
        for name in [
            "face_quality_report",
            "late_arrivals",
            "duplicate_deliveries",
            "uncarded_play",
            "table_limit_violations",
            "orphan_wagers",
            "shoe_summary",
            "shoe_composition_check",
            "table_count_summary",
            "running_count_by_shoe",
            "count_distribution",
            "bet_spread_by_count",
            "bet_count_correlation",
            "strategy_match_rate",
            "true_count_bets",
        ]
    }
)

JOBS.update(
    {
        name: (getattr(shoes, name), getattr(shoes_sql, name.upper()))
        for name in [
            "detect_shoe_count",
            "tune_detector",
            "shoe_penetration_report",
            "back_counting_report",
            "counting_stretches",
            "uncarded_counters",
            "called_in_players",
        ]
    }
)


def _check(spark, sf_dir, name):
    job, sql = JOBS[name]
    got = job(spark, sf_dir)
    cols, want = duck_rows(duck(sf_dir), sql)
    assert got.columns == cols
    assert spark_rows(got) == want


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


def test_recent_bets_of_hot_players_reach_across_blocks(spark, data_root, monkeypatch):
    monkeypatch.setattr("pitboss.operators.shoes.BETS_PER_BLOCK", 250)
    spark.conf.set("pitboss.rowsPerTask", "300")
    try:
        _check(spark, f"{data_root}/sf0.01", "detect_shoe_count")
    finally:
        spark.conf.unset("pitboss.rowsPerTask")


def test_ingest_rerun_into_the_same_table_adds_nothing(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    out = str(tmp_path / "wagers")
    once = ingest.ingest_wagers(spark, sf, out).count()
    assert ingest.ingest_wagers(spark, sf, out).count() == once
    cards = str(tmp_path / "cards")
    n = ingest.ingest_dealt_cards(spark, sf, cards).count()
    assert ingest.ingest_dealt_cards(spark, sf, cards).count() == n


def test_complete_clean_shoes_return_to_zero(spark, data_root):
    from pyspark.sql import functions as F

    from pitboss.functions import face_is_canonical

    sf = f"{data_root}/sf0.01"
    shoes = reports.shoe_summary(spark, sf).where(F.col("complete"))
    dirty = (
        spark.read.parquet(f"{sf}/dealt_cards.parquet")
        .where(~face_is_canonical("face"))
        .select("shoe_id")
        .distinct()
    )
    clean = shoes.join(dirty, "shoe_id", "left_anti").collect()
    assert clean and all(r.shoe_count == 0 for r in clean)
