"""Feed parsing: validity, quarantine reasons and the choice among competing messages."""

from __future__ import annotations

import datetime as dt

from pitboss.model import FEED_MESSAGES
from pitboss.sources import feed as FD
from pitboss.streaming import feed as SF
from pitboss.streaming.run import run_to_table
from pitboss.sources.logs import stream_log
from tests.helpers import T0


def _msgs(spark):
    # made-up feed messages covering each validity rule
    def t(s):
        return T0 + dt.timedelta(seconds=s)

    rows = [
        ("etable.cards", 1, 1, "7", '{"table": 7, "seq": 100, "face": "K", "shoe": 3, "dealt_at": "2026-03-02T12:00:00Z"}', t(1)),
        ("etable.cards", 1, 1, "7", '{"table": 7, "seq": 100, "face": "K", "shoe": 3, "dealt_at": "2026-03-02T12:00:00Z"}', t(1)),
        ("etable.cards", 1, 2, "7", '{"table": 7, "seq": 101, "dealt_at": "2026-03-02T12:00:01Z"}', t(2)),
        ("etable.cards", 2, 9, "7", '{"table": 7, "seq": 102, "face": "k?", "shoe": null, "dealt_at": "2026-03-02T12:00:02Z"}', t(5)),
        ("etable.cards", 1, 3, "7", '{"table": 7, "seq": 102, "face": "Q", "shoe": 3, "dealt_at": "2026-03-02T12:00:02Z"}', t(3)),
        ("etable.cards", 1, 4, "7", '{"table": 7, "seq": 103, "face": "2", "dealt_at": "2026-03-02T12:0', t(4)),
        ("etable.cards", 1, 5, "7", '{"table": 7, "face": "2", "dealt_at": "2026-03-02T12:00:04Z"}', t(4)),
        ("etable.cards", 1, 6, "7", '{"table": "7", "seq": 104, "dealt_at": "2026-03-02T12:00:05Z"}', t(4)),
        ("etable.cards", 1, 7, "7", '{"table": 7, "seq": 105, "dealt_at": "soon"}', t(4)),
        ("etable.bets", 1, 10, "7", '{"wager": 1, "table": 7, "seq": 100, "player": 5, "amount": 10, "placed_at": "2026-03-02T12:00:00Z", "debug": "xxxxxxxx"}', t(1)),
        ("etable.bets", 1, 11, "7", '{"wager": 2, "table": 7, "seq": 100, "player": null, "amount": 10, "placed_at": "2026-03-02T12:00:00Z"}', t(1)),
        ("etable.bets", 1, 12, "7", '{"wager": 3, "table": 7, "seq": 100, "amount": 10, "placed_at": "2026-03-02T12:00:00Z"}', t(1)),
        ("etable.bets", 1, 13, "7", '{"wager": 4, "table": 7, "seq": 100, "player": 5, "amount": "10", "placed_at": "2026-03-02T12:00:00Z"}', t(1)),
        ("etable.bets", 1, 14, "7", '{"wager": 5, "table": 7, "seq": 100, "player": 5, "amount": 10}', t(1)),
        ("etable.bets", 1, 15, "7", '[1, 2, 3]', t(1)),
        ("etable.heartbeat", 1, 16, None, '{}', t(1)),
        ("etable.audit", 1, 17, "7", '{"x": 1}', t(1)),
    ]
    return spark.createDataFrame(rows, FEED_MESSAGES)


def test_cards_bets_and_quarantine_partition_the_feed(spark):
    classified = FD.classify(_msgs(spark))
    cards = {r.seq: r for r in FD.feed_cards(classified).collect()}
    assert sorted(cards) == [100, 101, 102]
    assert (cards[100].face, cards[100].shoe_id) == ("K", 3)
    assert (cards[101].face, cards[101].shoe_id) == (None, None)
    # the earlier of two messages for seq 102 wins, although it has the higher position
    assert (cards[102].face, cards[102].pos) == ("Q", 3)
    bets = {r.wager_id: r.player_id for r in FD.feed_bets(classified).collect()}
    assert bets == {1: 5, 2: None, 3: None}
    reasons = {(r.shard, r.pos): r.reason for r in FD.feed_quarantine(classified).collect()}
    assert reasons == {
        (1, 4): "malformed",
        (1, 5): "missing_field",
        (1, 6): "bad_type",
        (1, 7): "bad_type",
        (1, 13): "bad_type",
        (1, 14): "missing_field",
        (1, 15): "malformed",
        (1, 17): "unknown_topic",
    }


def test_payloads_are_parsed_once(spark):
    usable = FD.classify(_msgs(spark)).where("reason IS NULL")
    assert usable._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_stream_parse_keeps_the_earliest_message(spark, tmp_path):
    _msgs(spark).coalesce(1).write.parquet(str(tmp_path / "feed"))
    out = str(tmp_path / "out")
    q = run_to_table(spark, SF.accepted_stream(stream_log(spark, "feed_messages", str(tmp_path / "feed"))), f"{out}/t", f"{out}/c")
    q.awaitTermination()
    got = sorted((r.kind, r.id, r.pos) for r in spark.read.parquet(f"{out}/t").collect())
    assert got == [("bet", 1, 10), ("bet", 2, 11), ("bet", 3, 12), ("card", 100, 1), ("card", 101, 2), ("card", 102, 3)]
