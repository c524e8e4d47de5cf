"""Logs that arrive in several deliveries or as folders of part files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pitboss.operators.graph import connected_components
from pitboss.operators.reports import duplicate_deliveries
from pitboss.plans import ingest, streams
from pitboss.plans.floor import Floor
from pitboss.sources import feed
from pitboss.streaming import detector_sql
from tests.helpers import duck, duck_rows, spark_rows


def rows_of(df):
    return sorted(map(str, df.collect()))


def deliver(log, folder, name, half):
    log.where(F.col("seq") % 2 == half).write.parquet(f"{folder}/{half}/{name}.parquet")
    return f"{folder}/{half}"


def test_later_deliveries_add_to_the_tables(spark, data_root, tmp_path):
    floor = f"{data_root}/sf0.001"
    for name, job in (("wagers", ingest.ingest_wagers), ("dealt_cards", ingest.ingest_dealt_cards)):
        log = spark.read.parquet(f"{floor}/{name}.parquet")
        halves = [deliver(log, tmp_path, name, half) for half in (0, 1)]
        out = str(tmp_path / "tables" / name)
        for half in (*halves, halves[0]):
            table = job(spark, half, out)
        fresh = str(tmp_path / "fresh" / name)
        assert rows_of(table) == rows_of(job(spark, floor, fresh))
        assert rows_of(spark.read.parquet(f"{out}/quarantine")) == rows_of(spark.read.parquet(f"{fresh}/quarantine"))


def test_a_log_streams_from_a_file_or_a_folder(spark, data_root, tmp_path):
    log = spark.read.parquet(f"{data_root}/sf0.001/dealt_cards.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/dealt_cards.parquet")
    counts = []
    for n, folder in enumerate((f"{data_root}/sf0.001", str(tmp_path))):
        stream = Floor(spark, folder).stream("dealt_cards")
        name = f"cards_{n}"
        stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        counts.append(rows_of(spark.table(name)))
    assert counts[0] == counts[1] == rows_of(log)


def test_card_stream_takes_as_many_files_as_fit(spark, data_root, tmp_path):
    log = spark.read.parquet(f"{data_root}/sf0.001/dealt_cards.parquet")
    log.repartition(4).write.parquet(f"{tmp_path}/dealt_cards.parquet")
    seen = []
    for name, size in (("one", 1), ("all", 2**30)):
        table = streams.card_stream(spark, str(tmp_path), out=f"{tmp_path}/{name}", max_bytes_per_trigger=size)
        batches = [p for p in (tmp_path / name / "checkpoint" / "commits").iterdir() if p.name.isdigit()]
        seen.append((table.count(), len(batches)))
    cards = log.select("seq").distinct().count()
    assert seen == [(cards, 4), (cards, 1)]


def test_card_stream_takes_small_files_together(spark, data_root, tmp_path):
    log = spark.read.parquet(f"{data_root}/sf0.001/dealt_cards.parquet")
    log.repartition(4).write.parquet(f"{tmp_path}/dealt_cards.parquet")
    table = streams.card_stream(spark, str(tmp_path), out=f"{tmp_path}/out")
    assert len([p for p in (tmp_path / "out" / "checkpoint" / "commits").iterdir() if p.name.isdigit()]) == 1
    assert table.count() == log.select("seq").distinct().count()


RESUMED = [
    streams.card_stream,
    streams.stream_running_count,
    streams.detect_stream,
    streams.detect_stream_key_scope,
    streams.stream_lines,
    streams.stream_ingest_wagers,
    streams.stream_feed_parse,
]


@pytest.mark.parametrize("job", RESUMED)
def test_streaming_jobs_resume_with_the_files_that_arrived_since(spark, data_root, tmp_path, job):
    floor, out = f"{data_root}/sf0.001", str(tmp_path / "out")
    logs = {"dealt_cards": "arrived_at", "wagers": "arrived_at", "feed_messages": "received_at"}
    middle = spark.read.parquet(f"{floor}/wagers.parquet").agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    sizes = []
    for later in (False, True):
        for name, arrival in logs.items():
            part = spark.read.parquet(f"{floor}/{name}.parquet").where((F.col(arrival) > F.lit(middle)) == F.lit(later))
            part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/floor/{name}.parquet")
        table = job(spark, f"{tmp_path}/floor", out=out)
        sizes.append(table.count())
    assert sizes[0] < sizes[1]
    assert rows_of(table) == rows_of(job(spark, floor))


def test_windows_stay_open_until_the_log_ends(spark, data_root, tmp_path):
    floor, out = f"{data_root}/sf0.001", str(tmp_path / "out")
    want = duck_rows(duck(floor), detector_sql.STREAM_TABLE_ACTIVITY)[1]
    log = spark.read.parquet(f"{floor}/wagers.parquet")
    middle = log.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    found = []
    for later in (False, True):
        log.where((F.col("arrived_at") > F.lit(middle)) == F.lit(later)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/floor/wagers.parquet")
        found.append(spark_rows(streams.stream_table_activity(spark, f"{tmp_path}/floor", out, log_ends=later)))
    assert 0 < len(found[0]) < len(found[1]) and found[1] == want
    assert spark_rows(streams.stream_table_activity(spark, floor)) == want


def test_feed_payloads_are_whole_objects_with_dated_times(spark):
    # Made-up messages.
    card = '{{"table": 1, "seq": 1, "face": "K", "shoe": 1, "dealt_at": "{}"}}'
    cases = [
        (card.format("2026-03-02T12:00:00"), None),
        (card.format("2026-03-02T12:00:00+00"), None),
        (card.format("2026-03-02T12:00:00.5+01:00"), None),
        (card.format("12:00:00"), "bad_type"),
        (card.format("2026-03-02"), "bad_type"),
        (card.format("2026-03-02T12:00:00") + " trailing", "malformed"),
        (card.format("2026-03-02T12:00:00") + ', {"a": 1}', "malformed"),
        (card.format("2026-03-02T12:00:00")[:-3], "malformed"),
    ]
    now = dt.datetime(2026, 3, 2)
    rows = [("etable.cards", 0, n, "1", payload, now) for n, (payload, _) in enumerate(cases)]
    frame = spark.createDataFrame(rows, "topic string, shard long, pos long, msg_key string, payload string, received_at timestamp")
    got = {r.pos: r.reason for r in feed.classify(frame).collect()}
    assert got == {n: reason for n, (_, reason) in enumerate(cases)}


def test_conflicts_are_found_across_days(spark):
    days = [dt.datetime(2026, 3, d) for d in (2, 3)]
    rows = [(1, 10, days[0]), (1, 20, days[1]), (2, 5, days[0]), (2, 5, days[0])]
    frame = spark.createDataFrame(rows, "id long, amount long, arrived_at timestamp")
    got = {r.day.day: r.n_conflicts for r in duplicate_deliveries({"log": (frame, ["id"], "arrived_at")}).collect()}
    assert got == {2: 1, 3: 1}


def test_long_chains_are_one_component(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain)
    assert found.count() == 3001
    assert found.where("component <> 0").isEmpty()
