"""Streaming jobs: arrival order, restarts without loss or repeats, and batch equality."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pitboss.model import DEALT_CARDS, WAGERS, Rules, Tuning
from pitboss.operators import scoring as S
from pitboss.operators import steps
from pitboss.plans import streams
from pitboss.plans.incremental import run_day, run_incremental
from pitboss.session import fresh_dir
from pitboss.sources.logs import stream_log
from pitboss.streaming import detector_sql as Q
from pitboss.streaming.detector import StreamDetector
from tests.helpers import T0, cards_df, duck, duck_rows, spark_rows, wagers_df


def _split_by_arrival(spark, sf_dir, name, schema, folder):
    """Write one file per UTC arrival day, so a stream takes them in arrival order."""
    log = spark.read.schema(schema).parquet(f"{sf_dir}/{name}.parquet")
    days = sorted(r[0] for r in log.select(F.to_date("arrived_at")).distinct().collect())
    for i, day in enumerate(days):
        log.where(F.to_date("arrived_at") == F.lit(day)).coalesce(1).write.parquet(f"{folder}/{i:03d}")
    return len(days)


class LiveLogs:
    """The two logs of a floor as files, one per UTC arrival day, of which more arrive with each call."""

    def __init__(self, spark, sf_dir, folder):
        self.spark, self.folder, self.there = spark, folder, {"dealt_cards": 0, "wagers": 0}
        schemas = {"dealt_cards": DEALT_CARDS, "wagers": WAGERS}
        self.days = {name: _split_by_arrival(spark, sf_dir, name, schemas[name], str(folder / "staged" / name)) for name in schemas}
        for name in schemas:
            (folder / "live" / name).mkdir(parents=True)

    def arrive(self, cards=None, bets=None):
        """Deliver the files of the first days of each log, by default of all."""
        for name, until in (("dealt_cards", cards), ("wagers", bets)):
            until = self.days[name] if until is None else until
            for i in range(self.there[name], until):
                (self.folder / "staged" / name / f"{i:03d}").rename(self.folder / "live" / name / f"{i:03d}")
            self.there[name] = max(until, self.there[name])

    def run(self, detector, max_files=None):
        streams = [stream_log(self.spark, name, f"{self.folder}/live/{name}/*", max_files_per_trigger=max_files) for name in self.there]
        return detector.run(*streams)


@pytest.mark.parametrize("cuts", [[(5, 5)], [(3, 12), (9, 13)], [(0, 7)], [(6, 0), (6, 12)]])
def test_scores_do_not_depend_on_where_the_logs_are_cut(spark, data_root, tmp_path, cuts):
    sf = f"{data_root}/sf0.001"
    logs = LiveLogs(spark, sf, tmp_path)
    detector = StreamDetector(spark, str(tmp_path / "out"), tuning=Tuning(rows_per_task=400))
    want = duck_rows(duck(sf), Q.STREAM_DETECTOR)[1]
    for cards, bets in cuts:
        logs.arrive(cards, bets)
        assert steps.scores(logs.run(detector)).count() < len(want)
    logs.arrive()
    assert spark_rows(steps.scores(logs.run(detector))) == want
    assert spark_rows(steps.scores(detector.applied())) == want


def test_final_scores_are_never_revised(spark, data_root, tmp_path):
    logs = LiveLogs(spark, f"{data_root}/sf0.001", tmp_path)
    detector = StreamDetector(spark, str(tmp_path / "out"))
    logs.arrive(4, 12)
    logs.run(detector)
    final = set(spark_rows(steps.scores(steps.applied_rows(spark, detector.root))))
    logs.arrive()
    assert 0 < len(final) and final < set(spark_rows(steps.scores(logs.run(detector))))


def test_a_step_saves_only_the_keys_it_changed(spark, tmp_path):
    root = str(tmp_path)
    rows = [(n, n, 1, 10 + n) for n in range(1, 40)]
    steps.apply_step(spark, steps.bet_arrivals(wagers_df(spark, rows)), root, "b0", steps.saved_state(spark, root, []))
    one = steps.bet_arrivals(wagers_df(spark, [(100, 100, 7, 50)]))
    steps.apply_step(spark, one, root, "b1", steps.saved_state(spark, root, ["b0"]))
    assert [(r.key, r.total) for r in spark.read.parquet(f"{root}/state/b1").collect()] == [(7, 50)]
    both = {r.key: (r.total, r.n_bets) for r in steps.saved_state(spark, root, ["b0", "b1"]).collect()}
    assert both == {1: (sum(r[3] for r in rows), 39), 7: (50, 1)}


def _ordered_floor(spark, seed):
    """Made-up logs whose arrival order agrees with seq order."""
    rnd = random.Random(seed)
    faces = ["2", "5", "7", "9", "10", "K", "A", "3"]
    cards, bets = [], []
    for s in range(0, 900, 3):
        t = T0 + dt.timedelta(seconds=s)
        cards.append((s, rnd.choice([1, 2]), 1, rnd.choice(faces), t, t, "shoe-scan"))
    drawn = sorted((rnd.randrange(0, 900), rnd.choice([1, 2])) for _ in range(600))
    for w, (s, table) in enumerate(drawn):
        t = T0 + dt.timedelta(seconds=s, milliseconds=1)
        bets.append((w + 1, table, 1, s, rnd.choice([1, 2, 3]), rnd.choice([5, 10, 40]), t, t))
    return spark.createDataFrame(cards, DEALT_CARDS), spark.createDataFrame(bets, WAGERS)


@pytest.mark.parametrize("scope", ["table", "key"])
def test_stream_equals_batch_when_arrival_follows_seq(spark, tmp_path, scope):
    cards, bets = _ordered_floor(spark, 4)
    cards.unionByName(cards.limit(20)).write.parquet(str(tmp_path / "cards"))
    bets.unionByName(bets.limit(20)).write.parquet(str(tmp_path / "bets"))
    detector = StreamDetector(spark, str(tmp_path / "out"), scope=scope)
    applied = detector.run(stream_log(spark, "dealt_cards", str(tmp_path / "cards")), stream_log(spark, "wagers", str(tmp_path / "bets")))
    assert spark_rows(steps.scores(applied)) == spark_rows(S.scored_bets(cards, bets, scope=scope))


def test_running_counts_of_a_stream_equal_a_plain_sum(spark, data_root):
    weights = dict.fromkeys("23456", 1) | dict.fromkeys(["10", "J", "Q", "K", "A"], -1)
    sf, count, want = f"{data_root}/sf0.001", {}, set()
    cards = {r.seq: r for r in spark.read.parquet(f"{sf}/dealt_cards.parquet").collect()}
    for card in sorted(cards.values(), key=lambda r: (r.arrived_at, r.seq)):
        table = card.table_id or 1
        count[table] = count.get(table, 0) + weights.get(card.face, 0)
        want.add((table, card.seq, count[table]))
    got = streams.stream_running_count(spark, sf).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_incremental_days_rerun_without_double_counting(spark, data_root):
    sf = f"{data_root}/sf0.001"
    cards = spark.read.schema(DEALT_CARDS).parquet(f"{sf}/dealt_cards.parquet")
    bets = spark.read.schema(WAGERS).parquet(f"{sf}/wagers.parquet")
    root = fresh_dir(spark, "incremental-test")
    first = spark_rows(run_incremental(spark, cards, bets, root))
    days = sorted(r[0] for r in cards.select(F.to_date("arrived_at")).distinct().collect())
    run_day(spark, cards, bets, days[1], root)
    again = spark_rows(run_incremental(spark, cards, bets, root))
    cols, want = duck_rows(duck(sf), Q.DETECT_STREAM)
    assert first == again == want


def test_daily_runs_search_the_logs_once(spark, monkeypatch):
    searched, card_arrivals = [], steps.card_arrivals
    monkeypatch.setattr(steps, "card_arrivals", lambda cards: searched.append(1) or card_arrivals(cards))
    # Made-up logs of two days.
    cards, bets = cards_df(spark, [(1, "5"), (50_000, "5")]), wagers_df(spark, [(1, 2, 7, 10), (2, 50_001, 7, 10)])
    root = fresh_dir(spark, "incremental-test")
    run_incremental(spark, cards, bets, root)
    assert len(steps.done_steps(spark, root)) == 2 and len(searched) == 1
    assert steps.applied_rows(spark, root).count() == 4


def test_daily_runs_need_no_earlier_days_of_the_logs(spark, data_root):
    sf = f"{data_root}/sf0.001"
    cards = spark.read.schema(DEALT_CARDS).parquet(f"{sf}/dealt_cards.parquet")
    bets = spark.read.schema(WAGERS).parquet(f"{sf}/wagers.parquet")
    # Few days, so few alerts: a low threshold gives the runs something to differ in.
    rules = Rules(threshold=2)
    days = sorted(r[0] for r in cards.select(F.to_date("arrived_at")).distinct().collect())[:4]
    until = [F.to_date("arrived_at") <= F.lit(day) for day in days]
    parts = [until[3], until[1], until[3] & ~until[1]]
    whole, daily = fresh_dir(spark, "incremental-test"), fresh_dir(spark, "incremental-test")
    want = run_incremental(spark, cards.where(parts[0]), bets.where(parts[0]), whole, rules)
    run_incremental(spark, cards.where(parts[1]), bets.where(parts[1]), daily, rules)
    found = run_incremental(spark, cards.where(parts[2]), bets.where(parts[2]), daily, rules, Tuning(rows_per_task=50))
    assert spark_rows(found) == spark_rows(want) != []


@pytest.mark.parametrize("rest_only", [True, False])
def test_a_day_that_has_begun_is_finished_by_the_next_run(spark, data_root, rest_only):
    sf = f"{data_root}/sf0.001"
    logs = [spark.read.schema(schema).parquet(f"{sf}/{name}.parquet") for name, schema in (("dealt_cards", DEALT_CARDS), ("wagers", WAGERS))]
    # The busiest day, cut at its middle arrival.
    busy, middle = logs[1].groupBy(F.to_date("arrived_at").alias("day")).agg(F.percentile_approx("arrived_at", 0.5), F.count("*").alias("n")).orderBy(F.desc("n")).first()[:2]
    begun, ended = F.col("arrived_at") < F.lit(middle), F.to_date("arrived_at") <= F.lit(busy)
    rules, whole, daily = Rules(threshold=2), fresh_dir(spark, "incremental-test"), fresh_dir(spark, "incremental-test")
    want = run_incremental(spark, *(log.where(ended) for log in logs), whole, rules)
    first = run_incremental(spark, *(log.where(begun) for log in logs), daily, rules).count()
    later = [log.where(ended & ~begun if rest_only else ended) for log in logs]
    for _ in range(2):
        found = spark_rows(run_incremental(spark, *later, daily, rules))
        assert found == spark_rows(want) and 0 < first < len(found)


def test_stream_lines_equal_reference_sql(spark, data_root):
    sf = f"{data_root}/sf0.001"
    assert spark_rows(streams.stream_lines(spark, sf)) == duck_rows(duck(sf), Q.STREAM_LINES)[1]


@pytest.mark.parametrize("name", ["stream_all_outputs", "correct_alerts"])
def test_outputs_and_corrections_equal_reference_sql(spark, data_root, name):
    sf = f"{data_root}/sf0.01"
    got = getattr(streams, name)(spark, sf)
    columns, want = duck_rows(duck(sf), getattr(Q, name.upper()))
    assert got.columns == columns
    assert spark_rows(got) == want


def test_wager_ingest_restart_writes_each_wager_once(spark, data_root, tmp_path):
    from pitboss.streaming.ingest import start_wager_ingest

    sf = f"{data_root}/sf0.001"
    staged = tmp_path / "staged"
    n = _split_by_arrival(spark, sf, "wagers", WAGERS, str(staged))
    live = tmp_path / "live"
    live.mkdir()
    out = str(tmp_path / "out")

    def run():
        stream = stream_log(spark, "wagers", str(live) + "/*", max_files_per_trigger=2)
        for q in start_wager_ingest(spark, stream, out):
            q.awaitTermination()

    for i in range(n // 2):
        (staged / f"{i:03d}").rename(live / f"{i:03d}")
    run()
    for i in range(n // 2, n):
        (staged / f"{i:03d}").rename(live / f"{i:03d}")
    run()
    con = duck(sf)
    got = spark.read.parquet(f"{out}/wagers")
    want = con.execute("SELECT count(DISTINCT wager_id) FROM wagers WHERE amount IS NOT NULL").fetchone()[0]
    assert got.count() == got.select("wager_id").distinct().count() == want
    bad = con.execute("SELECT count(DISTINCT wager_id) FROM wagers WHERE amount IS NULL").fetchone()[0]
    assert spark.read.parquet(f"{out}/quarantine").count() == bad


def test_wagers_are_told_apart_within_a_horizon(spark, tmp_path):
    from pitboss.streaming.ingest import start_wager_ingest

    _, bets = _ordered_floor(spark, 9)
    bets.unionByName(bets.limit(20)).write.parquet(str(tmp_path / "bets"))
    for query in start_wager_ingest(spark, stream_log(spark, "wagers", str(tmp_path / "bets")), str(tmp_path / "out"), "1 day"):
        query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out" / "wagers")).count() == bets.count()


def test_every_line_is_written_once(spark, data_root, tmp_path):
    sf = f"{data_root}/sf0.001"
    logs = LiveLogs(spark, sf, tmp_path)
    detector = StreamDetector(spark, str(tmp_path / "out"), lines=True)
    for days in ((4, 12), (None, None)):
        logs.arrive(*days)
        logs.run(detector, max_files=5)
    found = [("count", r.value) for r in detector.written_lines("count").collect()]
    found += [(kind, r.value) for kind in ("bet", "alert") for r in detector.written_lines(kind).collect()]
    assert sorted(found) == duck_rows(duck(sf), Q.STREAM_LINES)[1]


@pytest.mark.parametrize("scope, query", [("table", Q.DETECT_STREAM), ("key", Q.DETECT_STREAM_KEY_SCOPE)])
def test_hot_keys_are_split_inside_micro_batches(spark, data_root, tmp_path, monkeypatch, scope, query):
    sf, split, plan = f"{data_root}/sf0.001", set(), steps.plan_splits

    def planned(stages, rows_per_task):
        splits = plan(stages, rows_per_task)
        split.update(name for name in stages if splits.get(name))
        return splits

    monkeypatch.setattr(steps, "plan_splits", planned)
    logs = LiveLogs(spark, sf, tmp_path)
    logs.arrive()
    detector = StreamDetector(spark, str(tmp_path / "out"), tuning=Tuning(rows_per_task=100), scope=scope)
    assert spark_rows(steps.alerts(logs.run(detector, max_files=4))) == duck_rows(duck(sf), query)[1]
    assert split == ({"table", "player", "global"} if scope == "key" else {"table", "player"})
