"""Daily detection that resumes from saved state instead of rescanning history.

The logs are processed in runs, one per UTC day of arrival, oldest first.  A run reads only the
rows that arrived that day plus the state saved by earlier runs, and applies them as one step
(``pitboss.operators.steps``), so the union of all runs' alerts equals the continuous job's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.functions import utc_date
from pitboss.model import Rules, Tuning
from pitboss.operators import steps as S
from pitboss.operators.ordered import BROADCAST_ROWS, checkpointed
from pitboss.plans.floor import Floor
from pitboss.session import fresh_dir
from pitboss.sinks import materialize, write_table


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def _arrived_on(day: dt.date) -> Column:
    """Rows that arrived on a UTC day, as literal bounds on ``arrived_at`` that the
    Parquet scan can use to skip row groups and files."""
    return (F.col("arrived_at") >= _midnight(day)) & (F.col("arrived_at") < _midnight(day + dt.timedelta(days=1)))


def _day_rows(dealt_cards: DataFrame, wagers: DataFrame, day: dt.date) -> DataFrame:
    arrived = _arrived_on(day)
    return S.card_arrivals(dealt_cards.where(arrived)).unionByName(S.bet_arrivals(wagers.where(arrived)))


def day_step(day: dt.date) -> str:
    """Name of the step of an arrival day (steps sort in processing order)."""
    return f"d{day.isoformat()}"


def run_day(spark: SparkSession, dealt_cards: DataFrame, wagers: DataFrame, day: dt.date, root: str, rules: Rules = Rules(), tuning: Tuning = Tuning()) -> None:
    """Apply the rows that arrived on ``day`` on top of the state of all earlier days.

    A day that was applied before is applied again with its earlier and its new rows, if it has any
    new ones; until that is done, its earlier run stands.
    """
    before = S.done_steps(spark, root, day_step(day))
    rows = _day_rows(dealt_cards, wagers, day)
    _apply_day(spark, S.unseen(rows, S.applied_rows(spark, root, before)) if before else rows, day, root, rules, tuning)


def _apply_day(spark: SparkSession, rows: DataFrame, day: dt.date, root: str, rules: Rules, tuning: Tuning) -> None:
    """Apply a day's ``rows``, none of which an earlier day has brought."""
    step = day_step(day)
    before = S.done_steps(spark, root, step)
    runs = [name for name in S.done_steps(spark, root) if name.partition(".")[0] == step]
    if runs:
        earlier = S.applied_rows(spark, root, runs)
        new = S.unseen(rows, earlier)
        if new.isEmpty():
            return
        rows = materialize(earlier.select(*S.ARRIVAL).unionByName(new), fresh_dir(spark, "day"))
        step = f"{step}.{int(runs[-1].partition('.')[2] or 0) + 1:04d}"
    S.apply_step(spark, rows, root, step, S.saved_state(spark, root, before), rules, tuning.rows_per_task)
    S.merge_state(spark, root, [*before, step])


def _on_first_day(rows: DataFrame) -> DataFrame:
    """Leaves out deliveries of a card or bet that had come on an earlier ``day`` already."""
    rows = rows.withColumn("id", F.when(F.col("kind") == S.CARD, F.col("seq")).otherwise(F.col("wager_id")))
    days = rows.where("id IS NOT NULL").groupBy("kind", "id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    again = checkpointed(days.where("first < last").drop("last"))
    again = F.broadcast(again) if again.count() <= BROADCAST_ROWS else again
    return rows.join(again, ["kind", "id"], "left").where("first IS NULL OR day = first").select(*S.ARRIVAL, "day")


def run_incremental(spark: SparkSession, dealt_cards: DataFrame, wagers: DataFrame, root: str, rules: Rules = Rules(), tuning: Tuning = Tuning()) -> DataFrame:
    """Run every arrival day from the last one applied under ``root``, oldest first; returns all alerts so far.

    The logs need not hold the days applied before, and of the last one only what has arrived since.
    However the logs are ordered, they and the days applied before are searched once: the new rows are
    first stored by day, and each run reads its own.
    """
    last = max(S.done_steps(spark, root), default=None)
    new = F.lit(True) if last is None else F.col("arrived_at") >= _midnight(dt.date.fromisoformat(last[1:11]))
    dealt_cards, wagers = dealt_cards.where(new), wagers.where(new)
    arrivals = [log.select(utc_date("arrived_at").alias("day")) for log in (dealt_cards, wagers)]
    # the list of new arrival days is a few dates, not data
    days = sorted(r["day"] for r in arrivals[0].unionByName(arrivals[1]).distinct().collect())

    rows = S.card_arrivals(dealt_cards).unionByName(S.bet_arrivals(wagers))
    before = S.done_steps(spark, root, last[:11]) if last else []
    if before:
        rows = S.unseen(rows, S.applied_rows(spark, root, before))
    rows = _on_first_day(rows.withColumn("day", utc_date(F.timestamp_micros("arrived_us"))))
    folder = fresh_dir(spark, "arrivals")
    write_table(rows.hint("rebalance", "day"), folder, ["day"])
    stored = spark.read.schema(rows.schema).parquet(folder)
    for day in days:
        _apply_day(spark, stored.where(F.col("day") == F.lit(day)).select(*S.ARRIVAL), day, root, rules, tuning)
    return S.alerts(S.applied_rows(spark, root))


def detect_incremental(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Daily runs over the logs by arrival day, each resuming from the saved state.

    With the ``out`` folder of an earlier call, only days with new rows are run.
    """
    floor = Floor(spark, data_dir)
    root = out or fresh_dir(spark, "incremental")
    return run_incremental(spark, floor.dealt_cards, floor.wagers, root, Rules(), floor.tuning)
