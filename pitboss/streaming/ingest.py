"""Arriving bet-log files into the clean wager table and its quarantine, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.functions import utc_date
from pitboss.streaming.run import run_to_table

WAGER_TABLE_COLUMNS = [
    "wager_id",
    "table_id",
    "seat",
    "seq",
    "player_id",
    "amount",
    "placed_at",
    "arrived_at",
    "placed_date",
]


def once_per_id(stream: DataFrame, ident: list[str], horizon: str | None = None) -> DataFrame:
    """Drop rows whose identity was seen before, in this or an earlier micro-batch.

    Without ``horizon`` every identity is remembered (exact, state grows with
    the log).  With a horizon such as ``"2 days"``, identities are remembered
    for that long after their ``arrived_at`` and state stays bounded; rows
    arriving more than the horizon behind the newest arrival are then treated
    as late by Spark.
    """
    if horizon is None:
        return stream.dropDuplicates(ident)
    return stream.withWatermark("arrived_at", horizon).dropDuplicatesWithinWatermark(ident)


def start_wager_ingest(spark: SparkSession, wagers: DataFrame, out: str, horizon: str | None = None):
    """Start two queries over a wager stream: accepted wagers (partitioned by placing
    date) into ``out/wagers`` and wagers without an amount into ``out/quarantine``.
    Each has its own checkpoint and file sink, so both are exactly once."""
    once = once_per_id(wagers, ["wager_id"], horizon)
    clean = once.where(F.col("amount").isNotNull()).withColumn("placed_date", utc_date("placed_at"))
    bad = once.where(F.col("amount").isNull()).select("wager_id", F.lit("null_amount").alias("reason"))
    q1 = run_to_table(
        spark, clean.select(*WAGER_TABLE_COLUMNS), f"{out}/wagers", f"{out}/checkpoint-wagers", partition_by=["placed_date"]
    )
    q2 = run_to_table(spark, bad, f"{out}/quarantine", f"{out}/checkpoint-quarantine")
    return q1, q2
