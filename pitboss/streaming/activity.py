"""Hourly table activity from the bet stream, in event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATENESS = "1 hour"
_LATE_MICROS = 3_600_000_000


def hourly_activity(wagers: DataFrame) -> DataFrame:
    """Per table and whole UTC hour of ``placed_at``: bets, stakes and distinct players.

    A bet that reached the log more than an hour after it was placed is late
    and left out.  The watermark trails the latest ``placed_at`` by an hour, so
    every accepted bet still finds its window open; a window is emitted once,
    in append mode, when the watermark passes its end.  Repeated deliveries
    are dropped within the watermark, so that state stays bounded.

    Rows without a ``wager_id`` are clock ticks: they move event time forward
    (closing windows on a quiet floor or at the end of a log) and count as no
    bet.
    """
    in_time = (F.unix_micros("arrived_at") - F.unix_micros("placed_at")) <= F.lit(_LATE_MICROS)
    timed = wagers.where(in_time).withWatermark("placed_at", LATENESS)
    once = timed.dropDuplicatesWithinWatermark(["wager_id"])
    bets = once.where(F.col("wager_id").isNotNull())
    agg = bets.groupBy("table_id", F.window("placed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_bets"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total_amount"),
        F.size(F.collect_set("player_id")).cast("long").alias("n_players"),
    )
    return agg.select("table_id", F.col("w.start").alias("window_start"), "n_bets", "total_amount", "n_players")
