"""Counting teams: players who keep betting on the same deals, and rings of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.operators.graph import connected_components


def team_play_pairs(wagers: DataFrame, min_deals: int = 50) -> DataFrame:
    """Unordered pairs of players who both bet on at least ``min_deals`` common deals.

    A deal is a ``(table_id, seq)``; two spots of one player on a deal count
    once.  Players with fewer than ``min_deals`` deals in all can be in no
    pair and are dropped before the self-join, which runs on the deal key, so
    the pairs emitted for a deal are those of the players at one table at one
    moment.  Pair counts are then summed with partial aggregation.  Exact.
    """
    spots = (
        wagers.where(F.col("player_id").isNotNull())
        .select("table_id", "seq", "player_id")
        .dropDuplicates(["table_id", "seq", "player_id"])
    )
    active = spots.groupBy("player_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_deals)
    kept = spots.join(active.select("player_id"), "player_id", "left_semi")
    a = kept.select("table_id", "seq", F.col("player_id").alias("player_a"))
    b = kept.select("table_id", "seq", F.col("player_id").alias("player_b"))
    pairs = a.join(b, ["table_id", "seq"]).where(F.col("player_a") < F.col("player_b"))
    counted = pairs.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("n_deals"), F.count_distinct("table_id").alias("n_tables")
    )
    return counted.where(F.col("n_deals") >= F.lit(min_deals)).select(
        "player_a", "player_b", "n_deals", F.col("n_tables").cast("long")
    )


def counter_rings(pairs: DataFrame, alerted: DataFrame) -> DataFrame:
    """Rings (components of the team-play graph) that contain an alerted player.

    ``alerted`` holds one ``player_id`` per alerted player.  One row per player
    of a kept ring with the ring id (its smallest player id), its size and its
    number of alerted players.
    """
    comps = connected_components(pairs.select("player_a", "player_b")).withColumnRenamed("node", "player_id")
    flagged = comps.join(alerted.withColumn("is_alerted", F.lit(1)), "player_id", "left")
    rings = flagged.groupBy("component").agg(
        F.count(F.lit(1)).alias("ring_size"), F.count("is_alerted").alias("n_alerted")
    ).where(F.col("n_alerted") > 0)
    return comps.join(rings, "component").select(
        "player_id",
        F.col("component").alias("ring_id"),
        F.col("ring_size").cast("long"),
        F.col("n_alerted").cast("long"),
    )
