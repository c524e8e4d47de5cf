"""Activity of players and tables: sessions and approximate floor-scale aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.functions import utc_date
from pitboss.operators.ordered import (
    Split,
    drop_adjacent_copies,
    previous_value,
    running_sums,
    with_range,
)

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
# log2 of the number of HLL buckets: about 0.8% relative standard error, and
# exact counts while a sketch is still in its small (list) mode.
HLL_LG_K = 14


def approx_distinct_players(wagers: DataFrame) -> DataFrame:
    """Estimated distinct carded players per table and UTC day, from mergeable
    HyperLogLog sketches (one small sketch per group, combined map-side).
    Repeated rows do not change a sketch."""
    carded = wagers.where(F.col("player_id").isNotNull())
    agg = carded.groupBy("table_id", utc_date("placed_at").alias("day")).agg(
        F.expr(f"hll_sketch_agg(player_id, {HLL_LG_K})").alias("sketch")
    )
    return agg.select("table_id", "day", F.expr("hll_sketch_estimate(sketch)").cast("double").alias("n_players_est"))


def approx_bet_quantiles(wagers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact bet count and approximate median, 90th and 99th percentile stake per table
    (rank error about ``1 / accuracy``; every returned value is a real stake)."""
    once = wagers.where(F.col("amount").isNotNull()).select("wager_id", "table_id", "amount").dropDuplicates(["wager_id"])
    agg = once.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("n_bets"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "table_id",
        "n_bets",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def top_players(wagers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` players with the largest stake totals, ranked (ties by player_id).

    Totals are summed map-side per player, so only one row per player and
    partition is shuffled; the top ``k`` is then taken without a global sort.
    The totals are exact, which is within any error bound.
    """
    once = (
        wagers.where(F.col("player_id").isNotNull() & F.col("amount").isNotNull())
        .select("wager_id", "player_id", "amount")
        .dropDuplicates(["wager_id"])
    )
    totals = once.groupBy("player_id").agg(F.sum("amount").cast("long").alias("total_est"))
    top = totals.orderBy(F.col("total_est").desc(), F.col("player_id")).limit(k)
    # rank the k rows by sorting them in one array (largest total first, ties by id)
    ordered = top.agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("total_est")).alias("neg"), "player_id", "total_est"))
        ).alias("top")
    )
    ranked = ordered.select(F.posexplode("top").alias("pos", "p"))
    return ranked.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("p.player_id").alias("player_id"),
        F.col("p.total_est").alias("total_est"),
    )


def player_sessions(wagers: DataFrame, split: Split | None = None) -> DataFrame:
    """Sessions per player and table: bets more than 30 minutes apart start a new one.

    Ordered per (player, table) by ``(placed_at, wager_id)``; with a split of
    the micro-second time column, a pair with very many bets is spread over
    several tasks (see ``pitboss.operators.ordered``).
    """
    keys = ["player_id", "table_id"]
    order = ["t", "wager_id"]
    bets = (
        wagers.where(F.col("player_id").isNotNull())
        .select("wager_id", "player_id", "table_id", "placed_at", "amount")
        .withColumn("t", F.unix_micros("placed_at"))
    )
    # repeated deliveries are dropped inside the window's own sort
    once = drop_adjacent_copies(with_range(bets, split), keys, order, ["t", "wager_id"], split)
    prev = previous_value(once, keys, order, "t", "prev_t", split)
    starts = prev.withColumn(
        "start",
        F.when(F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > SESSION_GAP_MICROS), 1)
        .otherwise(0)
        .cast("long"),
    )
    numbered = running_sums(starts, keys, order, {"session_no": F.col("start")}, split)
    return numbered.groupBy("player_id", "table_id", "session_no").agg(
        F.min("placed_at").alias("session_start"),
        F.max("placed_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_bets"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total_amount"),
    ).select(
        "player_id",
        "table_id",
        F.col("session_no").cast("long"),
        "session_start",
        "session_end",
        "n_bets",
        "total_amount",
    )
