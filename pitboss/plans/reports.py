"""Report jobs over a floor folder: data quality, shoes and count analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.functions import face_is_canonical
from pitboss.model import Rules
from pitboss.operators import reports as R
from pitboss.operators import scoring as S
from pitboss.operators.ordered import plan_splits, running_sums, with_range
from pitboss.plans.floor import Floor

RULES = Rules()


def _stamped(floor: Floor) -> DataFrame:
    """Every usable bet, once, with its table's count (table scope)."""
    cards = S.card_rows(floor.dealt_cards)
    bets = S.bet_rows(floor.wagers)
    splits = S.plan_scoring_splits(cards, bets, "table", floor.tuning)
    return S.stamp_table_counts(cards, bets, splits["table"])


def face_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-canonical face texts per scanner source, with the weight they would have cleaned."""
    return R.face_quality_report(Floor(spark, data_dir).dealt_cards)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and day: cards and bets that reached the log over a minute late."""
    floor = Floor(spark, data_dir)
    return R.late_arrivals(floor.dealt_cards, floor.wagers)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, per log and day of arrival."""
    floor = Floor(spark, data_dir)
    return R.duplicate_deliveries(
        {
            "dealt_cards": (floor.dealt_cards, ["seq"], "arrived_at"),
            "wagers": (floor.wagers, ["wager_id"], "arrived_at"),
            "feed_messages": (floor.feed_messages, ["shard", "pos"], "received_at"),
        }
    )


def uncarded_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, the play that cannot be tied to a player."""
    return R.uncarded_play(Floor(spark, data_dir).wagers)


def table_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets outside their table's posted limits."""
    floor = Floor(spark, data_dir)
    return R.table_limit_violations(floor.wagers, floor.floor_tables)


def orphan_wagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bets at unregistered tables or before their table's first card."""
    floor = Floor(spark, data_dir)
    return R.orphan_wagers(floor.wagers, floor.dealt_cards, floor.floor_tables)


def shoe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shoe: cards dealt, the shoe's own count and whether it was dealt in full."""
    floor = Floor(spark, data_dir)
    return R.shoe_summary(floor.dealt_cards, floor.floor_tables)


def shoe_composition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoes holding more cards of a face than their decks allow."""
    floor = Floor(spark, data_dir)
    return R.shoe_composition_check(floor.dealt_cards, floor.floor_tables)


def table_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: how the running count moved."""
    floor = Floor(spark, data_dir)
    cards = S.card_rows(floor.dealt_cards.withColumn("face_ok", face_is_canonical("face")), ("face_ok",))
    split = plan_splits({"table": (cards, ["table_id"], "seq")}, floor.tuning.rows_per_task)
    counts = S.running_count(cards, split["table"], ("face_ok",))
    return R.table_count_summary(counts, RULES)


def running_count_by_shoe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: the count of its shoe alone next to the never-reset table count."""
    floor = Floor(spark, data_dir)
    cards = S.card_rows(floor.dealt_cards, ("shoe_id",))
    splits = plan_splits(
        {"table": (cards, ["table_id"], "seq"), "shoe": (cards, ["shoe_id"], "seq")},
        floor.tuning.rows_per_task,
    )
    counted = S.table_stage(S.card_feed(cards, ("shoe_id",)), splits["table"]).drop("_range")
    by_shoe = running_sums(
        with_range(counted, splits["shoe"]),
        ["shoe_id"],
        ["seq"],
        {"shoe_count": F.col("weight").cast("long")},
        splits["shoe"],
    )
    return by_shoe.select(
        "seq", "table_id", "shoe_id", "shoe_count", F.col("running_count").alias("table_count")
    )


def count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the counts at which bets were placed, per table."""
    return R.count_distribution(_stamped(Floor(spark, data_dir)))


def bet_spread_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, mean stake at high versus low counts."""
    return R.bet_spread_by_count(_stamped(Floor(spark, data_dir)), RULES)


def bet_count_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, the correlation between stake and count."""
    return R.bet_count_correlation(_stamped(Floor(spark, data_dir)))


def strategy_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, how often the stake equals the counting rule's stake in the table's unit."""
    floor = Floor(spark, data_dir)
    return R.strategy_match_rate(_stamped(floor), floor.floor_tables, RULES)


def true_count_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bet with its table count, the shoe in play and the shoe's true count."""
    from pitboss.operators.truecount import true_count_bets as _true_count_bets

    floor = Floor(spark, data_dir)
    cards = S.card_rows(floor.dealt_cards, ("shoe_id",))
    bets = S.bet_rows(floor.wagers)
    splits = plan_splits(
        {
            "table": (cards.select("table_id", "seq").unionByName(bets.select("table_id", "seq")), ["table_id"], "seq"),
            "shoe": (cards, ["shoe_id"], "seq"),
        },
        floor.tuning.rows_per_task,
    )
    return _true_count_bets(cards, bets, floor.floor_tables, splits["table"], splits["shoe"])

