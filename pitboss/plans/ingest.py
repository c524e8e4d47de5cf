"""Ingest jobs: raw logs and the electronic-table feed into clean tables.

Each job writes its table (and its quarantine) under a fresh folder of the
session's work folder, or merges them into the tables of a given folder, so a
rerun over the same input leaves the same tables; it returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.functions import face_is_canonical, hi_lo_weight, utc_date
from pitboss.model import DEALT_CARDS, Rules, WAGERS
from pitboss.operators import alerts as A
from pitboss.operators import scoring as S
from pitboss.plans.floor import Floor
from pitboss.session import fresh_dir
from pitboss.sinks import materialize, merge_rows, write_table
from pitboss.sources import feed as FD
from pitboss.sources.logs import bet_scan as _bet_scan
from pitboss.sources.logs import union_bets as _union_bets

CARD_TABLE_COLUMNS = [f.name for f in DEALT_CARDS.fields]
WAGER_TABLE_COLUMNS = [f.name for f in WAGERS.fields]


def clean_cards(dealt_cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cards, quarantine): one row per seq with face check, weight and UTC deal date;
    rows without seq or dealt_at go to the quarantine with a reason."""
    usable = F.col("seq").isNotNull() & F.col("dealt_at").isNotNull()
    cards = (
        dealt_cards.where(usable)
        .dropDuplicates(["seq"])
        .select(
            "seq",
            "table_id",
            "shoe_id",
            "face",
            face_is_canonical("face").alias("face_ok"),
            hi_lo_weight("face").alias("weight"),
            "dealt_at",
            "arrived_at",
            "source",
            utc_date("dealt_at").alias("dealt_date"),
        )
    )
    quarantine = dealt_cards.where(~usable).select(
        *CARD_TABLE_COLUMNS,
        F.when(F.col("seq").isNull(), F.lit("missing_seq")).otherwise(F.lit("missing_dealt_at")).alias("reason"),
    )
    return cards, quarantine


def clean_wagers(wagers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(wagers, quarantine): one row per wager_id with its UTC placing date; wagers
    without an amount go to the quarantine (``null_amount``).  Uncarded play, a
    missing seat and zero amounts are valid."""
    has_amount = F.col("amount").isNotNull()
    clean = wagers.where(has_amount).dropDuplicates(["wager_id"]).select(
        *WAGER_TABLE_COLUMNS, utc_date("placed_at").alias("placed_date")
    )
    quarantine = wagers.where(~has_amount).select("wager_id", F.lit("null_amount").alias("reason")).distinct()
    return clean, quarantine


def ingest_dealt_cards(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The card log as a clean table partitioned by deal date, repeats once.

    ``out`` is the table's folder (a fresh one by default).  A later delivery is
    merged into the table there: new rows are added, repeated ones change nothing.
    """
    cards, quarantine = clean_cards(Floor(spark, data_dir).dealt_cards)
    out = out or fresh_dir(spark, "cards")
    merge_rows(quarantine, f"{out}/quarantine", quarantine.columns)
    return merge_rows(cards, f"{out}/cards", ["seq"], "dealt_date")


def ingest_wagers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The bet log as a clean table partitioned by placing date, bad rows quarantined.

    ``out`` is the table's folder (a fresh one by default).  A later delivery is
    merged into the table there: new rows are added, repeated ones change nothing.
    """
    clean, quarantine = clean_wagers(Floor(spark, data_dir).wagers)
    out = out or fresh_dir(spark, "wagers")
    merge_rows(quarantine, f"{out}/quarantine", ["wager_id"])
    return merge_rows(clean, f"{out}/wagers", ["wager_id"], "placed_date")


def _classified(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Classify the feed once and keep it in the work folder for all consumers.

    Only unusable messages keep their payload; of the others the parsed columns are enough.
    """
    classified = FD.classify(Floor(spark, data_dir).feed_messages)
    payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    return materialize(classified.withColumn("payload", payload), f"{out}/classified")


def ingest_feed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card messages of the feed as typed card rows; invalid messages quarantined."""
    out = fresh_dir(spark, "feed-cards")
    classified = _classified(spark, data_dir, out)
    write_table(FD.feed_quarantine(classified), f"{out}/quarantine")
    return materialize(FD.feed_cards(classified), f"{out}/cards")


def ingest_feed_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bet messages of the feed as typed wager rows; invalid messages quarantined."""
    out = fresh_dir(spark, "feed-bets")
    classified = _classified(spark, data_dir, out)
    write_table(FD.feed_quarantine(classified), f"{out}/quarantine")
    return materialize(FD.feed_bets(classified), f"{out}/bets")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable card or bet message with its reason; writes the quarantine table."""
    out = fresh_dir(spark, "feed-quarantine")
    return materialize(FD.feed_quarantine(FD.classify(Floor(spark, data_dir).feed_messages)), f"{out}/quarantine")


def detect_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-scope detection over the electronic tables' cards and bets from the feed."""
    out = fresh_dir(spark, "feed-detect")
    classified = _classified(spark, data_dir, out)
    write_table(FD.feed_quarantine(classified), f"{out}/quarantine")
    cards = FD.feed_cards(classified)
    bets = FD.feed_bets(classified)
    scored = S.scored_bets(cards, bets, Rules(), "table", Floor(spark, data_dir).tuning)
    return materialize(A.threshold_alerts(scored, Rules().threshold), f"{out}/alerts")


def union_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live bets and electronic-table bets in one feed, every row kept, with its source."""
    floor = Floor(spark, data_dir)
    live = _bet_scan(floor.wagers)
    feed = FD.feed_bets(FD.classify(floor.feed_messages)).where(
        F.col("player_id").isNotNull() & F.col("amount").isNotNull()
    )
    return _union_bets({"live": live, "feed": feed})
