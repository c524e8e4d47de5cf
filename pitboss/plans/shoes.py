"""Jobs over a floor folder that follow each shoe on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitboss.operators import scoring as S
from pitboss.operators import following, shoes
from pitboss.operators.ordered import plan_splits
from pitboss.operators.reviews import latest_verdicts
from pitboss.plans.floor import Floor
from pitboss.session import fresh_dir

# The settings that ``tune_detector`` compares.
PIVOTS, MARGINS, THRESHOLDS = [5, 10, 15], [5, 10, 15], [10, 20, 30, 40, 50]


def detect_shoe_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bet scored on its shoe's count and the player's recent bets.

    The scores and the alerts among them are written as tables of a new folder.
    """
    floor = Floor(spark, data_dir)
    bets = S.bet_rows(floor.wagers)
    split = plan_splits({"player": (bets, ["player_id"], "seq")}, floor.tuning.rows_per_task)["player"]
    out = fresh_dir(spark, "shoe-count")
    scored = shoes.score_on_shoes(floor.dealt_cards, bets, floor.wager_shoes, floor.floor_tables, player_split=split)
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    scores.where("is_alert").write.mode("overwrite").parquet(f"{out}/alerts")
    return scores


def tune_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of 45 settings of the shoe-count detection against review verdicts."""
    floor = Floor(spark, data_dir)
    bets = S.bet_rows(floor.wagers)
    split = plan_splits({"player": (bets, ["player_id"], "seq")}, floor.tuning.rows_per_task)["player"]
    stakes = shoes.recent_stakes(floor.dealt_cards, bets, floor.wager_shoes, floor.floor_tables, split)
    return shoes.tune_on_shoes(stakes, latest_verdicts(floor.case_reviews), PIVOTS, MARGINS, THRESHOLDS)


def shoe_penetration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shoe, how deep it was dealt and which true counts held at each depth."""
    floor = Floor(spark, data_dir)
    return shoes.shoe_penetration(floor.dealt_cards, floor.floor_tables)


def back_counting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, whether they play only while the shoe is rich."""
    floor = Floor(spark, data_dir)
    return shoes.back_counting(floor.dealt_cards, floor.wagers, floor.wager_shoes)


def counting_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, from when to when they staked as a card counter would."""
    floor = Floor(spark, data_dir)
    bets = S.bet_rows(floor.wagers, extra=("placed_at",))
    split = plan_splits({"player": (bets, ["player_id"], "seq")}, floor.tuning.rows_per_task)["player"]
    return following.counting_stretches(floor.dealt_cards, bets, floor.wager_shoes, floor.floor_tables, split)


def uncarded_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sittings without a player card whose stakes followed the count."""
    floor = Floor(spark, data_dir)
    seated = floor.wagers.where("seat IS NOT NULL")
    split = plan_splits({"seat": (seated, ["table_id", "seat"], "seq")}, floor.tuning.rows_per_task)["seat"]
    return following.uncarded_counters(floor.dealt_cards, seated, floor.wager_shoes, floor.floor_tables, split)


def called_in_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of players of whom one joins rich shoes with large stakes after the other bet small there."""
    floor = Floor(spark, data_dir)
    return following.called_in_players(floor.dealt_cards, S.bet_rows(floor.wagers), floor.wager_shoes, floor.floor_tables)
