"""Alert rules over scored bets, and per-player alert reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.model import Rules

ALERT_COLUMNS = ["wager_id", "table_id", "seq", "player_id"]


def threshold_alerts(scored: DataFrame, threshold: int = Rules.threshold) -> DataFrame:
    """Every bet at which the player's suspicious tally exceeds ``threshold``.

    Tallies never reset and alerts are not de-duplicated: once a player is past
    the threshold, every later bet alerts, suspicious or not.
    """
    return scored.where(F.col("sus_actions") > F.lit(threshold)).select(*ALERT_COLUMNS)


def ratio_alerts(
    scored: DataFrame,
    min_bets: int = Rules.ratio_min_bets,
    share: float = Rules.ratio_share,
) -> DataFrame:
    """Bets at which the player has more than ``min_bets`` bets and more than ``share``
    of them suspicious.  Compared exactly as integers (``2 * sus > n`` at one half);
    a player stops alerting when the share falls again."""
    frac = Fraction(str(share))
    return scored.where(
        (F.col("n_bets") > F.lit(min_bets))
        & (F.col("sus_actions") * F.lit(frac.denominator) > F.col("n_bets") * F.lit(frac.numerator))
    ).select(*ALERT_COLUMNS, "n_bets", "sus_actions")


def player_trace(scored: DataFrame) -> DataFrame:
    """The player's mean and both tallies after every bet."""
    return scored.select(
        "table_id", "seq", "wager_id", "player_id", "avg_bet", "sus_actions", "non_sus_actions"
    )


def first_alerts(scored: DataFrame, threshold: int = Rules.threshold) -> DataFrame:
    """Per alerted player: the bet of the first threshold alert and the number of alerts.

    ``scored`` must carry ``placed_at``.  One partially aggregated group-by:
    the minimum of a struct ordered like the player's bets picks the first alert.
    """
    alerting = scored.where(F.col("sus_actions") > F.lit(threshold))
    first = alerting.groupBy("player_id").agg(
        F.min(F.struct("seq", "table_id", "wager_id", "placed_at", "n_bets")).alias("f"),
        F.count(F.lit(1)).alias("n_alerts"),
    )
    return first.select(
        "player_id",
        F.col("f.wager_id").alias("wager_id"),
        F.col("f.table_id").alias("table_id"),
        F.col("f.seq").alias("seq"),
        F.col("f.placed_at").alias("first_alert_at"),
        F.col("f.n_bets").alias("n_bets_before_alert"),
        "n_alerts",
    )


def player_alert_summary(scored: DataFrame, threshold: int = Rules.threshold) -> DataFrame:
    """One row per scored player: totals at the last bet, share of suspicious bets,
    tables played, first alert and number of alerts."""
    alert = F.col("sus_actions") > F.lit(threshold)
    last = F.struct("seq", "table_id", "wager_id", "n_bets", "sus_actions", "avg_bet")
    agg = scored.groupBy("player_id").agg(
        F.max(last).alias("last"),
        F.count_distinct("table_id").alias("n_tables"),
        F.min(F.when(alert, F.struct("seq", "table_id", "wager_id"))).alias("first_alert"),
        F.count(F.when(alert, F.lit(1))).alias("n_alerts"),
    )
    return agg.select(
        "player_id",
        F.col("last.n_bets").alias("n_bets"),
        F.col("last.sus_actions").alias("sus_actions"),
        (F.col("last.sus_actions") / F.col("last.n_bets")).cast("double").alias("sus_share"),
        F.col("last.avg_bet").alias("avg_bet"),
        F.col("n_tables").cast("long").alias("n_tables"),
        F.col("first_alert.seq").alias("first_alert_seq"),
        F.col("n_alerts").cast("long").alias("n_alerts"),
    )


def correct_alerts(raised: DataFrame, complete: DataFrame) -> DataFrame:
    """Alerts raised as rows arrived against those of the complete logs, one row per bet.

    ``status`` is ``confirmed`` for alerts in both, ``missed`` for those only the complete
    logs give, and ``withdrawn`` for those only raised on arrival.
    """
    columns = ["wager_id", "table_id", "seq", "player_id"]
    marked = [
        alerts.select(*columns, F.lit(there).alias("complete")) for alerts, there in ((raised, False), (complete, True))
    ]
    status = F.when(F.min("complete") != F.max("complete"), "confirmed").when(F.max("complete"), "missed").otherwise("withdrawn")
    return marked[0].unionByName(marked[1]).groupBy(*columns).agg(status.alias("status"))
