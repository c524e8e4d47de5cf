"""Surveillance verdicts against the detector's alerts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.model import VERDICT_CLEARED, VERDICT_COUNTER, Rules


def latest_verdicts(case_reviews: DataFrame) -> DataFrame:
    """Each player's verdict from the closed review with the latest ``closed_at``
    (ties to the greatest ``review_id``); players with no closed review are absent."""
    closed = case_reviews.where(F.col("verdict").isNotNull())
    best = closed.groupBy("player_id").agg(F.max(F.struct("closed_at", "review_id", "verdict")).alias("r"))
    return best.select("player_id", F.col("r.verdict").alias("verdict"))


def rule_flags(scored: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per scored player: whether the threshold rule and the ratio rule ever alert."""
    frac = Fraction(str(rules.ratio_share))
    ratio = (F.col("n_bets") > F.lit(rules.ratio_min_bets)) & (
        F.col("sus_actions") * F.lit(frac.denominator) > F.col("n_bets") * F.lit(frac.numerator)
    )
    return scored.groupBy("player_id").agg(
        (F.max("sus_actions") > F.lit(rules.threshold)).alias("threshold"),
        F.max(ratio).alias("ratio"),
    )


def outcomes_vs_alerts(verdicts: DataFrame, flags: DataFrame) -> DataFrame:
    """Per verdict and alerted flag: the number of reviewed players."""
    joined = verdicts.join(flags.select("player_id", "threshold"), "player_id", "left")
    alerted = F.coalesce(F.col("threshold"), F.lit(False))
    return joined.groupBy("verdict", alerted.alias("alerted")).agg(F.count(F.lit(1)).alias("n_players"))


def rule_comparison(verdicts: DataFrame, flags: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of each rule against labelled players
    (counters positive, cleared negative, other verdicts left out)."""
    labelled = verdicts.where(F.col("verdict").isin(VERDICT_COUNTER, VERDICT_CLEARED)).select(
        "player_id", (F.col("verdict") == F.lit(VERDICT_COUNTER)).alias("positive")
    )
    joined = labelled.join(flags, "player_id", "left")
    pos = F.col("positive")
    counts = []
    for rule in ("threshold", "ratio"):
        flagged = F.coalesce(F.col(rule), F.lit(False))
        counts += [
            F.count(F.when(flagged & pos, 1)).alias(f"{rule}_tp"),
            F.count(F.when(flagged & ~pos, 1)).alias(f"{rule}_fp"),
            F.count(F.when(~flagged & pos, 1)).alias(f"{rule}_fn"),
            F.count(F.when(~flagged & ~pos, 1)).alias(f"{rule}_tn"),
        ]
    # one pass over the labelled players, then one row per rule
    out = joined.agg(*counts).selectExpr(
        "stack(2, 'threshold', threshold_tp, threshold_fp, threshold_fn, threshold_tn,"
        " 'ratio', ratio_tp, ratio_fp, ratio_fn, ratio_tn) AS (rule, tp, fp, fn, tn)"
    )
    return out.select(
        "rule",
        "tp",
        "fp",
        "fn",
        "tn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )
