"""Reports over the logs: data quality, shoe integrity and count analytics.

All are aggregations with partial (map-side) aggregation.  Repeated
deliveries are removed by identity after filtering and projecting to the few
columns a report needs, so the de-duplication shuffle stays narrow.
Dimension tables (``floor_tables``) are joined as they are; Spark broadcasts
them when their measured size is under its broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitboss.functions import cleaned_face, face_is_canonical, hi_lo_weight, stake, utc_date
from pitboss.functions.time import seconds_between
from pitboss.model import CANONICAL_FACES, DEFAULT_TABLE, Rules

LATE_AFTER_SECONDS = 60


def _on_table(col: str = "table_id"):
    return F.coalesce(F.col(col), F.lit(DEFAULT_TABLE).cast("long"))


def face_quality_report(dealt_cards: DataFrame) -> DataFrame:
    """Per scanner source and raw face text that is not canonical: how many cards, and
    the weight the text would have once cleaned (null if still not canonical)."""
    odd = dealt_cards.where(~face_is_canonical("face")).select("seq", "source", "face")
    odd = odd.dropDuplicates(["seq"])
    cleaned = cleaned_face("face")
    weight = F.when(F.col("face").isNotNull() & cleaned.isin(*CANONICAL_FACES), hi_lo_weight(cleaned))
    return odd.groupBy("source", "face").agg(F.count(F.lit(1)).alias("n_cards")).select(
        "source", "face", "n_cards", weight.cast("int").alias("weight_if_cleaned")
    )


def late_arrivals(dealt_cards: DataFrame, wagers: DataFrame) -> DataFrame:
    """Per table and UTC day of play: cards and bets, how many reached the log more than
    a minute late, and the largest delay in whole seconds."""
    cards = dealt_cards.select(
        _on_table().alias("table_id"),
        F.col("seq").alias("ident"),
        F.lit(0).alias("kind"),
        utc_date("dealt_at").alias("day"),
        seconds_between("arrived_at", "dealt_at").alias("delay"),
        (F.unix_micros("arrived_at") - F.unix_micros("dealt_at") > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
    ).dropDuplicates(["ident"])
    bets = wagers.select(
        "table_id",
        F.col("wager_id").alias("ident"),
        F.lit(1).alias("kind"),
        utc_date("placed_at").alias("day"),
        seconds_between("arrived_at", "placed_at").alias("delay"),
        (F.unix_micros("arrived_at") - F.unix_micros("placed_at") > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
    ).dropDuplicates(["ident"])
    rows = cards.unionByName(bets)
    is_card, is_bet = F.col("kind") == 0, F.col("kind") == 1
    return rows.groupBy("table_id", "day").agg(
        F.count(F.when(is_card, 1)).alias("n_cards"),
        F.count(F.when(is_card & F.col("late"), 1)).alias("n_late_cards"),
        F.count(F.when(is_bet, 1)).alias("n_bets"),
        F.count(F.when(is_bet & F.col("late"), 1)).alias("n_late_bets"),
        F.max("delay").alias("max_delay_seconds"),
    )


def duplicate_deliveries(logs: dict[str, tuple[DataFrame, list[str], str]]) -> DataFrame:
    """Per log and UTC day of arrival: rows, distinct identities, repeats and identities
    whose rows differ, on that day or from those of another (conflicts).  ``logs`` maps a log name to (frame, identity
    columns, arrival-time column)."""
    parts = []
    for name, (df, ident, arrived) in logs.items():
        per_ident = df.groupBy(utc_date(arrived).alias("day"), *ident).agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.xxhash64(*df.columns)).alias("least"),
            F.max(F.xxhash64(*df.columns)).alias("most"),
        )
        whole = Window.partitionBy(*ident)
        per_ident = per_ident.withColumn("differs", F.min("least").over(whole) != F.max("most").over(whole))
        parts.append(
            per_ident.groupBy("day").agg(
                F.sum("n").alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct"),
                F.count(F.when(F.col("differs"), 1)).alias("n_conflicts"),
            ).select(F.lit(name).alias("log"), "day", "n_rows", "n_distinct", "n_conflicts")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "log",
        "day",
        F.col("n_rows").cast("long"),
        F.col("n_distinct").cast("long"),
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_repeats"),
        F.col("n_conflicts").cast("long"),
    )


def uncarded_play(wagers: DataFrame) -> DataFrame:
    """Per table: all bets, bets without a player, their stakes and their share."""
    once = wagers.select("wager_id", "table_id", "player_id", "amount").dropDuplicates(["wager_id"])
    uncarded = F.col("player_id").isNull()
    agg = once.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("n_bets"),
        F.count(F.when(uncarded, 1)).alias("n_uncarded"),
        F.coalesce(F.sum(F.when(uncarded, F.col("amount"))), F.lit(0)).alias("uncarded_amount"),
    )
    return agg.select(
        "table_id",
        "n_bets",
        "n_uncarded",
        F.col("uncarded_amount").cast("long"),
        (F.col("n_uncarded") / F.col("n_bets")).cast("double").alias("uncarded_share"),
    )


def table_limit_violations(wagers: DataFrame, floor_tables: DataFrame) -> DataFrame:
    """Bets below the table's minimum or above its maximum (zero stakes are below).

    Violations are found first and repeated deliveries dropped among them
    only (copies are identical), so the full bet log is never shuffled.
    """
    bets = wagers.where(F.col("amount").isNotNull()).select("wager_id", "table_id", "player_id", "amount")
    limits = floor_tables.select("table_id", "min_bet", "max_bet")
    violation = F.when(F.col("amount") < F.col("min_bet"), F.lit("below_min")).when(
        F.col("max_bet").isNotNull() & (F.col("amount") > F.col("max_bet")), F.lit("above_max")
    )
    joined = bets.join(limits, "table_id").withColumn("violation", violation)
    return (
        joined.where(F.col("violation").isNotNull())
        .select("wager_id", "table_id", "player_id", "amount", "min_bet", "max_bet", "violation")
        .dropDuplicates(["wager_id"])
    )


def orphan_wagers(wagers: DataFrame, dealt_cards: DataFrame, floor_tables: DataFrame) -> DataFrame:
    """Bets at unregistered tables, or placed before their table's first card.

    Each bet is checked against two per-table lookups (registration, first
    card); repeated deliveries are dropped among the flagged bets only.
    """
    bets = wagers.select("wager_id", "table_id", "seq")
    first_card = dealt_cards.groupBy(_on_table().alias("table_id")).agg(F.min("seq").alias("first_seq"))
    known = floor_tables.select("table_id", F.lit(True).alias("known"))
    joined = bets.join(known, "table_id", "left").join(first_card, "table_id", "left")
    problem = F.when(F.col("known").isNull(), F.lit("unknown_table")).when(
        F.col("first_seq").isNull() | (F.col("first_seq") > F.col("seq")), F.lit("no_prior_card")
    )
    return (
        joined.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("wager_id", "table_id", "seq", "problem")
        .dropDuplicates(["wager_id"])
    )


def _shoe_tables(cards: DataFrame) -> DataFrame:
    """Each shoe's table: the one holding most of its cards, ties to the lowest id."""
    per = cards.groupBy("shoe_id", "table_id").agg(F.count(F.lit(1)).alias("n"))
    best = per.groupBy("shoe_id").agg(F.max(F.struct("n", (-F.col("table_id")).alias("neg"))).alias("b"))
    return best.select("shoe_id", (-F.col("b.neg")).alias("table_id"))


def shoe_summary(dealt_cards: DataFrame, floor_tables: DataFrame) -> DataFrame:
    """Per shoe: table, cards dealt, count of the shoe alone, seq span, nominal size and
    whether it was dealt in full."""
    cards = dealt_cards.select(
        "seq", "shoe_id", _on_table().alias("table_id"), hi_lo_weight("face").alias("weight")
    ).dropDuplicates(["seq"])
    totals = cards.groupBy("shoe_id").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.sum("weight").cast("long").alias("shoe_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    decks = floor_tables.select("table_id", (F.col("decks") * 52).alias("shoe_size"))
    out = totals.join(_shoe_tables(cards), "shoe_id").join(decks, "table_id", "left")
    return out.select(
        "shoe_id",
        "table_id",
        "n_cards",
        "shoe_count",
        "first_seq",
        "last_seq",
        F.col("shoe_size").cast("long"),
        (F.col("n_cards") == F.col("shoe_size")).alias("complete"),
    )


def shoe_composition_check(dealt_cards: DataFrame, floor_tables: DataFrame) -> DataFrame:
    """Shoes in which a canonical face appears more often than ``4 * decks`` allows."""
    cards = dealt_cards.select("seq", "shoe_id", _on_table().alias("table_id"), "face").dropDuplicates(["seq"])
    canonical = cards.where(face_is_canonical("face"))
    seen = canonical.groupBy("shoe_id", "face").agg(F.count(F.lit(1)).alias("n_seen"))
    allowed = floor_tables.select("table_id", (F.col("decks") * 4).cast("long").alias("n_allowed"))
    out = seen.join(_shoe_tables(cards), "shoe_id").join(allowed, "table_id")
    return out.where(F.col("n_seen") > F.col("n_allowed")).select(
        "shoe_id", "table_id", "face", "n_seen", "n_allowed"
    )


def table_count_summary(counts: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per table: cards, final, lowest and highest count, cards above the pivot and
    cards with a non-canonical face.  ``counts`` carries ``face_ok``."""
    return counts.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.max(F.struct("seq", "running_count")).getField("running_count").alias("final_count"),
        F.min("running_count").alias("min_count"),
        F.max("running_count").alias("max_count"),
        F.count(F.when(F.col("running_count") > F.lit(rules.pivot), 1)).alias("n_above_pivot"),
        F.count(F.when(~F.col("face_ok"), 1)).alias("n_unknown_faces"),
    )


def count_distribution(stamped: DataFrame) -> DataFrame:
    """Per table and count value: bets placed at that count and their stakes."""
    return stamped.groupBy("table_id", "running_count").agg(
        F.count(F.lit(1)).alias("n_bets"), F.sum("amount").cast("long").alias("total_amount")
    )


def bet_spread_by_count(stamped: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per player: number and mean stake of bets at high and at low counts, and their ratio."""
    high = F.col("running_count") > F.lit(rules.pivot)
    low = F.col("running_count") < F.lit(rules.pivot)
    agg = stamped.groupBy("player_id").agg(
        F.count(F.when(high, 1)).alias("n_high"),
        F.avg(F.when(high, F.col("amount"))).alias("avg_high"),
        F.count(F.when(low, 1)).alias("n_low"),
        F.avg(F.when(low, F.col("amount"))).alias("avg_low"),
    )
    spread = F.when(F.col("avg_low") != 0, F.col("avg_high") / F.col("avg_low"))
    return agg.select(
        "player_id",
        "n_high",
        F.col("avg_high").cast("double"),
        "n_low",
        F.col("avg_low").cast("double"),
        spread.cast("double").alias("spread"),
    )


def bet_count_correlation(stamped: DataFrame) -> DataFrame:
    """Per player: Pearson correlation of stake and count (null when undefined)."""
    agg = stamped.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_bets"),
        # Pearson r as covariance over the product of deviations; try_divide keeps a
        # constant stake or count from raising under ANSI arithmetic
        F.try_divide(
            F.covar_pop(F.col("amount").cast("double"), F.col("running_count").cast("double")),
            F.stddev_pop(F.col("amount").cast("double"))
            * F.stddev_pop(F.col("running_count").cast("double")),
        ).alias("c"),
        F.min("amount").alias("a_lo"),
        F.max("amount").alias("a_hi"),
        F.min("running_count").alias("c_lo"),
        F.max("running_count").alias("c_hi"),
    )
    defined = (F.col("n_bets") >= 2) & (F.col("a_lo") != F.col("a_hi")) & (F.col("c_lo") != F.col("c_hi"))
    return agg.select("player_id", "n_bets", F.when(defined, F.col("c")).alias("corr"))


def strategy_match_rate(stamped: DataFrame, floor_tables: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per player: how often the stake equals the counting rule's stake at that count,
    in the table's betting unit and capped at its maximum."""
    limits = floor_tables.select("table_id", "min_bet", "max_bet")
    rule = stake("running_count", "min_bet", rules.count_step)
    capped = F.when(F.col("max_bet").isNotNull() & (rule > F.col("max_bet")), F.col("max_bet")).otherwise(rule)
    joined = stamped.join(limits, "table_id").withColumn("rule_stake", capped)
    agg = joined.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_bets"),
        F.count(F.when(F.col("amount") == F.col("rule_stake"), 1)).alias("n_match"),
    )
    return agg.select(
        "player_id", "n_bets", "n_match", (F.col("n_match") / F.col("n_bets")).cast("double").alias("match_rate")
    )
