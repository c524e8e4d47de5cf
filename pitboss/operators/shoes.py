"""Play against the count of the shoe it was dealt from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitboss.functions import hi_lo_weight
from pitboss.model import VERDICT_COUNTER, VERDICT_OPEN, Rules
from pitboss.operators.ordered import Split, running_sums, with_range
from pitboss.operators.reports import shoe_summary

RECENT_BETS = 100
BETS_PER_BLOCK = 1_000_000
PLAY_ORDER = ["seq", "table_id", "wager_id"]


def on_shoes(dealt_cards: DataFrame, bets: DataFrame, wager_shoes: DataFrame) -> DataFrame:
    """Cards and bets in one frame, each row with its shoe's count and number of cards so far.

    Bets (one row per ``wager_id``) take effect after the card of the same ``seq``; one
    without a known shoe sees no cards.  Cards have no ``wager_id``.  A shoe is a few hundred
    cards and the bets on them, so its rows fit one task at any scale.
    """
    cards = dealt_cards.select("seq", "shoe_id", hi_lo_weight("face").cast("long").alias("weight"))
    shoes = wager_shoes.where("shoe_id IS NOT NULL").dropDuplicates(["wager_id"])
    feed = cards.dropDuplicates(["seq"]).unionByName(bets.join(shoes, "wager_id", "left"), allowMissingColumns=True)
    # Bets without a shoe are spread out instead of meeting on the missing key.
    shoe = Window.partitionBy("shoe_id", F.when(F.col("shoe_id").isNull(), F.col("wager_id")))
    so_far = shoe.orderBy("seq", F.col("wager_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return feed.withColumns(
        {
            "shoe_count": F.coalesce(F.sum("weight").over(so_far), F.lit(0).cast("long")),
            "position": F.count("weight").over(so_far),
        }
    )


def _in_blocks(bets: DataFrame, order: list[str], split: Split | None) -> DataFrame:
    """Bets with a ``block`` of their player's bets, and whether they only lead into it.

    Without a hot player everyone has one block.  Otherwise a player's bets are numbered and
    cut into blocks; the bets before a block that its first ones look back on are in it too.
    """
    if split is None:
        return bets.withColumns({"block": F.lit(0).cast("long"), "leads": F.lit(False)})
    numbered = running_sums(with_range(bets, split), ["player_id"], order, {"number": F.lit(1).cast("long")}, split)
    own = F.expr(f"(number - 1) div {BETS_PER_BLOCK}")
    late = F.pmod(F.col("number") - 1, F.lit(BETS_PER_BLOCK)) >= BETS_PER_BLOCK - 2 * RECENT_BETS
    blocks = F.when(late, F.array(own, own + 1)).otherwise(F.array(own))
    return numbered.select(*bets.columns, F.posexplode(blocks).alias("copy", "block")).select(
        *bets.columns, "block", (F.col("copy") == 1).alias("leads")
    )


def _recent_bets() -> WindowSpec:
    return Window.partitionBy("player_id", "block").orderBy(*PLAY_ORDER).rowsBetween(1 - RECENT_BETS, 0)


def recent_stakes(dealt_cards: DataFrame, bets: DataFrame, wager_shoes: DataFrame, floor_tables: DataFrame, player_split: Split | None = None) -> DataFrame:
    """Every bet with its shoe's count, its ``stake`` and the mean stake of the player's last 100 bets.

    ``bets`` are ``bet_rows``.  Stakes are in tenths of the table's smallest bet, so tables
    can be compared; tables without one are left out.  ``block`` and ``leads`` are those of ``_in_blocks``.
    """
    seen = on_shoes(dealt_cards, bets.dropDuplicates(["wager_id"]), wager_shoes).where("wager_id IS NOT NULL")
    units = floor_tables.where("min_bet > 0").select("table_id", "min_bet")
    staked = seen.join(units, "table_id").select(
        "wager_id", "table_id", "seq", "player_id", "shoe_count", F.expr("10 * amount div min_bet").alias("stake")
    )
    sums = {"total": F.sum("stake").over(_recent_bets()), "n": F.count("stake").over(_recent_bets())}
    return _in_blocks(staked, PLAY_ORDER, player_split).withColumns(sums).withColumn("recent_avg", F.expr("total div n")).drop("total", "n")


def _against_recent(pivot: int, margin: int) -> Column:
    """Whether a stake is low on a poor shoe or high on a rich one, against the recent mean."""
    above = F.col("stake") - F.col("recent_avg")
    return ((F.col("shoe_count") < pivot) & (-above >= margin)) | ((F.col("shoe_count") > pivot) & (above >= margin))


def score_on_shoes(
    dealt_cards: DataFrame,
    bets: DataFrame,
    wager_shoes: DataFrame,
    floor_tables: DataFrame,
    rules: Rules = Rules(),
    player_split: Split | None = None,
) -> DataFrame:
    """Every bet judged by the count of its own shoe and the player's last 100 bets (``recent_stakes``).

    A bet is suspicious by the same rule as on the table count, but against the mean of the recent
    bets, and a player alerts while more than ``rules.threshold`` of these are suspicious, so an alert can end.
    """
    return (
        recent_stakes(dealt_cards, bets, wager_shoes, floor_tables, player_split)
        .withColumn("is_suspicious", _against_recent(rules.pivot, rules.margin))
        .withColumn("recent_sus", F.count_if("is_suspicious").over(_recent_bets()))
        .where("NOT leads")
        .drop("block", "leads")
        .withColumn("is_alert", F.col("recent_sus") > rules.threshold)
    )


def tune_on_shoes(stakes: DataFrame, verdicts: DataFrame, pivots: list[int], margins: list[int], thresholds: list[int]) -> DataFrame:
    """How well each setting of ``score_on_shoes`` tells counters from other reviewed players.

    ``stakes`` are ``recent_stakes`` and ``verdicts`` the players' ``latest_verdicts``; inconclusive ones are
    left out.  A player is flagged if they ever alert.  The mean stakes do not depend on the
    setting, so one pass tallies the suspicious bets of all pivots and margins side by side, and
    a player's highest tallies decide every threshold.
    """
    tallies = {(p, m): f"tally_{p}_{m}" for p in pivots for m in margins}
    tallied = stakes.withColumns({name: F.count_if(_against_recent(*setting)).over(_recent_bets()) for setting, name in tallies.items()})
    highest = tallied.where("NOT leads").groupBy("player_id").agg(*(F.max(name).alias(name) for name in tallies.values()))
    judged = verdicts.where(F.col("verdict") != VERDICT_OPEN).select("player_id", (F.col("verdict") == VERDICT_COUNTER).alias("counter"))
    judged = judged.join(highest, "player_id", "left")
    rows = []
    for (pivot, margin), name in tallies.items():
        for threshold in thresholds:
            flagged = F.coalesce(F.col(name) > threshold, F.lit(False))
            cells = {"tp": flagged & F.col("counter"), "fp": flagged & ~F.col("counter"), "fn": ~flagged & F.col("counter"), "tn": ~flagged & ~F.col("counter")}
            setting = (F.lit(v).cast("long").alias(c) for c, v in (("pivot", pivot), ("margin", margin), ("threshold", threshold)))
            rows.append(F.struct(*setting, *(F.count_if(met).alias(c) for c, met in cells.items())))
    counted = judged.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    share = lambda other: F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col(other)).cast("double"))
    return counted.withColumns({"precision": share("fp"), "recall": share("fn")})


def shoe_penetration(dealt_cards: DataFrame, floor_tables: DataFrame) -> DataFrame:
    """Per shoe and decks dealt: after how many cards each true count held, and how deep the shoe went.

    The true count is the shoe's count per deck left, truncated; it is null where the shoe's
    size is unknown or no card is left.
    """
    so_far = Window.partitionBy("shoe_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    cards = dealt_cards.select("seq", "shoe_id", hi_lo_weight("face").cast("long").alias("weight")).dropDuplicates(["seq"])
    counted = cards.select("shoe_id", F.sum("weight").over(so_far).alias("shoe_count"), F.count("*").over(so_far).alias("position"))
    shoes = shoe_summary(dealt_cards, floor_tables).select("shoe_id", "table_id", "n_cards", "shoe_size")
    per_deck = F.expr("CASE WHEN shoe_size > position THEN 52 * shoe_count div (shoe_size - position) END")
    of_shoe = ["table_id", "n_cards", "shoe_size"]
    held = counted.join(shoes, "shoe_id").groupBy(
        "shoe_id", F.expr("position div 52").alias("decks_dealt"), per_deck.alias("true_count"), *of_shoe
    )
    return held.agg(F.count("*").alias("n_at_count")).select(
        "shoe_id", "decks_dealt", "true_count", "n_at_count", *of_shoe,
        F.try_divide(F.col("n_cards").cast("double"), F.col("shoe_size").cast("double")).alias("penetration"),
    )


def back_counting(dealt_cards: DataFrame, wagers: DataFrame, wager_shoes: DataFrame) -> DataFrame:
    """Per player, the mean shoe count at their bets against that of all cards of the same shoes.

    Players who only join rich shoes have an advantage above 0 however level their stakes
    are.  Bets without a known shoe, or before its first card, are left out.
    """
    bets = wagers.where("player_id IS NOT NULL").select("wager_id", "seq", "player_id").dropDuplicates(["wager_id"])
    shoe = Window.partitionBy("shoe_id", F.when(F.col("shoe_id").isNull(), F.col("wager_id")))
    on_card = F.when(F.col("wager_id").isNull(), F.col("shoe_count"))
    seen = on_shoes(dealt_cards, bets, wager_shoes).withColumns(
        {"dealt": F.sum(on_card).over(shoe), "n_cards": F.count(on_card).over(shoe)}
    )
    per_shoe = seen.where("wager_id IS NOT NULL AND position > 0").groupBy("player_id", "shoe_id").agg(
        F.count("*").alias("n"), F.sum("shoe_count").alias("played"), F.first("dealt").alias("dealt"), F.first("n_cards").alias("n_cards")
    )
    means = per_shoe.groupBy("player_id").agg(
        F.sum("n").alias("n_bets"),
        F.count("*").alias("n_shoes"),
        (F.sum("played") / F.sum("n")).alias("mean_played"),
        (F.sum("dealt") / F.sum("n_cards")).alias("mean_dealt"),
    )
    return means.withColumn("advantage", F.col("mean_played") - F.col("mean_dealt"))
