"""The true count: the shoe's own running count per deck still to be dealt.

A counter resets at every new shoe and scales the count by the decks left,
since a +6 with one deck left favours the player far more than with five.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.operators.ordered import Split, carry_last, drop_adjacent_copies, running_sums, with_range
from pitboss.operators.scoring import TABLE_ORDER, bet_feed, card_feed, table_stage

CARDS_PER_DECK = 52
# Decks left never count as fewer than half a deck, so the last cards of a
# shoe do not blow the true count up.
MIN_DECKS_LEFT = 0.5


def true_count_bets(
    cards: DataFrame,
    bets: DataFrame,
    floor_tables: DataFrame,
    table_split: Split | None = None,
    shoe_split: Split | None = None,
) -> DataFrame:
    """Each bet, once, with its table count, the shoe in play and that shoe's true count.

    ``cards`` are ``card_rows`` carrying ``shoe_id``; ``bets`` are ``bet_rows``.
    The shoe in play is the shoe of the table's latest card at or before the
    bet.  ``shoe_count`` and ``cards_dealt`` run over that shoe's cards up to
    that card; ``decks_left = (52 * decks - cards_dealt) / 52`` uses the
    table's registered decks (null if unregistered), and ``true_count =
    shoe_count / max(decks_left, 0.5)``.  Bets before any card of their table
    have a table count of 0 and no shoe.
    """
    counted = table_stage(card_feed(cards, ("shoe_id",)), table_split).drop("_range")
    per_shoe = running_sums(
        with_range(counted, shoe_split),
        ["shoe_id"],
        ["seq"],
        {"shoe_count": F.col("weight").cast("long"), "cards_dealt": F.lit(1).cast("long")},
        shoe_split,
    ).drop("_range")
    # what a bet sees of the latest card: the table count and the shoe's state
    seen = F.struct("running_count", "shoe_id", "shoe_count", "cards_dealt")
    card_rows = per_shoe.select(
        "table_id", "seq", "kind", "wager_id", "player_id", "amount", seen.alias("card")
    )
    bet_rows = bet_feed(bets).select(
        "table_id",
        "seq",
        "kind",
        "wager_id",
        "player_id",
        "amount",
        F.lit(None).cast(card_rows.schema["card"].dataType).alias("card"),
    )
    feed = with_range(card_rows.unionByName(bet_rows), table_split)
    feed = drop_adjacent_copies(feed, ["table_id"], TABLE_ORDER, ["seq", "kind", "wager_id"], table_split)
    carried = carry_last(feed, ["table_id"], TABLE_ORDER, "card", "latest", table_split)
    stamped = carried.where(F.col("kind") == 1)
    decks = floor_tables.select("table_id", "decks")
    out = stamped.join(decks, "table_id", "left")
    decks_left = (F.col("decks") * F.lit(CARDS_PER_DECK) - F.col("latest.cards_dealt")) / F.lit(
        float(CARDS_PER_DECK)
    )
    return out.select(
        "wager_id",
        "table_id",
        "seq",
        "player_id",
        "amount",
        F.coalesce(F.col("latest.running_count"), F.lit(0).cast("long")).alias("running_count"),
        F.col("latest.shoe_id").alias("shoe_id"),
        F.col("latest.shoe_count").alias("shoe_count"),
        F.col("latest.cards_dealt").alias("cards_dealt"),
        decks_left.cast("double").alias("decks_left"),
        (F.col("latest.shoe_count") / F.greatest(decks_left, F.lit(MIN_DECKS_LEFT)))
        .cast("double")
        .alias("true_count"),
    )
