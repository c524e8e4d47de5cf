"""Schemas of the floor logs and the parameters of the detector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw logs as they are recorded.  Readers always pass these schemas, so
# nothing is inferred from the files.
DEALT_CARDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("table_id", T.LongType()),
        T.StructField("shoe_id", T.LongType()),
        T.StructField("face", T.StringType()),
        T.StructField("dealt_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

WAGERS = T.StructType(
    [
        T.StructField("wager_id", T.LongType()),
        T.StructField("table_id", T.LongType()),
        T.StructField("seat", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("placed_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

WAGER_SHOES = T.StructType([T.StructField("wager_id", T.LongType()), T.StructField("shoe_id", T.LongType())])

FLOOR_TABLES = T.StructType(
    [
        T.StructField("table_id", T.LongType()),
        T.StructField("pit", T.StringType()),
        T.StructField("game", T.StringType()),
        T.StructField("decks", T.LongType()),
        T.StructField("min_bet", T.LongType()),
        T.StructField("max_bet", T.LongType()),
        T.StructField("seats", T.LongType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("label", T.StringType()),
    ]
)

FEED_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("shard", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PLAYER_UPDATES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("loyalty_no", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
    ]
)

CASE_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

LOG_SCHEMAS = {
    "dealt_cards": DEALT_CARDS,
    "wagers": WAGERS,
    "wager_shoes": WAGER_SHOES,
    "floor_tables": FLOOR_TABLES,
    "feed_messages": FEED_MESSAGES,
    "player_updates": PLAYER_UPDATES,
    "case_reviews": CASE_REVIEWS,
}

# Card faces as the shoe scanners print them: the thirteen ranks, no suits.
CANONICAL_FACES = ("2", "3", "4", "5", "6", "7", "8", "9", "10", "J", "Q", "K", "A")
# High-low counting weights: low cards count +1, tens and aces count -1,
# 7, 8 and 9 count 0.  Matching is on the exact text.
LOW_FACES = ("2", "3", "4", "5", "6")
HIGH_FACES = ("10", "J", "Q", "K", "A")

# Cards that do not name their table belong to this table (a single-table
# floor has only this one).
DEFAULT_TABLE = 1

# Text lines printed for counts, bets and alerts.
COUNT_LINE_PREFIX = "Count: "
ALERT_LINE_OPEN = "!!!!!!!!!! Player "
ALERT_LINE_CLOSE = " IS CHEATING!!!!!!"

FEED_CARD_TOPIC = "etable.cards"
FEED_BET_TOPIC = "etable.bets"
FEED_HEARTBEAT_TOPIC = "etable.heartbeat"

# Verdicts of surveillance reviews.
VERDICT_COUNTER = "advantage_play"
VERDICT_CLEARED = "cleared"
VERDICT_OPEN = "inconclusive"


@dataclass(frozen=True)
class Rules:
    """Parameters of the detector, with the standard defaults.

    A bet is suspicious when the table count is below ``pivot`` and the stake is
    at least ``margin`` under the player's running mean, or the count is above
    ``pivot`` and the stake is at least ``margin`` over it.  A player alerts on
    every bet at which the number of suspicious bets so far exceeds
    ``threshold``.  The ratio rule alerts while the player has more than
    ``ratio_min_bets`` bets and more than ``ratio_share`` of them are
    suspicious.

    Both alert cutoffs are parameters on purpose.  Honest players who see the
    real count still make an occasional bet that looks suspicious (a large
    random stake while the count is high), and the absolute threshold never
    resets, so over a long log it will eventually flag them.  The ratio rule at
    one half flags neither honest players nor typical counters, who only get
    a favourable count on a small share of their bets; a share near 0.05
    separates the two far better.  ``rule_comparison`` measures both rules
    against surveillance verdicts to choose the cutoffs.

    The staking rule of a counting player bets ``min_bet`` while the count is
    under ``count_step`` and ``min_bet * count / count_step`` (truncated)
    otherwise, which is twice the count at the defaults.
    """

    pivot: int = 10
    margin: int = 5
    threshold: int = 50
    ratio_min_bets: int = 50
    ratio_share: float = 0.5
    min_bet: int = 10
    count_step: int = 5


@dataclass(frozen=True)
class Tuning:
    """Physical knobs that never change a result.

    ``rows_per_task`` bounds how many rows of one key (one table, one player)
    a single task orders.  Keys above it are split into ranges of the order
    column and their running totals are stitched together from range totals,
    so a table or player holding a third of all rows does not serialise the
    job on one executor.
    """

    rows_per_task: int = 4_000_000
