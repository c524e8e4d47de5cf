"""Card counts, bets stamped with a count, and per-player scoring.

Inputs are raw logs with repeated deliveries still in them; every stage
drops copies within its own window order (see ``ordered.drop_adjacent_copies``),
so the flagship job shuffles the data twice: once by table, once by player.

Order of rows.  ``seq`` is one logical clock shared by cards and bets.
Within a table, rows are ordered by ``(seq, kind, wager_id)`` with kind 0 for
a card and 1 for a bet, so a bet sees a card dealt at the same ``seq``.  A
player's bets are ordered by ``(seq, table_id, wager_id)`` across all tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss.functions import hi_lo_weight, is_suspicious, truncated_div
from pitboss.model import DEFAULT_TABLE, Rules, Tuning
from pitboss.operators.ordered import (
    RANGE_COL,
    Split,
    checkpointed,
    attach_per_range,
    carry_last,
    drop_adjacent_copies,
    exclusive_offsets,
    plan_splits,
    running_sums,
    with_range,
)
from pitboss.sources.logs import usable_bets

CARD, BET = 0, 1
TABLE_ORDER = ["seq", "kind", "wager_id"]
PLAYER_ORDER = ["seq", "table_id", "wager_id"]
STAMPED_COLUMNS = ["wager_id", "table_id", "seq", "player_id", "amount", "running_count"]
SCORED_COLUMNS = [
    *STAMPED_COLUMNS,
    "total_bet",
    "n_bets",
    "avg_bet",
    "is_suspicious",
    "sus_actions",
    "non_sus_actions",
]
def null_long() -> Column:
    """A typed null, for the columns one side of a tagged union lacks."""
    return F.lit(None).cast("long")


def card_rows(dealt_cards: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cards on their table (a missing table is the default table) with their weight.

    ``extra`` names further card columns (such as ``shoe_id``) to carry along.
    """
    return dealt_cards.select(
        F.coalesce(F.col("table_id"), F.lit(DEFAULT_TABLE).cast("long")).alias("table_id"),
        "seq",
        hi_lo_weight("face").alias("weight"),
        *extra,
    )


def bet_rows(wagers: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable bets (player and amount present), repeated deliveries still included.

    ``extra`` names further wager columns (such as ``placed_at``) to carry along.
    """
    return wagers.where(usable_bets(wagers)).select(
        "wager_id", "table_id", "seq", "player_id", "amount", *extra
    )


def card_feed(cards: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return cards.select(
        "table_id",
        "seq",
        F.lit(CARD).alias("kind"),
        null_long().alias("wager_id"),
        null_long().alias("player_id"),
        null_long().alias("amount"),
        "weight",
        *extra,
    )


def bet_feed(bets: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return bets.select(
        "table_id",
        "seq",
        F.lit(BET).alias("kind"),
        "wager_id",
        "player_id",
        "amount",
        F.lit(0).cast("int").alias("weight"),
        *extra,
    )


def table_stage(feed: DataFrame, split: Split | None) -> DataFrame:
    feed = with_range(feed, split)
    feed = drop_adjacent_copies(feed, ["table_id"], TABLE_ORDER, ["seq", "kind", "wager_id"], split)
    return running_sums(
        feed, ["table_id"], TABLE_ORDER, {"running_count": F.col("weight").cast("long")}, split
    )


def running_count(
    cards: DataFrame, split: Split | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Running high-low count of each table after every card (``card_rows`` input).

    Never reset; a repeated delivery of a card counts once.  ``extra`` card
    columns are carried along.
    """
    counted = table_stage(card_feed(cards, extra), split)
    return counted.select("table_id", "seq", "running_count", *extra)


def stamp_table_counts(
    cards: DataFrame,
    bets: DataFrame,
    split: Split | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Every bet, once, with the running count of its table at its ``seq`` (0 before any card).

    The running sum of weights over the tagged union of cards and bets gives a
    bet exactly the count of the table's latest card at or before it, since
    bets weigh nothing and the count never resets.  This fuses the count and
    the as-of join into one shuffle and one sort.
    """
    feed = card_feed(cards).unionByName(bet_feed(bets, extra), allowMissingColumns=True)
    counted = table_stage(feed, split)
    return counted.where(F.col("kind") == BET).select(*STAMPED_COLUMNS, *extra)


def connect(
    counts: DataFrame,
    bets: DataFrame,
    count_key: Column,
    bet_key: Column,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Counts and bets in one feed, each side under its own key (``conn_key``).

    kind is 0 for a count and 1 for a bet; a count carries ``running_count`` and
    null bet columns, a bet the reverse.  ``extra`` bet columns are null on counts.
    """
    c = counts.select(
        count_key.cast("long").alias("conn_key"),
        F.lit(CARD).alias("kind"),
        "table_id",
        "seq",
        "running_count",
        null_long().alias("player_id"),
        null_long().alias("amount"),
        null_long().alias("wager_id"),
    )
    b = bets.select(
        bet_key.cast("long").alias("conn_key"),
        F.lit(BET).alias("kind"),
        "table_id",
        "seq",
        null_long().alias("running_count"),
        "player_id",
        "amount",
        "wager_id",
        *extra,
    )
    return c.unionByName(b, allowMissingColumns=True)


def asof_counts(
    counts: DataFrame,
    bets: DataFrame,
    count_key: Column,
    bet_key: Column,
    split: Split | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Backward as-of left join: each bet gets the latest count with an equal key, else 0.

    Exactly one row per input bet; a count alone produces no row.  A count at
    the same ``seq`` as the bet counts.
    """
    feed = with_range(connect(counts, bets, count_key, bet_key, extra), split)
    carried = carry_last(feed, ["conn_key"], TABLE_ORDER, "running_count", "_seen", split)
    return carried.where(F.col("kind") == BET).select(
        "wager_id",
        "table_id",
        "seq",
        "player_id",
        "amount",
        F.coalesce(F.col("_seen"), F.lit(0).cast("long")).alias("running_count"),
        *extra,
    )


def key_scope_counts(
    cards: DataFrame,
    bets: DataFrame,
    table_split: Split | None = None,
    global_split: Split | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Bets stamped with single-table keying: counts are keyed by the constant 1 and
    bets by player id, so player 1 gets the count of the latest card of any table
    and every other player gets 0."""
    seen = bets.where(F.col("player_id") == F.lit(1))
    unseen = bets.where(F.col("player_id") != F.lit(1))
    counts = running_count(cards, table_split)
    stamped = asof_counts(counts, seen, F.lit(1), F.col("player_id"), global_split, extra)
    return stamped.unionByName(
        unseen.select(
            "wager_id",
            "table_id",
            "seq",
            "player_id",
            "amount",
            F.lit(0).cast("long").alias("running_count"),
            *extra,
        )
    )


def player_totals(stamped: DataFrame, split: Split | None = None) -> DataFrame:
    """Drop repeated wagers, then add each player's running ``total_bet`` and ``n_bets``
    in bet order, across tables.  With a split, ``stamped`` must carry its range."""
    keys = ["player_id"]
    df = drop_adjacent_copies(stamped, keys, PLAYER_ORDER, ["wager_id"], split)
    return running_sums(
        df,
        keys,
        PLAYER_ORDER,
        {"total_bet": F.col("amount").cast("long"), "n_bets": F.lit(1).cast("long")},
        split,
    )


def score_bets(
    stamped: DataFrame,
    rules: Rules = Rules(),
    split: Split | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Running totals, truncated mean, suspicion and tallies per player, across tables.

    ``stamped`` holds bets with their ``running_count``; repeated deliveries
    of a wager are dropped here.  ``extra`` columns of ``stamped`` are kept.
    The mean includes the current bet, so a first bet is never suspicious.
    """
    if split is not None:
        return _score_split(stamped, rules, split, extra)
    df = player_totals(stamped)
    df = _flag(df, rules)
    df = running_sums(
        df,
        ["player_id"],
        PLAYER_ORDER,
        {"sus_actions": F.when(F.col("is_suspicious"), F.lit(1)).otherwise(F.lit(0)).cast("long")},
        None,
    )
    return df.withColumn("non_sus_actions", F.col("n_bets") - F.col("sus_actions")).select(
        *SCORED_COLUMNS, *extra
    )


def _flag(df: DataFrame, rules: Rules) -> DataFrame:
    return df.withColumn("avg_bet", truncated_div("total_bet", "n_bets")).withColumn(
        "is_suspicious",
        is_suspicious(
            F.col("running_count"), F.col("avg_bet"), F.col("amount"), rules.pivot, rules.margin
        ),
    )


def _score_split(stamped: DataFrame, rules: Rules, split: Split, extra: tuple[str, ...]) -> DataFrame:
    """``score_bets`` with players' bets cut into ranges of ``seq``.

    1. Stake totals per ``(player, range)`` come from a narrow pass (one row
       per wager, four columns), and their exclusive running sums become the
       starting total and count of every range.
    2. Those offsets are broadcast onto the bets before the one wide exchange
       by ``(player, range)``; a single sort then yields totals, the mean, the
       suspicion flag and the local suspicious tally.
    3. The rows are checkpointed once; suspicious-tally offsets from their
       range totals are broadcast back on.
    """
    keys = ["player_id"]
    df = with_range(stamped, split)
    per_wager = df.select("player_id", RANGE_COL, "wager_id", "amount").dropDuplicates(["wager_id"])
    totals = per_wager.groupBy("player_id", RANGE_COL).agg(
        F.sum("amount").cast("long").alias("t_total"), F.count(F.lit(1)).alias("t_n")
    )
    starts = exclusive_offsets(totals, keys, {"total0": "t_total", "n0": "t_n"})
    df = attach_per_range(df, starts, keys)
    df = drop_adjacent_copies(df, keys, PLAYER_ORDER, ["wager_id"], split)
    frame = (
        Window.partitionBy("player_id", RANGE_COL)
        .orderBy(*PLAYER_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.select(
        "*",
        (F.coalesce(F.col("total0"), F.lit(0)) + F.sum(F.col("amount").cast("long")).over(frame)).alias("total_bet"),
        (F.coalesce(F.col("n0"), F.lit(0)) + F.count(F.lit(1)).over(frame)).alias("n_bets"),
    )
    df = _flag(df, rules)
    sus = F.when(F.col("is_suspicious"), F.lit(1)).otherwise(F.lit(0)).cast("long")
    df = checkpointed(df.select("*", F.sum(sus).over(frame).alias("local_sus")))
    sus_totals = df.groupBy("player_id", RANGE_COL).agg(F.sum(sus).alias("t_sus"))
    df = attach_per_range(df, exclusive_offsets(sus_totals, keys, {"sus0": "t_sus"}), keys)
    df = df.withColumn("sus_actions", F.coalesce(F.col("sus0"), F.lit(0)) + F.col("local_sus"))
    return df.withColumn("non_sus_actions", F.col("n_bets") - F.col("sus_actions")).select(
        *SCORED_COLUMNS, *extra
    )


def plan_scoring_splits(
    cards: DataFrame, bets: DataFrame, scope: str, tuning: Tuning
) -> dict[str, Split | None]:
    """Range splits of every ordered stage of scoring, decided in one small job."""
    if scope == "table":
        feed = cards.select("table_id", "seq").unionByName(bets.select("table_id", "seq"))
        stages = {"table": (feed, ["table_id"], "seq")}
    elif scope == "key":
        seen = bets.where(F.col("player_id") == F.lit(1)).select("seq")
        stages = {
            "table": (cards, ["table_id"], "seq"),
            "global": (cards.select("seq").unionByName(seen), [], "seq"),
        }
    else:
        raise ValueError(f"scope must be 'table' or 'key', not {scope!r}")
    stages["player"] = (bets, ["player_id"], "seq")
    return plan_splits(stages, tuning.rows_per_task)


def scored_bets(
    dealt_cards: DataFrame,
    wagers: DataFrame,
    rules: Rules = Rules(),
    scope: str = "table",
    tuning: Tuning = Tuning(),
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Score every usable bet from the raw card and bet logs.

    ``scope="table"`` (the documented behaviour): a bet sees the count of its
    own table.  ``scope="key"`` (single-table keying): counts are
    keyed by the constant 1 and bets by player, so only player 1 sees a count,
    that of the latest card of any table; everyone else sees 0.  ``extra``
    wager columns are carried to the output.
    """
    cards = card_rows(dealt_cards)
    bets = bet_rows(wagers, extra)
    splits = plan_scoring_splits(cards, bets, scope, tuning)
    if scope == "table":
        stamped = stamp_table_counts(cards, bets, splits["table"], extra)
    else:
        stamped = key_scope_counts(cards, bets, splits["table"], splits["global"], extra)
    return score_bets(stamped, rules, splits["player"], extra)
