"""Who follows the count: stretches of play at the stakes of a card counter, and called-in players.

A counter stakes in proportion to the count of the shoe.  Where that stake is above the
table's smallest bet, a bet tells whether its player follows the count: it scores 1 at the
counting stake and -1 at any other.  The run of bets with the greatest sum of scores is the
stretch over which a player most likely counted.  With running sums, the best run that ends
at a bet begins after the lowest sum before it, so one ordered pass finds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitboss.operators.activity import SESSION_GAP_MICROS
from pitboss.operators.ordered import (
    RANGE_COL,
    Split,
    checkpointed,
    previous_value,
    running_least,
    running_sums,
    with_range,
)
from pitboss.operators.shoes import PLAY_ORDER, on_shoes

RICH_COUNT = 10
# In tenths of the table's smallest bet.
CALLED_STAKE = 5


def score_following(dealt_cards: DataFrame, bets: DataFrame, wager_shoes: DataFrame, floor_tables: DataFrame) -> DataFrame:
    """``bets`` (one row per ``wager_id``) with a ``score``: 1 at the counting stake, -1 at another.

    The score is 0 where a bet tells nothing: a counter would stake no more than the smallest
    bet, the amount is missing, or the table has no smallest bet.
    """
    limits = floor_tables.where("min_bet > 0").select("table_id", "min_bet", "max_bet")
    seen = on_shoes(dealt_cards, bets, wager_shoes).where("wager_id IS NOT NULL").join(limits, "table_id", "left")
    counting = F.expr("least(min_bet * shoe_count div 5, max_bet)")
    followed = F.when(F.col("amount") == counting, 1).when(F.col("amount") != counting, -1)
    return seen.select(*bets.columns, F.when(counting > F.col("min_bet"), followed).alias("score")).fillna(0, ["score"])


def _with_best_start(bets: DataFrame, keys: list[str], order: list[str], split: Split | None) -> DataFrame:
    """Each bet with the ``start`` of the best run that ends there, the shortest of several.

    Adds the running sum of scores ``total`` and the bet's ``number``; ``start.before`` is the
    sum before the run, so the run scores ``total - start.before``.
    """
    summed = running_sums(bets, keys, order, {"total": F.col("score"), "number": F.lit(1)}, split)
    own = F.struct(
        (F.col("total") - F.col("score")).alias("before"), (-F.col("number")).alias("latest"), "wager_id", "placed_at"
    )
    return running_least(summed.withColumn("own", own), keys, order, "own", "start", split)


def counting_stretches(
    dealt_cards: DataFrame, bets: DataFrame, wager_shoes: DataFrame, floor_tables: DataFrame, player_split: Split | None = None
) -> DataFrame:
    """Per player, the stretch of telling bets that followed the count best, if any did.

    ``bets`` are ``bet_rows`` with ``placed_at``.  Of several equally good stretches the one
    that ends first counts, then the shortest.
    """
    once = with_range(bets.dropDuplicates(["wager_id"]), player_split)
    telling = score_following(dealt_cards, once, wager_shoes, floor_tables).where("score <> 0")
    stretch = F.struct(
        (F.col("total") - F.col("start.before")).alias("score"),
        (-F.col("number")).alias("earliest"),
        (F.col("number") + F.col("start.latest") + 1).alias("n_bets"),
        F.col("start.wager_id").alias("first_wager_id"),
        F.col("wager_id").alias("last_wager_id"),
        F.col("start.placed_at").alias("started_at"),
        F.col("placed_at").alias("ended_at"),
    )
    best = _with_best_start(telling, ["player_id"], PLAY_ORDER, player_split).groupBy("player_id").agg(F.max(stretch).alias("best"))
    return best.where("best.score > 0").select("player_id", "best.*").drop("earliest")


def uncarded_sittings(wagers: DataFrame, seat_split: Split | None = None) -> DataFrame:
    """Bets without a player card, each with the number of its ``sitting`` at the table's seat.

    A sitting ends with a carded bet at the seat or after half an hour without a bet there.
    Bets without a seat are left out.
    """
    keys, order = ["table_id", "seat"], ["seq", "wager_id"]
    # Of a carded bet only its place is needed.  One pass over all bets finds copies and sittings' first
    # bets alike, so that a busy seat's bets are held in memory for a single window.
    now = F.struct("wager_id", F.when(F.col("player_id").isNull(), F.col("placed_at")).alias("placed_at"))
    seated = with_range(wagers.where("seat IS NOT NULL"), seat_split).withColumn("now", now)
    seated = seated.select("wager_id", *keys, "seq", "amount", "now", *[RANGE_COL] * (seat_split is not None))
    seen = previous_value(seated, keys, order, "now", "last", seat_split)
    uncarded = seen.where(F.col("now.placed_at").isNotNull() & ~F.col("wager_id").eqNullSafe(F.col("last.wager_id")))
    pause = F.unix_micros("now.placed_at") - F.unix_micros("last.placed_at")
    begins = F.when(pause <= SESSION_GAP_MICROS, 0).otherwise(1)
    bets = uncarded.withColumns({"begins": begins, "placed_at": F.col("now.placed_at")}).drop("now", "last")
    return running_sums(bets, keys, order, {"sitting": F.col("begins")}, seat_split).drop("begins")


def uncarded_counters(
    dealt_cards: DataFrame, wagers: DataFrame, wager_shoes: DataFrame, floor_tables: DataFrame, seat_split: Split | None = None
) -> DataFrame:
    """Sittings without a player card (``uncarded_sittings``) in which some stretch followed the count.

    The score is that of the sitting's best stretch, as in ``counting_stretches``.
    """
    keys, order = ["table_id", "seat", "sitting"], ["seq", "wager_id"]
    scored = score_following(dealt_cards, uncarded_sittings(wagers, seat_split), wager_shoes, floor_tables)
    bet = F.struct(*order, "placed_at")
    sittings = _with_best_start(scored, keys, order, seat_split).groupBy(*keys).agg(
        F.min(bet).alias("first"),
        F.max(bet).alias("last"),
        F.count("*").alias("n_bets"),
        F.sum("amount").alias("total_amount"),
        F.max(F.col("total") - F.col("start.before")).alias("score"),
    )
    return sittings.where("score > 0").select(
        F.col("first.wager_id").alias("first_wager_id"), "table_id", "seat",
        F.col("first.placed_at").alias("started_at"), F.col("last.placed_at").alias("ended_at"),
        "n_bets", "total_amount", "score",
    )


def called_in_players(dealt_cards: DataFrame, bets: DataFrame, wager_shoes: DataFrame, floor_tables: DataFrame) -> DataFrame:
    """Pairs of players of whom one seems to call the other to rich shoes.

    A player joins a shoe with their first bet there.  It is a call by an earlier player of
    the shoe if the shoe is rich and the joining stake well above the earlier player's latest
    one.  Bets without a known shoe are left out.  Every bet covers the joins up to its
    player's next bet, so a joining player meets each earlier one in a single row.
    """
    seen = on_shoes(dealt_cards, bets.dropDuplicates(["wager_id"]), wager_shoes).where("wager_id IS NOT NULL AND shoe_id IS NOT NULL")
    own = Window.partitionBy("shoe_id", "player_id").orderBy("seq", "wager_id")
    staked = seen.join(floor_tables.where("min_bet > 0").select("table_id", "min_bet"), "table_id").select(
        "shoe_id", "player_id", "seq", "shoe_count",
        F.expr("10 * amount div min_bet").alias("stake"),
        F.lead("seq").over(own).alias("next_seq"),
        (F.row_number().over(own) == 1).alias("joins"),
    )
    staked = checkpointed(staked)  # read twice
    earlier = staked.select("shoe_id", F.col("player_id").alias("caller_id"), F.col("seq").alias("since"), "next_seq", F.col("stake").alias("watching"))
    joining = staked.where("joins").select("shoe_id", "player_id", "seq", "shoe_count", "stake")
    met = joining.join(earlier, "shoe_id").where("since < seq AND (next_seq IS NULL OR next_seq >= seq) AND caller_id <> player_id")
    called = (F.col("shoe_count") > RICH_COUNT) & (F.col("stake") - F.col("watching") >= CALLED_STAKE)
    pairs = met.groupBy("caller_id", "player_id").agg(F.count("*").alias("n_joins"), F.count_if(called).alias("n_calls"))
    return pairs.where("n_calls > 0")
