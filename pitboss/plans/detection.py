"""Detection jobs: counts, scored bets and alerts over a floor folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs whose
purpose is to deliver output (alert tables, text lines) write it to a fresh
folder under the session's work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.functions import (
    alert_line,
    bet_line,
    count_line,
    hi_lo_weight,
    stake,
    truncated_div,
    utc_date,
)
from pitboss.model import Rules
from pitboss.operators import alerts as A
from pitboss.operators import scoring as S
from pitboss.operators.ordered import plan_splits, with_range
from pitboss.plans.floor import Floor
from pitboss.session import fresh_dir
from pitboss.sinks import materialize, write_lines
from pitboss.sources.logs import bet_scan as _bet_scan
from pitboss.sources.logs import card_scan as _card_scan

RULES = Rules()


def _scored(floor: Floor, scope: str = "table", extra: tuple[str, ...] = ()) -> DataFrame:
    return S.scored_bets(floor.dealt_cards, floor.wagers, RULES, scope, floor.tuning, extra)


def _counts(floor: Floor, extra: tuple[str, ...] = ()) -> DataFrame:
    cards = S.card_rows(floor.dealt_cards, extra)
    split = plan_splits({"table": (cards, ["table_id"], "seq")}, floor.tuning.rows_per_task)
    return S.running_count(cards, split["table"], extra)


# -- scans and card weights -------------------------------------------------


def card_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card log read with its schema, one row per card (repeats once)."""
    return _card_scan(Floor(spark, data_dir).dealt_cards)


def bet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bet log read with its schema, one row per usable wager (repeats once)."""
    return _bet_scan(Floor(spark, data_dir).wagers)


def hi_lo_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct card with its high-low weight (exact face text)."""
    cards = Floor(spark, data_dir).dealt_cards.dropDuplicates(["seq"])
    return cards.select("seq", "face", hi_lo_weight("face").alias("weight"))


def default_table_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct card, those that name no table put on the default table."""
    cards = Floor(spark, data_dir).dealt_cards.dropDuplicates(["seq"])
    return cards.select(
        "seq", F.coalesce(F.col("table_id"), F.lit(1).cast("long")).alias("table_id"), "face"
    )


# -- counts and the as-of join ---------------------------------------------


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running high-low count of each table after every card, never reset."""
    return _counts(Floor(spark, data_dir))


def strategy_bets(spark: SparkSession, data_dir: str, player_id: int = 1) -> DataFrame:
    """Back-test of the counting stake: the bet a counter places after each card."""
    counts = _counts(Floor(spark, data_dir))
    return counts.select(
        "table_id",
        "seq",
        F.lit(player_id).cast("long").alias("player_id"),
        stake("running_count", RULES.min_bet, RULES.count_step).alias("amount"),
    )


def connect_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and bets in one feed keyed by table, ordered by seq, kind, wager_id."""
    floor = Floor(spark, data_dir)
    counts = _counts(floor)
    bets = _bet_scan(floor.wagers)
    feed = S.connect(counts, bets, F.col("table_id"), F.col("table_id"))
    return feed.select(
        "conn_key",
        F.col("kind").cast("int").alias("kind"),
        "table_id",
        "seq",
        "running_count",
        "player_id",
        "amount",
        "wager_id",
    ).orderBy("conn_key", "seq", "kind", "wager_id")


def asof_count_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bet with the latest count of its own table at or before it, else 0."""
    floor = Floor(spark, data_dir)
    cards = S.card_rows(floor.dealt_cards)
    bets = S.bet_rows(floor.wagers)
    splits = S.plan_scoring_splits(cards, bets, "table", floor.tuning)
    return S.stamp_table_counts(cards, bets, splits["table"])


def asof_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bet with the count single-table keying gives it: player 1 the latest count
    of any table, everyone else 0."""
    floor = Floor(spark, data_dir)
    cards = S.card_rows(floor.dealt_cards)
    bets = _bet_scan(floor.wagers)
    splits = S.plan_scoring_splits(cards, bets, "key", floor.tuning)
    return S.key_scope_counts(cards, bets, splits["table"], splits["global"])


# -- per-player running state -----------------------------------------------


def running_bet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's running stake total and number of bets, across tables."""
    floor = Floor(spark, data_dir)
    bets = S.bet_rows(floor.wagers)
    split = plan_splits({"player": (bets, ["player_id"], "seq")}, floor.tuning.rows_per_task)
    totals = S.player_totals(with_range(bets, split["player"]), split["player"])
    return totals.select("wager_id", "player_id", "seq", "amount", "total_bet", "n_bets")


def running_avg_bet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's running mean stake after every bet, truncated toward zero."""
    totals = running_bet_totals(spark, data_dir)
    return totals.select(
        "wager_id", "player_id", "amount", truncated_div("total_bet", "n_bets").alias("avg_bet")
    )


def scored_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable bet scored in table scope."""
    return _scored(Floor(spark, data_dir), "table")


def scored_bets_key_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable bet scored with single-table keying (only player 1 sees a count)."""
    return _scored(Floor(spark, data_dir), "key")


def suspicious_bet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bet's count, the player's mean and whether the bet is suspicious."""
    scored = _scored(Floor(spark, data_dir))
    return scored.select("wager_id", "running_count", "avg_bet", "amount", "is_suspicious")


def running_action_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's suspicious and other bets so far, after every bet."""
    scored = _scored(Floor(spark, data_dir))
    return scored.select("wager_id", "player_id", "sus_actions", "non_sus_actions")


def player_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player's mean and tallies after every bet (a debugging trace)."""
    return A.player_trace(_scored(Floor(spark, data_dir)))


# -- alerts -----------------------------------------------------------------


def threshold_alerts(spark: SparkSession, data_dir: str, threshold: int = RULES.threshold) -> DataFrame:
    """Bets at which the player's suspicious tally exceeds the threshold."""
    return A.threshold_alerts(_scored(Floor(spark, data_dir)), threshold)


def ratio_alerts(
    spark: SparkSession,
    data_dir: str,
    min_bets: int = RULES.ratio_min_bets,
    share: float = RULES.ratio_share,
) -> DataFrame:
    """Bets at which the player has over ``min_bets`` bets and over ``share`` suspicious."""
    return A.ratio_alerts(_scored(Floor(spark, data_dir)), min_bets, share)


def _detect(spark: SparkSession, data_dir: str, scope: str, write_lines_too: bool) -> DataFrame:
    floor = Floor(spark, data_dir)
    out = fresh_dir(spark, f"detect-{scope}")
    alerts = materialize(A.threshold_alerts(_scored(floor, scope), RULES.threshold), f"{out}/alerts")
    if write_lines_too:
        write_lines(alerts.select(alert_line("player_id").alias("line")), "line", f"{out}/alert_lines")
    return alerts


def detect_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: card and bet logs in, threshold alerts out (table scope).

    Writes the alerts as a table and one alert line per alert; returns the table.
    """
    return _detect(spark, data_dir, "table", True)


def detect_batch_key_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job with single-table keying of counts; writes the alert table."""
    return _detect(spark, data_dir, "key", False)


def first_alert_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alerted player, the bet of the first alert and the number of alerts."""
    scored = _scored(Floor(spark, data_dir), extra=("placed_at",))
    return A.first_alerts(scored, RULES.threshold)


def player_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player for the surveillance desk."""
    return A.player_alert_summary(_scored(Floor(spark, data_dir)), RULES.threshold)


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of play: alerting bets, alerting players and newly alerted players."""
    scored = _scored(Floor(spark, data_dir), extra=("placed_at",))
    alerting = scored.where(F.col("sus_actions") > F.lit(RULES.threshold))
    per_day = alerting.groupBy(utc_date("placed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("player_id").alias("n_players")
    )
    first = alerting.groupBy("player_id").agg(F.min(F.struct("seq", "table_id", "wager_id", "placed_at")).alias("f"))
    new = first.groupBy(utc_date("f.placed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_new_players")
    )
    return per_day.join(new, "day", "left").select(
        "day",
        F.col("n_alerts").cast("long"),
        F.col("n_players").cast("long"),
        F.coalesce(F.col("n_new_players"), F.lit(0)).cast("long").alias("n_new_players"),
    )


# -- text lines ---------------------------------------------------------------


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``Count: <n>`` line per card; writes the lines as text and returns them."""
    counts = _counts(Floor(spark, data_dir))
    out = fresh_dir(spark, "count-lines")
    rows = materialize(
        counts.select("table_id", "seq", count_line("running_count").alias("line")), f"{out}/rows"
    )
    write_lines(rows, "line", f"{out}/text")
    return rows


def bet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``Player <id> bets <amount>`` line per bet; writes the lines as text."""
    bets = _bet_scan(Floor(spark, data_dir).wagers)
    out = fresh_dir(spark, "bet-lines")
    rows = materialize(
        bets.select("wager_id", "table_id", "seq", bet_line("player_id", "amount").alias("line")),
        f"{out}/rows",
    )
    write_lines(rows, "line", f"{out}/text")
    return rows


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert line per threshold alert; writes the lines as text."""
    alerts = A.threshold_alerts(_scored(Floor(spark, data_dir)), RULES.threshold)
    out = fresh_dir(spark, "alert-lines")
    rows = materialize(
        alerts.select("wager_id", "table_id", "seq", alert_line("player_id").alias("line")),
        f"{out}/rows",
    )
    write_lines(rows, "line", f"{out}/text")
    return rows


def multi_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and scores once and deliver every output of the detector.

    The table stage (card counts with bets stamped in one pass) is written
    once to the work folder; count lines, bet lines, alert rows and alert lines
    are all derived from that one copy.  Each output folder is replaced as a
    whole, so a retried write leaves no duplicates.  Returns every line with
    its kind.
    """
    floor = Floor(spark, data_dir)
    out = fresh_dir(spark, "multi-sink")
    cards = S.card_rows(floor.dealt_cards)
    bets = S.bet_rows(floor.wagers)
    splits = S.plan_scoring_splits(cards, bets, "table", floor.tuning)
    feed = S.card_feed(cards).unionByName(S.bet_feed(bets))
    staged = materialize(S.table_stage(feed, splits["table"]).drop("_range"), f"{out}/table_stage")
    counts = staged.where(F.col("kind") == S.CARD)
    stamped = staged.where(F.col("kind") == S.BET).select(*S.STAMPED_COLUMNS)
    scored = materialize(S.score_bets(stamped, RULES, splits["player"]), f"{out}/scored")
    alerts = materialize(A.threshold_alerts(scored, RULES.threshold), f"{out}/alerts")
    outputs = {
        "count": counts.select(
            "table_id", "seq", S.null_long().alias("wager_id"), count_line("running_count").alias("text")
        ),
        "bet": scored.select("table_id", "seq", "wager_id", bet_line("player_id", "amount").alias("text")),
        "alert": alerts.select("table_id", "seq", "wager_id", alert_line("player_id").alias("text")),
    }
    result = None
    for kind, rows in outputs.items():
        write_lines(rows, "text", f"{out}/{kind}_lines")
        tagged = rows.select(F.lit(kind).alias("kind"), "table_id", "seq", "wager_id", "text")
        result = tagged if result is None else result.unionByName(tagged)
    return result
