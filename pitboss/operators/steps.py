"""The detector applied step by step, each step on top of what earlier ones saved.

A step is a day's run or a micro-batch.  Its rows take effect in arrival order (``arrived_at``,
``seq``, cards before bets, ``wager_id``) and earlier output is never revised.  A step leaves

* ``applied/step=<step>``: every card and bet it applied, with counts, totals and alert flag,
* ``state/<step>``: by how much the tables and players among these rows have moved on.

The state before a step is the sum of these changes, so a step with one player's bets writes one
player's row.  Every few steps the sums are written to ``merged/<step>``, and later steps start from there.
Both folders of a step are replaced as a whole when it is run again; the state is written last
and marks the step as done.  Keys with very many rows are cut into ranges (``ordered``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.functions import hi_lo_weight, is_suspicious, truncated_div
from pitboss.model import DEFAULT_TABLE, Rules
from pitboss.operators.ordered import attach_per_key, carry_last, drop_adjacent_copies, plan_splits, running_sums, with_range
from pitboss.session import finished_folders
from pitboss.sinks import write_table

CARD, BET = 0, 1
TABLE_ORDER = ["arrived_us", "seq", "kind", "wager_id"]
PLAYER_ORDER = ["arrived_us", "seq", "wager_id"]
ARRIVAL = ["table_id", "seq", "kind", "arrived_us", "wager_id", "player_id", "amount", "weight"]
# Changes of tables (the count in ``total``) and players, and the count of the latest card of any table.
TABLE, PLAYER, LATEST = 0, 1, 2
STATE = "kind int, key long, total long, n_bets long, sus_actions long, step string"
APPLIED = """table_id long, seq long, kind int, arrived_us long, wager_id long, player_id long, amount long, weight long,
    running_count long, total_bet long, n_bets long, is_suspicious boolean, sus_actions long, alert boolean, step string"""
MERGE_EVERY = 8


def card_arrivals(dealt_cards: DataFrame) -> DataFrame:
    """Cards as rows to be applied; one without a table belongs to the default table."""
    none = F.lit(None).cast("long")
    return dealt_cards.select(
        F.coalesce("table_id", F.lit(DEFAULT_TABLE).cast("long")).alias("table_id"), "seq", F.lit(CARD).alias("kind"),
        F.unix_micros("arrived_at").alias("arrived_us"), none.alias("wager_id"), none.alias("player_id"), none.alias("amount"),
        hi_lo_weight("face").cast("long").alias("weight"),
    )


def bet_arrivals(wagers: DataFrame) -> DataFrame:
    """Bets of known players with a known stake as rows to be applied."""
    return wagers.where("player_id IS NOT NULL AND amount IS NOT NULL").select(
        "table_id", "seq", F.lit(BET).alias("kind"), F.unix_micros("arrived_at").alias("arrived_us"),
        "wager_id", "player_id", "amount", F.lit(0).cast("long").alias("weight"),
    )


def done_steps(spark: SparkSession, root: str, before: str | None = None) -> list[str]:
    """The finished steps under ``root`` in order, or those ``before`` a step.

    ``<step>.<n>`` is a later run of ``<step>`` with more rows, which stands in its place.
    """
    names = [name for name in finished_folders(spark, f"{root}/state") if before is None or name < before]
    return sorted({name.partition(".")[0]: name for name in sorted(names)}.values())


def applied_rows(spark: SparkSession, root: str, steps: list[str] | None = None) -> DataFrame:
    """All rows that the finished steps, or the given ones, have applied."""
    named = F.col("step").isin(done_steps(spark, root) if steps is None else steps)
    return spark.read.schema(APPLIED).parquet(f"{root}/applied").where(named)


def unseen(rows: DataFrame, applied: DataFrame) -> DataFrame:
    """Rows whose ``seq`` (cards) or ``wager_id`` (bets) is not among the applied ones.

    Only applied ids between the smallest and largest new ones are read: ids grow with time,
    so the scan of earlier steps skips almost all of their files.
    """
    ident = F.when(F.col("kind") == CARD, F.col("seq")).otherwise(F.col("wager_id"))
    ranges = {r["kind"]: (r["least"], r["most"]) for r in rows.groupBy("kind").agg(F.min(ident).alias("least"), F.max(ident).alias("most")).collect()}
    for kind, column in ((CARD, "seq"), (BET, "wager_id")):
        if kind in ranges:
            earlier = applied.where((F.col("kind") == kind) & F.col(column).between(*ranges[kind])).select(F.lit(kind).alias("kind"), column)
            rows = rows.join(earlier, ["kind", column], "left_anti")
    return rows.select(*ARRIVAL)


def saved_state(spark: SparkSession, root: str, steps: list[str]) -> DataFrame:
    """Counts of all tables and totals of all players after ``steps``, and the latest count."""
    merged = [name for name in finished_folders(spark, f"{root}/merged") if name in steps]
    start = max(merged, default=None)
    folders = [f"{root}/merged/{start}"] * bool(start) + [f"{root}/state/{s}" for s in steps if start is None or s > start]
    if not folders:
        return spark.createDataFrame([], STATE)
    changes = spark.read.schema(STATE).parquet(*folders)
    if len(folders) == 1:
        return changes
    total = F.when(F.col("kind") == LATEST, F.max_by("total", "step")).otherwise(F.sum("total"))
    return changes.groupBy("kind", "key").agg(
        total.alias("total"), F.sum("n_bets").alias("n_bets"), F.sum("sus_actions").alias("sus_actions"), F.max("step").alias("step")
    )


def apply_step(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    step: str,
    state: DataFrame,
    rules: Rules = Rules(),
    rows_per_task: int | None = None,
    scope: str = "table",
    also: Callable[[DataFrame, str, str], None] | None = None,
) -> None:
    """Apply cards and bets (``ARRIVAL`` columns) on top of ``state`` and write the step's folders.

    ``also`` may write more from the applied rows, given them, ``root`` and ``step``, before the step counts as done.    Repeated rows count once.  ``scope="key"`` gives bets the counts of single-table keying: player 1
    sees that of the latest card of any table, everyone else 0.
    """
    cards, bets = rows.where(F.col("kind") == CARD), rows.where(F.col("kind") == BET)
    stages = {"table": (rows, ["table_id"], "arrived_us"), "player": (bets, ["player_id"], "arrived_us")}
    if scope == "key":
        stages["global"] = (cards.unionByName(bets.where("player_id = 1")), [], "arrived_us")
    # Only in a step with more rows than that can a key have more.
    splits = plan_splits(stages, rows_per_task) if rows_per_task and rows.count() > rows_per_task else dict.fromkeys(stages)

    by_table, by_player = splits["table"], splits["player"]
    tables = state.where(F.col("kind") == TABLE).select(F.col("key").alias("table_id"), F.col("total").alias("count_before"))
    counted = drop_adjacent_copies(with_range(rows, by_table), ["table_id"], TABLE_ORDER, ["seq", "kind", "wager_id"], by_table)
    counted = running_sums(counted, ["table_id"], TABLE_ORDER, {"change": F.col("weight")}, by_table)
    count = F.coalesce("count_before", F.lit(0)) + F.col("change")
    counted = attach_per_key(counted, tables, ["table_id"], by_table).select(*ARRIVAL, count.alias("running_count"))
    latest = latest_count(state) if scope == "key" else 0
    stamped = _key_scope_counts(counted, latest, splits["global"]) if scope == "key" else counted.where(F.col("kind") == BET)

    players = state.where(F.col("kind") == PLAYER).select(
        F.col("key").alias("player_id"), F.col("total").alias("total_before"), F.col("n_bets").alias("n_before"), F.col("sus_actions").alias("sus_before")
    )
    scored = drop_adjacent_copies(with_range(stamped, by_player), ["player_id"], PLAYER_ORDER, ["wager_id"], by_player)
    scored = running_sums(scored, ["player_id"], PLAYER_ORDER, {"total_bet": F.col("amount"), "n_bets": F.lit(1).cast("long")}, by_player)
    scored = attach_per_key(scored, players, ["player_id"], by_player).withColumns(
        {c: F.col(c) + F.coalesce(before, F.lit(0)) for c, before in (("total_bet", "total_before"), ("n_bets", "n_before"))}
    )
    suspicious = is_suspicious(F.col("running_count"), truncated_div("total_bet", "n_bets"), F.col("amount"), rules.pivot, rules.margin)
    scored = running_sums(
        scored.withColumn("is_suspicious", suspicious), ["player_id"], PLAYER_ORDER, {"sus_actions": F.when(F.col("is_suspicious"), 1).otherwise(0).cast("long")}, by_player
    ).withColumn("sus_actions", F.col("sus_actions") + F.coalesce("sus_before", F.lit(0)))
    bet_rows = scored.select(*ARRIVAL, "running_count", "total_bet", "n_bets", "is_suspicious", "sus_actions", (F.col("sus_actions") > rules.threshold).alias("alert"))
    applied = counted.where(F.col("kind") == CARD).unionByName(bet_rows, allowMissingColumns=True)
    write_table(applied.withColumn("alert", F.coalesce("alert", F.lit(False))), f"{root}/applied/step={step}")

    key = F.when(F.col("kind") == CARD, F.col("table_id")).otherwise(F.col("player_id"))
    mine = applied_rows(spark, root, [step])
    if also:
        also(mine, root, step)
    changes = mine.groupBy("kind", key.alias("key")).agg(
        F.sum(F.when(F.col("kind") == CARD, F.col("weight")).otherwise(F.col("amount"))).alias("total"),
        F.count("*").alias("n_bets"),
        F.count_if("is_suspicious").alias("sus_actions"),
        F.max("step").alias("step"),
    )
    if scope == "key":
        newest = mine.where(F.col("kind") == CARD).agg(F.max_by("running_count", F.struct("arrived_us", "seq")).alias("count")).first()["count"]
        changes = changes.unionByName(spark.createDataFrame([(LATEST, 0, latest if newest is None else newest, 0, 0, step)], STATE))
    write_table(changes, f"{root}/state/{step}")


def merge_state(spark: SparkSession, root: str, steps: list[str]) -> None:
    """Sum up the state if ``MERGE_EVERY`` steps have passed since that was last done."""
    merged = max((name for name in finished_folders(spark, f"{root}/merged") if name in steps), default="")
    if sum(step > merged for step in steps) >= MERGE_EVERY:
        write_table(saved_state(spark, root, steps), f"{root}/merged/{steps[-1]}")


def latest_count(state: DataFrame) -> int:
    """The count of the latest card of any table, else 0."""
    row = state.where(F.col("kind") == LATEST).select("total").first()
    return int(row["total"]) if row is not None else 0


def _key_scope_counts(counted: DataFrame, latest: int, split) -> DataFrame:
    """Bets with the count that single-table keying gives them.

    Player 1 carries the count of the latest card of any table, ``latest`` before the first; the
    carry is cut into ranges of arrival like any hot key.
    """
    is_card, seen_by = F.col("kind") == CARD, F.col("player_id") == 1
    feed = counted.where(is_card | seen_by).withColumn("card_count", F.when(is_card, F.col("running_count")))
    carried = carry_last(with_range(feed, split), [], TABLE_ORDER, "card_count", "seen", split)
    first = carried.where(~is_card).withColumn("running_count", F.coalesce("seen", F.lit(latest).cast("long")))
    others = counted.where(~is_card & ~seen_by).withColumn("running_count", F.lit(0).cast("long"))
    return first.select(*counted.columns).unionByName(others)


def alerts(applied: DataFrame) -> DataFrame:
    """The alerting bets among applied rows."""
    return applied.where("alert").select("wager_id", "table_id", "seq", "player_id")


def scores(applied: DataFrame) -> DataFrame:
    """Every applied bet with its player's totals and tallies, as scored on arrival."""
    return applied.where(F.col("kind") == BET).select(
        "wager_id", "table_id", "seq", "player_id", "amount", "running_count", "total_bet", "n_bets",
        truncated_div("total_bet", "n_bets").alias("avg_bet"), "is_suspicious", "sus_actions", (F.col("n_bets") - F.col("sus_actions")).alias("non_sus_actions"),
    )


def counts(applied: DataFrame) -> DataFrame:
    """Every applied card with its table's count."""
    return applied.where(F.col("kind") == CARD).select("table_id", "seq", "running_count")
