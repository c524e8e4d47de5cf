"""The detector as a continuous query over arriving log files.

Each micro-batch is applied as one step (``pitboss.operators.steps``) in arrival order, on top of the
state of earlier ones, so hot tables and players are split across tasks inside every batch.
Repeated deliveries are told by the ids that earlier steps have applied, so no other state is kept.

Cards and bets come in files of their own, and one log may be ahead of the other.  Rows that arrived
after the newest row of the other log wait, in ``waiting/<step>``, until that one has caught up.  So
the scores do not depend on where the logs were cut.  A run that stops also scores the rows that still
wait, as if no more were to come, and keeps these results apart in ``open``; the next run replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.functions import alert_line, bet_line, count_line
from pitboss.model import Rules, Tuning
from pitboss.operators import steps as S
from pitboss.sinks import write_lines, write_table


class StreamDetector:
    """Detection over streamed logs with all its tables and state under ``root``.

    ``scope="key"`` applies single-table keying (only player 1 sees a count).  With ``lines`` every step
    also writes its count, bet and alert lines.  With ``waits=False`` nothing waits for the other
    log, which is right where one micro-batch brings both logs whole.
    """

    def __init__(self, spark: SparkSession, root: str, rules: Rules = Rules(), tuning: Tuning = Tuning(), scope: str = "table", lines: bool = False, waits: bool = True):
        if scope not in ("table", "key"):
            raise ValueError(f"scope must be 'table' or 'key', not {scope!r}")
        self.spark, self.root, self.rules, self.tuning = spark, root, rules, tuning
        self.scope, self.lines, self.waits = scope, lines, waits

    def start(self, cards: DataFrame, wagers: DataFrame | None, trigger: dict | None = None):
        """Start the query over a card stream and a bet stream; by default it stops when all files are read."""
        rows = S.card_arrivals(cards)
        if wagers is not None:
            rows = rows.unionByName(S.bet_arrivals(wagers))
        writer = rows.writeStream.foreachBatch(self._take).option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def run(self, cards: DataFrame, wagers: DataFrame | None) -> DataFrame:
        """Take in all files that have arrived since the last run; returns all rows applied so far."""
        self.start(cards, wagers).awaitTermination()
        steps = S.done_steps(self.spark, self.root)
        waiting = self._waiting(steps)
        if waiting is not None and not waiting.isEmpty():
            self._apply(waiting, f"{self.root}/open", steps[-1], steps)
        return self.applied()

    def applied(self) -> DataFrame:
        """All cards and bets applied so far, those that still wait for the other log included."""
        steps = S.done_steps(self.spark, self.root)
        final = S.applied_rows(self.spark, self.root, steps)
        still_open = [step for step in S.done_steps(self.spark, f"{self.root}/open") if step == steps[-1]]
        return final.unionByName(S.applied_rows(self.spark, f"{self.root}/open", still_open)) if still_open else final

    def written_lines(self, kind: str) -> DataFrame:
        """The lines of one kind, ``count``, ``bet`` or ``alert``, as written by all steps."""
        steps = S.done_steps(self.spark, self.root)
        folders = [f"{self.root}/lines/{kind}/step={step}" for step in steps]
        folders += [f"{self.root}/open/lines/{kind}/step={step}" for step in S.done_steps(self.spark, f"{self.root}/open") if step == steps[-1]]
        return self.spark.read.text(folders)

    def _waiting(self, steps: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.root}/waiting/{steps[-1]}") if self.waits and steps else None

    def _take(self, batch: DataFrame, number: int) -> None:
        """Apply what both logs have reached; what is written is replaced if the batch is retried."""
        step = f"b{number:012d}"
        steps = S.done_steps(self.spark, self.root, step)
        rows = batch.persist()
        try:
            if steps:
                rows = S.unseen(rows, S.applied_rows(self.spark, self.root, steps))
            ready = rows
            if self.waits:
                waiting = self._waiting(steps)
                rows = rows if waiting is None else rows.unionByName(waiting)
                # Each log's newest row waits itself, so these are the newest of all batches.
                newest = [r["newest"] for r in rows.groupBy("kind").agg(F.max("arrived_us").alias("newest")).collect()]
                reached = F.col("arrived_us") < (min(newest) if len(newest) == 2 else F.lit(None))
                write_table(rows.where(~F.coalesce(reached, F.lit(False))), f"{self.root}/waiting/{step}")
                ready = rows.where(reached)
            self._apply(ready, self.root, step, steps)
            S.merge_state(self.spark, self.root, [*steps, step])
        finally:
            batch.unpersist()

    def _apply(self, rows: DataFrame, root: str, step: str, steps: list[str]) -> None:
        state = S.saved_state(self.spark, self.root, steps)
        write = self._write_lines if self.lines else None
        S.apply_step(self.spark, rows, root, step, state, self.rules, self.tuning.rows_per_task, self.scope, write)

    def _write_lines(self, applied: DataFrame, root: str, step: str) -> None:
        """The printed lines of one step, a folder for each kind, and its alerts as a table."""
        outputs = {
            "count": applied.where(F.col("kind") == S.CARD).select(count_line("running_count").alias("line")),
            "bet": applied.where(F.col("kind") == S.BET).select(bet_line("player_id", "amount").alias("line")),
            "alert": applied.where("alert").select(alert_line("player_id").alias("line")),
        }
        for kind, lines in outputs.items():
            write_lines(lines, "line", f"{root}/lines/{kind}/step={step}")
        write_table(S.alerts(applied), f"{root}/alerts/step={step}")
