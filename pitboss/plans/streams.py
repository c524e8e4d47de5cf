"""Streaming jobs over a floor folder.

Each job reads the logs as streams of files, runs until everything
available is processed (``availableNow``), and appends its output to a
Parquet table with a checkpoint in the ``out`` folder, by default a fresh one
under the session's work folder; it returns the table read back.  A later call
with the same ``out`` resumes from the checkpoint: it reads only files that
arrived since and adds their rows, without lost or repeated ones.  In such a folder, rows of the log
that is ahead are final once the other log has caught up with them.  For a
continuous deployment, the same building blocks (``pitboss.streaming``) take
any trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.functions import alert_line, bet_line, count_line
from pitboss.model import Rules
from pitboss.operators import steps
from pitboss.operators.alerts import correct_alerts as corrections
from pitboss.plans.detection import detect_batch
from pitboss.plans.floor import Floor
from pitboss.session import fresh_dir
from pitboss.sources.logs import stream_log
from pitboss.streaming import feed as SF
from pitboss.streaming.activity import hourly_activity
from pitboss.streaming.detector import StreamDetector
from pitboss.streaming.run import run_to_table

RULES = Rules()
# How much of a log a paced stream takes at once.
BATCH_BYTES = 128 * 1024 * 1024


def _run(spark: SparkSession, stream: DataFrame, name: str, out: str | None = None) -> DataFrame:
    out = out or fresh_dir(spark, name)
    query = run_to_table(spark, stream, f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def card_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, out: str | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """The card log as a paced stream: per micro-batch as many new files as fit in
    ``max_bytes_per_trigger`` (by default ``BATCH_BYTES``), or at most ``max_files_per_trigger``
    if only that is given.  Each card comes once, also across restarts (de-duplication state
    is checkpointed).

    Every micro-batch costs the same few kilobytes of task reports per state partition, however
    small it is.  Paced by size, these grow with the log and not with its number of files.
    """
    size = max_bytes_per_trigger or (None if max_files_per_trigger else BATCH_BYTES)
    cards = Floor(spark, data_dir).stream("dealt_cards", None if size else max_files_per_trigger, size)
    once = cards.dropDuplicates(["seq"]).select("table_id", "seq", "face")
    return _run(spark, once, "card-stream", out)


def _detector(spark: SparkSession, data_dir: str, name: str, out: str | None, **options) -> StreamDetector:
    """A detector in ``out``; in a fresh folder both logs are taken as complete, so neither waits."""
    return StreamDetector(spark, out or fresh_dir(spark, name), RULES, Floor(spark, data_dir).tuning, waits=out is not None, **options)


def _applied(spark: SparkSession, data_dir: str, detector: StreamDetector) -> DataFrame:
    floor = Floor(spark, data_dir)
    return detector.run(floor.stream("dealt_cards"), floor.stream("wagers"))


def stream_running_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each table's running count over the streamed card log, one integer of state per table."""
    detector = StreamDetector(spark, out or fresh_dir(spark, "stream-counts"), tuning=Floor(spark, data_dir).tuning, waits=False)
    return steps.counts(detector.run(Floor(spark, data_dir).stream("dealt_cards"), None))


def stream_detector(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every bet scored on arrival from the streamed card and bet logs (table scope)."""
    return steps.scores(_applied(spark, data_dir, _detector(spark, data_dir, "stream-scores", out)))


def detect_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Continuous detection: alerts appended as bets arrive (table scope)."""
    return steps.alerts(_applied(spark, data_dir, _detector(spark, data_dir, "stream-alerts", out)))


def detect_stream_key_scope(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Continuous detection with single-table keying (only player 1 sees the count)."""
    return steps.alerts(_applied(spark, data_dir, _detector(spark, data_dir, "stream-alerts-key", out, scope="key")))


def stream_ingest_wagers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Arriving bet-log files into the clean wager table and its quarantine, exactly once.

    Two queries over the same files, each with its own checkpoint and file
    sink: accepted wagers partitioned by placing date, and the quarantine.
    A wager id already written (in this or an earlier batch) is not written again.
    """
    from pitboss.streaming.ingest import WAGER_TABLE_COLUMNS, start_wager_ingest

    out = out or fresh_dir(spark, "stream-wagers")
    for query in start_wager_ingest(spark, Floor(spark, data_dir).stream("wagers"), out):
        query.awaitTermination()
    return spark.read.parquet(f"{out}/wagers").select(*WAGER_TABLE_COLUMNS)


def stream_feed_parse(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The electronic-table feed parsed continuously: accepted cards and bets, and a
    quarantine table of unusable messages."""
    floor = Floor(spark, data_dir)
    out = out or fresh_dir(spark, "stream-feed")
    q1 = run_to_table(spark, SF.accepted_stream(floor.stream("feed_messages")), f"{out}/accepted", f"{out}/checkpoint-accepted")
    q2 = run_to_table(spark, SF.quarantine_stream(floor.stream("feed_messages")), f"{out}/quarantine", f"{out}/checkpoint-quarantine")
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(f"{out}/accepted")


def stream_table_activity(spark: SparkSession, data_dir: str, out: str | None = None, log_ends: bool | None = None) -> DataFrame:
    """Hourly activity per table from the streamed bet log.

    A window is written once no further bet can count for it.  When the log ends, a clock tick after
    its last bet closes all windows; a mere stop leaves them open for the next run with the same ``out``.
    Unless ``log_ends`` says otherwise, the log of a fresh folder is complete and that of a given one goes on.
    """
    floor, log_ends = Floor(spark, data_dir), out is None if log_ends is None else log_ends
    out = out or fresh_dir(spark, "table-activity")
    last = floor.wagers.agg(F.max("placed_at").alias("placed_at")) if log_ends else floor.wagers.where(F.lit(False))
    closing = last.select((F.col("placed_at") + F.expr("INTERVAL 2 HOURS")).alias("placed_at"))
    closing.withColumn("arrived_at", F.col("placed_at")).write.mode("append").parquet(f"{out}/ticks")
    feed = floor.stream("wagers").unionByName(stream_log(spark, "wagers", f"{out}/ticks"))
    return _run(spark, hourly_activity(feed), "table-activity", out)


def stream_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every printed line of continuous detection: one per card count, bet and alert.

    All three outputs come from one pass over the logs, and each micro-batch
    replaces its own folders, so a retried one leaves every line once.
    """
    detector = _detector(spark, data_dir, "stream-lines", out, lines=True)
    _applied(spark, data_dir, detector)
    kinds = [detector.written_lines(kind).select(F.lit(kind).alias("kind"), F.col("value").alias("line")) for kind in ("count", "bet", "alert")]
    return kinds[0].unionByName(kinds[1]).unionByName(kinds[2])


def stream_all_outputs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Continuous detection with every output: count, bet and alert lines, and alert rows.

    All are written by one query, each micro-batch into folders of its own, so that a later
    call with the same ``out`` adds only what new files bring.  Returns every line with the
    card or bet it is about.
    """
    applied = _applied(spark, data_dir, _detector(spark, data_dir, "stream-outputs", out, lines=True))
    outputs = {
        "count": (F.col("kind") == steps.CARD, count_line("running_count")),
        "bet": (F.col("kind") == steps.BET, bet_line("player_id", "amount")),
        "alert": (F.col("alert"), alert_line("player_id")),
    }
    # One pass over the rows: each gives the lines whose condition it meets.
    lines = F.array(*[F.when(met, F.struct(F.lit(kind).alias("kind"), line.alias("text"))) for kind, (met, line) in outputs.items()])
    return applied.select("table_id", "seq", "wager_id", F.explode(F.array_compact(lines)).alias("line")).select(
        "line.kind", "table_id", "seq", "wager_id", "line.text"
    )


def correct_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late rows changed about the alerts of continuous detection.

    The corrected alert table, written to a new folder, holds the confirmed and missed alerts.
    """
    out = fresh_dir(spark, "corrected")
    compared = corrections(detect_stream(spark, data_dir), detect_batch(spark, data_dir))
    compared.write.mode("overwrite").parquet(f"{out}/compared")
    compared = spark.read.parquet(f"{out}/compared")
    compared.where("status <> 'withdrawn'").drop("status").write.mode("overwrite").parquet(f"{out}/alerts")
    return compared
