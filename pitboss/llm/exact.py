"""Exact copies, found by a stateful stream over digests.

Documents arrive as entries of a digest log: SHA-256 of the text, ``doc_id`` and the text's
place, its row in the log.  A streaming aggregation keeps one state row per digest in
RocksDB, without expiry: the largest ``doc_id`` so far, where its text is, and the number of
copies.  Later calls with the same folder continue from that state, so a delivery is also
compared with all earlier ones; the log of such a folder holds the texts too.  Where a digest
was met before, the whole texts are compared; texts that differ in spite of equal digests
become groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.batches import drop_rows, sent_if_small, written
from pitboss.session import fresh_dir, session_conf

COPIES_PER_GROUP = 500
NO_ID = -(2**63)
ENTRY = "doc_id long, digest string, place long"


def sha256_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Take new entries of the digest log into the state and read the newest row of each digest."""

    def deliver(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("overwrite").parquet(f"{folder}/state/batch-{number:09d}")

    settings = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Many small stores: reserve no disk space ahead for each of them.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        # Each store is needed once in a call, so its memory is freed when its task ends.
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    order = F.coalesce("doc_id", F.lit(NO_ID))
    groups = (
        spark.readStream.schema(ENTRY).parquet(f"{folder}/log/*")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.max_by("place", order).alias("keep_place"), F.count("*").alias("copies"))
    )
    with session_conf(spark, settings):
        query = groups.writeStream.outputMode("update").foreachBatch(deliver).option("checkpointLocation", f"{folder}/checkpoint")
        query.trigger(availableNow=True).start().awaitTermination()
    state = spark.read.parquet(f"{folder}/state/*")
    newest = F.max_by(F.struct("keep_id", "keep_place", "copies"), "batch").alias("newest")
    if state.agg(F.max("batch")).first()[0]:
        state = state.groupBy("digest").agg(newest).select("digest", "newest.*")
    return state.drop("batch")


def _given_texts(docs: DataFrame, members: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Members of groups of several with their ``whole`` text, read from the documents."""
    text = F.coalesce("text", F.lit(""))
    whole = docs.select(F.col("doc_id").cast("long").alias("id"), text.alias("whole"), digest(text).alias("key"))
    return members.where("copies > 1").join(whole, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("key")))


def _logged_texts(folder: str, members: DataFrame) -> DataFrame:
    """As :func:`_given_texts`, with the members that earlier deliveries brought, read from the log."""
    spark = members.sparkSession
    groups = members.where("copies > 1").select("digest", "keep_id", "keep_place", "copies").distinct()
    groups = written(groups, fresh_dir(spark, "groups"))
    return spark.read.schema(f"{ENTRY}, whole string").parquet(f"{folder}/log/*").join(sent_if_small(groups), "digest")


def _differing(read: DataFrame) -> DataFrame:
    """Members of groups whose text is not, byte for byte, that of the document kept.

    Groups are compared in parts of a few hundred copies, each part beside its own copy of
    the kept text, so no task gets all copies of one text.
    """
    parts = F.ceil(F.col("copies") / COPIES_PER_GROUP).cast("int")
    copies = read.where("place <> keep_place").withColumn("part", F.pmod("place", parts))
    kept = read.where("place = keep_place").select(
        F.col("digest").alias("kept_digest"), F.col("whole").alias("kept_text"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("kept_part"),
    )
    same_part = (F.col("digest") == F.col("kept_digest")) & (F.col("part") == F.col("kept_part"))
    return copies.join(kept, same_part).where("whole <> kept_text").select("place", "digest", "doc_id", "whole")


def copy_groups(docs: DataFrame, folder: str | None = None, digest: Callable[[Column], Column] = sha256_of) -> DataFrame:
    """One row per document with its group of equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Of equal texts, the row with the largest ``doc_id`` stays.  ``folder`` is a new folder,
    or that of an earlier call, whose documents then count too; only the rows of ``docs``
    are returned.  A folder that is named keeps a copy of every text, so that later deliveries
    are compared with it in full.  A null text counts as empty.  A null ``doc_id`` is below all others.  Of
    rows that repeat both ``doc_id`` and text one is kept.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    named, folder = bool(folder), folder or fresh_dir(spark, "digests")
    text = F.coalesce("text", F.lit(""))
    entry = fresh_dir(spark, "digests").rpartition("-")[2]
    log = f"{folder}/log/{entry}"
    # Places of different calls differ in their upper bits.
    base = F.lit(int(entry[:6], 16) << 39)
    place = F.monotonically_increasing_id().bitwiseXOR(base)
    texts = [text.alias("whole")] if named else []
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest(text).alias("digest"), place.alias("place"), *texts).write.parquet(log)
    state = _latest_state(spark, folder)
    members = spark.read.schema(ENTRY).parquet(log).join(state, "digest")
    differing = fresh_dir(spark, "differing")
    read = _logged_texts(folder, members) if named else _given_texts(docs, members, digest)
    _differing(read).write.mode("overwrite").parquet(differing)
    other = spark.read.parquet(differing)
    result = members.select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col("place") == F.col("keep_place")).alias("kept"), "digest", "place"
    )
    if other.isEmpty():
        return result.drop("place")

    # Equal digests of different texts: these documents are grouped by the texts themselves.
    order = F.coalesce("doc_id", F.lit(NO_ID))
    own = other.groupBy("digest", "whole").agg(
        F.max("doc_id").alias("own_id"), F.max_by("place", order).alias("own_place"), F.count("*").alias("own_size")
    )
    own = other.join(own, ["digest", "whole"]).select("place", "own_id", "own_place", "own_size")
    fewer = other.groupBy("digest").agg(F.count("*").alias("fewer"))
    apart = F.col("own_size").isNotNull()
    return (
        result.join(own, "place", "left")
        .join(fewer, "digest", "left")
        .select(
            "doc_id",
            F.when(apart, F.col("own_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("own_size", F.col("group_size") - F.coalesce("fewer", F.lit(0))).alias("group_size"),
            F.when(apart, F.col("place") == F.col("own_place")).otherwise(F.col("kept")).alias("kept"),
            "digest",
        )
    )


def keep_one(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`copy_groups` keeps, one for each text."""
    # With the id, a short hash of the text is enough to name a row.
    keyed = docs.withColumn("_digest", F.xxhash64(sha256_of(F.coalesce("text", F.lit("")))))
    same_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    others = groups.where("NOT kept")
    left = drop_rows(keyed, others.where(~same_id).select("doc_id", F.xxhash64("digest").alias("_digest")))
    if not others.where(same_id).isEmpty():  # rows that repeat both id and text
        left = left.dropDuplicates(["doc_id", "_digest"])
    return left.drop("_digest")
