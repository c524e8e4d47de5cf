"""The electronic-table feed as a stream: typed cards and bets, and a quarantine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.model import FEED_BET_TOPIC, FEED_CARD_TOPIC
from pitboss.session import ship_package
from pitboss.sources import feed as FD

MESSAGE = "kind string, id long, table_id long, seq long, shard long, pos long, received_us long"
ACCEPTED = ["kind", "id", "table_id", "seq", "shard", "pos"]


def _first_received(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the messages of one partition, the earliest ``(received_us, shard, pos)`` of each id."""
    parts = list(batches)
    if not parts:
        return
    rows = pa.Table.from_batches(parts).sort_by([(name, "ascending") for name in ("kind", "id", "received_us", "shard", "pos")])
    ids, kinds = rows["id"].to_numpy(), rows["kind"].to_numpy()
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (ids[1:] != ids[:-1]) | (kinds[1:] != kinds[:-1])
    yield from rows.filter(pa.array(first)).to_batches()


def accepted_stream(feed: DataFrame) -> DataFrame:
    """Accepted card and bet messages of a streamed feed, one per card seq or wager id.

    Of the messages of a micro-batch the first received counts.  A later micro-batch never
    wins, because the feed is read in order of receipt, so the state is just the ids seen.
    """
    ship_package(feed.sparkSession)
    classified = FD.classify(feed).where(F.col("reason").isNull())
    kind = F.when(F.col("topic") == F.lit(FEED_CARD_TOPIC), F.lit("card")).when(
        F.col("topic") == F.lit(FEED_BET_TOPIC), F.lit("bet")
    )
    ident = F.when(F.col("topic") == F.lit(FEED_CARD_TOPIC), F.col("seq")).otherwise(F.col("wager_id"))
    rows = classified.select(
        kind.alias("kind"),
        ident.alias("id"),
        "table_id",
        "seq",
        "shard",
        "pos",
        F.unix_micros("received_at").alias("received_us"),
    )
    first = rows.repartition("kind", "id").mapInArrow(_first_received, MESSAGE)
    return first.dropDuplicates(["kind", "id"]).select(*ACCEPTED)


def quarantine_stream(feed: DataFrame) -> DataFrame:
    """Unusable messages of a streamed feed, once per (shard, pos), with their reason."""
    bad = FD.classify(feed).where(F.col("reason").isNotNull())
    return bad.select("shard", "pos", "topic", "reason", "payload").dropDuplicates(["shard", "pos"])
