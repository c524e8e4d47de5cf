"""Starting streams that append to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitboss.session import session_conf

# RocksDB state with changelog checkpointing: each micro-batch commits only the
# changes, snapshots are taken in the background.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_to_table(
    spark: SparkSession,
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: list[str] | None = None,
):
    """Append a stream to a Parquet table with a checkpoint; returns the started query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 seconds"}``); the default processes everything
    available and stops.  State is kept in RocksDB, which is set for the start of the
    query and restored afterwards.
    """
    with session_conf(spark, STREAM_SETTINGS):
        writer = (
            stream.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**(trigger or {"availableNow": True}))
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return writer.start(table_path)
