"""Access to the logs of one floor folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitboss.session import tuning
from pitboss.sources.logs import read_log, stream_log


class Floor:
    """The logs under ``data_dir``, each read with its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.tuning = tuning(spark)

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_log(self.spark, name, self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
        """The log as arriving files: one file of its name, or the part files of a folder."""
        # A pattern that only the log's own name matches; Spark then takes files and folders.
        path = f"{self.data_dir}/{name}.parque[t]"
        return stream_log(self.spark, name, path, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)

    @property
    def dealt_cards(self) -> DataFrame:
        return self.read("dealt_cards")

    @property
    def wagers(self) -> DataFrame:
        return self.read("wagers")

    @property
    def wager_shoes(self) -> DataFrame:
        return self.read("wager_shoes")

    @property
    def floor_tables(self) -> DataFrame:
        return self.read("floor_tables")

    @property
    def feed_messages(self) -> DataFrame:
        return self.read("feed_messages")

    @property
    def player_updates(self) -> DataFrame:
        return self.read("player_updates")

    @property
    def case_reviews(self) -> DataFrame:
        return self.read("case_reviews")
