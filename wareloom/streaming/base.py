"""Base classes for streaming jobs, providing checkpointing and exactly-once appends and upserts."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wareloom import files
from wareloom.sinks.keyed_table import KeyedTable
from wareloom.sources.tables import scan_folders, stream_table
from wareloom.workspace import new_shared_path, scratch_scope

# Source name under which a job's tables record committed batch IDs.
STREAM = "stream"


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that reads the ``source`` table and stores its checkpoint and tables in ``folder``."""

    source: ClassVar[str]

    spark: SparkSession
    folder: str

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer, ready for the caller to set a trigger and start."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                self.apply_batch(batch_df, batch_id)

        return stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).foreachBatch(process_batch)

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. Must be idempotent, because batches can be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def run(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Process the data that has arrived since the last run and return the result.

        With a ``trigger_interval`` such as ``"1 minute"``, the job runs until it is stopped.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self.writer(stream_df).trigger(**trigger).start().awaitTermination()
        return self.read()

    @classmethod
    def run_on_folder(
        cls,
        spark: SparkSession,
        sf_dir: str,
        folder: str | None = None,
        trigger_interval: str | None = None,
    ) -> DataFrame:
        """Run the job on its source table in ``sf_dir``, writing to a new shared folder by default."""
        job = cls._for_source(
            spark, sf_dir, folder or new_shared_path(spark, cls.__name__)
        )
        return job.run(stream_table(spark, sf_dir, cls.source), trigger_interval)

    @classmethod
    def _for_source(cls, spark: SparkSession, sf_dir: str, folder: str) -> Self:
        """Create the job. Override this to load additional tables from the source folder."""
        return cls(spark, folder)


class AppendJob(StreamJob):
    """Appends each row to one of several outputs, partitioned as ``rows/batch=<id>/output=<name>``.

    Each batch is written to a staging folder and then renamed, so it commits atomically across all outputs.
    """

    schema: ClassVar[str]

    @abstractmethod
    def route(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to write, with an ``output`` column naming each row's destination."""

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{self.folder}/rows/batch={batch_id}"
        if not files.exists(self.spark, batch_path):
            with files.staging_folder(self.spark, f"{self.folder}/rows") as staging:
                self.route(batch_df).write.parquet(
                    f"{staging}/rows", partitionBy="output"
                )
                files.rename(self.spark, f"{staging}/rows", batch_path)

    def output(self, name: str) -> DataFrame:
        """Return the committed rows of the named output."""
        folders = [
            path for path in [f"{self.folder}/rows"] if files.exists(self.spark, path)
        ]
        df = scan_folders(self.spark, folders, f"{self.schema}, output string")
        return df.filter(F.col("output") == name).drop("output", "batch")


class UpsertJob(StreamJob):
    """Upserts each batch into keyed tables, which skip batches they have already committed.

    A job that derives its result from a state table updates that table last. A batch replayed after a restart
    then either sees the same state as before or has already been fully applied.
    """

    def _table(
        self, name: str, schema: str, keys: list[str], merge: Callable
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, merge)
