"""Base class for streaming jobs.

Late data must never be dropped, so a watermark could never evict any state. The jobs therefore
keep their state in stored tables instead of executor memory. Every write is labelled with its
micro-batch ID, which makes retries idempotent: a batch replayed after a failure skips the writes
it already committed and performs the rest.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from weekloom.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `output`."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def load(self, *tables: DataFrame) -> None:
        """Load the job's initial state, unless a previous run already did."""
        raise ValueError(f"{type(self).__name__} starts from nothing but its stream")

    def is_ready(self) -> bool:
        """Return whether any initial state the job requires has been loaded."""
        return True

    @abstractmethod
    def read(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        """Return a streaming DataFrame of the files arriving in the `inbox` folder."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored tables, passing `label` to every write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on any stream with the same schema as `read`.

        With a trigger `interval` such as "5 minutes", the job runs until stopped. Otherwise it processes
        all available data and terminates.
        """
        if not self.is_ready():
            raise FileNotFoundError(
                f"{type(self).__name__} needs data to start from, and {self.output} holds none"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.absorb(batch_df, f"batch-{batch_id}")

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.output}/_checkpoint").start()

    def watch(
        self,
        inbox: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query on the files arriving in the `inbox` folder."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return self.start(
            self.read(reader.option("maxFileAge", "36500d"), inbox), interval
        )
