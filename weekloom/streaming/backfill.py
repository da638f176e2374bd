"""Backfill a streaming job from a table of historical data."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.streaming.base import StreamJob


def deliver_parquet(rows: DataFrame, inbox: str) -> None:
    rows.write.mode("append").parquet(inbox)


def _split_by_arrival_order(history_df: DataFrame, num_batches: int) -> list[DataFrame]:
    row_index = F.col("_metadata.row_index")
    max_file_rows = (
        history_df.select(row_index.alias("arrival")).agg(F.max("arrival")).first()[0]
        or 0
    ) + 1
    bounds = [max_file_rows * i // num_batches for i in range(num_batches + 1)]
    return [
        history_df.filter((row_index >= start) & (row_index < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def backfill(
    job: StreamJob,
    history_df: DataFrame,
    inbox: str,
    num_batches: int = 3,
    deliver: Callable[[DataFrame, str], None] = deliver_parquet,
) -> DataFrame:
    """Replay all rows of a Parquet table through `job` in their recorded order, and return its result.

    The rows are written to `inbox` in batches. For each batch, the job resumes from its checkpoint and
    stops once it has caught up, as it does in a scheduled run.
    """
    for batch_df in _split_by_arrival_order(history_df, num_batches):
        deliver(batch_df, inbox)
        job.watch(inbox).awaitTermination()
    return job.result()


def backfill_streams(
    job: StreamJob, sources: Mapping[str, DataFrame], inbox: str, num_batches: int = 3
) -> DataFrame:
    """Backfill a job with multiple input streams, writing each source to the `inbox` subfolder of the same name."""
    for batches in zip(
        *[
            _split_by_arrival_order(history_df, num_batches)
            for history_df in sources.values()
        ]
    ):
        for name, batch_df in zip(sources, batches):
            deliver_parquet(batch_df, f"{inbox}/{name}")
        job.watch(inbox).awaitTermination()
    return job.result()
