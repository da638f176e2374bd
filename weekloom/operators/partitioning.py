"""Partitioning, sorting and window helpers that avoid sending an unbounded number of rows to one task."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekloom.operators.joins import null_safe_join
from weekloom.sources.scratch import materialize


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition newly read data across all cores if it has only one or two splits, as with a small or gzipped file."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < min(parallelism, 3)
        else df
    )


def sort_in_runs(
    df: DataFrame, order_by: Sequence[str], run_bytes: int = 48 * 2**20
) -> DataFrame:
    """Sort each partition in independent runs of about `run_bytes` to avoid shuffling or spilling.

    Sorted runs are enough for Parquet to compress the rows well and skip most pages, regardless of partition size.
    """
    sort_keys = [(name, "ascending") for name in order_by]

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            buffered_bytes = first_batch.nbytes
            while (
                buffered_bytes < run_bytes
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                buffered_bytes += batch.nbytes
            yield from pa.Table.from_batches(buffer).combine_chunks().sort_by(
                sort_keys
            ).to_batches(10_000)

    return df.mapInArrow(sort_runs, df.schema)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``row_number``, globally or `within` each key, without moving a whole key to one task.

    Rows are range-partitioned, numbered within each partition and offset by the row counts of the
    preceding partitions. `order_by` must order the rows uniquely, so that numbering is deterministic
    across task retries.
    """
    sort_keys = [*within, *order_by]
    ordered = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_id": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition, so both the window and the broadcast are bounded.
    partition_stats = ordered.groupBy("_partition").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_partition"))
    offsets = partition_stats.select(
        "_partition", (cumulative_count - F.col("last_id")).alias("_shift")
    )
    result = ordered.join(F.broadcast(offsets), "_partition").withColumn(
        output_column, F.expr("_id + _shift")
    )
    if within:
        # Join each key's first row number back by key and partition, so skewed keys are split in the join too.
        partition_starts = result.groupBy(*within, "_partition").agg(
            F.min(output_column).alias("_start")
        )
        key_starts = partition_starts.withColumn(
            "_start", F.min("_start").over(Window.partitionBy(*within))
        )
        result = null_safe_join(result, key_starts, [*within, "_partition"]).withColumn(
            output_column, F.col(output_column) - F.col("_start") + 1
        )
    return result.select(*df.columns, output_column)


def with_running_sums(
    df: DataFrame,
    order_by: Column,
    within: Sequence[str],
    sum_columns: Mapping[str, str],
) -> DataFrame:
    """Add running sums `within` each key, without moving a whole key to one task.

    `sum_columns` maps output names to source columns. Rows are range-partitioned, summed within each partition and
    offset by the totals of the preceding partitions. Rows that tie in `order_by` get the same sums.
    """
    partition_keys = [*within, "_partition"]
    partitioned = materialize(
        df.repartitionByRange(*within, order_by).withColumn(
            "_partition", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_partition")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *[
            F.sum(F.sum(source)).over(preceding_window).alias(name)
            for name, source in sum_columns.items()
        ]
    )
    running_window = Window.partitionBy(*partition_keys).orderBy(order_by)
    local_sums = partitioned.withColumns(
        {
            name: F.sum(source).over(running_window)
            for name, source in sum_columns.items()
        }
    )
    return null_safe_join(
        local_sums,
        partitioned.groupBy(*partition_keys).agg(offsets.alias("_carried")),
        partition_keys,
    ).selectExpr(
        *df.columns,
        *[f"{name} + coalesce(_carried.{name}, 0) AS {name}" for name in sum_columns],
    )
