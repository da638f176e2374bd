"""Utilities for passing texts and sorted rows to Python workers in size-bounded Arrow slices."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays use a few dozen times as much memory as the slice itself.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since the JVM and Python each hold several copies."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(2 * SLICE_BYTES))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices, each totalling at most `limit` plus the size of its first item."""
    ends = np.cumsum(sizes, dtype=np.int64)
    split_points = np.searchsorted(
        ends, np.arange(limit, ends[-1] if len(ends) else 0, limit), side="right"
    )
    return [
        slice(*bounds)
        for bounds in pairwise(np.unique([0, *split_points, len(sizes)]).tolist())
    ]


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_texts(batch[column]):
            yield batch[rows]


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to non-null texts in slices of about `limit` bytes."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[rows]) for texts in batches for rows in slice_texts(texts, limit)
        )

    return F.arrow_udf(apply, return_type)


def make_text_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` once per text, passing any extra columns as additional arguments."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        slices = (
            [column[rows].to_pylist() for column in columns]
            for rows in slice_texts(columns[0])
        )
        return pa.concat_arrays(
            [pa.array(list(map(func, *values)), arrow_type) for values in slices]
        )

    return F.arrow_udf(apply, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by `key` into batches of about `target_rows` rows, keeping each key in one batch."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        starts = find_run_starts(buffered[key].to_numpy())
        for groups in slice_by_size(np.diff(starts), target_rows):
            yield buffered[starts[groups.start] : starts[groups.stop]]
        buffered = buffered[starts[-1] :]
    if buffered is not None:
        yield buffered


def sum_batch_counts(
    df: DataFrame,
    count_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `count_func` to each batch of `df` and sum the results, which must be integer arrays of `shape`."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(count_func, batches), np.zeros(shape, np.int64)).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "count": total[cells]})

    sums = (
        df.mapInArrow(sum_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    result = np.zeros(shape, np.int64)
    result.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return result


class _PickledByValue:
    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once, even without this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all (start, length) pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets (see `lengths_to_offsets`)."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in the output of `to_bytes_and_offsets`, splitting on ASCII whitespace."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.r_[False, in_word] & np.r_[in_word, False]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_struct_array(**fields: Any) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(
    parent_indices: np.ndarray, num_lists: int, values: pa.Array
) -> pa.ListArray:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )
