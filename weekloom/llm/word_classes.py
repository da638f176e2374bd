"""Distributed exchange clustering: word classes that maximise the likelihood of a class bigram model.

The items being clustered are *units*, identified by integer IDs. Unit 0 marks the end of a text and is the only
member of class 0. Bigram counts stay distributed, with one row of neighbours per unit. Each pass reassigns a subset
of the units using the class counts from the previous pass, so the result does not depend on partitioning.
Only the class assignment is sent to every task: one byte per unit for up to 128 classes.
`joined_classes` performs the same exchanges when the assignment is too large to broadcast.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekloom.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    find_run_starts,
    slice_by_size,
    split_batches,
    sum_batch_counts,
)

# Bigram counts are shuffled as compressed arrays, one per task and block of units, not as a row per bigram.
_MIN_BLOCKS = 1024
_UNITS_PER_BLOCK = 4096
# Each task sorts and compresses its blocks in this many groups to reduce peak memory.
_BLOCK_GROUPS = 4
MAX_PENDING_ENTRIES = 2_000_000
_CELLS_PER_SLICE = 1 << 18
_ENTRIES_IN_CACHE = 1 << 16
# Successor and predecessor IDs share one 31-bit range.
_MAX_UNITS = 1 << 30

# Yields, for each slice of a batch: unit IDs, their current classes, successor and predecessor counts per class
# (excluding self-loops), and self-loop counts.
ContextFn = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, ...]]]


def sum_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at `starts` and pack each segment into one binary value."""
    return to_binary_array(
        values.view(np.uint8), np.r_[starts, len(values)] * values.itemsize
    ).cast(pa.binary())


def unpack_binary(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Unpack the output of `pack_binary` into a flat array."""
    return to_bytes_and_offsets(packed)[0].view(dtype)


def _compress_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress sorted keys and their counts with delta encoding, byte shuffling and zstd.

    Key deltas and counts are small, so their high bytes form runs of zeros.
    """
    values = np.stack([keys, counts], dtype=np.int64)
    values[0, 1:] -= keys[:-1]
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.copy().ravel(), "zstd", asbytes=True
    )


def _decompress_counts(
    compressed: pa.Buffer, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode `size` keys and their counts from the output of `_compress_counts`."""
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 16 * size, "zstd"), np.uint8
    ).reshape(8, -1)
    deltas, counts = byte_planes.T.copy().view(np.int64).reshape(2, size)
    return np.cumsum(deltas), counts


def choose_block_count(spark: SparkSession, num_units: int) -> int:
    """Choose enough blocks to fill all shuffle partitions and limit how many units a task merges at once."""
    return max(
        _MIN_BLOCKS,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_units // _UNITS_PER_BLOCK,
    )


def encode_count_blocks(
    keys: np.ndarray, counts: np.ndarray, block_ids: np.ndarray
) -> pa.RecordBatch:
    """Encode keys and their counts as one compressed row per block. `keys` must be distinct and non-empty."""
    block_ids = block_ids.astype(np.min_scalar_type(block_ids.max()))
    order = np.argsort(keys)
    order = order[np.argsort(block_ids[order], kind="stable")]
    starts = find_run_starts(block_ids[order])
    entries = [
        _compress_counts(keys[indices], counts[indices])
        for indices in np.split(order, starts[1:])
    ]
    sizes = np.diff(starts, append=len(keys))
    return pa.record_batch(
        {
            "block": block_ids[order[starts]].astype(np.int32),
            "entries": entries,
            "size": sizes,
        }
    )


def aggregate_count_blocks(
    df: DataFrame,
    count_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    key_stride: int,
) -> DataFrame:
    """Aggregate partial counts into one row per unit and block.

    `count_fn` must yield batches from `encode_count_blocks`, keyed by unit * `key_stride` + neighbour.
    """

    def merge_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].tolist(), batch["entries"], batch["size"])
        )
        for _, block_rows in groupby(rows, itemgetter(0)):
            keys, counts, num_pending = [], [], 0
            for _, entries, size in block_rows:
                row_keys, row_counts = _decompress_counts(
                    entries.as_buffer(), size.as_py()
                )
                keys.append(row_keys)
                counts.append(row_counts)
                num_pending += len(keys[-1])
                if num_pending >= MAX_PENDING_ENTRIES:
                    keys, counts, num_pending = (
                        *([merged] for merged in sum_by_key(keys, counts)),
                        0,
                    )
            keys, counts = sum_by_key(keys, counts)
            unit_ids, neighbours = (
                part.astype(np.int32) for part in np.divmod(keys, key_stride)
            )
            starts = find_run_starts(unit_ids)
            yield pa.record_batch(
                {
                    "unit": unit_ids[starts],
                    "neighbours": pack_binary(neighbours, starts),
                    "counts": pack_binary(counts, starts),
                }
            )

    partial_counts = df.mapInArrow(count_fn, "block int, entries binary, size long")
    by_block = partial_counts.repartition("block").sortWithinPartitions("block")
    return by_block.mapInArrow(
        merge_blocks, "unit int, neighbours binary, counts binary"
    )


def _flush_bigrams(
    pending: list[np.ndarray], num_units: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drain `pending` and return the left unit, right unit and count of each distinct bigram.

    Buffered bigrams are encoded as left * `num_units` + right.
    """
    pairs = np.concatenate(pending)
    pending.clear()
    pairs.sort()
    starts = find_run_starts(pairs)
    left, right, counts = np.empty((3, len(starts)), np.int32)
    np.subtract(starts[1:], starts[:-1], out=counts[:-1])
    counts[-1] = len(pairs) - starts[-1]
    np.divmod(pairs[starts], num_units, out=(left, right))
    return left, right, counts


def build_neighbour_table(
    texts: DataFrame,
    extract_units: Callable[[pa.RecordBatch], np.ndarray],
    num_units: int,
    units_per_row: int,
) -> DataFrame:
    """Count all bigrams and return each unit's packed neighbours and counts.

    `extract_units` returns a batch's unit IDs in order, with each text terminated by unit 0.
    Input batches are split by the size of the binary `path` column.
    A successor v is encoded as v, and a predecessor v as `num_units` + v.
    Each successive range of `units_per_row` neighbour IDs goes to the next block, and therefore to a separate row.
    """
    if num_units > _MAX_UNITS:
        raise ValueError(
            f"at most {_MAX_UNITS} units can be clustered, not {num_units}"
        )
    num_blocks = choose_block_count(texts.sparkSession, num_units)

    def assign_blocks(unit: np.ndarray, neighbour: np.ndarray) -> np.ndarray:
        return (
            (unit + neighbour // min(units_per_row, num_units)) % num_blocks
        ).astype(np.min_scalar_type(num_blocks))

    def flush(pending: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        left, right, counts = _flush_bigrams(pending, num_units)
        fwd_blocks = assign_blocks(left, right)
        bwd_blocks = assign_blocks(right, left)
        for group in range(_BLOCK_GROUPS):
            fwd, bwd = (
                np.flatnonzero(block_ids % _BLOCK_GROUPS == group)
                for block_ids in (fwd_blocks, bwd_blocks)
            )
            if len(fwd) or len(bwd):
                keys = (
                    np.r_[left[fwd], right[bwd]] * np.int64(2 * num_units)
                    + np.r_[right[fwd], left[bwd] + num_units]
                )
                yield encode_count_blocks(
                    keys,
                    counts[np.r_[fwd, bwd]],
                    np.r_[fwd_blocks[fwd], bwd_blocks[bwd]],
                )

    def count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_batches(batches, "path"):
            sequence = extract_units(batch).astype(np.int64)
            pending.append(np.roll(sequence, 1) * num_units + sequence)
            if sum(map(len, pending)) >= MAX_PENDING_ENTRIES:
                yield from flush(pending)
        if pending:
            yield from flush(pending)

    return aggregate_count_blocks(texts, count_bigrams, 2 * num_units)


def iter_unpacked_slices(
    batch: pa.RecordBatch, cells_per_row: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Unpack a batch of `aggregate_count_blocks` output one slice at a time.

    Yields the row slice and, for each entry, its row index within the slice, its neighbour and its count.
    """
    lengths = pc.binary_length(batch["neighbours"]).to_numpy() // 4
    for rows in slice_by_size(lengths + cells_per_row, _CELLS_PER_SLICE):
        row_indices = np.repeat(np.arange(rows.stop - rows.start), lengths[rows])
        yield rows, row_indices, unpack_binary(
            batch["neighbours"][rows], np.int32
        ), unpack_binary(batch["counts"][rows], np.int64)


def _context_cell_indices(classes: np.ndarray, size: int) -> np.ndarray:
    """Map each neighbour ID to a context cell: its class for a successor, or class + `size` for a predecessor."""
    return np.concatenate(
        [classes.astype(np.min_scalar_type(2 * size)) + offset for offset in (0, size)]
    )


def _iter_contexts(
    classes: np.ndarray, size: int, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the contexts (see `ContextFn`) for a batch of `build_neighbour_table` output."""
    cell_lookup = _context_cell_indices(classes, size)
    for rows, row_indices, neighbours, counts in iter_unpacked_slices(batch, 2 * size):
        unit_ids = batch["unit"][rows].to_numpy()
        cells = row_indices * (2 * size)
        cells += cell_lookup.take(neighbours)
        context = np.bincount(cells, counts, len(unit_ids) * 2 * size).reshape(
            -1, 2, size
        )
        loop_indices = np.flatnonzero(neighbours == unit_ids.take(row_indices))
        self_loops = np.bincount(
            row_indices[loop_indices], counts[loop_indices], len(unit_ids)
        )
        context[np.arange(len(unit_ids)), :, classes[unit_ids]] -= self_loops[:, None]
        yield unit_ids, classes[unit_ids], context[:, 0], context[:, 1], self_loops


def _count_class_bigrams(
    neighbours: DataFrame, classes: np.ndarray, size: int
) -> np.ndarray:
    """Return the class bigram matrix, where entry (i, j) counts how often class j follows class i."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        cell_lookup = _context_cell_indices(classes, size)
        totals = np.zeros(size * 2 * size)
        lengths = pc.binary_length(batch["neighbours"]).to_numpy() // 4
        for rows in slice_by_size(lengths, _ENTRIES_IN_CACHE):
            cells = np.repeat(
                classes[batch["unit"][rows].to_numpy()] * np.int64(2 * size),
                lengths[rows],
            )
            cells += cell_lookup.take(
                unpack_binary(batch["neighbours"][rows], np.int32)
            )
            totals += np.bincount(
                cells, unpack_binary(batch["counts"][rows], np.int64), len(totals)
            )
        return totals.reshape(size, 2, size)[:, 0].astype(np.int64)

    return sum_batch_counts(neighbours, count_batch, (size, size))


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return float(_x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum())


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def exchange_gains(
    bigrams: np.ndarray,
    current_class: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the `log_likelihood` gain from adding a unit to each class, after removing it from `current_class`.

    The arguments after `bigrams` describe either one unit or several stacked along the first axis.
    """
    shape = outgoing.shape
    bigrams = bigrams.astype(np.float64)
    (current_class, self_loops), (outgoing, incoming) = np.atleast_1d(
        current_class, self_loops
    ), np.atleast_2d(outgoing, incoming)
    current_idx = np.arange(len(current_class)), current_class
    # Removing a unit changes only the row and column of its class.
    row = bigrams[current_class] - outgoing
    column = bigrams.T[current_class] - incoming
    diag = np.tile(bigrams.diagonal(), (len(current_class), 1))
    row[current_idx] = column[current_idx] = diag[current_idx] = (
        row[current_idx] - incoming[current_idx] - self_loops
    )

    gains = np.zeros(outgoing.shape)
    current_gains = np.zeros(len(current_class))
    for increments, cells, same_axis, cross_axis in (
        (outgoing, bigrams.T, row, column),
        (incoming, bigrams, column, row),
    ):
        for neighbour_class, is_adjacent in enumerate((increments > 0).T.copy()):
            units = np.flatnonzero(is_adjacent)
            counts = increments[units, neighbour_class]
            is_same_class = current_class[units] == neighbour_class
            # Most units are rare and share the same few counts, so evaluate each distinct count once.
            distinct, inverse = np.unique(counts, return_inverse=True)
            deltas = _x_log_x_delta(cells[neighbour_class], distinct[:, None]).take(
                inverse, axis=0
            )
            deltas[is_same_class] = _x_log_x_delta(
                cross_axis[units[is_same_class]], counts[is_same_class, None]
            )
            gains[units] += deltas
            current_gains[units] += _x_log_x_delta(
                same_axis[units, neighbour_class], counts
            )
    gains[current_idx] = current_gains

    # Correct the diagonal cells: they receive both directions at once, but the loop scored each separately.
    overlap = np.nonzero((outgoing > 0) & (incoming > 0) | (self_loops[:, None] > 0))
    joint_delta = _x_log_x_delta(
        diag[overlap], outgoing[overlap] + incoming[overlap] + self_loops[overlap[0]]
    )
    gains[overlap] += (
        joint_delta
        - _x_log_x_delta(diag[overlap], outgoing[overlap])
        - _x_log_x_delta(diag[overlap], incoming[overlap])
    )

    class_totals = bigrams.sum(axis=1)
    unit_totals = outgoing.sum(axis=1) + self_loops
    distinct, inverse = np.unique(unit_totals, return_inverse=True)
    unigram_deltas = _x_log_x_delta(class_totals, distinct[:, None])[inverse]
    unigram_deltas[current_idx] = _x_log_x_delta(
        class_totals[current_class] - unit_totals, unit_totals
    )
    return (gains - 2 * unigram_deltas).reshape(shape)


def find_best_exchanges(
    neighbours: DataFrame,
    context_fn: ContextFn,
    bigrams: np.ndarray,
    step: int,
    num_groups: int,
) -> DataFrame:
    """Return a (unit, best) row for each unit in this step's group whose best class differs from its current one."""

    def select_best_classes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit_ids, current, *context in context_fn(batch):
                best = 1 + exchange_gains(bigrams, current, *context)[:, 1:].argmax(
                    axis=1
                )
                yield pa.record_batch(
                    {
                        "unit": unit_ids[best != current],
                        "best": best[best != current].astype(np.int32),
                    }
                )

    candidates = neighbours.filter(
        (F.col("unit") > 0) & (F.col("unit") % num_groups == step % num_groups)
    )
    return candidates.mapInArrow(select_best_classes, "unit int, best int")


def cluster_units(
    neighbours: DataFrame, num_units: int, size: int, sweeps: int, num_groups: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster units into `size` classes and return the most likely assignment found and its class bigram counts.

    Each unit can move once per sweep. Units are updated in `num_groups` alternating groups, because updating them
    all at once would oscillate. `neighbours` must have a single row per unit, and the class assignment must be
    small enough to send to every task.
    """
    classes = np.r_[0, 1 + np.arange(num_units - 1) % (size - 1)].astype(
        np.min_scalar_type(-size)
    )
    bigrams = _count_class_bigrams(neighbours, classes, size)
    best = classes, bigrams
    for step in range(sweeps * num_groups):
        moves = find_best_exchanges(
            neighbours,
            partial(_iter_contexts, classes, size),
            bigrams,
            step,
            num_groups,
        ).toArrow()
        classes = classes.copy()
        classes[moves["unit"].to_numpy()] = moves["best"].to_numpy()
        bigrams = _count_class_bigrams(neighbours, classes, size)
        if log_likelihood(bigrams) > log_likelihood(best[1]):
            best = classes, bigrams
    return best
