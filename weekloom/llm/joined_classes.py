"""Exchange clustering for when the class assignments are too large to fit in a task's memory.

Assignments are kept in a DataFrame. Each step joins them to the output of `build_neighbour_table` to propagate each
unit's class to its neighbours. The result is aggregated to at most two counts per unit and class, first within tasks
and then across them, so words with very many neighbours do not cause skew. The moves, and therefore the classes,
match those of `cluster_units`, at the cost of a shuffle per step.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.llm.batches import sum_batch_counts
from weekloom.llm.word_classes import (
    MAX_PENDING_ENTRIES,
    aggregate_count_blocks,
    choose_block_count,
    find_best_exchanges,
    encode_count_blocks,
    log_likelihood,
    sum_by_key,
    iter_unpacked_slices,
)
from weekloom.sources.scratch import materialize, materialize_and_cleanup

# Sections of a context row, each with one count per class. _LOOPS has an entry only for the unit's own class.
_AFTER, _BEFORE, _LOOPS = _PARTS = range(3)


def _join_neighbour_classes(
    neighbours: DataFrame, assignments: DataFrame, num_units: int, size: int
) -> DataFrame:
    """Return one row of neighbour counts by class per observed unit, in the `build_neighbour_table` layout."""
    width = len(_PARTS) * size
    num_blocks = choose_block_count(neighbours.sparkSession, num_units)

    def combine_counts(
        keys: list[np.ndarray], counts: list[np.ndarray]
    ) -> pa.RecordBatch:
        keys, counts = sum_by_key(keys, counts)
        return encode_count_blocks(keys, counts, keys // width % num_blocks)

    def emit_class_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for batch in batches:
            for rows, row_indices, entries, frequencies in iter_unpacked_slices(
                batch, 1
            ):
                sources, classes = (
                    batch[name][rows].to_numpy().astype(np.int64)
                    for name in ("unit", "own")
                )
                is_predecessor, targets = np.divmod(entries.astype(np.int64), num_units)
                is_loop = targets == sources[row_indices]
                part = np.where(
                    is_loop, _LOOPS, np.where(is_predecessor, _AFTER, _BEFORE)
                )
                keys += [
                    targets * width + part * size + classes[row_indices],
                    sources * width + _LOOPS * size + classes,
                ]
                # A self-loop is listed as both a successor and a predecessor, so count it only once.
                counts += [
                    np.where(is_loop & is_predecessor, 0, frequencies),
                    np.zeros_like(classes),
                ]
                if sum(map(len, keys)) >= MAX_PENDING_ENTRIES:
                    yield combine_counts(keys, counts)
                    keys, counts = [], []
        if keys:
            yield combine_counts(keys, counts)

    return aggregate_count_blocks(
        neighbours.join(assignments, "unit"), emit_class_counts, width
    )


def _iter_contexts(
    size: int, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Unpack `_join_neighbour_classes` rows into context arrays. With `size` bound, this is a `ContextFn`."""
    for rows, row_indices, cells, counts in iter_unpacked_slices(
        batch, len(_PARTS) * size
    ):
        units, (parts, classes) = batch["unit"][rows].to_numpy(), np.divmod(cells, size)
        context = np.zeros((len(units), len(_PARTS), size))
        context[row_indices, parts, classes] = counts
        yield units, classes[parts == _LOOPS], context[:, _AFTER], context[
            :, _BEFORE
        ], context[:, _LOOPS].sum(axis=1)


def _count_class_bigrams(contexts: DataFrame, size: int) -> np.ndarray:
    """Return the matrix of class bigram counts, indexed by class and next class."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        bigrams = np.zeros((size, size))
        for _, classes, successor_counts, _, loop_counts in _iter_contexts(size, batch):
            rows, next_classes = np.nonzero(successor_counts)
            np.add.at(
                bigrams,
                (classes[rows], next_classes),
                successor_counts[rows, next_classes],
            )
            np.add.at(bigrams, (classes, classes), loop_counts)
        return bigrams.astype(np.int64)

    return sum_batch_counts(contexts, count_batch, (size, size))


def cluster_by_joins(
    neighbours: DataFrame,
    num_units: int,
    size: int,
    sweeps: int,
    steps_per_sweep: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster like `cluster_units`, keeping the assignments in a (unit, own) DataFrame.

    A unit may have multiple rows in `neighbours`.
    """
    spark = neighbours.sparkSession
    context_fn = partial(_iter_contexts, size)
    history = []

    def run_step(assignments: DataFrame, step: int) -> DataFrame:
        contexts = materialize(
            _join_neighbour_classes(neighbours, assignments, num_units, size)
        )
        bigrams = _count_class_bigrams(contexts, size)
        history.append((assignments, bigrams))
        moves = find_best_exchanges(
            contexts, context_fn, bigrams, step, steps_per_sweep
        )
        return assignments.join(moves, "unit", "left").select(
            "unit", F.coalesce("best", "own").alias("own")
        )

    assignments = spark.range(num_units).selectExpr(
        "int(id) AS unit", f"int(IF(id = 0, 0, 1 + (id - 1) % {size - 1})) AS own"
    )
    for step in range(sweeps * steps_per_sweep):
        assignments = materialize_and_cleanup(
            spark, partial(run_step, assignments, step)
        )
    history.append(
        (
            assignments,
            _count_class_bigrams(
                _join_neighbour_classes(neighbours, assignments, num_units, size), size
            ),
        )
    )
    return max(history, key=lambda state: log_likelihood(state[1]))
