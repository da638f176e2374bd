"""Detect and collapse periodic runs of words, such as repetition loops in generated or badly scraped text.

A *run* is a maximal span of words, at least two periods long, in which words one period apart are identical.
Short periods are detected by comparing the text with itself at each lag. Longer periods are detected one scale at
a time: a window no longer than the period recurs one period later, and so does its minimizer (its smallest word
n-gram). Two equal minimizers whose distance falls within the scale form a seed, which is extended in both
directions. N-grams get exact IDs rather than hashes, so there are no false negatives or false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekloom.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    make_sliced_udf,
    make_struct_array,
)
from weekloom.llm.documents import text_or_empty

# Shortest period detected with minimizers. Must be a power of two; shorter periods are scanned directly.
_INITIAL_SCALE = 16
# An odd multiplier permutes the 32-bit integers and maps 0 to 0, giving the n-grams a pseudorandom order.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Small slices keep the n-gram tables for all scales in the CPU cache.
_SLICE_BYTES = 1 << 19

_RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"
_RESULT_SCHEMA = (
    f"struct<n_words: long, n_dropped: long, runs: {_RUNS_SCHEMA}, text: string>"
)


def _label_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Assign a distinct positive ID to each duplicated key, and 0 to keys that occur only once."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return (
        np.where(np.bincount(codes)[codes] > 1, codes + 1, 0).astype(np.uint32)
        * _HASH_MULTIPLIER
    )


def _build_ngram_tables(word_ids: np.ndarray) -> dict[int, np.ndarray]:
    """Map n = 1, 2, 4, ... to the n-gram ID at each position, stopping once no n-gram repeats."""
    tables, size, ngram_ids = {}, 1, word_ids
    while ngram_ids.any():
        tables[size] = prev_ids = ngram_ids
        positions = np.flatnonzero((prev_ids[:-size] > 0) & (prev_ids[size:] > 0))
        ngram_ids = np.zeros_like(prev_ids)
        ngram_ids[positions] = _label_duplicate_keys(
            prev_ids[positions].astype(np.uint64) << 32 | prev_ids[positions + size]
        )
        size *= 2
    return tables


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _find_minimizers(ngram_ids: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the minimum ID, including ties, in every `window` consecutive repeated n-grams."""
    starts, ends = _find_true_runs(ngram_ids > 0)
    fits_window = ends - starts >= window
    # Keep the trailing 0 of each span as a sentinel so that no window crosses into the next span.
    positions = concat_ranges(starts[fits_window], (ends - starts + 1)[fits_window])
    values = ngram_ids[positions]
    minima = values.copy()
    steps = [1 << bit for bit in range(window.bit_length() - 1)]
    for step in steps:
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
    for step in steps:
        minima[step:] = np.maximum(minima[step:], minima[:-step])
    return positions[(minima == values) & (values > 0)]


def _find_seed_pairs(ngram_ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of positions with equal minimizers at a distance in [2 * size, 4 * size).

    Within a run of a much shorter period, a minimizer recurs in a dense chain, and pairing all members of two chains
    would be quadratic. From its third member on, a chain advances by the n-gram's own period, so two such members
    extend to the same span as their predecessors. Only pairs involving one of a chain's first two members are needed.
    """
    positions = _find_minimizers(ngram_ids, size)
    keys = np.sort(
        ngram_ids[positions].astype(np.uint64) << 32 | positions.astype(np.uint64)
    )
    is_close = np.diff(keys) <= size // 2
    is_chain_tail = np.r_[False, False, is_close[1:] & is_close[:-1]][: len(keys)]

    def find_pairs(left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
        start, end = (
            np.searchsorted(right_keys, left_keys + factor * size) for factor in (2, 4)
        )
        return np.stack(
            [
                np.repeat(left_keys, end - start),
                right_keys[concat_ranges(start, end - start)],
            ]
        )

    pairs = np.hstack(
        [
            find_pairs(keys[~is_chain_tail], keys),
            find_pairs(keys[is_chain_tail], keys[~is_chain_tail]),
        ]
    )
    return tuple((pairs & 0xFFFFFFFF).astype(np.int64))


def _extend_seeds(
    tables: dict[int, np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Extend each seed in both directions by n-grams of decreasing size and return (start, end, period)."""
    period = right - left
    start = left.copy()
    end = left.copy()
    for size, ngram_ids in reversed(tables.items()):
        end += size * (
            (ngram_ids[end] > 0) & (ngram_ids[end] == ngram_ids[end + period])
        )
        prev_pos = np.maximum(start - size, 0)
        start -= size * (
            (ngram_ids[prev_pos] > 0)
            & (ngram_ids[prev_pos] == ngram_ids[prev_pos + period])
        )
    return np.stack([start, end + period, period])


def _find_candidate_runs(word_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield (start, end, period) arrays of maximal periodic spans, including every span at least two periods long."""
    for lag in range(1, _INITIAL_SCALE):
        starts, ends = _find_true_runs(
            (word_ids[lag:] == word_ids[:-lag]) & (word_ids[lag:] > 0)
        )
        yield np.stack([starts, ends + lag, np.full(len(starts), lag)])
    tables = _build_ngram_tables(word_ids)
    for size, ngram_ids in tables.items():
        if 2 * size >= _INITIAL_SCALE:
            yield _extend_seeds(tables, *_find_seed_pairs(ngram_ids, size))


def _find_periodic_runs(
    codes: np.ndarray, doc_indices: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and smallest period of each run in a batch of texts, sorted by start, then period."""
    # Surround each text with a 0 sentinel, which never matches.
    positions = np.arange(len(codes)) + doc_indices + 1
    word_ids = np.zeros(positions.max(initial=0) + 2, np.uint32)
    word_ids[positions] = _label_duplicate_keys(doc_indices << 32 | codes)
    start, end, period = np.hstack(
        [
            runs[:, runs[1] - runs[0] >= np.maximum(min_words, 2 * runs[2])]
            for runs in _find_candidate_runs(word_ids)
        ]
    )
    # Multiples of a run's period produce the same span, so deduplicate and keep the smallest period.
    order = np.lexsort((period, end, start))
    run_indices = order[find_run_starts(start[order] << 32 | end[order])]
    run_indices = run_indices[np.lexsort((period[run_indices], start[run_indices]))]
    return (
        np.searchsorted(positions, start[run_indices]),
        (end - start)[run_indices],
        period[run_indices],
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _collapse_runs(texts: pa.Array, min_words: int) -> pa.Array:
    data, offsets = to_bytes_and_offsets(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.r_[False, in_word] & np.r_[in_word, False]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    codes = (
        to_binary_array(data[in_word], lengths_to_offsets(word_ends - word_starts))
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_word_offsets = np.searchsorted(word_starts, offsets)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(doc_word_offsets))

    start, length, period = _find_periodic_runs(codes, doc_indices, min_words)
    is_dropped = _coverage_mask(start + period, start + length, len(codes))
    first, end = _find_true_runs(is_dropped)
    drop_starts = word_ends[first - 1]
    drop_lengths = word_ends[end - 1] - word_ends[first - 1]
    output_offsets = (
        offsets
        - lengths_to_offsets(drop_lengths)[np.searchsorted(drop_starts, offsets)]
    )
    runs = make_struct_array(
        start=start - doc_word_offsets[doc_indices[start]], length=length, period=period
    )
    return make_struct_array(
        n_words=np.diff(doc_word_offsets),
        n_dropped=np.bincount(doc_indices[is_dropped], minlength=len(texts)),
        runs=make_list_array(doc_indices[start], len(texts), runs),
        text=to_binary_array(
            np.delete(data, concat_ranges(drop_starts, drop_lengths)), output_offsets
        ).cast(pa.string()),
    )


def collapse_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Collapse runs of at least `min_words` words, returning doc_id, n_words, n_dropped, runs and text per row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is reported with its start,
    length and smallest period, sorted by start, then period; runs may overlap or nest. A word is dropped, along with
    its preceding whitespace, if it falls after the first period of any run containing it. Other text is unchanged.

    Null or empty text yields an empty string and no runs. Null IDs and duplicate rows are preserved, other columns
    are ignored, and empty input gives an empty result. No shuffle is required. Each text is processed in full by one
    task, taking O(n log² n) time for n words and at most a few hundred bytes of memory per word.
    """
    collapse_udf = make_sliced_udf(
        lambda texts: _collapse_runs(texts, min_words), _RESULT_SCHEMA, _SLICE_BYTES
    )
    return docs.select(
        "doc_id", collapse_udf(text_or_empty()).alias("collapsed")
    ).select("doc_id", "collapsed.*")
