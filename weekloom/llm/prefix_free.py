"""Suffix sorting by prefix-free parsing (Boucher et al., 2019).

A *trigger* is a byte window with a low rolling hash. A *phrase* extends from one trigger to the end of the
next, so identical text is split into identical phrases regardless of position. The distinct phrases form the
*dictionary*, and the texts encoded as phrase sequences form the *parse*. No phrase suffix longer than a trigger
is a prefix of another, so text suffixes sort by their phrase suffix, with ties broken by the rest of the parse.
Only the dictionary and the parse are suffix-sorted, and both are small for repetitive text.
"""

import numpy as np

from weekloom.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

TRIGGER_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sliding_windows(data: np.ndarray, width: int, dtype_kind: str) -> np.ndarray:
    """Return a view with one element of NumPy kind `dtype_kind` per sliding window of `width` bytes."""
    return np.ndarray(
        max(len(data) - width + 1, 0), f"{dtype_kind}{width}", data, strides=(1,)
    )


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return the base-256 Karp-Rabin hash of each trigger-sized window, mixed so that the high bits are uniform."""
    return ~sliding_windows(data, TRIGGER_BYTES, "<u") * _HASH_MULTIPLIER


def _is_trigger(hashes: np.ndarray, modulus: int) -> np.ndarray:
    return hashes <= np.uint64((2**64 - 1) // modulus)


def parse(
    data: np.ndarray, offsets: np.ndarray, modulus: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each phrase's start, end and document index.

    Phrases are split at document boundaries and at triggers, which occur once per `modulus` windows on average.
    """
    triggers = np.flatnonzero(_is_trigger(rolling_hashes(data), modulus))
    text_ends = offsets[np.searchsorted(offsets, triggers, side="right")]
    starts = np.union1d(
        triggers[triggers + TRIGGER_BYTES <= text_ends], offsets[offsets < len(data)]
    )
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.r_[starts[1:], len(data)][: len(starts)] + TRIGGER_BYTES,
        offsets[doc_indices + 1],
    )
    return starts, ends, doc_indices


def find_complete_phrases(
    data: np.ndarray, offsets: np.ndarray, modulus: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrases from `parse` with a trigger at both ends, which parse identically in any context."""
    starts, ends, doc_indices = parse(data, offsets, modulus)
    non_final_indices = np.flatnonzero(doc_indices[:-1] == doc_indices[1:])
    prefixes = sliding_windows(data, TRIGGER_BYTES, "<u")[
        starts[non_final_indices]
    ].view(np.uint8)
    complete_indices = non_final_indices[
        _is_trigger(rolling_hashes(prefixes)[::TRIGGER_BYTES], modulus)
    ]
    return (
        starts[complete_indices],
        ends[complete_indices],
        doc_indices[complete_indices],
    )


def _run_start_indices(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(
        np.arange(len(values)) * np.r_[True, values[1:] != values[:-1]]
    )


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of multiple strings by prefix doubling. Equal suffixes share the lowest rank."""
    size = len(symbols)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.r_[symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    keys = np.zeros(size, np.int64)
    for i in range(prefix_length):
        keys = keys << symbol_bits | padded[i : i + size]
    excess_bits = symbol_bits * np.maximum(prefix_length - suffix_lengths, 0)
    keys = keys >> excess_bits << excess_bits

    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        prev_ranks = ranks[tied]
        ranks[tied] = (
            prev_ranks + _run_start_indices(keys) - _run_start_indices(prev_ranks)
        )
        equals_next = keys[1:] == keys[:-1]
        tied = tied[
            (np.r_[False, equals_next] | np.r_[equals_next, False])
            & (suffix_lengths[tied] >= prefix_length)
        ]
        secondary_ranks = (suffix_lengths[tied] > prefix_length) * (
            ranks.take(tied + prefix_length, mode="clip") + 1
        )
        keys = ranks[tied] * (size + 1) + secondary_ranks
        prefix_length *= 2
    return ranks


def sort_by_suffix(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, modulus: int
) -> np.ndarray:
    """Sort `positions` by the suffix starting at each one. Suffixes end at document boundaries."""
    starts, ends, doc_indices = parse(data, offsets, modulus)
    phrases = to_binary_array(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    dictionary, dictionary_offsets = to_bytes_and_offsets(phrases.dictionary)
    dictionary_ranks = suffix_ranks(dictionary, dictionary_offsets)
    entry_starts = dictionary_offsets[phrases.indices.to_numpy()]

    parse_ranks = suffix_ranks(
        dictionary_ranks[entry_starts],
        np.searchsorted(doc_indices, np.arange(len(offsets))),
    )
    next_ranks = np.r_[(parse_ranks[1:] + 1) * (doc_indices[1:] == doc_indices[:-1]), 0]

    phrase_idx = np.searchsorted(starts, positions, side="right") - 1
    keys = (
        dictionary_ranks[entry_starts[phrase_idx] + positions - starts[phrase_idx]]
        * (len(starts) + 1)
        + next_ranks[phrase_idx]
    )
    return positions[np.argsort(keys)]


def repeated_start_mask(
    data: np.ndarray, offsets: np.ndarray, length: int, modulus: int
) -> np.ndarray:
    """Return a mask of positions whose next `length` bytes lie within one document and also occur elsewhere.

    Equal substrings are adjacent in suffix order, so only adjacent pairs are compared byte by byte.
    """
    positions = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
    )
    order = sort_by_suffix(data, offsets, positions, modulus)
    trailing_bytes = sliding_windows(data, TRIGGER_BYTES, "<u")[
        order + length - TRIGGER_BYTES
    ]
    candidates = np.flatnonzero(trailing_bytes[1:] == trailing_bytes[:-1])
    substrings = sliding_windows(data, length, "V")
    is_repeated = np.zeros(len(data), bool)
    for chunk in np.array_split(candidates, 1 + (len(candidates) * length >> 22)):
        matches = chunk[substrings[order[chunk]] == substrings[order[chunk + 1]]]
        is_repeated[order[matches]] = is_repeated[order[matches + 1]] = True
    return is_repeated
