import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from weekloom.llm import queries
from weekloom.llm.encoding import vocabulary_path
from weekloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from weekloom.llm.packing_plan import (
    enumerate_packing_patterns,
    plan_sequences,
    solve_repeats,
)


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.PACKING_VOCABULARY)


def reference_pieces(rows, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            yield doc_id, start, len(ids), ids[start : start + 2048].tobytes()


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that it has no gaps and fits the context window."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    return [sum(length for _, length in spans) for spans in sequences.values()]


def test_patterns_fill_window_exactly():
    assert list(enumerate_packing_patterns(6, 3)) == [
        (6,),
        (5, 1),
        (4, 2),
        (4, 1, 1),
        (3, 3),
        (3, 2, 1),
        (2, 2, 2),
    ]


def test_solution_satisfies_kkt_conditions():
    histogram = np.r_[0, np.random.default_rng(1).integers(0, 1000, 32)]
    patterns = np.array(
        [
            pattern + (0,) * (3 - len(pattern))
            for pattern in enumerate_packing_patterns(32, 3)
        ]
    )
    repeats = solve_repeats(patterns, histogram)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=33) for pattern in patterns]
    )
    gradient = packing_matrix @ (np.arange(33) * (repeats @ packing_matrix - histogram))
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-3
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


def test_plans_are_near_optimal():
    @cache
    def min_new_sequences(counts, capacity):
        """Try every piece next, opening a new sequence if it exceeds the remaining capacity, and return the minimum."""
        choices = [
            (size, (*counts[:size], count - 1, *counts[size + 1 :]))
            for size, count in enumerate(counts)
            if count
        ]
        costs = (
            (size > capacity)
            + min_new_sequences(remaining, (capacity if size <= capacity else 8) - size)
            for size, remaining in choices
        )
        return min(costs, default=0)

    histograms = np.random.default_rng(3).integers(0, 4, (60, 9)) * [
        0,
        1,
        1,
        1,
        1,
        1,
        1,
        0,
        0,
    ]
    planned_counts = [
        sum(repeats for _, repeats in plan_sequences(histogram))
        for histogram in histograms
    ]
    excess = np.array(planned_counts) - [
        min_new_sequences(tuple(histogram), 0) for histogram in histograms.tolist()
    ]
    assert set(excess) <= {0, 1} and excess.mean() <= 0.1


def test_least_squares_finds_optimum_missed_by_greedy_packing():
    histogram = np.bincount([5, 4, 3] * 1000, minlength=13)
    assert sum(repeats for _, repeats in plan_sequences(histogram)) == 1000


@pytest.mark.parametrize("scale", [0, 1, 10**9])
def test_plan_covers_histogram_exactly(scale):
    histogram = np.r_[0, np.random.default_rng(2).integers(0, 4, 64)] * scale
    plan = plan_sequences(histogram)
    assert all(sum(pattern) <= 64 for pattern, _ in plan)
    assert (
        sum(np.bincount(pattern, minlength=65) * repeats for pattern, repeats in plan)
        == histogram
    ).all()


def test_packs_sample_documents_losslessly_with_high_utilization(
    spark, sample_dir, sample_documents, vocabulary
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = reference_pieces(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents], vocabulary
    )
    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.length, piece.ids_crc32)
        for piece in pieces
    )
    assert actual == Counter(
        (*metadata, len(ids) // 4, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert np.mean(get_sequence_lengths(pieces)) > 0.98 * 2048


def test_edge_case_rows_round_trip_through_sequences(odd_documents, vocabulary):
    packed_df = pack_pieces(chunk_documents(odd_documents, vocabulary))
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for piece in pieces:
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        actual[piece.doc_id, piece.start, piece.doc_tokens, bytes(ids)] += 1
    assert actual == Counter(reference_pieces(EDGE_CASE_ROWS, vocabulary))
    assert sorted(sequences) == list(range(len(get_sequence_lengths(pieces))))


@pytest.mark.parametrize(("words", "padding"), [(3, 0), (4, 11)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, vocabulary, words, padding
):
    pieces_df = chunk_documents(
        make_documents_df(spark, [(1, "a " * words)]), vocabulary, window=16
    )
    packed_df = pack_pieces(pieces_df, window=16, grain=1)
    ids = np.frombuffer(
        assemble_sequences(packed_df, window=16, pad_id=7).first().ids, "<u4"
    )
    assert ids[words:].tolist() == [1] + [7] * padding


def test_empty_table(no_documents, vocabulary):
    assert pack_pieces(chunk_documents(no_documents, vocabulary)).collect() == []
