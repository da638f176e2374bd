import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
)
from weekloom.llm.passages import find_shared_passages, hash_words


def brute_force_passages(rows, window_size):
    """Yield (doc_id, text, start, end) for every passage shared between distinct rows."""
    first_offsets = {}
    for row in set(rows):
        words = (row[1] or "").encode().split()
        first_offsets[row] = {
            hash(tuple(words[pos : pos + window_size])): pos
            for pos in reversed(range(len(words) - window_size + 1))
        }
    doc_freq = Counter(
        window for offsets in first_offsets.values() for window in offsets
    )
    for row, offsets in first_offsets.items():
        is_shared = np.zeros(len(row[1] or "") + 1, bool)
        for start in (
            start for window, start in offsets.items() if doc_freq[window] > 1
        ):
            is_shared[start : start + window_size] = True
        for start, end in np.flatnonzero(np.diff(is_shared, prepend=False)).reshape(
            -1, 2
        ):
            yield *row, start, end


def assert_matches_reference(spark, rows, window_size):
    expected = Counter(
        (doc_id, start, end)
        for doc_id, _, start, end in brute_force_passages(rows, window_size)
    )
    assert (
        collect_multiset(
            find_shared_passages(make_documents_df(spark, rows), window_size),
            "doc_id",
            "start",
            "end",
        )
        == expected
    )
    return expected


def test_word_hash_depends_on_every_byte_and_ignores_context():
    words = [
        f"{'a' * pos}{char}{'a' * (size - pos)}"
        for size in range(26)
        for pos in range(size + 1)
        for char in "\0b"
    ]
    words += ["12345678abcdefgh", "abcdefgh12345678"]
    hashes, offsets = hash_words(
        pa.array(["", " ".join(words), " \n", "\t\r".join(reversed(words)), *words])
    )
    forward, backward, standalone = hashes.reshape(3, -1).tolist()
    assert forward == backward[::-1] == standalone and len(set(forward)) == len(words)
    assert np.diff(offsets)[:5].tolist() == [0, len(words), 0, len(words), 1]


def test_passage_requires_full_window_shared_across_documents_ignoring_whitespace(
    spark,
):
    long, short, self_repeated = (
        [f"{letter}{i}" for i in range(size)]
        for letter, size in (("a", 51), ("b", 50), ("c", 60))
    )
    texts = [" ".join(["x", *long, "y", *short]), "\n ".join([*short, "z", *long])]
    texts += [" ".join(self_repeated * 3), " ".join(self_repeated[:50])]
    assert assert_matches_reference(spark, list(enumerate(texts)), 51) == {
        (0, 1, 52): 1,
        (1, 51, 102): 1,
    }


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_skewed_overlapping_passages_and_edge_case_rows(spark):
    rng = random.Random(6)
    source_words = generate_prose(1000, 70).split()
    rows = []
    for doc_id in range(100, 400):
        excerpt = source_words[rng.randrange(40) :][
            : rng.randint(15, 30) * (doc_id % 3 == 0)
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_prose(doc_id, doc_id % 25),
                        *excerpt,
                        generate_prose(doc_id + 2000, 8),
                        *excerpt,
                    ]
                ),
            )
        )
    assert len(assert_matches_reference(spark, rows + EDGE_CASE_ROWS, 20)) > 50


def test_empty_table(no_documents):
    assert find_shared_passages(no_documents).collect() == []
