import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
)
from tests.llm.test_passages import brute_force_passages
from weekloom.llm import queries
from weekloom.llm.batches import to_bytes_and_offsets
from weekloom.llm.prefix_free import parse, sort_by_suffix
from weekloom.llm.repeats import RepeatSearchConfig, remove_repeats


def brute_force_repeats(rows, min_length):
    """Yield (doc_id, n_bytes, n_spans, kept bytes) for each row after removing repeated substrings."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + min_length])
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if counts[hash(text[start : start + min_length])] > 1:
                removed_mask[start : start + min_length] = True
        n_spans = np.diff(removed_mask, prepend=False, append=False).sum() // 2
        yield doc_id, len(text), n_spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def collect_repeats(docs_df, config):
    rows = remove_repeats(docs_df, config).collect()
    return Counter(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in rows
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"\0", b"\xff", b"abracadabra" * 2]), max_size=25
        ).map(b"".join)
    ),
    st.integers(1, 12),
)
def test_sort_by_suffix_matches_naive_sort(texts, modulus):
    data, offsets = to_bytes_and_offsets(pa.array(texts, pa.binary()))
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    assert [
        suffixes[pos]
        for pos in sort_by_suffix(data, offsets, np.arange(len(data)), modulus)
    ] == sorted(suffixes)


@pytest.mark.parametrize(
    "search", [RepeatSearchConfig(40, 6), RepeatSearchConfig(100, 12, bucket_pieces=2)]
)
def test_injected_repeats_of_varying_length_match_brute_force(spark, search):
    rng = random.Random(7)
    source = generate_prose(0, 150)
    rows = []
    for doc_id in range(80):
        start = rng.randrange(200)
        excerpt = source[start : start + search.length + rng.randint(-15, 60)]
        periodic_text = generate_prose(doc_id + 500, rng.randint(1, 4)) * rng.randint(
            0, 12
        )
        prefix = generate_prose(doc_id + 1, rng.choice((0, 20)))
        suffix = generate_prose(-doc_id - 99, doc_id % 9)
        rows.append((doc_id, prefix + excerpt + periodic_text + suffix))
    assert collect_repeats(make_documents_df(spark, rows), search) == Counter(
        brute_force_repeats(rows, search.length)
    )


def test_keeps_399_byte_repeat_and_removes_400_byte_repeat(spark):
    short_text, long_text = (
        generate_prose(seed, 200, "abcdefg")[:size]
        for seed, size in ((1, 399), (2, 400))
    )
    rows = [
        (1, f"<{short_text}>"),
        (2, f"[{short_text}]"),
        (3, f"<{long_text}>"),
        (4, long_text),
        (5, long_text[:200]),
        (6, long_text[200:]),
    ]
    kept_text_by_id = {
        row.doc_id: row.kept.decode()
        for row in remove_repeats(make_documents_df(spark, rows)).collect()
    }
    assert kept_text_by_id == dict(rows) | {3: "<>", 4: ""}


@pytest.mark.parametrize("search", [RepeatSearchConfig(), RepeatSearchConfig(32, 6)])
def test_removes_passages_with_trigger_at_document_boundary(spark, search):
    rows = []
    for seed in range(12):
        source = generate_prose(seed, 600, "abcdefg")
        starts, ends, _ = parse(
            *to_bytes_and_offsets(pa.array([source])), search.modulus
        )
        size = search.length + seed // 6 * 50
        passage = source[starts[1] :][:size] if seed % 2 else source[: ends[-2]][-size:]
        rows += [(2 * seed, passage), (2 * seed + 1, f"<{passage}>")]
    expected = Counter(brute_force_repeats(rows, search.length))
    assert collect_repeats(make_documents_df(spark, rows), search) == expected and {
        kept for *_, kept in expected
    } == {b"", b"<>"}


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_skewed_input_with_duplicate_rows_and_shared_passage(spark):
    duplicate_text = generate_prose(1000, 90)
    passage = generate_prose(1001, 80)
    rows_with_passage = [
        (
            doc_id,
            f"{generate_prose(doc_id, 20)} {passage} {generate_prose(doc_id + 300, 9)}",
        )
        for doc_id in range(1, 101)
    ]
    rows = (
        [(0, duplicate_text)] * 100
        + rows_with_passage
        + [(doc_id, generate_prose(doc_id, 70)) for doc_id in range(101, 201)]
    )
    assert collect_repeats(
        make_documents_df(spark, rows), RepeatSearchConfig()
    ) == Counter(brute_force_repeats(rows, 400))


def test_sample_documents_match_brute_force(spark, sample_dir, sample_documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    expected = brute_force_repeats(rows, 400)
    expected_summaries = (
        (doc_id, n_bytes, n_bytes - len(kept), n_spans, sha256(kept).hexdigest())
        for doc_id, n_bytes, n_spans, kept in expected
    )
    result = queries.repeat_removal(spark, sample_dir).collect()
    assert Counter(row[:5] for row in result) == Counter(expected_summaries)
    assert {(row.doc_id, row.kept_text) for row in result if not row.is_cut} < set(rows)
    ids_with_repeated_passage = {
        doc_id for doc_id, *_ in brute_force_passages(rows, 51)
    }
    assert {
        row.doc_id for row in result if row.has_repeated_passage
    } == ids_with_repeated_passage


def test_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert collect_repeats(odd_documents, RepeatSearchConfig()) == Counter(
        brute_force_repeats(EDGE_CASE_ROWS, 400)
    )
    assert remove_repeats(no_documents).collect() == []
