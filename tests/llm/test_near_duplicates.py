import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
)
from weekloom.llm import queries
from weekloom.llm.components import connected_components
from weekloom.llm.hamming import (
    allocate_thresholds,
    partition_bits_by_correlation,
    find_hamming_edges,
    plan_probes,
)
from weekloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def brute_force_groups(fingerprints):
    """Return the lowest index in each fingerprint's connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = new_labels
    return labels


def expected_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    root_indices = brute_force_groups(fingerprints)
    return Counter(
        (row[0], f"{value:016x}", rows[root][0])
        for row, value, root in zip(rows, fingerprints, root_indices)
    )


@pytest.fixture(scope="module")
def crowded_fingerprints():
    """Skewed fingerprints: a dense cluster, chains with steps of at most four bit flips, and uniform random values."""
    rng = np.random.default_rng(4)

    def random_masks(size, num_bits, bit_width):
        return np.bitwise_or.reduce(
            np.uint64(1)
            << rng.integers(0, bit_width, (size, num_bits)).astype(np.uint64),
            axis=1,
        )

    random_values = rng.integers(0, 2**64, 500, np.uint64)
    chains = [
        np.bitwise_xor.accumulate(random_masks(300, num_bits, 64))
        ^ random_values[num_bits]
        for num_bits in (3, 4)
    ]
    return np.unique(
        np.concatenate(
            [random_values, random_values[0] ^ random_masks(1500, 6, 24), *chains]
        ).view(np.int64)
    )


@pytest.mark.parametrize("parts", [2, 3, 4])
def test_hamming_edge_components_match_brute_force(spark, crowded_fingerprints, parts):
    values = crowded_fingerprints
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    components_df = connected_components(
        find_hamming_edges(fingerprints_df, 3, parts, tile_side=64)
    )
    roots = values[brute_force_groups(values.view(np.uint64))]
    assert sorted(map(tuple, components_df.collect())) == [
        pair for pair in zip(values, roots) if pair[0] != pair[1]
    ]


def test_thresholds_skip_skewed_partition(spark, crowded_fingerprints):
    planner = plan_probes(
        spark.createDataFrame(pa.table({"fingerprint": crowded_fingerprints})), 3, 4
    )
    thresholds = planner.thresholds(crowded_fingerprints)
    assert ((thresholds + 1).sum(axis=0) == 4).all()
    assert (thresholds == 0).all(axis=0).any() and (thresholds == -1).any()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(5).random((3, 5, 40))
    for column, thresholds in enumerate(allocate_thresholds(costs).T):
        candidates = [
            candidate
            for candidate in product(range(5), repeat=3)
            if sum(candidate) == 4
        ]
        assert (
            tuple(thresholds + 1)
            == candidates[
                np.argmin(
                    [
                        costs[range(3), candidate, column].sum()
                        for candidate in candidates
                    ]
                )
            ]
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(6)
    bits = (
        rng.integers(0, 2, (2000, 4))[:, np.arange(64) % 4]
        ^ (rng.random((2000, 64)) < 0.2)
    ).astype(float)
    partitions = partition_bits_by_correlation(bits.T @ bits, 2000, 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_long_path_forms_single_component(spark):
    components_df = connected_components(
        spark.range(1, 200).selectExpr("id AS node", "id - 1 AS root")
    )
    assert collect_multiset(components_df, "root") == {(0,): 199}


def test_sample_groups_match_brute_force(spark, sample_dir, sample_documents):
    expected = expected_groups(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    )
    assert collect_multiset(queries.simhash_groups(spark, sample_dir), "*") == expected


def test_edge_case_rows(odd_documents):
    expected = Counter(
        (doc_id, group)
        for doc_id, _, group in expected_groups(EDGE_CASE_ROWS).elements()
    )
    assert (
        collect_multiset(
            find_near_duplicate_groups(odd_documents), "doc_id", "component_id"
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(odd_documents):
    rows = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0]))
    root_indices = set(
        brute_force_groups([reference_fingerprint(text) for _, text in rows])
    )
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        rows[root] for root in root_indices
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_skewed_input_with_exact_and_near_duplicates(spark):
    duplicate_text = generate_prose(1000, 80)
    base_text = generate_prose(1001, 400)
    rows = [
        (
            doc_id,
            (duplicate_text, f"{base_text} {doc_id}", generate_prose(doc_id, 30))[
                doc_id % 3
            ],
        )
        for doc_id in range(450)
    ]
    expected = Counter(
        (doc_id, group) for doc_id, _, group in expected_groups(rows).elements()
    )
    assert (
        collect_multiset(
            find_near_duplicate_groups(make_documents_df(spark, rows)),
            "doc_id",
            "component_id",
        )
        == expected
    )


def test_empty_table(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
