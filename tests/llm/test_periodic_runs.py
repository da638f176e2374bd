import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import get_executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose
from weekloom.llm import periodic_runs
from weekloom.llm.periodic_runs import collapse_periodic_runs


def brute_force_runs(words, min_words=12):
    """Return (start, length, period) for every run by comparing the word sequence with itself at each lag."""
    vocabulary = {}
    word_ids = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words]
    )
    periods = {}
    for lag in range(1, len(words) // 2 + 1):
        mismatches = np.r_[
            -1, np.flatnonzero(word_ids[lag:] != word_ids[:-lag]), len(words) - lag
        ]
        lengths = np.diff(mismatches) - 1 + lag
        for i in np.flatnonzero(lengths >= max(min_words, 2 * lag)):
            periods.setdefault((int(mismatches[i]) + 1, int(lengths[i])), lag)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def collapse_texts(texts, min_words=12):
    return periodic_runs._collapse_runs(
        pa.array(texts, pa.string()), min_words
    ).to_pylist()


def assert_matches_reference(texts, min_words=12):
    for text, actual in zip(texts, collapse_texts(texts, min_words)):
        runs = brute_force_runs(text.split(), min_words)
        assert [tuple(run.values()) for run in actual["runs"]] == runs
        assert actual["text"].split() == remove_repeated_words(text.split(), runs)


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 4))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 40)[
        : rng.randint(1, len(unit) * rng.choice([2, 3, 40 if len(unit) < 6 else 4]))
    ]


def test_nested_runs_match_brute_force():
    rng = random.Random(1)
    assert_matches_reference(
        [" ".join(generate_nested_repeats(rng, rng.randint(1, 5))) for _ in range(400)]
    )


def test_adversarial_sequences_match_brute_force():
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(2048)]
    # When a short period shifts phase, each longer period that spans the shift forms a separate run.
    phase_shifted = [
        "abc" * 150 + "ab" + "abc" * 170,
        "ab" * 200 + "a" + "ab" * 90,
        "a" * 300 + "b" + "a" * 300 + "b",
    ]
    assert_matches_reference(
        [" ".join(letters) for letters in (fibonacci[-1], thue_morse, *phase_shifted)]
    )


def test_run_requires_two_full_periods():
    for period in [*range(6, 70), 127, 128, 129, 1023, 1024]:
        unit = [f"w{i}" for i in range(period)]
        complete, partial = collapse_texts(
            [" ".join(["x", *unit, *unit]), " ".join([*unit, *unit[:-1], "x"])]
        )
        assert (complete["runs"], partial["runs"]) == (
            [{"start": 1, "length": 2 * period, "period": period}],
            [],
        )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab", min_size=1, max_size=20), st.integers(1, 12)),
        max_size=5,
    ),
    st.integers(0, 30),
)
def test_random_texts_match_brute_force_for_any_min_words(parts, min_words):
    text = " ".join("".join(unit * repeats for unit, repeats in parts))
    assert_matches_reference([text, "", text], min_words)


def test_seed_count_is_linear_in_text_length():
    words = np.r_[0, np.ones(20_000), 2, np.ones(20_000), 2, 0].astype(np.uint32)
    tables = periodic_runs._build_ngram_tables(words)
    seed_counts = [
        len(periodic_runs._find_seed_pairs(ngrams, size)[0])
        for size, ngrams in tables.items()
        if size >= 8
    ]
    assert sum(seed_counts) < 5 * len(words)


def test_million_word_text_is_not_truncated():
    unit = [f"w{i}" for i in range(100_003)]
    (actual,) = collapse_texts([" ".join(["la"] * 400_000 + unit * 6 + ["end"])])
    assert [tuple(run.values()) for run in actual["runs"]] == [
        (0, 400_000, 1),
        (400_000, 6 * len(unit), len(unit)),
    ]
    assert actual["text"] == " ".join(["la", *unit, "end"])


def test_preserves_whitespace_around_run(spark):
    text = f" Intro:\n\n{'buy  now ' * 7}buy\tThe end.\n"
    (row,) = collapse_periodic_runs(make_documents_df(spark, [(1, text)])).collect()
    assert (row.n_words, row.n_dropped, row.text) == (
        18,
        13,
        " Intro:\n\nbuy  now\tThe end.\n",
    )


def test_runs_do_not_span_documents_and_plan_has_no_shuffle(spark):
    rows = [
        (1, generate_prose(1, 40)),
        (2, generate_prose(1, 40)),
        (3, "a " * 10 + "a"),
        (4, "a a"),
    ]
    result_df = collapse_periodic_runs(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    )
    assert [row.runs for row in result_df.collect()] == [
        []
    ] * 4 and "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("table", ["odd", "sample"])
def test_full_tables_match_brute_force(request, spark, table):
    rows = EDGE_CASE_ROWS
    if table == "sample":
        rows = [
            (doc["doc_id"], doc["text"])
            for doc in request.getfixturevalue("sample_documents")
        ]
    expected = Counter()
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = brute_force_runs(words)
        expected[
            doc_id, len(words), tuple(runs), tuple(remove_repeated_words(words, runs))
        ] += 1
    actual = collapse_periodic_runs(make_documents_df(spark, rows)).collect()
    assert expected == Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.runs)),
            tuple(row.text.encode().split()),
        )
        for row in actual
    )
    assert any(row.runs for row in actual)


def test_empty_table(no_documents):
    assert collapse_periodic_runs(no_documents).collect() == []
