"""Tests for secret detection and redaction. All credentials in this file are fake."""

import math
import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_documents_df
from weekloom.llm import queries
from weekloom.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    redact_secrets,
    train_secret_model,
)

IDENTIFIERS = """AbstractSingletonProxyFactoryBean getElementsByTagName internationalization MAX_RETRY_ATTEMPTS_ALLOWED
    XMLHttpRequestUpload quarterly_revenue_2021 src/main/resources/templates state-of-the-art-equipment
    Donaudampfschifffahrtsgesellschaft sha256WithRSAEncryption x86_64-unknown-linux-gnu convertUtf8ToBase64
    NullPointerException ACKNOWLEDGEMENTS 4068516892505468 ---------------------- aaaaaaaaaaaaaaaaaaaa""".split()


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_secret_model(
        generate_labelled_samples(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


@pytest.fixture(scope="module")
def untrained(no_documents):
    return train_secret_model(generate_labelled_samples(no_documents))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('😀 API_KEY" : "hunter2"', [("assign", 2, 21)]),
        ("passwd=short token: token: abcdefg", []),
        ("toKen=abcdef \u017fecret=abcdef to\u212aen=abcdef", [("assign", 0, 12)]),
        ("AKIA" + "X" * 15 + " xAKIA" + "X" * 16, [("access", 21, 41)]),
        ("f" * 23 + " g" + "0" * 24 + "G", [("hex", 25, 49)]),
        (
            "secret=AKIA" + "1" * 24,
            [("assign", 0, 35), ("access", 7, 35), ("hex", 11, 35)],
        ),
    ],
)
def test_patterns_match_expected_spans(untrained, model, text, spans):
    assert untrained.spans(text) == reference_spans(text) == spans
    assert [span for span in model.spans(text) if span[0] != "random"] == spans


@pytest.mark.parametrize(
    "alphabet",
    [
        ascii_letters + digits + "+/",
        ascii_letters,
        ascii_lowercase + digits,
        digits + "ABCDEF",
    ],
)
def test_detects_unseen_random_strings(model, alphabet):
    rng = random.Random(8)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 48))) for _ in range(300)]
    assert (
        sum(
            ("random", 4, 4 + len(key)) in model.spans(f"use {key} here")
            for key in keys
        )
        >= 285
    )


def test_does_not_flag_unseen_identifiers(model):
    assert [name for name in IDENTIFIERS if model.spans(name)] == []


def test_overlapping_spans_are_redacted_once(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (1, f"a token={'0f' * 15} b Zq8Xk2LmP0vR7tYw4NbC9sHj c"),
            (2, None),
            (3, "plain"),
        ],
    )
    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert set(collect_multiset(redacted_df, "doc_id", "text")) == {
        (1, "a [SECRET] b [SECRET] c"),
        (2, None),
        (3, "plain"),
    }


def reference_spans(text):
    """Return the spans matching the three secret patterns, using a character-by-character scan."""
    lowered = text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))

    def skip_chars(pos, characters, limit=math.inf):
        while limit and pos < len(text) and text[pos] in characters:
            pos, limit = pos + 1, limit - 1
        return pos

    def match_assignment(pos):
        for keyword in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if lowered.startswith(keyword, pos):
                operator_pos = skip_chars(skip_chars(pos + len(keyword), "\"'", 1), " ")
                value_start = skip_chars(skip_chars(operator_pos + 1, " "), "\"'", 1)
                end = skip_chars(value_start, ascii_letters + digits + "+/_.=-")
                if text.startswith((":", "="), operator_pos) and end > value_start:
                    return end, end - value_start >= 6
        return pos, False

    def match_access_key(pos):
        end = (
            skip_chars(pos, ascii_uppercase + digits)
            if text.startswith("AKIA", pos)
            else pos
        )
        return end, end - pos >= 20

    def match_hex(pos):
        end = skip_chars(pos, digits + "abcdef")
        return end, end - pos >= 24

    spans = []
    for kind, matcher in (
        ("assign", match_assignment),
        ("access", match_access_key),
        ("hex", match_hex),
    ):
        pos = 0
        while pos < len(text):
            end, is_match = matcher(pos)
            spans += [(kind, pos, end)] * is_match
            pos = max(end, pos + 1)
    return sorted(spans, key=lambda span: span[1])


def test_log_likelihood_ratio_matches_transition_counts(spark):
    rng = random.Random(9)
    weights_by_label = {True: [1, 1, 1, 1], False: [6, 5, 1, 1]}
    samples = {
        label: ["".join(rng.choices("abC1", weights, k=12)) for _ in range(3000)]
        for label, weights in weights_by_label.items()
    }
    rows = [(text, label) for label, texts in samples.items() for text in texts]
    trained_model = train_secret_model(
        spark.createDataFrame(rows, "text string, is_random boolean"), backoff=0
    )

    def log_probability(candidate, label):
        bigram_counts = Counter(
            bigram for text in samples[label] for bigram in pairwise(f" {text} ")
        )
        context_counts = Counter(context for context, _ in bigram_counts.elements())
        return sum(
            math.log2(bigram_counts[bigram] / context_counts[bigram[0]])
            for bigram in pairwise(f" {candidate} ")
        )

    for candidate in ("abba", "C1C1bC", "1"):
        expected = log_probability(candidate, True) - log_probability(candidate, False)
        assert trained_model.log_ratio(candidate) == pytest.approx(expected, abs=0.01)


def test_labelled_samples_deduplicate_by_doc_id(spark):
    assert (
        generate_labelled_samples(
            make_documents_df(spark, [(1, f"two words {i}") for i in range(50)]), 3
        ).count()
        == 2
    )


def test_sample_documents_match_reference(spark, sample_dir, sample_documents):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    for doc in sample_documents:
        spans, row = reference_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            sha256(serialized.encode()).hexdigest(),
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            serialized.count(kind) for kind in ("assign", "access", "hex")
        ]
    assert any(row.spans for row in rows_by_id.values())


def test_edge_case_rows_and_empty_input(odd_documents, no_documents):
    trained_model = train_secret_model(generate_labelled_samples(odd_documents))
    span_counts_df = find_secrets(odd_documents, trained_model).selectExpr(
        "doc_id", "size(spans)"
    )
    assert collect_multiset(span_counts_df, "*") == Counter(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert find_secrets(no_documents, trained_model).collect() == []
