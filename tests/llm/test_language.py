import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
)
from weekloom.llm import queries
from weekloom.llm.language import (
    viterbi_decode,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)

# Three synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren"),
    "bb": ("sch", "ung", "ei", "pf"),
    "cc": ("да", "но", "ст", "ый"),
}


@pytest.fixture(scope="module")
def model(spark):
    langs = [lang for lang in SYLLABLES for _ in range(5)]
    rows = [
        (doc_id, generate_prose(doc_id, 200, SYLLABLES[lang]))
        for doc_id, lang in enumerate(langs)
    ]
    return train_language_model(make_documents_df(spark, rows, langs))


def test_viterbi_matches_brute_force():
    counts = np.array([5, 0, 1, 7, 3, 7])
    scores = np.random.default_rng(0).normal(size=(counts.sum(), 3))
    scores[4, 0] = scores[8, 1:] = -np.inf
    starts, labels = viterbi_decode(scores, counts, 0.8)
    paths = np.split(
        np.repeat(labels, np.diff(starts, append=len(scores))), np.cumsum(counts)[:-1]
    )
    for path, doc_scores in zip(paths, np.split(scores, np.cumsum(counts)[:-1])):
        path_scores = {
            candidate: sum(
                word_scores[label] for word_scores, label in zip(doc_scores, candidate)
            )
            - 0.8 * np.count_nonzero(np.diff(candidate))
            for candidate in product(range(3), repeat=len(doc_scores))
        }
        assert tuple(path) == max(path_scores, key=path_scores.get)


def test_word_scores_match_character_ngram_reference(model):
    def count_ngrams(text, order):
        padded = [
            " " * (order - 1) + word + " " * (order > 1)
            for word in re.findall(r"\w+", text.lower())
        ]
        return Counter(
            word[pos : pos + order]
            for word in padded
            for pos in range(len(word) - order + 1)
        )

    texts = {lang: "" for lang in SYLLABLES}
    for seed, lang in enumerate(lang for lang in SYLLABLES for _ in range(5)):
        texts[lang] += generate_prose(seed, 200, SYLLABLES[lang])

    def score_word(word, lang):
        total = 0
        for order in (1, 2, 3):
            counts = {name: count_ngrams(text, order) for name, text in texts.items()}
            for ngram in count_ngrams(word, order).elements():
                probs = {
                    name: lang_counts[ngram] / lang_counts.total()
                    for name, lang_counts in counts.items()
                }
                total += (
                    math.log(0.98 * probs[lang] + 0.02 * sum(probs.values()) / 3 + 1e-9)
                    / 3
                )
        return total

    words = ["Kalo", "schpf", "renei", "miung", "xyz"]
    scores = model._word_scores(model.alphabet.words(pa.array([", ".join(words)])))
    expected = [score_word(word, "aa") - score_word(word, "bb") for word in words]
    assert (
        scores[:, 0] - scores[:, 1] == pytest.approx(expected, abs=1e-3)
        and np.isneginf(scores[:, 2]).all()
    )


def test_segments_mixed_text_at_language_boundaries(spark, model):
    parts = [
        generate_prose(50, num_words, SYLLABLES[lang])
        for lang, num_words in (("aa", 20), ("bb", 60), ("cc", 2))
    ]
    text = "😀 " + " ".join(parts)
    actual = identify_languages(make_documents_df(spark, [(1, text)]), model).first()
    assert [
        (text[span.start : span.end] + ".", span.lang) for span in actual.spans
    ] == list(zip(parts, SYLLABLES))
    assert actual.lang_pred == "bb"
    assert actual.score == pytest.approx(
        sum(map(str.isalpha, parts[1])) / sum(map(str.isalpha, text))
    )


def test_switch_penalty_prevents_span_for_single_foreign_word(spark, model):
    text = f"{generate_prose(1, 20, SYLLABLES['aa'])} ei {generate_prose(2, 20, SYLLABLES['aa'])}"
    assert [
        span.lang
        for span in identify_languages(make_documents_df(spark, [(1, text)]), model)
        .first()
        .spans
    ] == ["aa"]


def test_unknown_script_gets_known_language_with_zero_score_and_is_filtered_out(
    spark, model
):
    docs_df = make_documents_df(
        spark, [(1, "漢字かな"), (2, generate_prose(9, 9, SYLLABLES["cc"])), (3, "123")]
    )
    actual = {
        row.doc_id: (row.lang_pred, row.score)
        for row in identify_languages(docs_df, model).collect()
    }
    assert actual == {1: ("aa", 0), 2: ("cc", 1), 3: ("und", 0)}
    assert (
        filter_by_language_score(docs_df, model).collect()
        == docs_df.filter("doc_id = 2").collect()
    )


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    held_out = [
        row for row in queries.language_id(spark, sample_dir).collect() if row.held_out
    ]
    assert len(held_out) > 150
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )


def test_edge_case_rows(odd_documents):
    actual = identify_languages(
        odd_documents, train_language_model(odd_documents)
    ).collect()
    expected = [
        (doc_id, "xx" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(map(str, expected)) == sorted(
        str((row.doc_id, row.lang_pred)) for row in actual
    )
    assert all(0 <= row.score <= 1 for row in actual)


def test_untrained_model_only_filters_out_texts_without_letters(
    odd_documents, no_documents
):
    untrained_model = train_language_model(no_documents)
    assert identify_languages(no_documents, untrained_model).collect() == []
    assert set(
        collect_multiset(
            identify_languages(odd_documents, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert (
        filter_by_language_score(odd_documents, untrained_model).count()
        == len(EDGE_CASE_ROWS) - 5
    )
