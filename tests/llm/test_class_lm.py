import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from weekloom.llm import queries
from weekloom.llm.class_lm import END_TOKEN, score_documents, train_class_model
from weekloom.llm.joined_classes import cluster_by_joins
from weekloom.llm.word_classes import (
    choose_block_count,
    cluster_units,
    exchange_gains,
    log_likelihood,
    build_neighbour_table,
    unpack_binary,
)
from weekloom.sources.scratch import materialize


def reference_tokenize(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [
        END_TOKEN
    ]


def count_bigrams(sequence, vocab_size):
    counts = np.zeros((vocab_size, vocab_size))
    np.add.at(counts, (np.roll(sequence, 1), sequence), 1)
    return counts


def test_exchange_gains_match_log_likelihood_change():
    rng = np.random.default_rng(1)
    sequence = rng.integers(0, 12, 600)
    classes = rng.integers(0, 4, 12)
    unit = 5
    bigrams = count_bigrams(sequence, 12)
    self_loops, bigrams[unit, unit] = bigrams[unit, unit], 0
    context = np.bincount(classes, bigrams[unit], 4), np.bincount(
        classes, bigrams[:, unit], 4
    )
    gains = exchange_gains(
        count_bigrams(classes[sequence], 4), classes[unit], *context, self_loops
    )
    assignments = [
        np.where(np.arange(12) == unit, target, classes) for target in range(4)
    ]
    likelihoods = np.array(
        [
            log_likelihood(count_bigrams(assignment[sequence], 4))
            for assignment in assignments
        ]
    )
    assert self_loops and gains - gains[0] == pytest.approx(
        likelihoods - likelihoods[0]
    )


def test_batched_exchange_gains_match_per_unit_gains():
    rng = np.random.default_rng(3)
    bigrams = rng.integers(20, 90, (6, 6))
    current_classes = rng.integers(0, 6, 50)
    self_loops = rng.integers(0, 2, 50)
    next_counts, prev_counts = rng.integers(0, 3, (2, 50, 6))
    per_unit_gains = [
        exchange_gains(bigrams, *args)
        for args in zip(current_classes, next_counts, prev_counts, self_loops)
    ]
    assert np.array_equal(
        exchange_gains(bigrams, current_classes, next_counts, prev_counts, self_loops),
        per_unit_gains,
    )


def test_clusters_words_by_syntactic_role(spark):
    rng = np.random.default_rng(2)
    roles = [[f"{role}{i}" for i in range(9)] for role in ("the", "cat", "runs")]
    rows = [
        (doc_id, " ".join(rng.choice(role) for role in roles * 20))
        for doc_id in range(60)
    ]
    model = train_class_model(make_documents_df(spark, rows), classes=4, sweeps=4)
    learned_classes = [
        set(model.classes[model.lexicon.look_up(pa.array(role))[1]]) for role in roles
    ]
    assert sorted(map(sorted, learned_classes)) == [[1], [2], [3]]


def test_words_seen_five_times_get_distinct_units(spark):
    words = [f"{i}ing" for i in range(50_000)]
    model = train_class_model(
        make_documents_df(spark, [(doc_id, " ".join(words)) for doc_id in range(5)]),
        classes=4,
        sweeps=1,
    )
    assert len(set(model.lexicon.look_up(pa.array(words))[1])) == len(words)


def test_out_of_lexicon_words_cluster_like_lexicon_words(spark):
    rng = np.random.default_rng(2)
    roles = [
        [f"{role}{i}ing" for i in range(9)] for role in ("the", "cat", "runs" * 20)
    ]
    docs = make_documents_df(
        spark,
        [
            (doc_id, " ".join(rng.choice(role) for role in roles * 20))
            for doc_id in range(60)
        ],
    )
    join_model, lexicon_model = (
        train_class_model(docs, classes=4, sweeps=4, lexicon_words=size)
        for size in (0, 100_000)
    )
    class_by_word = {
        row.word: join_model.classes[row.unit]
        for row in join_model.rare_words.collect()
    }
    assert sorted(sorted({class_by_word[word] for word in role}) for role in roles) == [
        [1],
        [2],
        [3],
    ]
    assert np.array_equal(join_model.classes, lexicon_model.classes)


@pytest.mark.parametrize("lexicon_words", [30, 100_000])
def test_scores_match_reference_regardless_of_lexicon_size(
    spark, odd_documents, lexicon_words
):
    train_rows = EDGE_CASE_ROWS[::2]
    model = train_class_model(
        make_documents_df(spark, train_rows), 5, 1, lexicon_words=lexicon_words
    )
    words = sorted(
        {token for _, text in EDGE_CASE_ROWS for token in reference_tokenize(text)}
    )
    class_by_word = dict(
        zip(words, model.classes[model.lexicon.look_up(pa.array(words))[1]])
    )
    class_by_word |= {
        row.word: model.classes[row.unit]
        for row in model.rare_words.filter("unit IS NOT NULL").collect()
    }
    train_tokens = [
        token for _, text in train_rows for token in reference_tokenize(text)
    ]
    counts = Counter(train_tokens)
    bigrams = count_bigrams(
        np.array([class_by_word[token] for token in train_tokens]), 5
    )
    class_vocab_sizes = Counter(class_by_word[word] for word in counts) + Counter(
        range(1, 5)
    )
    prior = (bigrams.sum(axis=0) + 1) / (len(train_tokens) + 5)

    def log_probability(prev_token, token):
        row = bigrams[class_by_word[prev_token]]
        token_class = class_by_word[token]
        num_successors = max(np.count_nonzero(row), 1)
        emission = (counts[token] + 0.1) / (
            bigrams[token_class].sum() + 0.1 * class_vocab_sizes[token_class]
        )
        return math.log10(
            (row[token_class] + num_successors * prior[token_class])
            / (row.sum() + num_successors)
            * emission
        )

    expected = defaultdict(list)
    actual = defaultdict(list)
    for doc_id, text in EDGE_CASE_ROWS:
        tokens = reference_tokenize(text)
        base_score = sum(
            math.log10(
                (counts[token] + 0.1) / (len(train_tokens) + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        score = sum(map(log_probability, [END_TOKEN, *tokens], tokens))
        expected[doc_id].append(
            [
                len(tokens),
                sum(token in counts for token in tokens),
                len(train_tokens),
                base_score,
                score,
            ]
        )
    for row in score_documents(odd_documents, model).collect():
        actual[row.doc_id].append(
            [row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score]
        )
    for doc_id, rows in expected.items():
        assert np.array(sorted(actual[doc_id])) == pytest.approx(np.array(sorted(rows)))


def test_skewed_unit_is_split_across_rows_and_join_clustering_matches(spark):
    sequences = np.random.default_rng(4).integers(1, 300, (40, 90), np.int32)
    sequences[:, ::3], sequences[:, 40:44], sequences[:, -1] = 7, 11, 0
    sequences_df = spark.createDataFrame(
        [(sequence.tobytes(),) for sequence in sequences], "path binary"
    ).coalesce(3)
    unsplit_df, split_df = (
        materialize(
            build_neighbour_table(
                sequences_df,
                lambda batch: unpack_binary(batch["path"], np.int32),
                310,
                units_per_row,
            )
        )
        for units_per_row in (310, 20)
    )
    max_lengths = [
        df.selectExpr("max(length(neighbours)) div 4").first()[0]
        for df in (unsplit_df, split_df)
    ]
    assert max_lengths[0] > 500 and max_lengths[1] <= 2 * 20

    classes, bigrams = cluster_units(unsplit_df, 310, size=6, sweeps=1)
    assignments_df, join_bigrams = cluster_by_joins(split_df, 310, size=6, sweeps=1)
    assert sorted(map(tuple, assignments_df.collect())) == list(enumerate(classes))
    assert np.array_equal(join_bigrams, bigrams) and np.array_equal(
        bigrams, count_bigrams(classes[sequences.ravel()], 6)
    )


def test_oversized_vocabulary_gives_same_scores_with_bounded_model_size(
    spark, nothing_fits_a_broadcast
):
    rng = np.random.default_rng(5)
    rows = [
        (1000 + i, " ".join(f"the w{word_id}" for word_id in rng.integers(0, 500, 90)))
        for i in range(60)
    ]
    docs = make_documents_df(spark, rows + list(EDGE_CASE_ROWS))
    default_model = train_class_model(docs, classes=5, sweeps=1)
    join_model = train_class_model(
        docs, classes=5, sweeps=1, lexicon_words=30, shared_units=100
    )
    assert (
        join_model.lexicon.clustered + join_model.lexicon.unlisted
        <= 1 + 30 + 5
        < default_model.lexicon.clustered / 10
    )
    assert np.array_equal(join_model.log_transitions, default_model.log_transitions)
    expected, actual = (
        sorted(score_documents(docs, model).drop("doc_id").collect())
        for model in (default_model, join_model)
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)


def test_block_count_scales_with_vocabulary_and_shuffle_partitions(spark, configure):
    assert choose_block_count(spark, 1_000_000_000) > 100 * choose_block_count(
        spark, 1_000
    )
    configure({"spark.sql.shuffle.partitions": "50000"})
    assert choose_block_count(spark, 1_000) >= 50_000


def test_class_model_outperforms_unigram_baseline_on_held_out_text(spark, sample_dir):
    scores = queries.class_lm_scores(spark, sample_dir).filter("held_out").collect()
    assert np.mean([row.score > row.base_score for row in scores]) > 0.9


def test_handles_empty_training_data(odd_documents, no_documents):
    model = train_class_model(no_documents, sweeps=1)
    scores = score_documents(odd_documents, model).collect()
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and score_documents(no_documents, model).collect() == []
    )
    assert all(
        row.n_known == row.train_tokens == 0
        and abs(row.base_score) < 1e-9
        and row.score < 0
        for row in scores
    )
