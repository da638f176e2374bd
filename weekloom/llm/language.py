"""Language identification for mixed-language text.

A word's script determines its candidate languages. Each candidate is scored with character n-grams,
and Viterbi decoding with a switching penalty turns the word scores into single-language spans.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekloom.llm.batches import (
    SLICE_BYTES,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    broadcast_model,
    make_sliced_udf,
    split_batches,
    make_struct_array,
)
from weekloom.llm.documents import text_or_empty

UNDETERMINED = "und"

# The main Unicode blocks of each script, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FA1F)],
}

_NO_LETTER, _MARK, _OTHER_SCRIPT = range(3)
_NUM_SCRIPTS = 3 + len(SCRIPT_RANGES)

# Character n-grams of orders 1 to 3 are hashed into fixed-size tables to bound the model size.
_NGRAM_ORDERS = 3
_BUCKET_BITS = 17
_NUM_FEATURES = _NGRAM_ORDERS << _BUCKET_BITS
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Maximum number of languages a task aggregates in memory. Counts for any others are flushed per slice.
_LANGUAGES_PER_TASK = 32

_RESULT_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


class _Words(NamedTuple):
    """The words of a concatenated batch of texts. A word is a run of letters in the same script."""

    buckets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    text_starts: np.ndarray


class _Alphabet:
    """Lookup tables for the script and lowercase form of every code point."""

    def __init__(self):
        characters = np.arange(0x110000, dtype=np.uint32).view("U1")
        is_letter = np.strings.isalpha(characters)
        self.script = np.full(len(characters), _OTHER_SCRIPT, np.uint8)
        for script, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
            for first, last in blocks:
                self.script[first : last + 1] = script
        self.script[~is_letter] = _NO_LETTER
        self.script[
            [
                ord(mark)
                for mark in regex.findall(r"\p{M}", "".join(map(chr, range(0x3100))))
            ]
        ] = _MARK
        self.lower = characters.view(np.uint32).copy()
        uppercase = np.flatnonzero(np.strings.isupper(characters))
        self.lower[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]

    def words(self, texts: pa.Array) -> _Words:
        code_points = np.frombuffer(
            " ".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        scripts = self.script[code_points]
        marks = np.flatnonzero(scripts == _MARK)
        scripts[marks] = _NO_LETTER
        # Up to two combining marks (accents or vowel signs) inherit the script of the preceding letter.
        for _ in range(2):
            scripts[marks] = scripts[marks - 1]

        letters = self.lower[code_points] * (scripts != _NO_LETTER)
        previous = np.roll(letters, 1)
        context = np.stack([letters, previous, np.roll(letters, 2) * (previous != 0)])
        context *= _HASH_MULTIPLIERS[:, None]
        for order in range(1, _NGRAM_ORDERS):
            context[order] += context[order - 1]
        run_starts = find_run_starts(scripts)
        is_word = scripts[run_starts] != _NO_LETTER
        return _Words(
            buckets=context >> (32 - _BUCKET_BITS),
            starts=run_starts[is_word],
            lengths=np.diff(run_starts, append=len(code_points))[is_word],
            scripts=scripts[run_starts[is_word]],
            text_starts=lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1),
        )


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the label of each span in the best labelling of every text.

    `scores` has a row per word and a column per label, and `word_counts` is the number of words per text. Each label
    change costs `penalty`. Decoding is vectorized across texts, so it takes one step per word of the longest text.
    """
    first_words = lengths_to_offsets(word_counts)[:-1]
    positions = concat_ranges(np.zeros_like(word_counts), word_counts)
    active_counts = np.bincount(positions)
    step_offsets = lengths_to_offsets(active_counts)
    packed_indices = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-word_counts)), word_counts
    )
    totals = np.empty_like(scores)
    totals[packed_indices] = scores
    for prev_start, start, size in zip(
        step_offsets.tolist(), step_offsets[1:].tolist(), active_counts[1:].tolist()
    ):
        previous = totals[prev_start : prev_start + size]
        totals[start : start + size] += np.maximum(
            previous - previous.max(axis=1, keepdims=True), -penalty
        )
    totals = totals[packed_indices]

    switches = (
        np.roll(totals - totals.max(axis=1, keepdims=True) < -penalty, 1, axis=0)
        | (positions == 0)[:, None]
    )
    span_start = np.maximum.accumulate(
        switches * np.arange(len(scores), dtype=np.int32)[:, None], axis=0
    )
    labels = np.full(len(scores), -1)
    last_words = (first_words + word_counts - 1)[word_counts > 0]
    while len(last_words):
        label = totals[last_words].argmax(axis=1)
        starts = span_start[last_words, label]
        labels[starts] = label
        last_words = starts[positions[starts] > 0] - 1
    starts = np.flatnonzero(labels >= 0)
    return starts, labels[starts]


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log probabilities for each language, and candidate languages for each script."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray
    alphabet: _Alphabet

    def _word_scores(self, words: _Words) -> np.ndarray:
        is_candidate = self.candidates[words.scripts]
        scores = np.zeros(is_candidate.shape, np.float32)
        candidate_languages = np.flatnonzero(
            self.candidates[np.unique(words.scripts)].any(axis=0)
        )
        for order, buckets in enumerate(words.buckets):
            buckets = buckets.astype(np.intp)
            for language in candidate_languages:
                scores[:, language] += np.add.reduceat(
                    self.weights[language, order].take(buckets), words.starts
                )
        # A word whose script has no candidate languages gets a neutral score for every language.
        fallback_scores = np.where(self.candidates.any(axis=1), -np.inf, 0).astype(
            np.float32
        )
        return np.where(is_candidate, scores, fallback_scores[words.scripts, None])

    def identify(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        words = self.alphabet.words(texts)
        scores = self._word_scores(words)
        word_rows = np.searchsorted(words.text_starts, words.starts, side="right") - 1
        first_words, labels = viterbi_decode(
            scores, np.bincount(word_rows, minlength=len(texts)), switch_penalty
        )
        last_words = first_words + np.diff(first_words, append=len(word_rows)) - 1
        span_rows = word_rows[first_words]

        known_letters = words.lengths * self.candidates.any(axis=1)[words.scripts]
        letter_counts, log_likelihoods = np.zeros((2, len(texts), len(self.languages)))
        np.add.at(
            letter_counts,
            (span_rows, labels),
            np.add.reduceat(known_letters, first_words),
        )
        main_labels = letter_counts.argmax(axis=1)
        is_main = labels == main_labels[span_rows]
        np.add.at(
            log_likelihoods,
            span_rows[is_main],
            np.add.reduceat(scores, first_words, dtype=np.float64)[is_main],
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        posterior = odds[np.arange(len(texts)), main_labels] / odds.sum(axis=1)
        total_letters = np.bincount(word_rows, words.lengths, len(texts))

        names = pa.array([*self.languages, UNDETERMINED])
        spans = make_struct_array(
            start=words.starts[first_words] - words.text_starts[span_rows],
            end=words.starts[last_words]
            + words.lengths[last_words]
            - words.text_starts[span_rows],
            lang=names.take(labels),
        )
        return make_struct_array(
            lang_pred=names.take(
                np.where(total_letters > 0, main_labels, len(self.languages))
            ),
            score=posterior * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
            spans=make_list_array(span_rows, len(texts), spans),
        )


def _count_features(labelled_docs: DataFrame, alphabet: _Alphabet) -> DataFrame:
    """Count features per language: n-gram buckets first, followed by letters per script."""
    broadcast_alphabet = broadcast_model(labelled_docs.sparkSession, alphabet)

    def to_sparse_batch(lang: str, counts: np.ndarray) -> pa.RecordBatch:
        features = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(features)),
                "feature": features,
                "count": counts[features],
            }
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in split_batches(batches):
            for lang in pc.unique(batch["lang"]):
                words = broadcast_alphabet.value.words(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                ngram_counts = [
                    np.bincount(buckets, minlength=1 << _BUCKET_BITS)
                    for buckets in words.buckets
                ]
                letter_counts = np.bincount(
                    words.scripts, words.lengths, _NUM_SCRIPTS
                ).astype(np.int64)
                totals[lang.as_py()] += np.concatenate([*ngram_counts, letter_counts])
                if len(totals) > _LANGUAGES_PER_TASK:
                    yield to_sparse_batch(*totals.popitem())
        yield from starmap(to_sparse_batch, totals.items())

    return (
        labelled_docs.mapInArrow(
            count_partition, "lang string, feature long, count long"
        )
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("feature", "count")).alias("cells"))
        .select("lang", "cells.feature", "cells.count")
    )


def train_language_model(
    docs: DataFrame,
    min_script_share: float = 0.01,
    smoothing: float = 0.02,
    max_languages: int = 200,
) -> LanguageModel:
    """Train a model on the text and lang columns of all documents with a non-null lang.

    A language is a candidate for each script that accounts for at least `min_script_share` of its letters. Its
    n-gram probabilities are interpolated with the mean over all languages, which has weight `smoothing`. With no
    labelled documents, the model's only language is "und".
    """
    alphabet = _Alphabet()
    labelled_docs = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    feature_table = (
        _count_features(labelled_docs, alphabet)
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(feature_table) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    languages = feature_table["lang"].to_pylist() or [UNDETERMINED]
    counts = np.zeros((len(languages), _NUM_FEATURES + _NUM_SCRIPTS), np.float32)
    for row, features, values in zip(
        counts, feature_table["feature"], feature_table["count"]
    ):
        row[features.values.to_numpy()] = values.values.to_numpy()

    ngram_counts = counts[:, :_NUM_FEATURES].reshape(len(languages), _NGRAM_ORDERS, -1)
    letter_counts = counts[:, _NUM_FEATURES:]
    # Ignore bucket 0: it collects whitespace and punctuation, which carry no language signal.
    ngram_counts[:, :, 0] = 0
    probs = ngram_counts / np.maximum(ngram_counts.sum(axis=2, keepdims=True), 1)
    weights = (
        np.log((1 - smoothing) * probs + smoothing * probs.mean(axis=0) + 1e-9)
        / _NGRAM_ORDERS
    )
    candidates = (letter_counts > 0) & (
        letter_counts >= min_script_share * letter_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(
        languages, weights - weights.max(axis=0), candidates.T, alphabet
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, switch_penalty: float
) -> Column:
    broadcast = broadcast_model(spark, model)
    # Every word in a slice is scored for every language, so use smaller slices when there are many languages.
    max_bytes = min(SLICE_BYTES, 8 * SLICE_BYTES // len(model.languages))
    return make_sliced_udf(
        lambda texts: broadcast.value.identify(texts, switch_penalty),
        _RESULT_SCHEMA,
        max_bytes,
    )(text_or_empty())


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 16.0
) -> DataFrame:
    """Return doc_id, lang_pred, score and spans (start, end, lang) for each row.

    Span offsets are in code points, end exclusive. lang_pred is the language whose spans cover the most letters,
    with ties broken alphabetically. score is the fraction of letters covered times the language's probability on
    those spans, so it is 0 for text in an unknown script. Null text or text without letters is "und" with score 0.
    `switch_penalty` is in nats.

    Duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    Texts are never truncated; each word costs one NumPy step of a few microseconds.
    """
    prediction = _predict_language(docs.sparkSession, model, switch_penalty)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.35,
    switch_penalty: float = 16.0,
) -> DataFrame:
    """Keep rows that score at least `min_score`, preserving all columns. The default keeps bilingual texts.

    If the model has learned no languages, only texts without letters are dropped.
    """
    if not model.candidates.any():
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(
        _predict_language(docs.sparkSession, model, switch_penalty)["score"]
        >= min_score
    )
