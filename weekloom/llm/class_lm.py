"""Perplexity under a Brown class bigram model: P(word | previous) = P(class | previous class) * P(word | class).

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
All training word counts are exact. Frequent words are looked up in a size-bounded broadcast lexicon
and the rest through a join, which keeps hot keys out of the shuffles.
Words that meet the minimum count are clustered individually, regardless of how they are looked up.
Rarer and unseen words are bucketed by suffix, and the words in a bucket share a class.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekloom.llm.batches import (
    to_bytes_and_offsets,
    make_list_array,
    lengths_to_offsets,
    broadcast_model,
    split_batches,
    make_struct_array,
    slice_texts,
)
from weekloom.llm.documents import text_or_empty
from weekloom.llm.joined_classes import cluster_by_joins
from weekloom.llm.word_classes import cluster_units, build_neighbour_table, pack_binary
from weekloom.operators.joins import join_salted
from weekloom.operators.partitioning import with_running_sums
from weekloom.sources.scratch import materialize, materialize_and_cleanup, scratch_scope

END_TOKEN = ""

# A word's suffix bucket is its last three bytes modulo this prime.
_SUFFIX_BUCKETS = 4093
_MAX_PENDING_WORDS = 1_000_000
_WORDS_PER_BATCH = 1 << 15
# Longer words are always looked up through the join, which bounds the lexicon's size in bytes.
_MAX_LEXICON_WORD_LENGTH = 64

# `path` packs one integer per token: the unit id during training and the class id during scoring.
_PATH_FIELDS = "path: binary, rare: array<struct<word: string, position: int>>"
_PARTIAL_SCORE_SCHEMA = (
    f"struct<n_tokens: long, n_known: long, log_counts: double, {_PATH_FIELDS}>"
)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct tokens, each token's dictionary index, and the token count per text."""
    # Appending a space makes the split emit a trailing empty string, which serves as the end token.
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    )
    token_lists = pc.ascii_split_whitespace(padded)
    encoded = token_lists.flatten().dictionary_encode()
    return (
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        token_lists.value_lengths().to_numpy(),
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(words)
    suffixes = np.zeros(len(words), np.int64)
    for i in range(3):
        has_byte = np.diff(offsets) > i
        suffixes[has_byte] += (
            data[offsets[1:][has_byte] - 1 - i].astype(np.int64) << 8 * i
        )
    return suffixes % _SUFFIX_BUCKETS


@dataclass(frozen=True)
class Lexicon:
    """The end token followed by the frequent words in descending order of count.

    Clustering unit ids cover the first `clustered` words, then `unlisted` out-of-lexicon units, then the suffix buckets.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int
    unlisted: int

    @property
    def units(self) -> int:
        return self.clustered + self.unlisted + _SUFFIX_BUCKETS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's lexicon index and unit id. Missing words get -1 and their suffix bucket's unit."""
        # Arrow rebuilds the hash table on every call, so use the smaller array as the build side.
        matches = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1, np.int32)
        matched_indices = np.flatnonzero(matches >= 0)
        indices[matches[matched_indices]] = matched_indices
        suffix_units = self.clustered + self.unlisted + _hash_suffixes(words)
        return indices, np.where(
            (indices >= 0) & (indices < self.clustered), indices, suffix_units
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained class bigram model.

    `rare_words` holds the out-of-lexicon words, with columns word, count and unit (null if bucketed by suffix).
    """

    lexicon: Lexicon
    rare_words: DataFrame
    classes: np.ndarray
    log_transitions: np.ndarray
    log_class_totals: np.ndarray
    train_tokens: int
    distinct_tokens: int
    pseudo_count: float


def _release_arrow_memory() -> None:
    """Release freed memory that Arrow would otherwise retain while the worker idles or NumPy allocates as much again."""
    pa.default_memory_pool().release_unused()


def _make_low_memory_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of non-null texts, then releases unused Arrow memory."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            func(texts[rows]) for texts in batches for rows in slice_texts(texts)
        )
        _release_arrow_memory()

    return F.arrow_udf(apply, return_type)


def count_words(texts: DataFrame) -> DataFrame:
    """Count each token in the text column, using map-side aggregation before the shuffle."""

    def merge_counts(pending: list[pa.Table]) -> list[pa.RecordBatch]:
        words, counts = (
            column.combine_chunks() for column in pa.concat_tables(pending).columns
        )
        words = words.dictionary_encode()
        totals = np.bincount(words.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        return pa.table({"word": words.dictionary, "count": totals}).to_batches(
            _WORDS_PER_BATCH
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_batches(batches):
            words, tokens, _ = _tokenize(batch["text"])
            pending.append(pa.table({"word": words, "count": np.bincount(tokens)}))
            if sum(map(len, pending)) >= _MAX_PENDING_WORDS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)
        pending.clear()
        _release_arrow_memory()

    return (
        texts.mapInArrow(count_partition, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _split_by_frequency(words: DataFrame, limit: int) -> tuple[pa.Table, DataFrame]:
    """Return up to `limit` of the most frequent words, by descending count, and a DataFrame of the remaining words."""
    level = F.when(
        F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH, F.floor(8 * F.log2("count"))
    ).otherwise(-1)
    histogram = (
        words.groupBy(level.alias("level"))
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    excluded_levels = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    is_frequent = level > int(excluded_levels.max(initial=-1))
    frequent = (
        words.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return frequent, words.filter(~is_frequent)


def _assign_unit_ids(words: DataFrame, start_id: int) -> DataFrame:
    """Assign unit ids from `start_id`, continuing the lexicon's sort order so that ids do not depend on its size."""
    sort_key = F.struct(
        F.octet_length("word") > _MAX_LEXICON_WORD_LENGTH, -F.col("count"), "word"
    )
    ranked = with_running_sums(
        words.withColumns({"all": F.lit(0), "one": F.lit(1)}),
        sort_key,
        ["all"],
        {"rank": "one"},
    )
    return ranked.select(
        "word", "count", (F.col("rank") + start_id - 1).cast("int").alias("unit")
    )


def _extract_rare_tokens(
    words: pa.Array, tokens: np.ndarray, starts: np.ndarray, in_lexicon: np.ndarray
) -> pa.ListArray:
    """Return the out-of-lexicon tokens of each text with their positions."""
    rare_indices = np.flatnonzero(~in_lexicon[tokens])
    text_indices = np.searchsorted(starts, rare_indices, side="right") - 1
    positions = (rare_indices - starts[text_indices]).astype(np.int32)
    return make_list_array(
        text_indices,
        len(starts),
        make_struct_array(word=words.take(tokens[rare_indices]), position=positions),
    )


def _join_rare_words(
    df: DataFrame, rare_words: DataFrame, *aggregations: Column
) -> DataFrame:
    """Join tokens to `rare_words` and compute `aggregations` and own_units (position << 32 | unit) per matched row."""
    packed_units = F.collect_list(
        F.shiftleft(F.col("position").cast("long"), 32) + F.col("unit")
    ).alias("own_units")
    # Salt the join: a word that was rare in training, or is too long for the lexicon, can still be a hot key here.
    tokens = join_salted(
        df.select("row", F.inline("rare")), rare_words, "word", ["row"]
    )
    return tokens.repartition("row").groupBy("row").agg(packed_units, *aggregations)


def _unpack_rare_units(
    packed_units: pa.ListArray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack own_units into flat token indices and unit ids, given each text's token offset in `starts`."""
    entries = packed_units.flatten().to_numpy()
    return (
        np.repeat(starts, packed_units.value_lengths().fill_null(0).to_numpy())
        + (entries >> 32),
        entries & 0xFFFFFFFF,
    )


def _build_neighbour_table(
    texts: DataFrame, lexicon: Lexicon, unlisted: DataFrame, units_per_row: int
) -> DataFrame:
    """Encode texts as unit ids and call `build_neighbour_table`. Ids of `unlisted` words are resolved by a join."""
    lexicon_broadcast = broadcast_model(texts.sparkSession, lexicon)

    def encode(text_batch: pa.Array) -> pa.Array:
        words, tokens, lengths = _tokenize(text_batch)
        (indices, units), starts = (
            lexicon_broadcast.value.look_up(words),
            lengths_to_offsets(lengths)[:-1],
        )
        path = pack_binary(units.astype(np.int32)[tokens], starts)
        return make_struct_array(
            path=path, rare=_extract_rare_tokens(words, tokens, starts, indices >= 0)
        )

    def decode_units(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(batch["path"])
        path = data.view(np.int32).copy()
        indices, units = _unpack_rare_units(
            batch["own_units"], offsets[:-1] // path.itemsize
        )
        path[indices] = units
        return path

    encoded = texts.select(
        _make_low_memory_udf(encode, f"struct<{_PATH_FIELDS}>")("text").alias("part")
    )
    partial_paths = materialize(
        encoded.select("part.*", F.monotonically_increasing_id().alias("row"))
    )
    paths = partial_paths.select("row", "path").join(
        _join_rare_words(partial_paths, unlisted), "row", "left"
    )
    return build_neighbour_table(paths, decode_units, lexicon.units, units_per_row)


class _Clustering(NamedTuple):
    """Clustering result.

    `classes` maps units to classes, `unlisted` maps out-of-lexicon words to units, and `unlisted_words`
    holds the number of words in each of those units.
    """

    lexicon: Lexicon
    unlisted: DataFrame
    unlisted_words: np.ndarray
    classes: np.ndarray
    bigrams: np.ndarray


def _cluster_in_memory(
    neighbours: Callable[[], DataFrame],
    lexicon: Lexicon,
    unlisted: DataFrame,
    size: int,
    sweeps: int,
) -> _Clustering:
    with scratch_scope():
        classes, bigrams = cluster_units(neighbours(), lexicon.units, size, sweeps)
    return _Clustering(
        lexicon, unlisted, np.ones(lexicon.unlisted, bool), classes, bigrams
    )


def _cluster_distributed(
    neighbours: Callable[[], DataFrame],
    lexicon: Lexicon,
    unlisted: DataFrame,
    size: int,
    sweeps: int,
) -> _Clustering:
    """Cluster using joins, then merge the `unlisted` words into one unit per class to bound the model size."""
    bigrams = np.zeros((size, size), np.int64)

    def assign_classes() -> DataFrame:
        assignments, bigrams[:] = cluster_by_joins(
            neighbours(), lexicon.units, size, sweeps
        )
        return assignments

    assignments = materialize_and_cleanup(unlisted.sparkSession, assign_classes)
    start_id = lexicon.clustered
    is_unlisted = F.col("unit").between(start_id, start_id + lexicon.unlisted - 1)
    other_classes = (
        assignments.filter(~is_unlisted).toArrow().sort_by("unit")["own"].to_numpy()
    )
    class_sizes = assignments.filter(is_unlisted).groupBy("own").count().toArrow()
    return _Clustering(
        lexicon=replace(lexicon, unlisted=size),
        unlisted=materialize(
            unlisted.join(assignments, "unit").selectExpr(
                "word", "count", f"{start_id} + own AS unit"
            )
        ),
        unlisted_words=np.bincount(
            class_sizes["own"].to_numpy(), class_sizes["count"].to_numpy(), size
        ),
        classes=np.insert(other_classes, start_id, np.arange(size)).astype(
            np.min_scalar_type(-size)
        ),
        bigrams=bigrams,
    )


def _count_words_per_unit(
    bucketed_words: DataFrame, lexicon: Lexicon, unlisted_words: np.ndarray
) -> np.ndarray:
    bucket = (
        F.conv(F.hex(F.substring(F.col("word").cast("binary"), -3, 3)), 16, 10).cast(
            "long"
        )
        % _SUFFIX_BUCKETS
    )
    bucket_counts = bucketed_words.groupBy(bucket).count().toArrow()
    words_per_bucket = np.bincount(
        bucket_counts[0].to_numpy(), bucket_counts[1].to_numpy(), _SUFFIX_BUCKETS
    )
    return np.r_[
        lexicon.counts[: lexicon.clustered] > 0, unlisted_words, words_per_bucket
    ]


def _smooth_witten_bell(bigrams: np.ndarray) -> np.ndarray:
    """Interpolate transition probabilities with class frequencies, weighted by each class's distinct successor count."""
    frequencies = (bigrams.sum(axis=0) + 1) / (bigrams.sum() + len(bigrams))
    successors = np.maximum((bigrams > 0).sum(axis=1, keepdims=True), 1)
    return (bigrams + successors * frequencies) / (
        bigrams.sum(axis=1, keepdims=True) + successors
    )


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    sweeps: int = 3,
    min_cluster_count: int = 5,
    lexicon_words: int = 300_000,
    pseudo_count: float = 0.1,
    shared_units: int = 4_000_000,
) -> ClassModel:
    """Learn word classes and their transition and emission probabilities from all texts in `docs`.

    Words seen at least `min_cluster_count` times are clustered individually; the rest are clustered by suffix bucket.
    `lexicon_words` caps the size of the broadcast lexicon and does not affect results. Emissions are smoothed by adding
    `pseudo_count` to each word in a class and to one unknown word per class. With empty input, all classes are equally
    likely. Ties between classes resolve to the first one.

    With at most `shared_units` units, class assignments are broadcast. Above that threshold they are joined as a table,
    and a frequent word's neighbours are split across multiple rows and tasks. This does not affect results either.
    """
    if classes < 2 or shared_units < 1:
        raise ValueError(
            "there must be two classes or more, and room for one shared unit"
        )
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = materialize(count_words(texts))
    words = vocabulary.filter(F.col("word") != END_TOKEN)
    frequent, rare_words = _split_by_frequency(words, lexicon_words)
    end_token_count = (
        vocabulary.filter(F.col("word") == END_TOKEN).agg(F.sum("count")).first()[0]
        or 0
    )
    counts = frequent["count"].to_numpy()
    num_clustered = 1 + int((counts >= min_cluster_count).sum())
    has_min_count = F.col("count") >= min_cluster_count
    unlisted = materialize_and_cleanup(
        spark, lambda: _assign_unit_ids(rare_words.filter(has_min_count), num_clustered)
    )
    lexicon = Lexicon(
        words=pa.concat_arrays(
            [pa.array([END_TOKEN]), *frequent["word"].cast(pa.string()).chunks]
        ),
        counts=np.r_[end_token_count, counts],
        clustered=num_clustered,
        unlisted=unlisted.count(),
    )

    def build_neighbours() -> DataFrame:
        return materialize_and_cleanup(
            spark,
            lambda: _build_neighbour_table(texts, lexicon, unlisted, shared_units),
        )

    cluster = (
        _cluster_in_memory if lexicon.units <= shared_units else _cluster_distributed
    )
    lexicon, unlisted, unlisted_words, unit_classes, bigrams = cluster(
        build_neighbours, lexicon, unlisted, classes, sweeps
    )
    class_sizes = np.bincount(
        unit_classes,
        _count_words_per_unit(words.filter(~has_min_count), lexicon, unlisted_words),
        classes,
    )
    num_outcomes = np.r_[1, class_sizes[1:] + 1]
    return ClassModel(
        lexicon=lexicon,
        rare_words=unlisted.unionByName(
            rare_words.filter(~has_min_count), allowMissingColumns=True
        ),
        classes=unit_classes,
        log_transitions=np.log10(_smooth_witten_bell(bigrams)),
        log_class_totals=np.log10(bigrams.sum(axis=0) + pseudo_count * num_outcomes),
        train_tokens=int(bigrams.sum()),
        distinct_tokens=int(class_sizes.sum()),
        pseudo_count=pseudo_count,
    )


def _compute_partial_scores(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute each text's partial score from the lexicon and collect its out-of-lexicon tokens for a later join."""
    model_broadcast = broadcast_model(
        docs.sparkSession, (model.lexicon, model.classes, model.pseudo_count)
    )

    def score(texts: pa.Array) -> pa.Array:
        lexicon, classes, pseudo_count = model_broadcast.value
        words, tokens, lengths = _tokenize(texts)
        indices, units = lexicon.look_up(words)
        in_lexicon = indices >= 0
        counts = lexicon.counts[indices]
        starts = lengths_to_offsets(lengths)[:-1]
        return make_struct_array(
            n_tokens=lengths.astype(np.int64),
            n_known=np.add.reduceat(
                (in_lexicon & (counts > 0))[tokens], starts, dtype=np.int64
            ),
            log_counts=np.add.reduceat(
                (in_lexicon * np.log10(counts + pseudo_count))[tokens], starts
            ),
            path=pack_binary(classes[units][tokens], starts),
            rare=_extract_rare_tokens(words, tokens, starts, in_lexicon),
        )

    scored = docs.select(
        "doc_id",
        _make_low_memory_udf(score, _PARTIAL_SCORE_SCHEMA)(text_or_empty()).alias(
            "part"
        ),
    )
    return materialize(
        scored.select("doc_id", "part.*", F.monotonically_increasing_id().alias("row"))
    )


def _class_log_probability(model: ClassModel) -> Column:
    """Compute the class-dependent term of the score from the path and own_units columns."""
    model_broadcast = broadcast_model(
        model.rare_words.sparkSession,
        (model.classes, model.log_transitions - model.log_class_totals),
    )

    def score(paths: pa.Array, packed_units: pa.Array) -> pa.Array:
        classes, transition_scores = model_broadcast.value
        data, offsets = to_bytes_and_offsets(paths)
        path = data.view(classes.dtype).copy()
        starts = offsets[:-1] // classes.itemsize
        indices, units = _unpack_rare_units(packed_units, starts)
        path[indices] = classes[units]
        return pa.array(
            np.add.reduceat(transition_scores[np.roll(path, 1), path], starts)
        )

    def score_slices(paths: pa.Array, packed_units: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score(paths[rows], packed_units[rows]) for rows in slice_texts(paths)]
        )

    return F.arrow_udf(score_slices, "double")("path", "own_units")


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, train_tokens, base_score, score and perplexity for each input row.

    score is the text's log10 probability under the class model. base_score is its log10 probability under a unigram
    model with the same pseudo count. A null or empty text consists of just the end token. Duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty result.
    """
    partial_scores = _compute_partial_scores(docs, model)
    log_gain = F.log10(F.col("count") / model.pseudo_count + 1)
    aggregations = F.count("*").alias("rare_known"), F.sum(log_gain).alias("rare_gain")
    joined = partial_scores.withColumn("rare", F.size("rare")).join(
        _join_rare_words(partial_scores, model.rare_words, *aggregations), "row", "left"
    )
    joined = joined.fillna(0, ["rare_known", "rare_gain"]).withColumn(
        "log_classes", _class_log_probability(model)
    )
    log_counts = (
        F.col("log_counts")
        + F.col("rare") * float(np.log10(model.pseudo_count))
        + F.col("rare_gain")
    )
    log_total = float(
        np.log10(model.train_tokens + model.pseudo_count * (model.distinct_tokens + 1))
    )
    score = log_counts + F.col("log_classes")
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )
