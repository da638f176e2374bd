"""Find long passages shared between documents by applying the suffix sort from `repeats` at the word level.

Fifty short words take far fewer bytes than fifty long ones, so a byte-level search misses some of these passages.
Hashing each word to a fixed width turns a window of words into a fixed-size window of bytes. Only candidate spans
are sorted: those whose minimum *anchor* (the hash of a short word n-gram) is also a minimum in another document.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    find_word_bounds,
)
from weekloom.llm.documents import DOCUMENT_KEY, text_hash, text_or_empty
from weekloom.llm.prefix_free import sliding_windows
from weekloom.llm.repeats import RepeatSearchConfig, merge_spans, find_repeated_spans
from weekloom.operators.joins import null_safe_join, join_salted, join_side
from weekloom.sources.scratch import materialize, materialize_and_cleanup

_ANCHOR_WORDS = 16
_WORD_HASH_BYTES = 3
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 29) * _HASH_MULTIPLIER


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a `_WORD_HASH_BYTES`-byte hash of each word, and the offsets of the texts into those hashes."""
    data, offsets = to_bytes_and_offsets(texts)
    starts, ends = find_word_bounds(data, offsets)
    # Read each word in 8-byte chunks, hashing each chunk with the byte count from its start to the end of the word.
    chunk_counts = (ends - starts + 7) // 8
    chunk_offsets = lengths_to_offsets(chunk_counts)
    bytes_left = np.repeat(
        ends - starts + 8 * chunk_offsets[:-1], chunk_counts
    ) - 8 * np.arange(chunk_offsets[-1])
    values = sliding_windows(np.r_[data, np.zeros(8, np.uint8)], 8, "<u")[
        np.repeat(ends, chunk_counts) - bytes_left
    ]
    values <<= (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
    prefix_sums = np.cumsum(
        _mix_hashes(_mix_hashes(_mix_hashes(values) + bytes_left.view(np.uint64)))
    )[chunk_offsets[1:] - 1]
    return np.diff(
        prefix_sums, prepend=np.uint64(0)
    ) >> 64 - 8 * _WORD_HASH_BYTES, np.searchsorted(starts, offsets)


def _ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sliding window of `ngram_size` consecutive word hashes."""
    hashes, width = word_hashes, 1
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        width = width + step
    return hashes


def _anchor_runs(texts: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows with the same minimum anchor.

    Return each run's text index, anchor and range of window starts (end exclusive).
    """
    word_hashes, text_offsets = hash_words(texts)
    min_anchors = _mix_hashes(_ngram_hashes(word_hashes, _ANCHOR_WORDS))
    width = _ANCHOR_WORDS
    while width < min_words:
        step = min(width - _ANCHOR_WORDS + 1, min_words - width)
        min_anchors = np.minimum(min_anchors[:-step], min_anchors[step:])
        width = width + step

    row_indices = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
    in_bounds = row_indices[: len(min_anchors)] == row_indices[min_words - 1 :]
    continues_run = np.r_[
        False,
        in_bounds[:-1] & in_bounds[1:] & (min_anchors[:-1] == min_anchors[1:]),
        False,
    ][: len(min_anchors) + 1]
    starts = np.flatnonzero(in_bounds & ~continues_run[:-1])
    ends = np.flatnonzero(in_bounds & ~continues_run[1:]) + 1
    relative_bounds = (
        (bounds - text_offsets[row_indices[starts]]).astype(np.int32)
        for bounds in (starts, ends)
    )
    return row_indices[starts], min_anchors[starts].view(np.int64), *relative_bounds


def _map_text_slices(
    texts: DataFrame, map_fn: Callable[[pa.RecordBatch], tuple], columns: dict[str, str]
) -> DataFrame:
    """Apply `map_fn` to each slice of `texts`.

    `map_fn` returns row indices, which are replaced by document keys, followed by an array for each of `columns`.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, *arrays = map_fn(batch)
            yield pa.record_batch(
                [*batch.select(DOCUMENT_KEY).take(row_indices).columns, *arrays],
                [*DOCUMENT_KEY, *columns],
            )

    schema_fields = [*texts.select(*DOCUMENT_KEY).dtypes, *columns.items()]
    return texts.mapInArrow(map_partition, ", ".join(map(" ".join, schema_fields)))


def _find_candidate_windows(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each document's ranges of window starts that share a minimum anchor with another document.

    Documents without such windows are omitted.
    """
    columns = {"anchor": "long", "start": "int", "end": "int"}
    doc_hash = F.xxhash64(*DOCUMENT_KEY)
    runs = materialize(
        _map_text_slices(
            texts, lambda batch: _anchor_runs(batch["text"], min_words), columns
        )
    )
    shared_anchors = (
        runs.groupBy("anchor")
        .agg((F.min(doc_hash) < F.max(doc_hash)).alias("is_shared"))
        .filter("is_shared")
    )
    starts = merge_spans(
        join_salted(
            runs, materialize(shared_anchors.select("anchor")), "anchor", DOCUMENT_KEY
        )
    )
    return starts.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.array("start", "end"))).alias("starts")
    )


def _encode_candidate_spans(
    batch: pa.RecordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index, first word index and packed word hashes of each span of candidate windows.

    Windows are deduplicated within each text, keeping the first occurrence.
    """
    word_hashes, text_offsets = hash_words(batch["text"])
    starts, ends = batch["starts"].flatten().flatten().to_numpy().reshape(-1, 2).T
    row_indices = np.repeat(
        np.arange(len(batch), dtype=np.uint64),
        batch["starts"].value_lengths().to_numpy(),
    )
    positions = concat_ranges(text_offsets[row_indices] + starts, ends - starts)
    is_first = np.zeros(len(word_hashes), bool)
    dedup_keys = _mix_hashes(
        _ngram_hashes(word_hashes, min_words)[positions]
    ) + np.repeat(row_indices, ends - starts)
    is_first[positions[np.unique(dedup_keys, return_index=True)[1]]] = True

    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    lengths = ends - starts - 1 + min_words
    encoded = (
        word_hashes[concat_ranges(starts, lengths)]
        .astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_WORD_HASH_BYTES]
        .ravel()
    )
    spans = to_binary_array(
        encoded, lengths_to_offsets(lengths * _WORD_HASH_BYTES)
    ).cast(pa.binary())
    return row_indices, (starts - text_offsets[row_indices]).astype(np.int32), spans


def find_shared_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Return the maximal word spans (start, end) covered by `min_words`-word windows that occur in another document.

    Words are split on any run of ASCII whitespace and indexed from 0. Two words are treated as equal if their 24-bit
    hashes match. A passage repeated within a document is reported at its first occurrence. Rows with the same doc_id
    and text_hash count as one document. Null, empty and short texts produce no rows, nor does empty input.
    """
    if min_words < _ANCHOR_WORDS:
        raise ValueError(f"a passage has at least {_ANCHOR_WORDS} words")
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_hash(), text_or_empty().alias("text"))
    columns = {"origin": "int", "codes": "binary"}

    def build() -> DataFrame:
        candidate_windows = join_side(
            materialize_and_cleanup(
                spark, lambda: _find_candidate_windows(texts, min_words)
            ),
            F.size("starts"),
        )
        candidate_docs = null_safe_join(texts, candidate_windows, DOCUMENT_KEY, "inner")
        spans = _map_text_slices(
            candidate_docs,
            lambda batch: _encode_candidate_spans(batch, min_words),
            columns,
        )
        spans = materialize(
            spans.withColumn("stretch", F.monotonically_increasing_id())
        )
        encoded = spans.selectExpr("stretch AS doc_id", "codes AS text")
        matches = find_repeated_spans(
            encoded, RepeatSearchConfig(min_words * _WORD_HASH_BYTES, modulus=32)
        ).selectExpr(
            "doc_id AS stretch",
            f"int(ceil(start / {_WORD_HASH_BYTES})) AS first",
            f"int(end / {_WORD_HASH_BYTES}) AS last",
        )
        joined = matches.join(spans, "stretch")
        return merge_spans(
            joined.selectExpr(
                *DOCUMENT_KEY, "origin + first AS start", "origin + last AS end"
            )
        )

    return materialize_and_cleanup(spark, build)


def with_passage_word_count(df: DataFrame, passages: DataFrame) -> DataFrame:
    """Add n_passage_words, the number of words in `find_shared_passages` spans, joining on doc_id and text_hash."""
    counts = passages.groupBy(*DOCUMENT_KEY).agg(
        F.expr("sum(end - start) AS n_passage_words")
    )
    return null_safe_join(df, join_side(counts), DOCUMENT_KEY).fillna(
        0, ["n_passage_words"]
    )
