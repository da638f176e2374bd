"""Exact substring deduplication: remove all long substrings that occur more than once in the corpus.

A *window* is a substring of the minimum match length. Suffix sorting is sharded and limited to windows
that could be duplicates:

1. Parse the corpus into phrases and count them. A window containing a unique phrase is itself unique, so
   only the spans between unique phrases remain as candidates.
2. Split the candidates into *pieces*: runs of windows that share the same minimum-hash anchor. Equal windows
   have equal anchors and so go to the same bucket. Deduplicate the pieces and split skewed buckets.
3. In each task, sort the buckets' windows by prefix-free parsing and compare adjacent windows byte by byte.

Phrase and anchor hashes are only used for pruning and partitioning: collisions add comparisons but do not
affect the result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from weekloom.llm.batches import (
    to_bytes_and_offsets,
    concat_ranges,
    find_run_starts,
    split_batches,
    make_text_udf,
    rebatch_by_key,
)
from weekloom.llm.documents import DOCUMENT_KEY, bytes_or_empty, text_hash
from weekloom.llm.prefix_free import (
    TRIGGER_BYTES,
    repeated_start_mask,
    rolling_hashes,
    find_complete_phrases,
)
from weekloom.operators.joins import null_safe_join, join_salted, join_side
from weekloom.sources.scratch import materialize, materialize_and_cleanup

# Shorter strings recur by chance too often to serve as anchors or as evidence of uniqueness.
_ANCHOR_BYTES = 32
_WINDOWS_PER_BATCH = 1 << 18
_PIECES_PER_BATCH = 256
# Number of bands a skewed bucket is split into per iteration.
_NUM_BANDS = 8


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search settings: window length in bytes, mean distance between triggers and maximum distinct pieces per bucket."""

    length: int = 400
    modulus: int = 48
    bucket_pieces: int = 512

    def __post_init__(self):
        if self.length < _ANCHOR_BYTES or self.modulus < 1 or self.bucket_pieces < 1:
            raise ValueError(
                f"length must be at least {_ANCHOR_BYTES}, and modulus and bucket_pieces positive"
            )


def _extract_phrases(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return the hash and location of each trigger-delimited phrase whose length is suitable for pruning."""

    def hash_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = to_bytes_and_offsets(batch["text"])
            starts, ends, doc_indices = find_complete_phrases(
                data, offsets, config.modulus
            )
            is_eligible = (ends - starts >= min(_ANCHOR_BYTES, config.length // 4)) & (
                ends - starts <= config.length
            )
            starts, ends, doc_indices, raw = (
                starts[is_eligible],
                ends[is_eligible],
                doc_indices[is_eligible],
                data.tobytes(),
            )
            hashes = [
                xxh3_64_intdigest(raw[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            bounds = [
                (positions - offsets[doc_indices]).astype(np.int32)
                for positions in (starts, ends)
            ]
            keys = batch.select(DOCUMENT_KEY).take(doc_indices).columns
            columns = [*keys, np.array(hashes, np.uint64).view(np.int64), *bounds]
            yield pa.record_batch(columns, [*DOCUMENT_KEY, "phrase", "start", "end"])

    return texts.mapInArrow(
        hash_phrases,
        f"{texts.select(*DOCUMENT_KEY).schema.toDDL()}, phrase long, start int, end int",
    )


def _find_candidate_spans(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return each document's maximal spans that are at least one window long and contain no unique phrase.

    Documents without such spans are omitted.
    """
    location_cols = [*DOCUMENT_KEY, "start", "end"]
    unique_phrases = (
        _extract_phrases(texts, config)
        .groupBy("phrase")
        .agg(
            F.count("*").alias("copies"),
            *[F.max(name).alias(name) for name in location_cols],
        )
        .filter("copies = 1")
        .select(*location_cols)
    )
    text_ends = texts.select(
        *DOCUMENT_KEY,
        F.length("text").alias("start"),
        (F.length("text") + 1).alias("end"),
    )
    prev_start = F.lag("start", default=-1).over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    )
    return (
        unique_phrases.unionByName(text_ends.distinct())
        .select(
            *DOCUMENT_KEY,
            (prev_start + 1).alias("start"),
            (F.col("end") - 1).alias("end"),
        )
        .filter(F.col("end") - F.col("start") >= config.length)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.array("start", "end")).alias("stretches"))
    )


def _find_anchors(data: bytes, length: int) -> np.ndarray:
    """Return the position of each window's minimum-hash anchor, choosing the leftmost on ties."""
    hashes = rolling_hashes(np.frombuffer(data, np.uint8))
    width = TRIGGER_BYTES
    while width < _ANCHOR_BYTES:
        hashes = (hashes[:-width] ^ hashes[:-width] >> 29) * np.uint64(
            0xBF58476D1CE4E5B9
        ) + hashes[width:]
        width *= 2
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = length - _ANCHOR_BYTES + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _split_into_pieces(text: bytes, spans: list[list[int]], length: int) -> list[dict]:
    """Split candidate spans into pieces. Consecutive duplicates from periodic text are emitted once, with run_end."""
    pieces = []
    for span_start, span_end in spans:
        for chunk_start in range(span_start, span_end - length + 1, _WINDOWS_PER_BATCH):
            chunk = text[
                chunk_start : min(
                    chunk_start + _WINDOWS_PER_BATCH + length - 1, span_end
                )
            ]
            anchors = _find_anchors(chunk, length)
            starts = find_run_starts(anchors).tolist()
            for start, end, anchor in zip(
                starts, [*starts[1:], len(anchors)], anchors[starts].tolist()
            ):
                piece = chunk[start : end - 1 + length]
                if start and piece == pieces[-1]["piece"]:
                    pieces[-1]["run_end"] = chunk_start + start + len(piece)
                else:
                    pieces.append(
                        {
                            "start": chunk_start + start,
                            "anchor": anchor - start,
                            "piece": piece,
                        }
                    )
    return pieces


def _piece_digest() -> Column:
    return F.unhex(F.sha2("piece", 256)).alias("digest")


def _build_bucketed_pieces(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    split_udf = make_text_udf(
        lambda text, spans: _split_into_pieces(text, spans, config.length),
        "array<struct<start: int, anchor: int, piece: binary, run_end: int>>",
    )
    spans = join_side(_find_candidate_spans(texts, config), F.size("stretches"))
    pieces = null_safe_join(texts, spans, DOCUMENT_KEY, "inner").select(
        *DOCUMENT_KEY, F.inline(split_udf("text", "stretches"))
    )
    bucket = F.xxhash64(F.substring("piece", F.col("anchor") + 1, _ANCHOR_BYTES))
    return pieces.select("*", bucket.alias("bucket"), _piece_digest())


def _split_into_bands(pieces: DataFrame, width: int, length: int) -> DataFrame:
    """Split pieces by the anchor's offset within each window, in bands of `width` offsets.

    Equal windows fall in the same band. A piece's windows in one band share a substring around the anchor, which is
    hashed into the new bucket key. At width 1 that substring is the whole window, so no skewed buckets remain.
    """
    last_window = f"length(piece) - {length}"
    bands = pieces.selectExpr(
        "*",
        f"explode(sequence(int((anchor - ({last_window})) div {width}), int(anchor div {width}))) AS band",
    ).selectExpr(
        "*",
        f"anchor - band * {width} AS latest",
        f"anchor - least((band + 1) * {width} - 1, {length - _ANCHOR_BYTES}) AS earliest",
    )
    first = "greatest(earliest, 0)"
    last = f"least(latest, {last_window})"
    return bands.selectExpr(
        *DOCUMENT_KEY,
        f"start + {first} AS start",
        f"anchor - {first} AS anchor",
        f"substring(piece, {first} + 1, {last} - {first} + {length}) AS piece",
        "run_end",
        f"xxhash64({width}, band, substring(piece, latest + 1, earliest + {length} - latest)) AS bucket",
    ).select("*", _piece_digest())


def _split_skewed_buckets(pieces: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Split skewed buckets, which arise when many documents contain the same passage in different contexts."""
    balanced_dfs, width = [], 1
    while width * _NUM_BANDS < config.length:
        width *= _NUM_BANDS
    while width:
        sizes = pieces.groupBy("bucket").agg(F.count_distinct("digest").alias("size"))
        skewed_buckets = join_side(
            sizes.filter(F.col("size") > config.bucket_pieces).select("bucket")
        )
        if skewed_buckets.isEmpty():
            break
        balanced_dfs.append(pieces.join(skewed_buckets, "bucket", "anti"))
        pieces = materialize(
            _split_into_bands(
                pieces.join(skewed_buckets, "bucket", "semi"), width, config.length
            )
        )
        width //= _NUM_BANDS
    return reduce(DataFrame.unionByName, balanced_dfs, pieces)


def _find_repeats_in_buckets(
    batch: pa.RecordBatch, offsets: np.ndarray, config: RepeatSearchConfig
) -> np.ndarray:
    """Compute `repeated_start_mask` for the pieces in a batch of buckets.

    Windows within a piece are always distinct because their anchor offsets differ, so buckets with a single piece
    are skipped.
    """
    sizes = np.diff(find_run_starts(batch["bucket"].to_numpy()), append=len(batch))
    shares_bucket = np.repeat(sizes > 1, sizes)
    is_repeated = np.zeros(offsets[-1], bool)
    match_mask = repeated_start_mask(
        *to_bytes_and_offsets(batch["piece"].filter(shares_bucket)),
        config.length,
        config.modulus,
    )
    is_repeated[np.repeat(shares_bucket, np.diff(offsets))] = match_mask
    return is_repeated


def _find_repeats_in_pieces(pieces: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return the byte ranges (first, end) covered by repeated windows in each distinct piece."""

    def find_repeated_ranges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", _PIECES_PER_BATCH):
            data, offsets = to_bytes_and_offsets(batch["piece"])
            is_repeated = _find_repeats_in_buckets(batch, offsets, config)
            is_duplicate = batch["is_copied"].to_numpy(zero_copy_only=False)
            is_repeated[
                concat_ranges(
                    offsets[:-1][is_duplicate],
                    np.diff(offsets)[is_duplicate] - config.length + 1,
                )
            ] = True
            starts, ends = (
                np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
            )
            piece_indices = np.searchsorted(offsets, starts, side="right") - 1
            bounds = [
                (positions - offsets[piece_indices]).astype(np.int32)
                for positions in (starts, ends - 1 + config.length)
            ]
            yield pa.record_batch(
                [batch["digest"].take(piece_indices), *bounds],
                ["digest", "first", "end"],
            )

    has_duplicates = (F.count("*") > 1) | (F.count("run_end") > 0)
    distinct_pieces = pieces.groupBy("bucket", "digest", "piece").agg(
        has_duplicates.alias("is_copied")
    )
    partitioned = distinct_pieces.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        find_repeated_ranges, "digest binary, first int, end int"
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("number", F.count_if("opens").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("number")
    )


def find_repeated_spans(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the maximal byte spans (start, end) covered by repeated windows, per distinct doc_id and text_hash."""
    texts = docs.select("doc_id", text_hash(), bytes_or_empty().alias("text")).filter(
        F.length("text") >= config.length
    )

    def build_spans() -> DataFrame:
        initial_pieces = materialize(_build_bucketed_pieces(texts, config))
        periodic_spans = initial_pieces.filter("run_end IS NOT NULL").select(
            *DOCUMENT_KEY, "start", F.col("run_end").alias("end")
        )
        pieces = _split_skewed_buckets(initial_pieces, config)
        repeats = materialize(_find_repeats_in_pieces(pieces, config))
        joined = join_salted(pieces, repeats, "digest", [*DOCUMENT_KEY, "start"])
        return merge_spans(
            joined.selectExpr(
                *DOCUMENT_KEY, "start + first AS start", "start + end AS end"
            ).union(periodic_spans)
        )

    return materialize_and_cleanup(docs.sparkSession, build_spans)


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated substrings, returning doc_id, text_hash, n_bytes, spans and kept per row.

    spans lists the removed UTF-8 byte ranges (start, end), and kept holds the remaining bytes. All occurrences are
    removed, including overlapping ones, those within a single document and those in duplicate rows. Windows never
    cross document boundaries. Nothing is removed from null, empty or short texts. A span may split a multibyte
    character. Other columns are ignored, and empty input gives an empty result.
    """
    spans_by_doc = find_repeated_spans(docs, config).groupBy(*DOCUMENT_KEY)
    spans = join_side(
        spans_by_doc.agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        ),
        F.size("spans"),
    )
    texts = docs.select("doc_id", text_hash(), bytes_or_empty().alias("text"))
    remaining_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.length("text")),
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    # Casts between binary and string preserve the bytes, and array_join copies each byte only once.
    remaining_bytes = F.array_join(remaining_segments, "").cast("binary")
    joined = null_safe_join(texts, spans, DOCUMENT_KEY).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return joined.select(
        *DOCUMENT_KEY,
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )
