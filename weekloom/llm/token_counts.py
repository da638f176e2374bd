"""Compute exact token counts, distributing large documents across tasks as overlapping chunks.

The tokenizer splits text into words from left to right without lookbehind and encodes each word independently.
If two adjacent chunks both start a word at the same offset, far enough from both chunk boundaries to be unaffected,
the left chunk's tokens are correct up to that offset and the right chunk's from it onward, so they are spliced there.
A document with an overlap that has no splice point is retried with larger overlaps, ultimately as a single chunk.
"""

from functools import reduce
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding

from weekloom.llm.batches import broadcast_model, make_sliced_udf, make_text_udf
from weekloom.llm.documents import text_or_empty
from weekloom.llm.encoding import ENCODING_SLICE_BYTES, ID_BYTES, Encoder
from weekloom.operators.joins import join_side
from weekloom.sources.scratch import materialize, materialize_and_cleanup

_OVERLAP_GROWTH_FACTOR = 16


def _split_into_chunks(text: str, stride: int, overlap: int) -> list[str]:
    return [
        text[start : start + stride + overlap]
        for start in range(0, max(len(text) - overlap, 1), stride)
    ]


def _word_starts(encoding: Encoding, char_range: range) -> dict[int, int]:
    """Map each word start in `char_range`, as an offset into that range, to the index of the word's first token."""
    token_pairs = pairwise(zip(encoding.word_ids, encoding.offsets))
    return {
        start - char_range.start: token_index
        for token_index, (
            (prev_word_id, (_, prev_end)),
            (word_id, (start, _)),
        ) in enumerate(token_pairs, 1)
        # Normalisation can expand one character into several words; such offsets are not safe splice points.
        if start in char_range and word_id != prev_word_id and prev_end <= start
    }


def encode_chunk(
    encoder: Encoder, chunk: str, stride: int, overlap: int
) -> tuple[int, dict, dict]:
    """Return a chunk's token count and, for each of its two overlaps, the number of tokens to drop per splice point.

    Offsets are expensive and only needed in the overlaps, so they are computed for just the chunk's head and tail.
    """
    n_tokens = len(encoder.encode(pa.array([chunk]))[0].as_buffer()) // ID_BYTES
    tail_offset = encoder.last_safe_cut(chunk[:stride])
    head, tail = (
        encoder.tokenizer.encode(text, add_special_tokens=False)
        for text in (chunk[:overlap], chunk[tail_offset:])
    )
    head_starts = _word_starts(head, range(encoder.reach, overlap - encoder.reach))
    tail_starts = _word_starts(
        tail,
        range(
            stride - tail_offset + encoder.reach,
            stride - tail_offset + overlap - encoder.reach,
        ),
    )
    return (
        n_tokens,
        head_starts,
        {
            offset: len(tail) - token_index
            for offset, token_index in tail_starts.items()
        },
    )


def _count_spliced_tokens(
    texts: DataFrame, encoder_bc: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return n_tokens and n_chunks for each row. n_tokens is null if any adjacent chunks could not be aligned."""
    split_udf = make_text_udf(
        lambda text: _split_into_chunks(text, stride, overlap), "array<string>"
    )
    encode_udf = make_text_udf(
        lambda chunk: encode_chunk(encoder_bc.value, chunk, stride, overlap),
        "struct<size: long, head: map<int, int>, tail: map<int, int>>",
    )
    chunks = texts.select(
        "row", F.posexplode(split_udf("text")).alias("number", "chunk")
    ).repartition("row", "number")
    encoded = chunks.select(
        "row", "number", encode_udf("chunk").alias("encoded")
    ).select("row", "number", "encoded.*")
    chunk_pairs = encoded.withColumn(
        "next_head", F.lead("head").over(Window.partitionBy("row").orderBy("number"))
    )
    splice_point = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    overlap_tokens = F.when(F.isnull("next_head"), 0).otherwise(
        F.col("tail")[splice_point] + F.col("next_head")[splice_point]
    )
    net_counts = chunk_pairs.select(
        "row", (F.col("size") - overlap_tokens).alias("own")
    )
    n_tokens = F.when(F.count("own") == F.count("*"), F.sum("own"))
    return net_counts.groupBy("row").agg(
        n_tokens.alias("n_tokens"), F.count("*").alias("n_chunks")
    )


def _count_in_chunks(
    texts: DataFrame, encoder_bc: Broadcast, stride: int, overlap: int
) -> DataFrame:
    pending = texts = materialize(
        texts.withColumn("row", F.monotonically_increasing_id())
    )
    aligned_counts = []
    while True:
        counts = materialize(
            _count_spliced_tokens(pending, encoder_bc, stride, overlap)
        )
        aligned_counts.append(counts.filter("n_tokens IS NOT NULL"))
        failed = counts.filter("n_tokens IS NULL").select("row")
        if failed.isEmpty():
            return (
                texts.drop("text")
                .join(reduce(DataFrame.union, aligned_counts), "row")
                .drop("row")
            )
        pending = texts.join(join_side(failed), "row", "semi")
        overlap *= _OVERLAP_GROWTH_FACTOR
        stride = max(stride, 2 * overlap)


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Count tokens using the `vocabulary` file and return doc_id, n_bytes, n_tokens and n_chunks for each row.

    Chunks start every `chunk_chars` code points. Texts that fit in one chunk need no splicing and are not shuffled.
    Special token strings within a text count as that token. Null and empty texts have zero tokens.
    Duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    spark = docs.sparkSession
    encoder_bc = broadcast_model(spark, Encoder(vocabulary))

    def count_batch(chunks: pa.Array) -> pa.Array:
        return pc.divide(pc.binary_length(encoder_bc.value.encode(chunks)), ID_BYTES)

    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    needs_chunking = F.length("text") > chunk_chars + overlap_chars
    single_chunk_counts = texts.filter(~needs_chunking).withColumns(
        {
            "n_tokens": make_sliced_udf(count_batch, "long", ENCODING_SLICE_BYTES)(
                "text"
            ),
            "n_chunks": F.lit(1).cast("long"),
        }
    )
    multi_chunk_counts = materialize_and_cleanup(
        spark,
        lambda: _count_in_chunks(
            texts.filter(needs_chunking), encoder_bc, chunk_chars, overlap_chars
        ),
    )
    return single_chunk_counts.drop("text").unionByName(multi_chunk_counts)
