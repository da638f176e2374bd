"""Pack tokenized documents into training sequences with little padding.

`chunk_documents` splits documents into pieces, `pack_pieces` assigns each a sequence and offset, and
`assemble_sequences` concatenates their token ids. Only a length histogram is collected to the driver;
pieces are matched to the packing plan by rank.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekloom.llm.batches import broadcast_model, make_sliced_udf
from weekloom.llm.documents import text_or_empty
from weekloom.llm.encoding import ENCODING_SLICE_BYTES, ID_BYTES, Encoder
from weekloom.llm.packing_plan import Pattern, plan_sequences
from weekloom.operators.partitioning import with_row_number
from weekloom.sources.scratch import materialize

CONTEXT_LENGTH = 2048


def chunk_documents(
    docs: DataFrame, vocabulary: str, eos_id: int = 1, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize and split documents into pieces with doc_id, start, length, doc_tokens and ids (little-endian uint32).

    `eos_id` is appended to every document, so null or empty text yields only that token. Only documents longer
    than `window` are split, into full windows and a remainder. Duplicate rows each produce their own pieces.
    """
    encoder = broadcast_model(docs.sparkSession, Encoder(vocabulary))
    encode = make_sliced_udf(
        lambda texts: encoder.value.encode(texts).cast(pa.binary()),
        "binary",
        ENCODING_SLICE_BYTES,
    )
    ids = F.concat(encode(text_or_empty()), F.lit(eos_id.to_bytes(ID_BYTES, "little")))
    encoded = docs.select("doc_id", ids.alias("ids")).withColumn(
        "doc_tokens", F.expr(f"length(ids) div {ID_BYTES}")
    )
    pieces = F.transform(
        F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(window)),
        lambda start: F.struct(
            start.alias("start"),
            F.least(F.col("doc_tokens") - start, F.lit(window)).alias("length"),
            F.substring(
                "ids", (start * ID_BYTES + 1).cast("int"), window * ID_BYTES
            ).alias("ids"),
        ),
    )
    return encoded.select("doc_id", F.inline(pieces), "doc_tokens")


def _build_slot_table(
    spark: SparkSession, plan: list[tuple[Pattern, int]]
) -> DataFrame:
    """Build a lookup table from piece size and rank range to sequence ids.

    It has only a few rows per pattern, so its size is bounded by the window.
    """
    rows = []
    assigned_counts = Counter()
    num_sequences = 0
    for pattern, repeats in plan:
        for size, copies in Counter(pattern).items():
            rows.append(
                (
                    size,
                    assigned_counts[size] + 1,
                    assigned_counts[size] + copies * repeats,
                    copies,
                    num_sequences,
                )
            )
            assigned_counts[size] += copies * repeats
        num_sequences += repeats
    columns = ["size", "first_rank", "last_rank", "copies", "first_sequence"]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, grain: int = 4, max_depth: int = 3
) -> DataFrame:
    """Assign each piece (doc_id, start, length, ...) a sequence_id and an offset, packing contiguously from 0.

    For planning, lengths are rounded up to multiples of `grain` and combined in patterns of up to `max_depth` pieces.
    Pieces of equal size are ordered by a hash of doc_id and start, so the layout is independent of partitioning.
    Other columns are preserved, except that existing sequence_id and offset columns are replaced.
    """
    if window % grain:
        raise ValueError("the window must be a multiple of the grain")
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.xxhash64("doc_id", "start", "length").alias("lot"),
            F.ceil(F.col("length") / grain).alias("size"),
            "length",
            F.monotonically_increasing_id().alias("row"),
        )
    )
    histogram = np.zeros(window // grain + 1, np.int64)
    size = F.when(F.col("length").between(1, window), F.col("size")).otherwise(0)
    counts = materialized.groupBy(size).count().toArrow()
    histogram[counts[0].to_numpy()] = counts[1].to_numpy()
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces do not have a length of 1 to {window}")

    slots = _build_slot_table(pieces.sparkSession, plan_sequences(histogram, max_depth))
    window_spec = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    layout = (
        with_row_number(
            materialized.drop("piece"), ["lot", "row"], "rank", within=["size"]
        )
        .join(F.broadcast(slots), "size")
        .filter("rank BETWEEN first_rank AND last_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div copies")
        )
        .select(
            "row",
            "sequence_id",
            (F.sum("length").over(window_spec) - F.col("length")).alias("offset"),
        )
    )
    return materialized.join(layout, "row").select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return the ids, n_tokens (excluding padding) and piece start offsets for each sequence_id.

    A sequence is padded to `window` tokens unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.call_function(
        "rpad",
        ids,
        padded_length * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )
