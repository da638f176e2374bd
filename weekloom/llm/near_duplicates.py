"""Near-duplicate document detection with SimHash.

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before the search, so any
number of exact copies adds only one row. The joins back to the rows are salted to avoid skew from large groups.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from weekloom.llm.batches import make_text_udf
from weekloom.llm.components import connected_components
from weekloom.llm.documents import bytes_or_empty
from weekloom.llm.hamming import BITS, to_bit_matrix, find_hamming_edges
from weekloom.operators.joins import join_salted, join_side
from weekloom.sources.scratch import materialize, materialize_and_cleanup

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return a signed 64-bit fingerprint with the bits that are set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms
    a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += to_bit_matrix(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view(np.int64)[0]
    )


def _materialize_fingerprints(
    docs: DataFrame, shingle_words: int, *extra_columns: Column
) -> DataFrame:
    """Materialize each row's doc_id and fingerprint with a unique row id to distinguish duplicate rows."""
    fingerprint = make_text_udf(partial(simhash, shingle_words=shingle_words), "long")(
        bytes_or_empty()
    )
    fingerprints = docs.select(
        *extra_columns, "doc_id", fingerprint.alias("fingerprint")
    )
    return materialize(fingerprints.withColumn("row", F.monotonically_increasing_id()))


def _min_per_group(fingerprints: DataFrame, value: Column, radius: int) -> DataFrame:
    """Return the group's minimum `value` for each fingerprint whose group has more than one row."""

    def build() -> DataFrame:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min(value).alias("least"), F.count("*").alias("size")
            )
        )
        roots = connected_components(
            find_hamming_edges(distinct, radius)
        ).withColumnRenamed("node", "fingerprint")
        with_roots = materialize(
            distinct.join(roots, "fingerprint", "left").withColumn(
                "root", F.coalesce("root", "fingerprint")
            )
        )
        groups = with_roots.groupBy("root").agg(
            F.min("least").alias("least"), F.sum("size").alias("size")
        )
        duplicate_groups = groups.filter("size > 1").drop("size")
        return join_salted(
            with_roots.select("fingerprint", "root"),
            duplicate_groups,
            "root",
            ["fingerprint"],
        ).drop("root")

    return materialize_and_cleanup(fingerprints.sparkSession, build)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return doc_id, `simhash` fingerprint and component_id (the connected component's smallest doc_id) per row.

    Fingerprints are connected if their Hamming distance is at most `radius`. Null and empty texts have fingerprint 0,
    which is matched like any other. component_id is null only if every doc_id in the group is null.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    grouped = join_salted(
        fingerprints,
        _min_per_group(fingerprints, F.col("doc_id"), radius),
        "fingerprint",
        ["row"],
        "left",
    )
    return grouped.select(
        "doc_id", "fingerprint", F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest doc_id (nulls last) and preserving all columns."""
    fingerprints = _materialize_fingerprints(
        docs, shingle_words, F.struct("*").alias("document")
    )
    canonical = _min_per_group(
        fingerprints,
        F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "row"),
        radius,
    )
    duplicates = (
        join_salted(fingerprints, canonical, "fingerprint", ["row"])
        .filter("row != least.row")
        .select("row")
    )
    return fingerprints.join(join_side(duplicates), "row", "anti").select("document.*")
