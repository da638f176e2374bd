"""Column expressions for document tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ids may be null or duplicated, so per-document results are joined back on a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def bytes_or_empty(column: str = "text") -> Column:
    """Return the column's raw bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def text_hash(column: str = "text") -> Column:
    return F.xxhash64(bytes_or_empty(column)).alias("text_hash")


def is_held_out(num_folds: int) -> Column:
    """Return whether the CRC-32 of doc_id assigns the document to the first of `num_folds` folds; false for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0,
        F.lit(False),
    )
