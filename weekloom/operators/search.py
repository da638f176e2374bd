"""Batch substring search over the string columns of records.

Small batches are compiled into literal predicates on the scan. Large batches use an n-gram join: each search is
indexed by whichever of its n-grams is rarest in the records, and is evaluated only against the distinct values
containing that n-gram. Both strategies apply the same exact match check, so they return the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weekloom.functions.text import (
    ascii_upper,
    extract_literal_segments,
    wildcard_to_regex,
)
from weekloom.operators.joins import join_salted, join_side
from weekloom.schema import RECORD_STRING_COLUMNS
from weekloom.sources.scratch import materialize

# N-grams are sliced from the UTF-8 bytes, because byte slicing takes constant time at any offset in a long string.
# Six bytes are enough to distinguish a million numeric item codes.
_NGRAM_BYTES = 6
_PATTERN_COLUMNS = ["field", "stretches", "regex"]


def build_search_patterns(searches: DataFrame) -> DataFrame:
    """Convert valid searches into patterns with a field index and match criteria.

    `stretches` holds the required literal segments, longest first. `regex` is set for wildcard searches and "" otherwise.
    """
    has_wildcards = ~F.coalesce("is_literal", F.lit(False)) & F.col(
        "search_text"
    ).rlike("[%_]")
    segments = F.filter(
        extract_literal_segments("search_text"),
        lambda segment, i: (segment != "") | (i == 0),
    )
    field_index = (
        F.array_position(
            F.lit([name.upper() for name in RECORD_STRING_COLUMNS]),
            ascii_upper("field_name"),
        )
        - 1
    )
    return searches.filter((field_index >= 0) & F.isnotnull("search_text")).select(
        "search_id",
        field_index.cast("int").alias("field"),
        F.when(has_wildcards, segments)
        .otherwise(F.array("search_text"))
        .alias("stretches"),
        F.when(has_wildcards, wildcard_to_regex("search_text"))
        .otherwise("")
        .alias("regex"),
    )


def _match_by_scan(
    records: DataFrame, patterns: Sequence[Row], id_type: str
) -> DataFrame:
    def build_predicate(pattern: Row) -> Column:
        value = F.col(RECORD_STRING_COLUMNS[pattern.field])
        contains_longest = value.contains(pattern.stretches[0])
        if not pattern.regex:
            return contains_longest
        return (
            contains_longest
            & value.contains(pattern.stretches[-1])
            & value.rlike(pattern.regex)
        )

    match_flags = F.posexplode(
        F.array(*map(build_predicate, patterns)).cast("array<boolean>")
    ).alias("number", "fits")
    search_id = F.lit([pattern.search_id for pattern in patterns]).cast(
        f"array<{id_type}>"
    )[F.col("number")]
    return (
        records.select("*", match_flags)
        .filter("fits")
        .select(search_id.alias("search_id"), *records.columns)
    )


def _explode_ngrams(column: str, size: Column) -> Column:
    """Generate one row per distinct n-gram of `size` bytes. Values in `column` must be at least that long."""
    starts = F.sequence(F.lit(1), F.length(column) - size + 1)
    return F.explode(
        F.array_distinct(
            F.transform(starts, lambda start: F.hex(F.substring(column, start, size)))
        )
    )


def candidates(values: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the unique candidate pairs of (field, value) and pattern for the exact check, with no false negatives.

    A segment shorter than an n-gram is used as its own n-gram, as is the empty segment of a wildcard-only pattern.
    A pattern has no candidates if one of its n-grams is absent from all values.
    """
    numbered = materialize(
        patterns.select(_PATTERN_COLUMNS)
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    pattern_ngrams = materialize(
        numbered.select(
            "number",
            "field",
            F.explode(F.col("stretches").cast("array<binary>")).alias("bytes"),
        ).select(
            "number",
            "field",
            _explode_ngrams(
                "bytes", F.least(F.length("bytes"), F.lit(_NGRAM_BYTES))
            ).alias("gram"),
        )
    )
    # Safe to broadcast: there are only a few fields and n-gram sizes.
    sizes = F.broadcast(
        pattern_ngrams.selectExpr("field", "int(length(gram) / 2) AS size").distinct()
    )
    value_ngrams = (
        values.withColumn("bytes", F.col("value").cast("binary"))
        .join(sizes, "field")
        .filter("size <= length(bytes)")
        .select("field", "value", _explode_ngrams("bytes", F.col("size")).alias("gram"))
    )
    keys = ["field", "gram"]
    counts = (
        value_ngrams.join(
            join_side(pattern_ngrams.select(keys).distinct()), keys, "semi"
        )
        .groupBy(keys)
        .count()
    )
    rarest = (
        pattern_ngrams.join(counts, keys, "left")
        .groupBy("number")
        .agg(F.expr("min(struct(count, gram)).gram AS gram"))
    )
    return value_ngrams.join(join_side(numbered.join(rarest, "number")), keys).select(
        "value", *_PATTERN_COLUMNS
    )


def _match_by_ngram_index(records: DataFrame, patterns: DataFrame) -> DataFrame:
    patterns = materialize(patterns)
    fields = patterns.agg(F.collect_set("field")).first()[0]
    structs = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(RECORD_STRING_COLUMNS[field]).alias("value"),
        )
        for field in fields
    ]
    cell = F.explode(F.array(*structs).cast("array<struct<field: int, value: string>>"))
    cells = records.withColumn("cell", cell).filter("cell.value IS NOT NULL")
    matches = (
        candidates(materialize(cells.select("cell.*").distinct()), patterns)
        .filter(
            "forall(stretches, stretch -> contains(value, stretch)) AND (regex = '' OR value RLIKE regex)"
        )
        .join(patterns, _PATTERN_COLUMNS)
        .select(F.struct("field", "value").alias("cell"), "search_id")
    )
    # Salt the join to handle skew: one country or channel can account for a third of all records.
    return join_salted(cells, materialize(matches), "cell", ["idx"]).select(
        "search_id", *records.columns
    )


def search_records(
    records: DataFrame, searches: DataFrame, max_conditions: int = 50
) -> DataFrame:
    """Return search_id and the record's columns for every matching (search, record) pair.

    Each search has a field_name (ASCII case-insensitive) and a search_text in which ``%`` and ``_`` are wildcards unless
    is_literal is true. A search matches nothing if its text is null or its field is not a string column. Null values
    never match. Batches larger than `max_conditions` use the n-gram join; this affects the plan but not the result.
    """
    patterns = build_search_patterns(searches)
    pattern_rows = patterns.take(max_conditions + 1)
    if len(pattern_rows) <= max_conditions:
        return _match_by_scan(records, pattern_rows, dict(patterns.dtypes)["search_id"])
    return _match_by_ngram_index(records, patterns)
