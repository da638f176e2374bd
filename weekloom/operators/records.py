"""Queries on the result table: the report, column extracts, batched lookups and text searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekloom.operators.joins import prefilter_by_keys, prefilter_by_integer_keys
from weekloom.operators.search import search_records
from weekloom.schema import (
    RECORD_DATA_COLUMNS,
    RECORD_MEASURE_COLUMNS,
    RECORD_SCHEMA,
    RECORD_STRING_COLUMNS,
    RECORD_WEEK_COLUMNS,
    REPORT_SCHEMA,
    resolve_columns,
    require_columns,
)
from weekloom.sources.scratch import materialize

# Field keys in detail views are the column name followed by this suffix.
FIELD_KEY_SUFFIX = "2"


def _display_exprs(names: Sequence[str]) -> list[str]:
    """Build SQL expressions that display null numbers as 0 for planners and leave string columns unchanged."""
    return [
        (
            f"coalesce({name}, 0) AS {name}"
            if name in (*RECORD_WEEK_COLUMNS, *RECORD_MEASURE_COLUMNS)
            else name
        )
        for name in names
    ]


def select_report_columns(table: DataFrame) -> DataFrame:
    """Select the fourteen typed report columns, raising an error if any is missing."""
    return resolve_columns(table, REPORT_SCHEMA, "the result table").selectExpr(
        _display_exprs(REPORT_SCHEMA.names)
    )


def extract_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` exactly as stored, without reading the other columns."""
    require_columns(table, columns, "the result table")
    return table.select(*columns)


def filter_requests_by_kind(lookups: DataFrame, kind: str) -> DataFrame:
    """Return the requests of the given kind, with idx for "key" requests or item_name for "name" requests."""
    return lookups.filter(F.col("kind") == kind).select(
        "lookup_id", "idx" if kind == "key" else "item_name"
    )


def top_requests(lookups: DataFrame, top: int = 50) -> DataFrame:
    """Return the `top` keys and the `top` names by request_count, each with its first lookup_id.

    Ties are broken by earliest request. Null keys and names are ignored.
    """

    def top_for_kind(kind: str, column: str) -> DataFrame:
        requests = (
            filter_requests_by_kind(lookups, kind)
            .dropna(subset=column)
            .groupBy(F.lit(kind).alias("kind"), column)
        )
        counts = requests.agg(
            F.min("lookup_id").alias("lookup_id"), F.count("*").alias("request_count")
        )
        return counts.orderBy(F.desc("request_count"), "lookup_id").limit(top)

    return top_for_kind("key", "idx").unionByName(
        top_for_kind("name", "item_name"), allowMissingColumns=True
    )


def _join_key_requests(
    records: DataFrame, lookups: DataFrame, exprs: Sequence[str]
) -> DataFrame:
    """Left join "key" requests to records, returning a found flag and the SQL `exprs` for each matched record."""
    requests = filter_requests_by_kind(lookups, "key")
    candidates = prefilter_by_integer_keys(records, requests, "idx").selectExpr(
        "idx", "true AS found", *exprs
    )
    value_cols = candidates.columns[2:]
    return requests.join(candidates, "idx", "left").selectExpr(
        "lookup_id", "idx", "found IS NOT NULL AS found", *value_cols
    )


def lookup_by_key(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up the record for each "key" request. Unknown keys return found = false and null fields.

    As in the other lookups, small request batches are pushed down as a scan filter, enabling data skipping on sorted tables.
    """
    return _join_key_requests(records, lookups, _display_exprs(RECORD_DATA_COLUMNS))


def lookup_by_name(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each "name" request to all records whose item_name matches exactly."""
    requests = filter_requests_by_kind(lookups, "name")
    matches = prefilter_by_keys(
        records, requests.dropna(subset="item_name"), ["item_name"]
    ).join(requests, "item_name")
    return matches.selectExpr("lookup_id", "idx", *_display_exprs(RECORD_DATA_COLUMNS))


def lookup_as_map(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per "key" request, with the record in `details` as a map from field key to string value.

    Null values stay in the map and are counted in null_count. An unknown or null key returns an empty map.
    """
    entries_sql = ", ".join(
        f"'{name}{FIELD_KEY_SUFFIX}', string({name})" for name in RECORD_SCHEMA.names
    )
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in RECORD_SCHEMA.names)
    # Build the maps after the join: Spark estimates a map's size as one entry and would broadcast far too much data.
    return _join_key_requests(records, lookups, RECORD_DATA_COLUMNS).selectExpr(
        "lookup_id",
        "idx",
        "found",
        f"IF(found, map({entries_sql}), map()) AS details",
        f"IF(found, {len(RECORD_SCHEMA)}, 0) AS entry_count",
        f"IF(found, {null_count_sql}, 0) AS null_count",
    )


def lookup_as_key_values(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Explode `lookup_as_map` into one row per map entry. Unknown keys produce no rows."""
    pairs = lookup_as_map(records, lookups).select(
        "lookup_id", "idx", F.explode("details").alias("field_key", "field_value")
    )
    return pairs.withColumn("is_null", F.col("field_value").isNull())


def search(records: DataFrame, searches: DataFrame) -> DataFrame:
    """Run each substring search on the string column it specifies. See `search_records` for the matching rules."""
    matches = search_records(records.select(RECORD_SCHEMA.names), searches)
    return matches.selectExpr("search_id", "idx", *_display_exprs(RECORD_DATA_COLUMNS))


def lookup_by_words(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Match each "name" request to the records whose item_name contains the requested words in order.

    This also matches padded or partial names; is_exact flags the matches that `lookup_by_name` would return too.
    ``%`` and ``_`` are wildcards, as in a search. A null or blank name matches nothing.
    """
    requests = (
        filter_requests_by_kind(lookups, "name")
        .filter("trim(item_name) <> ''")
        .toDF("search_id", "asked")
    )
    searches = requests.selectExpr(
        "search_id",
        "'item_name' AS field_name",
        "replace(asked, ' ', '%') AS search_text",
        "false AS is_literal",
    )
    matches = search(records, searches).join(requests, "search_id")
    return matches.selectExpr(
        "search_id AS lookup_id", "idx", "item_name", "item_name = asked AS is_exact"
    )


def answer_requests(
    records: DataFrame, lookups: DataFrame, searches: DataFrame
) -> DataFrame:
    """Run all key lookups, name lookups and searches, returning one row per match with the record's last_op.

    Unmatched requests, including invalid ones, return one row with found = false.
    """
    request_key = ["request_kind", "request_id"]
    matches = materialize(
        lookup_by_key(records, lookups)
        .filter("found")
        .selectExpr("'key' AS request_kind", "lookup_id AS request_id", "idx")
        .union(
            lookup_by_name(records, lookups).selectExpr("'name'", "lookup_id", "idx")
        )
        .union(search(records, searches).selectExpr("'search'", "search_id", "idx"))
    )
    requests = (
        lookups.filter("kind IN ('key', 'name')")
        .select("kind", "lookup_id")
        .toDF(*request_key)
    )
    requests = requests.union(searches.selectExpr("'search'", "search_id"))
    unmatched = requests.join(
        matches.select(request_key).distinct(), request_key, "anti"
    ).withColumn("found", F.lit(False))
    found = matches.join(records, "idx").selectExpr(
        *request_key,
        "true found",
        "idx",
        *_display_exprs(RECORD_DATA_COLUMNS),
        "last_op",
    )
    return found.unionByName(unmatched, allowMissingColumns=True)
