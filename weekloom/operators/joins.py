"""Null-safe and salted joins, filter pushdown, and deduplication by key."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekloom.sources.scratch import materialize, materialize_with_size

_SLOTS_PER_PARTITION = 16
# Salted keys are hash-partitioned, so each must have few enough rows for several to share a partition.
_SALTS_PER_PARTITION = 4
# Spark pushes IN lists up to this size down to Parquet value by value. Longer lists skip pages only by their min/max range.
_VALUES_PER_IN_LIST = 10
_MAX_IN_LISTS = 20
# A task's hash table cannot spill, and needs roughly ten times the on-disk size of its rows.
_MAX_HASH_JOIN_BYTES = 16 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality; each join key appears once in the result.

    No broadcast is forced: Spark broadcasts a side if it is small enough, and otherwise
    shuffles both sides and splits skewed partitions.
    """
    # Keys are listed from coarse to fine. Reversing them lets most sort comparisons short-circuit on the first key.
    aliases = {key: f"_right_{key}" for key in reversed(keys)}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether files totalling `size_bytes` are within Spark's auto-broadcast join threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return size_bytes <= int(number) * 1024 ** "bkmgtp".index(unit or "b")


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `rows` to `summary`, a per-key aggregate of the same rows.

    The optimizer estimates an aggregate to be about as large as its input and would shuffle all rows before seeing
    runtime statistics. Materializing the summary gives it a known size, so it is broadcast if small enough.
    Otherwise a shuffle hash join avoids buffering and sorting the rows, provided each task's hash table fits in memory.
    """
    spark = rows.sparkSession
    materialized, size_bytes = materialize_with_size(summary)
    bytes_per_partition = size_bytes / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    use_shuffle_hash = (
        not fits_broadcast(spark, size_bytes)
        and bytes_per_partition <= _MAX_HASH_JOIN_BYTES
    )
    return null_safe_join(
        rows,
        materialized.hint("shuffle_hash") if use_shuffle_hash else materialized,
        keys,
    )


def join_side(
    rows: DataFrame, weight: Column | None = None, broadcast_limit: int = 500_000
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its size is within `broadcast_limit`.

    Size is the row count, or the sum of `weight` for rows that vary in size. Above the limit the join shuffles as usual.
    """
    materialized = materialize(rows)
    size = (
        materialized.agg(F.count("*") if weight is None else F.sum(weight)).first()[0]
        or 0
    )
    return F.broadcast(materialized) if size <= broadcast_limit else materialized


def join_salted(
    rows: DataFrame,
    right: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left equi-join, spreading skewed keys across tasks by the hash of `salt_columns`.

    Keys are hashed into a few buckets per shuffle partition, so counting the rows takes one scan and the counts
    have a fixed size. A skewed bucket gets enough salts for each to hold a fraction of an average partition, and
    its rows in `right` are replicated for each salt. This does not need adaptive query execution, and the salts
    are deterministic across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(key), _SLOTS_PER_PARTITION * num_partitions)
    # One row per bucket, so both the window and the broadcast are bounded.
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy())
    num_salts = F.ceil(row_fraction * _SALTS_PER_PARTITION * num_partitions).cast("int")
    bucket_counts = rows.groupBy(bucket.alias("_slot")).count()
    skewed_buckets = F.broadcast(
        materialize(
            bucket_counts.select("_slot", num_salts.alias("_lots")).filter("_lots > 1")
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.join(skewed_buckets, bucket == F.col("_slot"), "left")
            .fillna(1, ["_lots"])
            .drop("_slot")
        )

    # The join key must have the same type on both sides to hash to the same bucket.
    right = right.withColumn(key, F.col(key).try_cast(rows.schema[key].dataType))
    salted = with_salt_count(rows).withColumn(
        "_lot", F.pmod(F.hash(*salt_columns), "_lots")
    )
    replicated = with_salt_count(right).withColumn(
        "_lot", F.explode(F.sequence(F.lit(0), F.col("_lots") - 1))
    )
    return (
        salted.drop("_lots")
        .join(replicated.drop("_lots"), [key, "_lot"], how)
        .drop("_lot")
    )


def build_pushdown_filter(
    lookup: DataFrame, keys: Sequence[str], max_literals: int = 200
) -> Column | None:
    """Build a predicate of literals that matches all keys in `lookup`, so a scan can skip files and row groups.

    Return None if `lookup` has more than `max_literals` rows.
    """
    key_rows = lookup.select(*keys).take(max_literals + 1)
    if len(key_rows) > max_literals:
        return None
    condition = F.lit(True)
    for key in keys:
        values = {row[key] for row in key_rows}
        is_match = F.col(key).isin(sorted(values - {None}))
        condition &= is_match | F.isnull(key) if None in values else is_match
    return condition


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], max_literals: int = 200
) -> DataFrame:
    """Apply the `build_pushdown_filter` predicate, if any, returning a superset of the rows with keys in `lookup`."""
    condition = build_pushdown_filter(lookup, keys, max_literals)
    return rows if condition is None else rows.filter(condition)


def in_list_sql(column: str, values: Iterable[int]) -> str:
    return f"{column} IN ({', '.join(map(str, values)) or 'NULL'})"


def prefilter_by_integer_keys(
    rows: DataFrame, lookup: DataFrame, key: str, max_literals: int = 2_000
) -> DataFrame:
    """Prefilter like `prefilter_by_keys`, for a non-null integer key that the files are sorted by.

    Bloom filters prune the scan to one row group per key. For up to 200 keys, only pages whose range covers a key are read.
    """
    key_rows = (
        lookup.select(F.col(key).try_cast("bigint").alias(key))
        .dropna()
        .take(max_literals + 1)
    )
    if len(key_rows) > max_literals:
        return rows
    values = sorted({row[key] for row in key_rows})
    in_lists = [
        in_list_sql(key, values[start : start + _VALUES_PER_IN_LIST])
        for start in range(0, len(values), _VALUES_PER_IN_LIST)
    ]
    rows = rows.filter(in_list_sql(key, values))
    return (
        rows.filter(" OR ".join(in_lists))
        if 1 < len(in_lists) <= _MAX_IN_LISTS
        else rows
    )


def semi_join_with_pushdown(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], max_literals: int = 200
) -> DataFrame:
    """Return the rows whose keys occur in `lookup`, pruning the scan with `prefilter_by_keys`."""
    return null_safe_join(
        prefilter_by_keys(rows, lookup, keys, max_literals), lookup, keys, "semi"
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row in `order_by` order.

    Unlike a window function, an aggregation reduces skewed keys before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return rows.groupBy(*keys).agg(last_row.alias("last")).select(*keys, "last.*")
