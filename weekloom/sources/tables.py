"""Parquet tables that the jobs store and update."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekloom.operators.joins import fits_broadcast, null_safe_join
from weekloom.operators.partitioning import sort_in_runs
from weekloom.operators.sieve import KeyBloomFilter
from weekloom.schema import conform_to_schema
from weekloom.sources.folders import Folder
from weekloom.sources.versions import APPEND, FULL, PATCH, Version, VersionLog

# Beyond this many appends and patches, the file listing overhead outweighs the cost of compaction.
_MAX_VERSIONS = 512

# Thresholds for broadcasting the keys of large patches: maximum distinct keys and minimum average rows per key.
MAX_BROADCAST_KEYS = 1_000_000
_ROWS_PER_BROADCAST_KEY = 20

# Parquet writer options for sorted tables: small row groups and pages allow fine-grained data skipping.
DATA_SKIPPING_OPTIONS = {
    "parquet.block.row.count.limit": 20_000,
    "parquet.page.row.count.limit": 1_000,
}


def _should_broadcast_keys(df: DataFrame, key: Sequence[str]) -> bool:
    key_count, row_count = df.agg(
        F.approx_count_distinct(F.xxhash64(*key)), F.count("*")
    ).first()
    return key_count <= min(row_count // _ROWS_PER_BROADCAST_KEY, MAX_BROADCAST_KEYS)


class StoredTable:
    """A versioned Parquet table with atomic writes.

    A write is skipped if its `label` was already committed, which makes batches idempotent.
    A table with a `key` supports upserts through `patch`: only the changed rows are written, and they
    supersede earlier rows with the same key at read time (merge-on-read).

    After every `compact_every` appends and patches, the table is compacted if they have reached half
    the size of the base version, which keeps compaction cost proportional to the data added. Full writes
    are partitioned by `partition_by`, which must be the trailing columns.
    With `sort_by`, files contain long sorted runs in small pages, enabling data skipping on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        compact_every: int = 16,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = tuple(key)
        self.compact_every = compact_every
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.versions = VersionLog(spark, path)
        self._layouts: dict[int, StructType] = {}

    def exists(self) -> bool:
        return bool(self.versions.current())

    def current_versions(self) -> list[Version]:
        """Return the base version and all later commits. Fails if the table does not exist."""
        versions = self.versions.current()
        if not versions:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return versions

    def layout(self) -> StructType:
        return StructType(
            [
                field
                for field in self._layout(self.current_versions()[0])
                if field.name != "_version"
            ]
        )

    def create(self, schema: StructType, if_absent: bool = False) -> None:
        """Create an empty table with the given schema."""
        if not self.exists():
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in schema
            ]
            self.replace(self.spark.range(0).selectExpr(null_exprs))
        elif not if_absent:
            raise FileExistsError(f"a table already exists at {self.path}")

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        self._write(FULL, df, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._extend(APPEND, df, label)

    def patch(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert `df`, replacing all stored rows with matching keys."""
        if not self.key:
            raise ValueError(f"the table at {self.path} needs a key to be patched")
        self._extend(PATCH, df, label)

    def read(self, key_condition: str = "true") -> DataFrame:
        """Read the current rows. A SQL condition on key columns is also pushed down to the patch scans."""
        return self._current_rows(key_condition)

    def read_candidates(
        self, bloom: KeyBloomFilter, key_condition: str = "true"
    ) -> DataFrame:
        """Read the rows that pass a Bloom filter on some or all key columns, filtering before any shuffle."""
        if not set(bloom.keys) <= set(self.key):
            raise ValueError(
                f"the table at {self.path} can be sieved only by its key, not by {', '.join(bloom.keys)}"
            )
        return self._current_rows(key_condition, bloom)

    def _current_rows(
        self, key_condition: str, bloom: KeyBloomFilter | None = None
    ) -> DataFrame:
        versions = self.current_versions()

        def scan(selected_versions: Sequence[Version]) -> DataFrame:
            reader = self.spark.read.schema(self._layout(versions[0]))
            df = reader.parquet(
                *[version.folder.path for version in selected_versions]
            ).filter(key_condition)
            return bloom.candidates(df) if bloom else df

        def scan_first_versions(count: int) -> DataFrame:
            base_df = scan(versions[:1])
            return (
                base_df.unionByName(scan(versions[1:count])) if count > 1 else base_df
            )

        patches = [version for version in versions if version.kind == PATCH]
        if not patches:
            return scan_first_versions(len(versions)).drop("_version")
        key = self.key or self._layout(patches[-1])["_version"].metadata["key"]
        # Rows from the latest patch and later appends cannot be superseded, so they bypass the join.
        last_patch_idx = versions.index(patches[-1])
        old_df = scan_first_versions(last_patch_idx)
        live_df = scan(versions[last_patch_idx:])
        patch_df = scan(patches)
        last_patch_df = patch_df.groupBy(*key).agg(
            F.max("_version").alias("_last_patch")
        )
        patch_bytes = 0 if bloom else sum(version.folder.size() for version in patches)
        if patch_bytes and not fits_broadcast(self.spark, patch_bytes):
            if 2 * patch_bytes < versions[0].folder.size():
                patch_bloom = KeyBloomFilter(patch_df, key, old_df.schema)
                old_df, live_df = patch_bloom.candidates(old_df), live_df.unionByName(
                    patch_bloom.others(old_df)
                )
            elif _should_broadcast_keys(patch_df, key):
                last_patch_df = F.broadcast(last_patch_df)
        retained_df = null_safe_join(old_df, last_patch_df, key).filter(
            "_last_patch IS NULL OR _version >= _last_patch"
        )
        return retained_df.drop("_last_patch").unionByName(live_df).drop("_version")

    def written_by(self, label: str) -> DataFrame:
        """Return the rows of the committed write with this label."""
        version = self.versions.labelled(label)
        if version is None:
            raise FileNotFoundError(
                f"the table at {self.path} has no write labelled {label}"
            )
        return (
            self.spark.read.schema(self._layout(version))
            .parquet(version.folder.path)
            .drop("_version")
        )

    def _extend(self, kind: str, df: DataFrame, label: str | None) -> None:
        versions = self.versions.current()
        if not versions:
            self._write(FULL, df, label)
            return
        df = conform_to_schema(df, self.layout(), f"the batch for {self.path}")
        if self._is_due_for_rewrite(*versions):
            self.replace(self.read())
        self._write(kind, df, label)

    def _is_due_for_rewrite(self, base: Version, *deltas: Version) -> bool:
        if not deltas or len(deltas) % self.compact_every:
            return False
        return (
            len(deltas) >= _MAX_VERSIONS
            or 2 * sum(delta.folder.size() for delta in deltas) >= base.folder.size()
        )

    def _write(self, kind: str, df: DataFrame, label: str | None) -> None:
        self.versions.add(kind, lambda version: self._save(df, version), label)

    def _stamped(self, df: DataFrame, version: Version, **meta: int) -> DataFrame:
        """Add the _version column, storing the key and `meta` in its metadata so readers need not supply them."""
        versioned_df = df.select(
            "*",
            F.lit(version.number).alias(
                "_version", metadata={"key": list(self.key), **meta}
            ),
        )
        self._layouts[version.number] = versioned_df.schema.toNullable()
        return versioned_df

    def _save(self, df: DataFrame, version: Version) -> None:
        partition_cols = self.partition_by if version.kind == FULL else ()
        # A bulk load keeps its large input partitions, which would spill to disk if sorted in one pass.
        use_sorted_runs = self.sort_by and version.kind == FULL and not partition_cols
        versioned_df = self._stamped(
            sort_in_runs(df, self.sort_by) if use_sorted_runs else df, version
        )
        output_df = (
            versioned_df.hint("rebalance", *partition_cols)
            if partition_cols
            else versioned_df
        )
        if self.sort_by and not use_sorted_runs:
            output_df = output_df.sortWithinPartitions(*partition_cols, *self.sort_by)
        writer = (
            output_df.write.options(**DATA_SKIPPING_OPTIONS)
            if self.sort_by
            else output_df.write
        )
        writer.partitionBy(*partition_cols).parquet(version.folder.path)
        if partition_cols and not version.folder.names("*=*"):
            # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
            versioned_df.limit(0).write.parquet(version.folder.path, mode="append")

    def _layout(self, version: Version) -> StructType:
        """Return the schema of a version's files, including the _version column."""
        if version.number not in self._layouts:
            self._layouts[version.number] = self.spark.read.parquet(
                version.folder.path
            ).schema
        return self._layouts[version.number]


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` and read it back."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def is_table_name(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a catalog table name: it has no slashes and is not an existing path."""
    return "/" not in location and not Folder(spark, ".").holds(location)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored table or Parquet files by path, or a catalog table by name."""
    if is_table_name(spark, location):
        return spark.table(location)
    table = StoredTable(spark, location)
    return table.read() if table.exists() else spark.read.parquet(location)
