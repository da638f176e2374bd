"""The persisted result table that planners query and edit."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from weekloom.operators.changes import (
    edited_records,
    inserted_records,
    net_changes,
    rejected_changes,
)
from weekloom.operators.joins import build_pushdown_filter, prefilter_by_integer_keys
from weekloom.operators.reconciliation import weekly_close_upserts, forecast_upserts
from weekloom.operators.records import (
    lookup_by_key,
    lookup_by_name,
    filter_requests_by_kind,
)
from weekloom.schema import (
    AUDITED_RECORD_SCHEMA,
    CHANGE_SCHEMA,
    RECORD_SCHEMA,
    conform_to_schema,
)
from weekloom.session import run_concurrently
from weekloom.sources.catalog import BucketedTable, NamedView
from weekloom.sources.csv_files import CsvExport
from weekloom.sources.folders import Folder
from weekloom.sources.scratch import scratch_scope
from weekloom.sources.tables import StoredTable, is_table_name, read_table

# Prefix of the marker files that record a table's catalog names, one file per name.
_NAME_MARKER = "_NAME-"


def _validate_changes(changes: DataFrame) -> DataFrame:
    return conform_to_schema(changes, CHANGE_SCHEMA, "the change log")


def _build_records_sql(query: str) -> str:
    """Wrap `query` in SQL that excludes tombstones and audit columns."""
    return f"SELECT {', '.join(RECORD_SCHEMA.names)} FROM ({query}) WHERE last_op <> 'delete'"


class ResultTable:
    """Plan records keyed by idx. Every batch is applied atomically and idempotently.

    A batch writes only the records it changes, and a small batch of updates and deletes avoids a full scan. Deleted
    records are kept as tombstones, so their keys are never reused and a late update cannot restore them.

    A table may have a catalog name that exposes its current records as a SQL view. The view is updated at the end
    of each batch, so it shows the previous state while a batch is running or after one fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self.table = BucketedTable(
            spark, f"{path}/records", key="idx", lookup_columns=["item_name"]
        )
        self.quarantine = StoredTable(spark, f"{path}/quarantine")
        self._name: str | None = None

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, path: str | None = None
    ) -> "ResultTable":
        """Return the table with this name, re-registering it in the catalog if it exists; otherwise call `create` next.

        The location is `path`, falling back to the catalog entry, then the warehouse. Fails if another table has the name.
        """
        view = NamedView(spark, name)
        table = cls(spark, path or view.location() or view.default_location())
        view.require_free_for(table.folder)
        table._name = view.name
        if table.exists():
            table._publish()
        return table

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "ResultTable":
        """Open a table by catalog name or path."""
        return (
            cls.named(spark, location)
            if is_table_name(spark, location)
            else cls(spark, location)
        )

    def _publish(self) -> None:
        if self._name:
            self.folder.mark(_NAME_MARKER + self._name)
        for marker in self.folder.names(f"{_NAME_MARKER}*"):
            query = _build_records_sql(self.table.query())
            NamedView(self.table.spark, marker.removeprefix(_NAME_MARKER)).publish(
                query, self.folder
            )

    def view_statements(self, view_name: str) -> list[str]:
        """Return SQL statements that create a temporary view of the records, without needing this library or catalog.

        The view is a snapshot: it keeps the table's data skipping and bucketing, and later edits do not affect it.
        Statements for a newer snapshot can be run in the same session to replace it.
        """
        statements, query = self.table.definition()
        return [
            *statements,
            f"CREATE OR REPLACE TEMPORARY VIEW `{view_name.replace('`', '``')}` AS {_build_records_sql(query)}",
        ]

    def _patch(self, df: DataFrame, label: str | None = None) -> None:
        self.table.patch(df, label)
        self._publish()

    def exists(self) -> bool:
        return self.table.exists()

    def create(self, if_absent: bool = False) -> None:
        """Create an empty table. Fails if it already exists, unless `if_absent` is set."""
        self.table.create(AUDITED_RECORD_SCHEMA, if_absent)
        self._publish()

    def is_new(self) -> bool:
        """Check whether the table has never contained a record."""
        return self.table.read().isEmpty()

    def load(self, records: DataFrame) -> None:
        """Bulk-load a newly created table, after validating the schema and that idx is non-null and unique."""
        records = conform_to_schema(records, RECORD_SCHEMA, "the records")
        if not self.is_new():
            raise ValueError(f"the table at {self.table.path} already holds records")
        violation = (
            records.groupBy("idx")
            .count()
            .filter("idx IS NULL OR count > 1")
            .orderBy("idx")
            .first()
        )
        if violation:
            raise ValueError(
                f"idx must be filled and unique, but {violation['count']} record(s) have idx {violation['idx']}"
            )
        null_audit_exprs = [
            f"NULL AS {name}"
            for name in ("change_id", "changed_at", "inserted_by", "inserted_at")
        ]
        audited_df = records.selectExpr("*", "'none' AS last_op", *null_audit_exprs)
        self.table.replace(
            conform_to_schema(audited_df, AUDITED_RECORD_SCHEMA, "the records")
        )
        self._publish()

    def audited_records(self) -> DataFrame:
        """Return the current records with audit columns. last_op is "none" for records unchanged since the bulk load."""
        return self.table.read().filter("last_op <> 'delete'")

    def records(self) -> DataFrame:
        return self.audited_records().select(RECORD_SCHEMA.names)

    def records_for(self, names: DataFrame) -> DataFrame:
        """Return a superset of the records with an item_name in `names`. A few selective names avoid a full scan.

        Edits are tracked by key, so the Bloom filters are first used to find every key that ever had one of the
        names. Those keys then drive data skipping in the patches as well.
        """
        name_filter = build_pushdown_filter(
            names.dropna(subset="item_name"), ["item_name"]
        )
        if name_filter is None:
            return self.records()
        return prefilter_by_integer_keys(
            self.records(), self.table.every_state().filter(name_filter), "idx"
        )

    def look_up(self, lookups: DataFrame) -> DataFrame:
        """Join each "key" or "name" request to its matching current records. Small request sets avoid a full scan."""
        key_matches = (
            lookup_by_key(self.records(), lookups).filter("found").drop("found")
        )
        return key_matches.unionByName(
            lookup_by_name(
                self.records_for(filter_requests_by_kind(lookups, "name")), lookups
            )
        )

    def addressed_by(self, changes: DataFrame) -> DataFrame:
        """Return a superset of the rows with an idx in `changes`, including tombstones. A small log avoids a full scan."""
        return prefilter_by_integer_keys(self.table.read(), changes, "idx")

    def stage_export(self, location: str, single_file: bool = False) -> CsvExport:
        """Stage the records as CSV files, ready to replace the export at `location`."""
        records = self.records()
        # Data files are immutable and uniquely named, so their names identify the table's state.
        state = [
            version.folder.names("*.parquet")[:1]
            for version in self.table.current_versions()
        ]
        csv_export = CsvExport(self.table.spark, location)
        csv_export.stage(
            records,
            single_file,
            label=hashlib.sha256(repr((state, single_file)).encode()).hexdigest(),
        )
        return csv_export

    def export(self, location: str, single_file: bool = False) -> None:
        """Atomically replace the CSV export at `location`.

        If the table is unchanged since the last run, an interrupted export is resumed and a completed one is skipped.
        """
        self.stage_export(location, single_file).switch()

    def changes_since_export(self, location: str) -> DataFrame:
        """Return the `net_changes` that a consumer of the export at `location` must apply to match the current records.

        The result is empty if and only if the export is up to date. Only the exported rows are shuffled, not the table.
        """
        return net_changes(
            CsvExport(self.table.spark, location).snapshot(RECORD_SCHEMA),
            self.records(),
        )

    @scratch_scope()
    def append(self, changes: DataFrame) -> None:
        """Apply only the inserts in the change log, assigning each the next available key."""
        self.table.append(
            inserted_records(_validate_changes(changes), self.table.read())
        )
        self._publish()

    def _edit(self, edits: DataFrame) -> None:
        self._patch(edited_records(edits, self.addressed_by(edits)))

    def update(self, changes: DataFrame) -> None:
        """Apply only the updates in the change log."""
        self._edit(_validate_changes(changes).filter("op = 'update'"))

    def delete(self, changes: DataFrame) -> None:
        """Apply only the deletes in the change log."""
        self._edit(_validate_changes(changes).filter("op = 'delete'"))

    @scratch_scope()
    def merge(
        self, changes: DataFrame, label: str | None = None, loaded_only: bool = False
    ) -> None:
        """Apply inserts, updates and deletes, and quarantine changes with an invalid op or an unknown key.

        Updates and deletes target records that existed before the call. With `loaded_only`, they target only
        bulk-loaded records, which makes the result independent of batch boundaries. Change logs may overlap:
        a quarantined change stays quarantined, even if its key has since been assigned.
        """
        changes = _validate_changes(changes)
        target_df = self.addressed_by(changes).filter(
            "inserted_by IS NULL" if loaded_only else "true"
        )
        # Only inserts need the full table, to find the maximum key.
        has_inserts = not changes.filter("op = 'insert'").isEmpty()
        if self.quarantine.exists():
            changes = changes.join(self.quarantine.read(), "change_id", "anti")

        def build_upserts() -> DataFrame:
            edited_df = edited_records(changes, target_df)
            return (
                edited_df.unionByName(inserted_records(changes, self.table.read()))
                if has_inserts
                else edited_df
            )

        # Commit the records last, so a merge retried before that point still sees the previous table state.
        upserts_df, _ = run_concurrently(
            self.table.spark,
            build_upserts,
            lambda: self.quarantine.append(rejected_changes(changes, target_df), label),
        )
        self._patch(upserts_df, label)

    @scratch_scope()
    def merge_forecast(self, forecast_df: DataFrame) -> None:
        """Upsert forecast rows into the table, matching on item and week."""
        self._patch(forecast_upserts(forecast_df, self.table.read()))

    @scratch_scope()
    def merge_close(self, forecast_df: DataFrame, actuals_df: DataFrame) -> None:
        """Upsert as in `merge_forecast`, and set sales_qty from `actuals_df` by item and week in the same write."""
        self._patch(weekly_close_upserts(forecast_df, actuals_df, self.table.read()))


def read_records(
    spark: SparkSession, location: str, names: DataFrame | None = None
) -> DataFrame:
    """Read the records of a `ResultTable` by name or path, or any other table that `read_table` supports.

    If `names` is given, records with other item names may be skipped.
    """
    path = (
        NamedView.folder_of(spark, location)
        if is_table_name(spark, location)
        else location
    )
    table = ResultTable(spark, path) if path else None
    if not (table and table.exists()):
        return read_table(spark, location)
    return table.records() if names is None else table.records_for(names)
