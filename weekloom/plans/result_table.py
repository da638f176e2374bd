"""Publishing, editing and reading the planners' result table."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekloom.jobs.result_table import ResultTable
from weekloom.jobs.sales import publish_results
from weekloom.jobs.weekly_close import close_week
from weekloom.operators import changes, reconciliation, records
from weekloom.operators.forecast import future_rows
from weekloom.plans import inputs
from weekloom.schema import PLAN_ITEM_KEY, RECORD_SCHEMA
from weekloom.session import run_concurrently
from weekloom.sources.csv_files import read_plain_csv
from weekloom.sources.drop_folder import land_files
from weekloom.sources.scratch import materialize, create_scratch_folder

# A typical planner query, which accesses the result table by name only.
_STAGE_TOTALS_SQL = """
    SELECT :stage AS stage, region_seg1, product_seg2,
        count(*) AS record_count, max(idx) AS max_idx, count(DISTINCT item_name) AS name_count,
        sum(IF(abs(qty) < double('inf'), qty, 0D)) AS qty_sum,
        sum(IF(abs(new_fcst) < double('inf'), new_fcst, 0D)) AS new_fcst_sum
    FROM IDENTIFIER(:name)
    GROUP BY region_seg1, product_seg2"""


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "plan_records")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "plan_changes")


def _load_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "record_lookups")


def _create_scratch_table(spark: SparkSession, data_dir: str) -> ResultTable:
    table = ResultTable(spark, create_scratch_folder(spark))
    table.create()
    table.load(_load_records(spark, data_dir))
    return table


def result_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result table from raw sales, covering both history and forecast, and publish it."""
    return publish_results(
        inputs.load_raw_sales(spark, data_dir), create_scratch_folder(spark)
    )


def result_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the result table's fourteen report columns, filling missing numeric values with 0."""
    return records.select_report_columns(_load_records(spark, data_dir))


def create_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the result table from its schema and bulk-load the existing records."""
    return _create_scratch_table(spark, data_dir).records()


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the planners' new records, assigning each the next available key."""
    table = _create_scratch_table(spark, data_dir)
    table.append(_changes(spark, data_dir))
    return table.records()


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest planner update for each record."""
    table = _create_scratch_table(spark, data_dir)
    table.update(_changes(spark, data_dir))
    return table.records()


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the records that planners deleted."""
    table = _create_scratch_table(spark, data_dir)
    table.delete(_changes(spark, data_dir))
    return table.records()


def result_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change log of inserts, updates and deletes in one run."""
    table = _create_scratch_table(spark, data_dir)
    table.merge(_changes(spark, data_dir))
    return table.audited_records().select(*RECORD_SCHEMA.names, "last_op")


def named_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the result table as a view and aggregate it in SQL after the initial load and each change type."""
    view_name = f"plan_records_{uuid.uuid4().hex}"

    def query_totals(stage: str) -> DataFrame:
        return materialize(
            spark.sql(_STAGE_TOTALS_SQL, {"stage": stage, "name": view_name})
        )

    table = ResultTable.named(spark, view_name, create_scratch_folder(spark))
    table.create()
    table.load(_load_records(spark, data_dir))
    stage_totals = [query_totals("loaded")]
    for op, stage in (
        ("insert", "inserted"),
        ("update", "updated"),
        ("delete", "deleted"),
    ):
        table.merge(
            _changes(spark, data_dir).filter(F.col("op") == op), loaded_only=True
        )
        stage_totals.append(query_totals(stage))
    spark.sql(f"DROP VIEW {view_name}")
    return reduce(DataFrame.union, stage_totals)


def result_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export before and after merging changes, interrupt and resume the second run, and return what consumers read."""
    table = _create_scratch_table(spark, data_dir)
    export_path = f"{create_scratch_folder(spark)}/plans"

    def read_export(stage: str) -> DataFrame:
        return materialize(
            read_plain_csv(spark, export_path, RECORD_SCHEMA).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    table.export(export_path)
    table.merge(_changes(spark, data_dir))
    table.stage_export(export_path)
    stopped_snapshot = read_export("stopped")
    ResultTable(spark, table.folder.path).export(export_path)
    return stopped_snapshot.union(read_export("finished"))


def result_export_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table, merge changes, and return the minimal delta that brings the export's consumers up to date."""
    table = _create_scratch_table(spark, data_dir)
    export_path = f"{create_scratch_folder(spark)}/plans"
    table.export(export_path)
    table.merge(_changes(spark, data_dir))
    return table.changes_since_export(export_path)


def weekly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the drop folder into the history, forecast from it, and update the records' quantities and forecasts."""
    output_dir = create_scratch_folder(spark)
    files = inputs.table(spark, data_dir, "sellout_files")
    table, _ = run_concurrently(
        spark,
        lambda: _create_scratch_table(spark, data_dir),
        lambda: land_files(files, f"{output_dir}/inbox"),
    )
    return close_week(
        f"{output_dir}/inbox", inputs.load_raw_sales(spark, data_dir), table, output_dir
    ).selectExpr(
        "IF(last_op = 'insert', NULL, idx) AS stored_idx",
        *PLAN_ITEM_KEY,
        "yearweek",
        "qty",
        "fcst",
        "new_seasonality",
        "new_fcst",
        "source_file_id",
    )


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new forecast into the planners' records."""
    table, forecast = run_concurrently(
        spark,
        lambda: _create_scratch_table(spark, data_dir),
        lambda: future_rows(inputs.sales(spark, data_dir)),
    )
    table.merge_forecast(forecast)
    return table.audited_records().selectExpr(
        "IF(last_op = 'insert', NULL, idx) AS stored_idx",
        *PLAN_ITEM_KEY,
        "yearweek",
        "fcst",
        "new_seasonality",
        "new_fcst",
        "last_op AS merge_op",
    )


def result_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each record, with its validity period and what changed."""
    return changes.record_versions(
        _load_records(spark, data_dir), _changes(spark, data_dir)
    )


def table_scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key, country, product group and item of every record."""
    return records.extract_columns(
        _load_records(spark, data_dir),
        ("idx", "region_seg1", "product_seg2", "product_seg3"),
    )


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a batch of records by key."""
    return records.lookup_by_key(
        _load_records(spark, data_dir), _load_lookups(spark, data_dir)
    )


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all records for each requested item name."""
    return records.lookup_by_name(
        _load_records(spark, data_dir), _load_lookups(spark, data_dir)
    )


def lookup_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all name lookups as keyword searches, which also match padded or partial names."""
    return records.lookup_by_words(
        _load_records(spark, data_dir), _load_lookups(spark, data_dir)
    )


def search_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved substring searches over the records."""
    return records.search(
        _load_records(spark, data_dir), inputs.table(spark, data_dir, "saved_searches")
    )


def record_as_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested records as pairs of field name and string value."""
    return records.lookup_as_key_values(
        _load_records(spark, data_dir), _load_lookups(spark, data_dir)
    )


def record_as_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested record as a map from field name to string value."""
    return records.lookup_as_map(
        _load_records(spark, data_dir), _load_lookups(spark, data_dir)
    )


def edited_table_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all lookups and saved searches against the stored table after merging the planners' changes."""
    table = _create_scratch_table(spark, data_dir)
    table.merge(_changes(spark, data_dir))
    searches = inputs.table(spark, data_dir, "saved_searches")
    return records.answer_requests(
        table.audited_records(), _load_lookups(spark, data_dir), searches
    )


def most_requested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the top 50 keys and top 50 names by request count after merging changes, keeping unmatched requests."""
    table = _create_scratch_table(spark, data_dir)
    table.merge(_changes(spark, data_dir))
    top_lookups = materialize(
        records.top_requests(_load_lookups(spark, data_dir), top=50)
    )
    return top_lookups.select("lookup_id", "kind", "request_count").join(
        table.look_up(top_lookups), "lookup_id", "left"
    )


def result_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every record's quantity against the sales history."""
    return reconciliation.reconcile(
        _load_records(spark, data_dir), inputs.sales(spark, data_dir)
    )


def stored_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the planners' base and adjusted forecasts against actual sales."""
    return reconciliation.stored_forecast_accuracy(
        _load_records(spark, data_dir), inputs.sales(spark, data_dir)
    )
