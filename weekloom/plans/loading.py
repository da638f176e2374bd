"""Sales ingestion: file loading, validation and feed upserts."""

from pyspark.sql import DataFrame, SparkSession

from weekloom.jobs import sales as sales_jobs
from weekloom.jobs.history import SalesHistory
from weekloom.jobs.ingest import ingest_folder
from weekloom.operators.validation import select_valid_sales, with_calendar_columns
from weekloom.plans import inputs
from weekloom.schema import SERIES_WEEK_KEY
from weekloom.sources.csv_files import CsvExport
from weekloom.sources.drop_folder import land_files
from weekloom.sources.sales import read_sales
from weekloom.sources.scratch import create_scratch_folder


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and cast the raw sales, and write them to the clean sales table."""
    return sales_jobs.write_clean_sales(
        inputs.load_raw_sales(spark, data_dir), create_scratch_folder(spark)
    )


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid sales rows, each with its rejection reason."""
    return sales_jobs.write_quarantine(
        inputs.load_raw_sales(spark, data_dir), create_scratch_folder(spark)
    )


def repaired_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid week codes, merge split series, deduplicate rows, and write one quantity per series-week."""
    history = sales_jobs.store_repaired_sales(
        inputs.load_raw_sales(spark, data_dir), create_scratch_folder(spark)
    )
    return history.drop("iso_year", "iso_week")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw sales to CSV and read them back as typed rows, as a downstream consumer would."""
    export = CsvExport(spark, f"{create_scratch_folder(spark)}/sales")
    export.replace(inputs.load_raw_sales(spark, data_dir))
    return with_calendar_columns(
        select_valid_sales(
            read_sales(spark, export.folder.path, csv=True, multi_line=True)
        )
    )


def csv_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a drop folder of CSV exports with differing headers into one table of string columns."""
    folder = create_scratch_folder(spark)
    land_files(inputs.table(spark, data_dir, "sellout_files"), f"{folder}/inbox")
    return ingest_folder(spark, f"{folder}/inbox", folder)


def sales_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new weeks and corrections into the stored sales history."""
    history = SalesHistory(spark, create_scratch_folder(spark))
    history.load(inputs.sales(spark, data_dir))
    history.merge(inputs.table(spark, data_dir, "sellout_feed"))
    return history.table.read().select(*SERIES_WEEK_KEY, "qty", "origin")
