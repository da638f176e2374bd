"""The streaming jobs, each backfilled from its recorded input."""

from pyspark.sql import DataFrame, SparkSession

from weekloom.plans import inputs
from weekloom.schema import RECORD_DATA_COLUMNS
from weekloom.sources.drop_folder import land_files
from weekloom.sources.scratch import create_scratch_folder
from weekloom.streaming import feed
from weekloom.streaming.backfill import backfill, backfill_streams
from weekloom.streaming.changes import ResultChangesJob
from weekloom.streaming.files import FileIngestJob
from weekloom.streaming.forecast import ForecastRefreshJob
from weekloom.streaming.plan_vs_actual import PlanVsActualJob


def _backfill_from_feed(job: feed.FeedJob, data_dir: str) -> DataFrame:
    return backfill(
        job,
        inputs.table(job.spark, data_dir, "sellout_feed"),
        create_scratch_folder(job.spark),
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV export once as it arrives, and record the result in an ingestion log."""
    job = FileIngestJob(spark, create_scratch_folder(spark))
    files = inputs.table(spark, data_dir, "sellout_files")
    return backfill(job, files, create_scratch_folder(spark), deliver=land_files).drop(
        "file_name"
    )


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest quantity for each series-week from the live feed."""
    return _backfill_from_feed(
        feed.SalesUpsertJob(spark, create_scratch_folder(spark)), data_dir
    )


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live weekly totals per group, with corrections replacing earlier quantities."""
    return _backfill_from_feed(
        feed.WeeklyTotalsJob(spark, create_scratch_folder(spark)), data_dir
    )


def stream_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain gap-filled series from the live feed; late-arriving quantities overwrite zero-filled weeks."""
    return _backfill_from_feed(
        feed.GapFillJob(spark, create_scratch_folder(spark)), data_dir
    )


def stream_seasonality_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming message against its group's history and flag anomalous quantities."""
    job = feed.SeasonalityScoringJob(spark, create_scratch_folder(spark))
    job.load(inputs.sales(spark, data_dir))
    return _backfill_from_feed(job, data_dir)


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the weekly profile and the forecast as new weeks and corrections arrive."""
    job = ForecastRefreshJob(spark, create_scratch_folder(spark))
    job.load(inputs.sales(spark, data_dir))
    return _backfill_from_feed(job, data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid and late feed messages by hour and country."""
    return _backfill_from_feed(
        feed.FeedHealthJob(spark, create_scratch_folder(spark)), data_dir
    )


def stream_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the planners' changes to the result table, handling out-of-order arrival."""
    job = ResultChangesJob(spark, create_scratch_folder(spark))
    job.load(inputs.table(spark, data_dir, "plan_records"))
    records = backfill(
        job, inputs.table(spark, data_dir, "plan_changes"), create_scratch_folder(spark)
    )
    return records.selectExpr(
        "IF(inserted_by IS NULL, idx, NULL) AS stored_idx",
        "change_id",
        *RECORD_DATA_COLUMNS
    )


def stream_plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain planned versus actual quantities from the planners' change stream and the sales feed."""
    job = PlanVsActualJob(spark, create_scratch_folder(spark))
    job.load(
        inputs.table(spark, data_dir, "plan_records"), inputs.sales(spark, data_dir)
    )
    changes, messages = (
        inputs.table(spark, data_dir, name) for name in ("plan_changes", "sellout_feed")
    )
    return backfill_streams(
        job, {"changes": changes, "feed": messages}, create_scratch_folder(spark)
    )
