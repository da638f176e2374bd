"""Tests for the planning analyses that accompany the forecast, using hand-computed expected values."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_rows,
    make_sale,
    make_sales_df,
)
from weekloom.jobs import training
from weekloom.jobs.sales import export_seasonality, store_repaired_sales
from weekloom.models.shapes import season_offsets
from weekloom.operators.hierarchy import reconciled_forecast
from weekloom.operators.nowcast import late_report_nowcast
from weekloom.operators.ranking import abc_classes
from weekloom.plans import inputs
from weekloom.schema import FEED_SCHEMA, SALES_SCHEMA, SERIES_KEY
from weekloom.sources.tables import read_table


def test_abc_classes_with_ties_returns_and_null_segments(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    volumes = {"top": 40, None: 40, "mid": 15, "low": 5, "none": 0, "returned": -3}
    rows = [
        make_sale(202001, qty + 2.0, item, product_seg2=None)
        for item, qty in volumes.items()
    ]
    rows += [make_sale(202002, -2.0, item, product_seg2=None) for item in volumes]
    rows += [
        make_sale(202053, 99.0, "low", product_seg2=None),
        make_sale(202001, 1.0, "elsewhere"),
    ]
    columns = (
        "product_seg3",
        "volume",
        "volume_rank",
        "share",
        "cumulative_share",
        "abc_class",
    )
    assert_same_rows(
        collect_rows(abc_classes(make_sales_df(spark, rows)), *columns),
        [
            ("top", 40, 1, 0.4, 0.8, "A"),
            (None, 40, 1, 0.4, 0.8, "A"),
            ("mid", 15, 3, 0.15, 0.95, "B"),
            ("low", 5, 4, 0.05, 1, "C"),
            ("none", 0, 5, None, None, "C"),
            ("returned", -3, 6, None, None, "C"),
            ("elsewhere", 1, 1, 1, 1, "A"),
        ],
    )


def test_reconciliation_leaves_coherent_forecasts_unchanged(spark):
    qty_by_series = {("kettle", "S1"): 2.0, ("fan", "S1"): 3.0, ("fan", None): 4.0}
    weeks = [*range(201901, 201953), *range(202001, 202011)]
    rows = [
        make_sale(week, qty, *key)
        for key, qty in qty_by_series.items()
        for week in weeks
    ]
    forecast_df = reconciled_forecast(make_sales_df(spark, rows))
    nodes = [
        ("series", 2),
        ("series", 3),
        ("series", 4),
        ("site", 5),
        ("site", 4),
        ("product_group", 9),
    ]
    assert_same_rows(
        collect_rows(forecast_df, "grain", "base_fcst", "reconciled_fcst"),
        [(*node, node[1]) for node in nodes] * 4,
    )


def test_nowcast_scales_recent_weeks_by_growth_of_settled_weeks(spark):
    reports = [
        (202001, 2, "10", "kettle"),
        (202001, 4, "20", "kettle"),
        (202001, 6, "10", "fan"),
        (202001, 11, "90", "fan"),
        (201940, 5, "7", "kettle"),
        (202008, 11, "8", "kettle"),
        (202010, 11, "5", "kettle"),
        (202010, 11, "4", "kettle"),
    ]
    messages = [
        make_sale(
            str(week),
            qty,
            item,
            message_id=message_id,
            sent_at=datetime.fromisocalendar(2020, sent_week, 3),
        )
        for message_id, (week, sent_week, qty, item) in enumerate(reports)
    ]
    nowcast_df = late_report_nowcast(make_df(spark, FEED_SCHEMA, messages * 2)).drop(
        "region_seg1", "product_seg2"
    )
    expected = [
        (202001, 10, 10, 110, 1, 110),
        (202008, 3, 0, 8, 1.5, 12),
        (202010, 1, 4, 4, 3, 12),
    ]
    assert sorted(collect_rows(nowcast_df)) == expected


def test_season_offsets_detect_ten_week_lag_between_countries(spark):
    peak_weeks = {"N1": 47, None: 5}
    rows = [
        make_sale(201900 + week, 1.0 + 9 * (week == peak_week), region_seg1=country)
        for country, peak_week in (peak_weeks | {"flat": 0}).items()
        for week in range(1, 53)
    ]
    offsets_df = season_offsets(make_sales_df(spark, rows)).drop("product_seg2")
    assert_same_rows(
        collect_rows(offsets_df),
        [(None, 1, 10, -1 / 51, 1.0), ("N1", 1, 42, -1 / 51, 1.0)],
    )


def test_repairs_are_applied_and_logged_and_output_is_usable_downstream(
    spark, tmp_path
):
    # The malformed values are synthetic test data.
    rows = [
        make_sale("202001", "5"),
        make_sale("202001", " 5.0", site="s1 "),
        make_sale("2020-W02", "1", iso_year="2020", iso_week="2"),
        make_sale("202002", "2", product_seg1="D1"),
        make_sale("202054", "1"),
        make_sale(None, "3 pcs", iso_year="2020", iso_week="03"),
    ]
    repaired_df = store_repaired_sales(
        make_df(spark, SALES_SCHEMA, rows), str(tmp_path)
    ).drop("iso_year", "iso_week")
    series_key = ("N1", None, "G1", "C1", "S1", "kettle")
    assert_same_rows(
        collect_rows(repaired_df),
        [(*series_key, 202001, 5, 2, 1, False), (*series_key, 202002, 3, 2, 2, True)],
    )
    assert_same_rows(
        collect_rows(read_table(spark, f"{tmp_path}/repairs").drop(*SERIES_KEY)),
        [
            ("region_seg3", "s1 ", "S1", 1),
            ("yearweek", "2020-W02", "202002", 1),
            ("product_seg1", "D1", None, 1),
        ],
    )
    quarantined_rows = collect_rows(
        read_table(spark, f"{tmp_path}/quarantine"), "yearweek", "reason"
    )
    assert_same_rows(
        quarantined_rows, [("202054", "impossible_week"), (None, "malformed_qty")]
    )
    seasonality_df = export_seasonality(
        read_table(spark, f"{tmp_path}/sales"), f"{tmp_path}/next"
    )
    assert sorted(collect_rows(seasonality_df, "seasonality")) == [(0.75,), (1.25,)]


def test_launch_model_forecasts_new_listings_without_target_leakage(
    spark, sample_dir, tmp_path
):
    sales_df = inputs.sales(spark, sample_dir)
    holdout_df = training.train_launches(sales_df, str(tmp_path))
    actual, predicted = np.log1p(
        holdout_df.toPandas()[["actual_qty", "predicted_qty"]].clip(0)
    ).values.T
    assert np.square(predicted - actual).mean() < actual.var()

    last_launch_week = holdout_df.agg(F.max("first_yearweek")).first()[0]
    listings_df = holdout_df.where(F.col("first_yearweek") == last_launch_week)
    forecast_df = training.forecast_listings(
        sales_df.where(F.col("yearweek") < last_launch_week), listings_df, str(tmp_path)
    )
    assert_same_rows(
        collect_rows(forecast_df), collect_rows(listings_df.drop("actual_qty"))
    )
