"""Hand-computed test cases for the streaming plan-vs-actual job and the replenishment simulation."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_same_rows,
    make_change,
    make_df,
    collect_rows,
    make_sale,
    make_sales_df,
)
from weekloom.operators.replenishment import simulate_replenishment
from weekloom.schema import RECORD_SCHEMA
from weekloom.sources.tables import read_table
from weekloom.streaming.backfill import deliver_parquet
from weekloom.streaming.plan_vs_actual import STREAM_SCHEMAS, PlanVsActualJob


def test_plan_vs_actual_updates_from_both_streams_and_recovers_from_failure(
    spark, tmp_path, fail_commit
):
    def run_job(**rows_by_stream):
        job = PlanVsActualJob(spark, f"{tmp_path}/out")
        plans = [
            (202001, 3.0),
            (202001, 2.0),
            (202002, 9.0),
            (202003, float("nan")),
            (202054, 1.0),
        ]
        plan_rows = [
            make_sale(week, None, idx=idx, new_fcst=planned_qty)
            for idx, (week, planned_qty) in enumerate(plans)
        ]
        sales_rows = [
            make_sale(202001, 2.0),
            make_sale(202001, 3.0, product_seg1="D"),
            make_sale(202002, 4.0),
            make_sale(201950, 1.0),
        ]
        job.load(
            make_df(spark, RECORD_SCHEMA, plan_rows), make_sales_df(spark, sales_rows)
        )
        for stream_name, rows in rows_by_stream.items():
            deliver_parquet(
                make_df(spark, STREAM_SCHEMAS[stream_name], rows),
                f"{tmp_path}/in/{stream_name}",
            )
        job.watch(f"{tmp_path}/in").awaitTermination()
        return {
            week: tuple(values)
            for week, *values in collect_rows(job.result(), *job.result().columns[5:])
        }

    def make_message(message_id, week, qty):
        return make_sale(
            week, qty, message_id=message_id, sent_at=datetime(2021, 1, message_id)
        )

    expected = {
        202001: (2, 5, 5, "met"),
        202002: (1, 9, 4, "under"),
        202003: (1, 0, None, "unreported"),
    }
    assert run_job() == expected
    expected |= {202001: (2, 5, 9, "over"), 202053: (0, None, 1, "unplanned")}
    assert (
        run_job(
            feed=[
                make_message(2, "202001", "6"),
                make_message(3, "202053", "1"),
                make_message(4, "202003", "NaN"),
            ]
        )
        == expected
    )

    fail_commit("comparison")
    with pytest.raises(StreamingQueryException, match="connection lost"):
        run_job(
            changes=[
                make_change(1, "update", 2, new_fcst=1.0, **make_sale(201950, None)),
                make_change(2, "delete", 0),
            ]
        )
    del expected[202002]
    expected |= {201950: (1, 1, 1, "met"), 202001: (1, 2, 9, "over")}
    assert (
        run_job(feed=[make_message(1, "202001", "100"), make_message(2, "202001", "6")])
        == expected
    )


def run_replay(spark, weekly_sales, **options):
    rows = [
        make_sale(202001 + week, float(qty), item)
        for item, quantities in weekly_sales.items()
        for week, qty in enumerate(quantities)
    ]
    result_df = simulate_replenishment(make_sales_df(spark, rows), **options)
    return collect_rows(result_df, *result_df.columns[5:])


def test_replenishment_matches_hand_computed_results(spark):
    # With two weeks of cover, 8 units are in stock when demand spikes; the 12 ordered then arrive two weeks later.
    weekly_sales = {
        "spike": [4, 4, 4, 4, 12, 4, 4, 4],
        "steady": [0.1] * 7,
        "returns": [-1] * 5,
        "short": [5] * 4,
    }
    expected = [
        ("spike", 2, 4, 24, 16, 3, 2 / 3),
        ("steady", 2, 3, 0.3, 0.3, 0.1 / 3, 1),
        ("returns", 2, 1, 0, 0, 0, None),
    ]
    assert_same_rows(run_replay(spark, weekly_sales, covers=[2]), expected)


@pytest.mark.parametrize(
    ("delivery_weeks", "fill_rates"), [(1, [0, 1, 1]), (3, [0, 1 / 3, 1])]
)
def test_steady_demand_is_fully_met_when_cover_reaches_lead_time(
    spark, delivery_weeks, fill_rates
):
    rows = run_replay(
        spark,
        {"steady": [5] * 31},
        covers=[0, 1, 3],
        delivery_weeks=delivery_weeks,
        recent_weeks=1,
    )
    assert [row[-1] for row in sorted(rows)] == pytest.approx(fill_rates)
