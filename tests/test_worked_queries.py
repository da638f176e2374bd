"""Test the named queries on small input tables against manually calculated results.

The kettle has quantities 2, 3 + 5, missing and 6 in the first four weeks of 2020; the fan, at another site, has 4 in
both weeks 52 and 53 of 2015. The kettle's recent mean over its five gap-filled rows is therefore 3.2.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from math import sqrt

import pytest

from tests.awkward_data import write_tables
from tests.helpers import assert_same_rows, collect_rows
from weekloom.plans import get_queries

FUTURE_WEEKS = range(202005, 202009)
BASE_TIMESTAMP = datetime(2020, 1, 27, 9)


def make_raw_sale(week, qty, item="kettle", site="S1"):
    return "N1", None, "G1", "C1", site, item, str(week), None, None, str(qty)


def make_record(name, week, qty, fcst=None, new_fcst=None):
    return (
        name,
        "N1",
        "G1",
        "C1",
        "S1",
        "kettle",
        week,
        None,
        None,
        qty,
        None,
        None,
        fcst,
        None,
        new_fcst,
    )


SMALL_TABLES = {
    "weekly_sellout": [
        *[
            make_raw_sale(week, qty)
            for week, qty in [(202001, 2), (202002, 3), (202002, 5), (202004, 6)]
        ],
        *[make_raw_sale(week, 4, "fan", "S2") for week in (201552, 201553)],
    ],
    "sellout_feed": [
        (2, BASE_TIMESTAMP, *make_raw_sale(202002, 30)),
        (1, BASE_TIMESTAMP, *make_raw_sale(202002, 1)),
        (3, BASE_TIMESTAMP, *make_raw_sale(202004, 6)),
        (2, BASE_TIMESTAMP, *make_raw_sale(202002, 30)),
        (4, BASE_TIMESTAMP.replace(hour=10, minute=59), *make_raw_sale(202054, 1)),
    ],
    "plan_records": [
        (1, *make_record("urn", 202002, 8.0, 6.0, 9.0)),
        (2, *make_record("urn", 202003, 1.0, 2.0)),
        (3, *make_record("pot", 202005, None)),
        (4, *make_record("pan", 201953, 5.0)),
    ],
    "plan_changes": [
        (1, BASE_TIMESTAMP, "delete", 1, *make_record(None, None, None)),
        (2, BASE_TIMESTAMP, "update", 3, *make_record("urn", 202005, 1.0)),
        (3, BASE_TIMESTAMP, "insert", None, *make_record("teapot", 202005, 1.0)),
    ],
    "record_lookups": [
        (1, "key", 1, None),
        (2, "key", 5, None),
        (3, "name", None, "urn"),
    ],
    "saved_searches": [(1, "item_name", "p_t", False)],
    "export_slices": [(1, "N1", "G1", "C1", "S1", None, None, None)],
}

# Two years of sales with quantity 10 in odd weeks and 30 in even weeks.
ALTERNATING_TABLES = {
    "weekly_sellout": [
        make_raw_sale(year + week, 30 - week % 2 * 20)
        for year in (201800, 201900)
        for week in range(1, 53)
    ],
    "sellout_feed": [(1, BASE_TIMESTAMP, *make_raw_sale(201801, 30))],
}

# Query name -> (input tables, columns to compare, expected rows).
CASES = {
    "repeated_series_weeks": (
        SMALL_TABLES,
        "yearweek row_count qty_min qty_sum verdict",
        [(202002, 2, 3, 8, "conflict")],
    ),
    "missing_week_runs": (
        SMALL_TABLES,
        "from_yearweek weeks_missing qty_before qty_after",
        [(202003, 1, 8, 6)],
    ),
    "week53_loss": (
        SMALL_TABLES,
        "iso_year dropped_rows dropped_qty year_qty dropped_share",
        [(2015, 1, 4, 8, 0.5)],
    ),
    "site_week_completeness": (
        SMALL_TABLES,
        "yearweek open_series completeness",
        [
            (week, 1, week != 202003)
            for week in (201552, 201553, 202001, 202002, 202003, 202004)
        ],
    ),
    "group_stats_by_level": (
        SMALL_TABLES,
        "grain size qty_mean stdev",
        [
            (grain, *stats)
            for grain in ("group", "channel", "item")
            for stats in [(5, 3.2, sqrt(4.56)), (1, 4.0, 0.0)]
        ],
    ),
    "deseasonalized_sales": (
        SMALL_TABLES,
        "qty season_index adjusted_qty",
        [
            (2, 0.625, 3.2),
            (3, 1.25, 2.4),
            (5, 1.25, 4),
            (0, 0, 0),
            (6, 1.875, 3.2),
            (4, 1, 4),
        ],
    ),
    "seasonal_index_by_week": (
        SMALL_TABLES,
        "iso_week mean_index",
        [(1, 0.625), (2, 1.25), (3, 0), (4, 1.875), (52, 1)],
    ),
    "forecast_exceptions": (
        SMALL_TABLES,
        "product_seg3 reason last_yearweek",
        [("kettle", "missing_profile", 202004), ("fan", "no_recent_rows", 201553)],
    ),
    "forecast_profile_fallback": (
        SMALL_TABLES,
        "yearweek profile_level scaled_fcst",
        [(week, "none", 3.2) for week in FUTURE_WEEKS],
    ),
    "forecast_rollup": (
        SMALL_TABLES,
        "grain yearweek series_count fcst fcst_time_series",
        [
            (grain, week, 1, 3.2, 0)
            for grain in ("total", "country", "product_group", "site")
            for week in FUTURE_WEEKS
        ],
    ),
    "result_sales_reconciliation": (
        SMALL_TABLES,
        "idx stored_qty sales_qty status",
        [
            (1, 8, 8, "equal"),
            (2, 1, 0, "differs"),
            (3, 0, None, "future"),
            (4, 5, None, "bad_week"),
        ],
    ),
    "stored_forecast_accuracy": (
        SMALL_TABLES,
        "record_count actual_volume base_rate adjusted_rate",
        [(2, 8, 4 / 8, 1 / 8)],
    ),
    "edited_table_requests": (
        SMALL_TABLES,
        "request_kind request_id idx last_op",
        [
            ("key", 1, None, None),
            ("key", 2, 5, "insert"),
            ("name", 3, 2, "none"),
            ("name", 3, 3, "update"),
            ("search", 1, 5, "insert"),
        ],
    ),
    "weekly_export_handover": (
        SMALL_TABLES,
        "run_no row_count week_count value_sum",
        [(1, 6, 5, 20), (1, 4, 4, 12), (2, 5, 5, 42), (2, 4, 4, 38)],
    ),
    "stream_weekly_totals": (
        SMALL_TABLES,
        "yearweek corrected_series qty_sum",
        [(202002, 1, 30), (202004, 0, 6)],
    ),
    "stream_gap_fill": (
        SMALL_TABLES,
        "yearweek qty is_filled",
        [(202002, 30, False), (202003, 0, True), (202004, 6, False)],
    ),
    "stream_feed_health": (
        SMALL_TABLES,
        "hour_start message_count invalid_count late_count max_delay_days",
        [
            (BASE_TIMESTAMP, 3, 0, 2, 15),
            (BASE_TIMESTAMP.replace(hour=10), 1, 1, 0, None),
        ],
    ),
    "stream_seasonality_scoring": (
        SMALL_TABLES,
        "message_id seasonality is_unusual",
        [(1, 1 / 3.2, False), (2, 30 / 3.2, True), (3, 6 / 3.2, False)],
    ),
    "seasonal_strength": (
        ALTERNATING_TABLES,
        "pair_count year_correlation",
        [(52, 1.0)],
    ),
    "ratio_to_moving_average": (
        ALTERNATING_TABLES,
        "qty trend_qty seasonal_ratio",
        [(10, 20, 0.5), (30, 20, 1.5), (10, None, None), (30, None, None)] * 26,
    ),
    "forecast_method_selection": (
        ALTERNATING_TABLES,
        "yearweek tested_rows chosen_method chosen_fcst",
        [(202000 + week, 4, "seasonal", 30 - week % 2 * 20) for week in range(1, 5)],
    ),
    "rolling_origin_accuracy": (
        ALTERNATING_TABLES,
        "origin_yearweek horizon flat_error seasonal_error",
        [
            (origin, horizon, 10, 0)
            for origin in range(201936, 201949)
            for horizon in range(1, 5)
        ],
    ),
    "forecast_revision": (
        ALTERNATING_TABLES,
        "yearweek old_fcst new_fcst",
        [(202001, 10, 20), (202002, 30, 30), (202003, 10, 10), (202004, 30, 30)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool, since a single small query leaves most cores idle."""

    def run_query(name, data_dir):
        tables, columns, _ = CASES[name]
        return collect_rows(
            get_queries()[name](spark, write_tables(data_dir, tables)), *columns.split()
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][2])
