"""Tests that search results are consistent for any number of searches and that lookups return details as maps."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, make_df, collect_rows, run_sql
from weekloom.operators import records
from weekloom.operators.search import candidates, search_records, build_search_patterns
from weekloom.plans import inputs
from weekloom.schema import RECORD_SCHEMA

SEARCH_SCHEMA = (
    "search_id long, field_name string, search_text string, is_literal boolean"
)
LOOKUP_SCHEMA = "lookup_id long, kind string, idx long, item_name string"


def is_match(value, search_text, is_literal):
    wildcards = {} if is_literal else {"%": ".*", "_": "."}
    pattern = "".join(wildcards.get(char, re.escape(char)) for char in search_text)
    return value is not None and re.search(pattern, value, re.DOTALL) is not None


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_join_based_search_matches_sql_for_saved_searches(request, spark, data):
    data_dir = request.getfixturevalue(data)
    tables = [
        inputs.table(spark, data_dir, name)
        for name in ("plan_records", "saved_searches")
    ]
    expected = [row[:2] for row in run_sql(data_dir, "search_like")[1]]
    assert_same_rows(
        collect_rows(search_records(*tables, max_conditions=0), "search_id", "idx"),
        expected,
    )


@pytest.mark.parametrize("searches", [0, 40, 1500])
def test_random_patterns_match_regex_reference(spark, configure, searches):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(searches)

    def random_text(max_length):
        return "".join(rng.choices("aaabb%_\\.\né🌿", k=rng.randint(0, max_length)))

    rows = [
        {
            "idx": idx,
            "item_name": random_text(30),
            "region_seg1": rng.choice([None, "ab", random_text(4)]),
        }
        for idx in range(300)
    ]
    fields = ["item_name", "region_seg1"]
    search_rows = [
        (search_id, rng.choice(fields), random_text(9), rng.random() < 0.3)
        for search_id in range(searches)
    ]
    expected = [
        (search_id, row["idx"])
        for search_id, field, *match_args in search_rows
        for row in rows
        if is_match(row[field], *match_args)
    ]
    matches_df = records.search(
        make_df(spark, RECORD_SCHEMA, rows), make_df(spark, SEARCH_SCHEMA, search_rows)
    )
    assert_same_rows(collect_rows(matches_df, "search_id", "idx"), expected)


def test_many_searches_for_similar_codes_produce_few_candidate_pairs(spark):
    code_expr = "format_string('SKU%07d', id)"
    values_df = spark.range(100_000).selectExpr(
        "0 AS field", f"concat('steel kettle ', {code_expr}) AS value"
    )
    search_text_expr = f"elt(int(1 + id % 3), {code_expr}, concat('kettle%', {code_expr}), concat('S_', substr({code_expr}, 3)))"
    searches_df = spark.range(0, 100_000, 10).selectExpr(
        "id AS search_id",
        "'item_name' AS field_name",
        f"{search_text_expr} AS search_text",
        "false AS is_literal",
    )
    assert (
        10_000
        <= candidates(values_df, build_search_patterns(searches_df)).count()
        < 20_000
    )


def test_lookup_by_words_matches_words_in_order(spark):
    names = ["steel tea urn", "tea urn", "urn tea", None, ""]
    records_df = make_df(
        spark,
        RECORD_SCHEMA,
        [{"idx": idx, "item_name": name} for idx, name in enumerate(names)],
    )
    lookup_names = ["tea urn", " steel urn ", "Tea", " ", None]
    lookups_df = make_df(
        spark,
        LOOKUP_SCHEMA,
        [
            (lookup_id, "name", None, name)
            for lookup_id, name in enumerate(lookup_names)
        ],
    )
    matches = collect_rows(
        records.lookup_by_words(records_df, lookups_df), "lookup_id", "idx", "is_exact"
    )
    assert sorted(matches) == [(0, 0, False), (0, 1, True), (1, 0, False)]


def test_top_requests_counts_per_kind_and_breaks_ties_by_first_request(spark):
    keys = [9, 8, 7, 7, None, None, None]
    names = ["urn", "Urn", "", "", None, None, None]
    requests = (
        [("key", key, "urn") for key in keys]
        + [("name", 8, name) for name in names]
        + [("KEY", 8, "Urn")]
    )
    lookups_df = make_df(
        spark,
        LOOKUP_SCHEMA,
        [(lookup_id, *request) for lookup_id, request in enumerate(requests)],
    )
    assert sorted(
        collect_rows(
            records.top_requests(lookups_df, top=2),
            *lookups_df.columns,
            "request_count",
        )
    ) == [
        (0, "key", 9, None, 1),
        (2, "key", 7, None, 2),
        (7, "name", None, "urn", 1),
        (9, "name", None, "", 2),
    ]


def test_lookup_as_map_preserves_nulls_and_returns_empty_map_for_unknown_key(spark):
    record = {
        "idx": 7,
        "item_name": " Urn",
        "region_seg1": "",
        "yearweek": 202053,
        "qty": 2.5,
        "ma": float("nan"),
    }
    requests = [
        (1, "key", 7),
        (2, "key", 7, "fan"),
        (3, "key", 8),
        (4, "key", None),
        (5, "KEY", 7),
    ]
    result_df = records.lookup_as_map(
        make_df(spark, RECORD_SCHEMA, [record]), make_df(spark, LOOKUP_SCHEMA, requests)
    )
    non_null_details = {
        "idx2": "7",
        "item_name2": " Urn",
        "region_seg12": "",
        "yearweek2": "202053",
        "qty2": "2.5",
        "ma2": "NaN",
    }
    details = {f"{name}2": None for name in RECORD_SCHEMA.names} | non_null_details
    assert dict(result_df.dtypes)["details"] == "map<string,string>"
    assert [tuple(row) for row in result_df.orderBy("lookup_id").collect()] == [
        (1, 7, True, details, 16, 10),
        (2, 7, True, details, 16, 10),
        (3, 8, False, {}, 0, 0),
        (4, None, False, {}, 0, 0),
    ]
    assert (
        collect_rows(result_df.filter("found"), F.col("details")["qty2"].cast("double"))
        == [(2.5,)] * 2
    )
