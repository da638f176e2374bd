"""Test helpers for building small DataFrames and comparing results."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward_data import SCHEMAS
from weekloom.plans import get_queries
from weekloom.plans.sql import build_equivalent_sql, list_sql_queries
from weekloom.schema import RECORD_MEASURE_COLUMNS, SERIES_KEY


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_sale(yearweek, qty, item="kettle", site="S1", **overrides):
    segments = dict(zip(SERIES_KEY, ("N1", None, "G1", "C1", site, item)))
    return {**segments, "yearweek": yearweek, "qty": qty, **overrides}


def make_change(change_id, op, idx=None, minute=0, **fields):
    return {
        "change_id": change_id,
        "changed_at": datetime(2021, 1, 4, 9, minute),
        "op": op,
        "idx": idx,
        **fields,
    }


def make_sales_df(spark, rows):
    """Create a DataFrame of valid sales from `make_sale` rows."""
    return make_df(
        spark,
        ", ".join(f"{name} string" for name in SERIES_KEY)
        + ", yearweek int, qty double",
        rows,
    )


def collect_rows(df, *columns):
    """Collect the rows of a DataFrame as tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def get_executed_plan(df):
    """Return the physical plan as text. After the DataFrame has run, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_plan_metric(df, node_prefix, metric):
    """Execute a DataFrame and sum a metric over the plan nodes whose names start with `node_prefix`."""

    def sum_subtree(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value()
            if plan.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(i)) for i in range(plan.children().size())
        )

    df.toArrow()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def run_sql(data_dir, query_name):
    """Run a named query's SQL equivalent in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(build_equivalent_sql(query_name))
        return [column[0] for column in cursor.description], cursor.fetchall()


def run_sql_grouped(data_dir, query_name, keys):
    """Run a named query's SQL equivalent and return the rows as dicts, grouped by `keys`."""
    columns, rows = run_sql(data_dir, query_name)
    groups = defaultdict(list)
    for values in rows:
        row = dict(zip(columns, values))
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs are the same multiset of rows, comparing floats with a small tolerance."""
    actual, expected = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def get_match_key(row):
        return tuple(value for i, value in enumerate(row) if i not in float_indices)

    unmatched_expected = defaultdict(list)
    for row in (expected - actual).elements():
        unmatched_expected[get_match_key(row)].append(row)
    unexpected = []
    for row in (actual - expected).elements():
        candidates = unmatched_expected[get_match_key(row)]
        match_index = next(
            (
                i
                for i, candidate in enumerate(candidates)
                if all(map(_is_close, row, candidate))
            ),
            None,
        )
        if match_index is None:
            unexpected.append(row)
        else:
            del candidates[match_index]
    missing = [row for rows in unmatched_expected.values() for row in rows]
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected: {sorted(unexpected, key=repr)[:3]}\n"
        f"{len(missing)} missing: {sorted(missing, key=repr)[:3]}"
    )


def _parse_numbers(rows):
    """Normalize numeric strings, since Spark and DuckDB format doubles differently."""
    measure_keys = {f"{name}2" for name in RECORD_MEASURE_COLUMNS}
    return [
        (
            lookup_id,
            idx,
            key,
            repr(float(value)) if key in measure_keys and value else value,
            is_null,
        )
        for lookup_id, idx, key, value, is_null in rows
    ]


def _parse_maps(rows):
    return [
        (
            *row[:3],
            *sorted(
                _parse_numbers((0, 0, *entry, 0) for entry in dict(row[3]).items())
            ),
            *row[4:],
        )
        for row in rows
    ]


def check_query(spark, data_dir, name):
    """Run a named query, compare it with its SQL equivalent if it has one, and return its rows."""
    result_df = get_queries()[name](spark, data_dir)
    actual = collect_rows(result_df)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result_df)
    )
    if name not in list_sql_queries():
        return actual
    columns, expected = run_sql(data_dir, name)
    assert result_df.columns == columns
    if name == "record_as_key_values":
        actual = _parse_numbers(actual)
        expected = _parse_numbers(expected)
    if name == "record_as_map":
        actual = _parse_maps(actual)
        expected = _parse_maps(expected)
    assert_same_rows(actual, expected)
    return actual


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read across all scans."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter
