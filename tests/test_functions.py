import csv
import math
import random
import re
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import INVALID_QUANTITIES, INVALID_WEEKS
from tests.helpers import make_df, collect_rows
from weekloom.functions import numbers, text, weeks

MONDAYS = [date(1900, 1, 1) + timedelta(weeks=index) for index in range(10_436)]


def to_yearweek(day):
    return day.isocalendar().year * 100 + day.isocalendar().week


def evaluate(spark, schema, values, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        result for (result,) in collect_rows(make_df(spark, schema, rows), expression)
    ]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_week_arithmetic_matches_stdlib_for_every_valid_week(spark):
    calendar_df = make_df(
        spark, "yearweek int", [(to_yearweek(monday),) for monday in MONDAYS]
    )
    actual = collect_rows(
        calendar_df,
        weeks.week_start_date("yearweek"),
        weeks.week_index("yearweek"),
        weeks.index_to_yearweek(weeks.week_index("yearweek")),
        weeks.shift_weeks_forward("yearweek", F.lit(53)),
        weeks.shift_weeks_back("yearweek", F.lit(-3)),
    )
    assert actual == [
        (
            monday,
            index,
            to_yearweek(monday),
            to_yearweek(monday + timedelta(weeks=53)),
            to_yearweek(monday - timedelta(weeks=3)),
        )
        for index, monday in enumerate(MONDAYS)
    ]


def test_valid_yearweeks_are_exactly_the_iso_weeks_from_1900_to_2099(spark):
    codes_df = spark.range(189_800, 210_200).select(
        F.col("id").cast("int").alias("code")
    )
    assert sorted(collect_rows(codes_df.filter(weeks.is_valid_yearweek("code")))) == [
        (to_yearweek(monday),) for monday in MONDAYS
    ]
    assert (
        evaluate(
            spark,
            "code int",
            [None, -201901, 2_147_483_553],
            weeks.is_valid_yearweek("code"),
        )
        == [False] * 3
    )


def test_week_53_maps_to_adjacent_slots(spark):
    bounds = F.array(
        *[
            weeks.slot_to_yearweek(to_slot("code"))
            for to_slot in (weeks.slot_until, weeks.slot_from)
        ]
    )
    assert evaluate(spark, "code int", [201552, 201553], bounds) == [
        [201552, 201552],
        [201552, 201601],
    ]


@pytest.mark.parametrize(
    ("start", "shift", "expected"),
    [
        (201452, 1, 201501),
        (201552, 1, 201553),
        (201552, 2, 201601),
        (201627, -4, 201623),
        (201601, -1, 201553),
    ],
)
def test_add_weeks(start, shift, expected):
    assert weeks.add_weeks(start, shift) == expected


def test_round_to_hundredths_rounds_ties_toward_positive_infinity(spark):
    values = [0.125, -0.125, 0.375, -0.004, 1.005, 0.0049999999999999994, 1e30, None]
    assert evaluate(spark, "x double", values, numbers.round_to_hundredths("x")) == [
        13,
        -12,
        38,
        0,
        100,
        0,
        1e32,
        None,
    ]


def test_ratio_or_zero(spark):
    pairs = [(1.0, 4.0), (1.0, 0.0), (0.0, -2.0), (1.0, None)]
    ratios = evaluate(
        spark, "a double, b double", pairs, numbers.ratio_or_zero("a", "b")
    )
    assert list(map(repr, ratios)) == ["0.25", "0.0", "0.0", "None"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_is_quantity_accepts_only_finite_decimal_strings(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    decimal_regex = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    values = (
        generate_all_strings("9 .+-eEd", 5)
        + [qty for qty in INVALID_QUANTITIES if qty]
        + ["1e-999", "0" * 5000 + "7"]
    )
    accepted = evaluate(spark, "qty string", values, text.is_quantity("qty"))
    assert list(map(bool, accepted)) == [
        bool(decimal_regex.fullmatch(qty)) and math.isfinite(float(qty))
        for qty in values
    ]


def test_is_week_code_accepts_only_valid_six_digit_codes(spark):
    codes = ["190001", "201553", "209953", *INVALID_WEEKS, "2019.7", "0201907"]
    accepted = evaluate(spark, "code string", codes, text.is_week_code("code"))
    assert [code for code, is_accepted in zip(codes, accepted) if is_accepted] == codes[
        :3
    ]


def test_parse_csv_line_matches_stdlib_on_well_formed_lines(spark):
    field_regex = r'("([^"]|"")*"|[^",]*)'
    lines = generate_all_strings('a ,"', 6)[1:]
    expected = [
        (
            next(csv.reader([line]))
            if re.fullmatch(f"{field_regex}(,{field_regex})*", line)
            else None
        )
        for line in lines
    ]
    assert (
        evaluate(spark, "line string", lines, text.parse_csv_line("line")) == expected
    )


def test_parse_csv_line_handles_very_long_lines(spark):
    line = '"' + 'x""' * 100_000 + '"' + ",y" * 100_000
    assert evaluate(spark, "line string", [line], text.parse_csv_line("line")) == [
        ['x"' * 100_000] + ["y"] * 100_000
    ]


def test_wildcard_matching_agrees_with_reference_regex(spark):
    rng = random.Random(0)
    pairs = [
        (
            "".join(rng.choices("ab\n🌿\\.()[*$_%", k=8)),
            "".join(rng.choices("aab%%__🌿\\.()[*$", k=rng.randrange(5))),
        )
        for _ in range(5000)
    ]
    contains_literals = F.forall(
        text.extract_literal_segments("pattern"),
        lambda segment: F.contains("value", segment),
    )
    is_match = contains_literals & F.rlike("value", text.wildcard_to_regex("pattern"))
    assert evaluate(spark, "value string, pattern string", pairs, is_match) == [
        bool(
            re.search(
                "".join(
                    {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
                ),
                value,
                re.DOTALL,
            )
        )
        for value, pattern in pairs
    ]


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    is_match = F.rlike("value", text.wildcard_to_regex("pattern"))
    assert evaluate(
        spark,
        "value string, pattern string",
        [("a" * 50_000, "a%" * 30 + "b")],
        is_match,
    ) == [False]
