"""Generators for small edge-case input tables. All test data here, including the corrupted text, is synthetic."""

import itertools
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from weekloom.functions.weeks import add_weeks
from weekloom.schema import (
    CHANGE_SCHEMA,
    FEED_SCHEMA,
    RECORD_SCHEMA,
    SALES_COLUMNS,
    SALES_SCHEMA,
)

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
SCHEMAS = {
    "weekly_sellout": to_arrow_schema(SALES_SCHEMA),
    "sellout_feed": to_arrow_schema(FEED_SCHEMA),
    "plan_records": to_arrow_schema(RECORD_SCHEMA),
    "plan_changes": to_arrow_schema(CHANGE_SCHEMA),
    "sellout_files": pa.schema({"file_id": LONG, "file_name": TEXT, "csv_text": TEXT}),
    "record_lookups": pa.schema(
        {"lookup_id": LONG, "kind": TEXT, "idx": LONG, "item_name": TEXT}
    ),
    "saved_searches": pa.schema(
        {
            "search_id": LONG,
            "field_name": TEXT,
            "search_text": TEXT,
            "is_literal": pa.bool_(),
        }
    ),
    "export_slices": pa.schema(
        {
            "slice_id": LONG,
            "region_seg1": TEXT,
            "product_seg2": TEXT,
            "region_seg2": TEXT,
            "region_seg3": TEXT,
        }
        | {"from_yearweek": INT, "to_yearweek": INT, "max_week": INT}
    ),
}

INVALID_WEEKS = [
    None,
    "",
    "201853",
    "201900",
    "2019-W07",
    " 20197",
    "201907\n",
    "+20197",
    "189952",
    "210001",
    "２０１９０７",
]
INVALID_QUANTITIES = [
    None,
    "",
    "  ",
    "NaN",
    "Infinity",
    "1,250",
    "3 pcs",
    "1e999",
    "1d",
    "0x10",
    "\t4",
    "4\n",
    ".",
    "１",
]
GROUPS = [("N1", "G1", "S1")] * 3 + [
    ("N1", "G1", "S2"),
    ("n1 ", "G1", "s1"),
    (None, None, None),
    ("", "", ""),
]
ITEMS = [
    "a,b",
    'say "hi"',
    "line\nbreak",
    "cr\rlf\r\n",
    "back\\slash",
    " pad ",
    "é🌿",
    "#x",
    '"',
    "",
    None,
]
ITEM_NAMES = [
    "kettle",
    "Kettle",
    " kettle",
    "",
    None,
    "100% steel",
    "eco_line",
    "a\\b",
    "é",
    "e\u0301",
    "x🌿y",
    "two\nlines",
]
SEARCH_PATTERNS = [
    "kettle",
    "",
    None,
    "%",
    "_",
    "0% s",
    "o_l",
    "\\",
    "x_y",
    "x__y",
    "two_l",
    "k%t%e",
    ".",
    "(",
    "$",
    "a\\b",
]


def _generate_series_rows(rng, series_key, latest):
    last_week = add_weeks(latest, -rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 9, 60]))
    density = rng.choice([0.15, 0.7, 1.0])
    series_type = rng.choice(["counts"] * 4 + ["returns", "constant", "zero"])
    for lag in range(rng.choice([1, 2, 5, 20, 110, 160, 280])):
        if lag == 0 or rng.random() < density:
            week = add_weeks(last_week, -lag)
            for _ in range(rng.choice([1] * 12 + [2, 3])):
                units_sold = (
                    rng.randrange(12) * rng.choice([1] * 30 + [0.25, 50])
                    + (week % 100 > 45) * 6
                )
                qty = {
                    "counts": units_sold,
                    "returns": rng.randrange(-2, 3),
                    "constant": 3,
                    "zero": 0,
                }[series_type]
                qty_text = rng.choice(
                    [f"{qty}", f" {qty} ", f"{qty:+.2f}", f"{qty:.6E}"]
                )
                yield (
                    *series_key,
                    str(week),
                    rng.choice([str(week // 100), None]),
                    str(week % 100),
                    qty_text,
                )


def _corrupt_row(rng, row):
    week = rng.choice(INVALID_WEEKS) if rng.random() < 0.6 else row[6]
    return (
        *row[:6],
        week,
        row[7],
        rng.choice(["07", "7", "53", "007", " 7"]),
        rng.choice([*INVALID_QUANTITIES, row[9]]),
    )


def _generate_sales(rng, latest):
    def generate_series_key():
        country, product, site = rng.choice(GROUPS)
        division = rng.choice([None] * 5 + ["D"])
        channel = rng.choice(["C1", "C2", None])
        return country, division, product, channel, site, rng.choice(ITEMS)

    series_keys = dict.fromkeys(generate_series_key() for _ in range(70))
    rows = [
        row
        for series_key in series_keys
        for row in _generate_series_rows(rng, series_key, latest)
    ]
    edge_cases = {
        "only week 53": {201553: 4},
        "from 53 to 53": (
            {201553: 1, 202053: 2} if latest >= 202053 else {200953: 1, 201553: 2}
        ),
        "cancels out": {add_weeks(latest, -1): 5, latest: -5},
        "stale year": {199001: 3, latest: 1},
        "on the bound": {add_weeks(latest, -9): 0, latest: 7},
        "steps up": {
            add_weeks(latest, -lag): lag % 3 + 9 * (lag < 70) for lag in range(150)
        },
        "on the cut-off": {add_weeks(latest, -1): 3, latest: 17},
    }
    for site, qty_by_week in edge_cases.items():
        rows += [
            ("N2", None, "G2", "C1", site, "item", str(week), None, None, str(qty))
            for week, qty in qty_by_week.items()
        ]
    rows += [_corrupt_row(rng, row) for row in rng.sample(rows, 150)]
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng):
    return datetime(2021, 3, 14) + timedelta(minutes=50 * rng.randrange(8))


def _add_redeliveries(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_feed(rng, sales, latest):
    series_keys = [row[:6] for row in rng.sample(sales, 12)] + [
        ("N9", None, "G9", None, "new site", "item")
    ]
    messages = []
    for message_id in rng.sample(range(10_000), 240):
        week = add_weeks(latest, rng.choice([-70, -6, -4, -3, -2, -1, 0, 1, 2]))
        row = (
            *rng.choice(series_keys),
            str(week),
            None,
            None,
            str(rng.randrange(-2, 90)),
        )
        messages.append(
            (
                message_id,
                _random_timestamp(rng),
                *(_corrupt_row(rng, row) if rng.random() < 0.15 else row),
            )
        )
    return _add_redeliveries(rng, messages)


def _generate_recent_messages(rng, latest):
    """Yield about six months of feed messages, each sent from two weeks before to seven weeks after its sales week."""
    for message_id in range(10_000, 10_120):
        week, (country, product, site) = add_weeks(
            latest, -rng.randrange(-2, 20)
        ), rng.choice(GROUPS)
        sent_at = datetime.fromisocalendar(
            *divmod(add_weeks(week, rng.randrange(-2, 8)), 100), rng.choice([1, 7])
        )
        series_key = country, None, product, "C1", site, rng.choice(ITEMS[:2])
        yield message_id, sent_at, *series_key, str(week), None, None, str(
            rng.randrange(-5, 40)
        )


def _generate_stockout_rows(latest):
    weeks = [add_weeks(latest, -lag) for lag in range(60) if not 20 <= lag < 24]
    return [
        (
            "N2",
            None,
            "G2",
            None,
            "runs out",
            None,
            str(week),
            None,
            None,
            str(5 + week % 3),
        )
        for week in weeks
    ]


def _generate_files(rng, sales):
    def format_cell(cell):
        return (
            '"' + cell.replace('"', '""') + '"'
            if {",", '"'} & set(cell) or rng.random() < 0.1
            else cell
        )

    def format_line(cells):
        return ",".join(map(format_cell, cells))

    header, bom = ",".join(SALES_COLUMNS), "\ufeff"
    csv_texts = [
        None,
        "",
        "\n\r\n",
        bom,
        "\r",
        header,
        header + "\r",
        bom * 2 + header,
        header.replace(",", ";"),
    ]
    single_row_csv = f"{header}\r\na,,b,c,d,e,202001,2020,1,5"
    csv_texts += [
        prefix + single_row_csv + suffix
        for prefix in ("", bom)
        for suffix in ("\r", "\r\n\r", "\r\r\n")
    ]
    for _ in range(40):
        columns = rng.sample(SALES_COLUMNS, rng.choice([10] * 8 + [9]))
        columns += rng.choice([[], [], [], ["note", "note"], ["qty"]])
        rows = [dict(zip(SALES_COLUMNS, row)) for row in rng.sample(sales, 12)]
        lines = [
            format_line([row.get(column) or "" for column in columns]) for row in rows
        ]
        lines += ["", " ", format_line(columns), lines[0], lines[1] + ","]
        lines += [lines[2] + '"', '"a"b' + lines[3], ',""' * (len(columns) - 1)]
        rng.shuffle(lines)
        text = rng.choice(["", "\ufeff", "\n"]) + rng.choice(["\n", "\r\n"]).join(
            [format_line(columns), *lines, ""]
        )
        csv_texts.append(text[: len(text) - rng.choice([0, 0, 1, 2, 9])])
    return [(file_id - 3, "export.csv", text) for file_id, text in enumerate(csv_texts)]


def _generate_record_fields(rng, sales, latest):
    row = rng.choice(sales)
    week = rng.choice(
        [add_weeks(latest, rng.randrange(-6, 5))] * 8 + [None, 201853, 0, 2_000_000_001]
    )
    measures = [
        rng.choice([None, float("nan"), float("inf"), 0.0, 3.0, 3.0, 1.25, -7.5])
        for _ in range(6)
    ]
    return (
        rng.choice(ITEM_NAMES),
        row[0],
        *row[2:6],
        week,
        rng.choice([2020, None]),
        rng.choice([1, None]),
        *measures,
    )


def generate_edge_case_tables(seed, latest):
    """Generate rows for all eight tables, with the sales history ending in week `latest`."""
    rng = random.Random(seed)
    sales = _generate_sales(rng, latest)
    keys = rng.sample(range(-5, 400), 200)
    operations = ["insert"] * 3 + ["update"] * 9 + ["delete", "UPDATE", "merge", None]
    changes = [
        (
            change_id,
            _random_timestamp(rng),
            rng.choice(operations),
            rng.choice([*keys[:30], None, max(keys), max(keys) + 1]),
        )
        + _generate_record_fields(rng, sales, latest)
        for change_id in rng.sample(range(10_000), 250)
    ]
    search_fields = ["item_name"] * 6 + [
        "ITEM_NAME",
        "Product_Seg3",
        "ıtem_name",
        "qty",
        None,
    ]
    return {
        "weekly_sellout": sales + _generate_stockout_rows(latest),
        "sellout_feed": [
            *_generate_feed(rng, sales, latest),
            *_generate_recent_messages(random.Random(seed), latest),
        ],
        "sellout_files": _generate_files(rng, sales),
        "plan_records": [
            (idx, *_generate_record_fields(rng, sales, latest)) for idx in keys
        ],
        "plan_changes": _add_redeliveries(rng, changes),
        "record_lookups": [
            (
                lookup_id,
                rng.choice(["key", "name", "KEY"]),
                rng.choice([*keys[:9], None, 999]),
                rng.choice(ITEM_NAMES),
            )
            for lookup_id in range(80)
        ],
        "saved_searches": [
            (search_id, rng.choice(search_fields), text, is_literal)
            for search_id, (text, is_literal) in enumerate(
                itertools.product(SEARCH_PATTERNS, (True, False, None))
            )
        ],
        "export_slices": [
            (1, "N1", "G1", "C1", "S1", None, None, None),
            (2, "N1", "G1", "C1", "S1", 201950, 202010, 51),
            (3, None, None, None, None, None, None, 10),
            (4, "", "", "C2", "", 202010, 202001, None),
            (5, "N2", "G2", "C1", "stale year", 200001, 200099, None),
            (6, "N0", "G0", "C0", "S0", None, None, None),
        ],
    }


def write_tables(output_dir, tables):
    """Write all eight tables to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
