"""Keys and table schemas shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Segments are compared as exact strings, using null-safe equality.
# region_seg1..3 are country, channel and site; product_seg1..3 are division, product group and item.
SERIES_KEY = (
    "region_seg1",
    "product_seg1",
    "product_seg2",
    "region_seg2",
    "region_seg3",
    "product_seg3",
)
SERIES_WEEK_KEY = (*SERIES_KEY, "yearweek")
ASSORTMENT_KEY = ("region_seg1", "product_seg2", "region_seg2", "region_seg3")
GROUP_KEY = ("region_seg1", "product_seg2", "region_seg3")
SITE_KEY = ("region_seg1", "region_seg3")
PLAN_ITEM_KEY = (*ASSORTMENT_KEY, "product_seg3")
ITEM_WEEK_KEY = (*PLAN_ITEM_KEY, "yearweek")

SALES_COLUMNS = (*SERIES_KEY, "yearweek", "iso_year", "iso_week", "qty")

RECORD_STRING_COLUMNS = ("item_name", *PLAN_ITEM_KEY)
RECORD_WEEK_COLUMNS = ("yearweek", "iso_year", "iso_week")
RECORD_MEASURE_COLUMNS = (
    "qty",
    "ma",
    "seasonality",
    "fcst",
    "new_seasonality",
    "new_fcst",
)
RECORD_DATA_COLUMNS = (
    *RECORD_STRING_COLUMNS,
    *RECORD_WEEK_COLUMNS,
    *RECORD_MEASURE_COLUMNS,
)


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


SALES_SCHEMA = StructType(_make_fields(StringType(), *SALES_COLUMNS))
FEED_SCHEMA = StructType(
    _make_fields(LongType(), "message_id")
    + _make_fields(TimestampNTZType(), "sent_at")
    + SALES_SCHEMA.fields
)
REPORT_SCHEMA = StructType(
    _make_fields(StringType(), *PLAN_ITEM_KEY)
    + _make_fields(IntegerType(), *RECORD_WEEK_COLUMNS)
    + _make_fields(DoubleType(), *RECORD_MEASURE_COLUMNS)
)
RECORD_SCHEMA = StructType(
    _make_fields(LongType(), "idx")
    + _make_fields(StringType(), "item_name")
    + REPORT_SCHEMA.fields
)
AUDITED_RECORD_SCHEMA = StructType(
    RECORD_SCHEMA.fields
    + _make_fields(StringType(), "last_op")
    + _make_fields(LongType(), "change_id")
    + _make_fields(TimestampNTZType(), "changed_at")
    + _make_fields(LongType(), "inserted_by")
    + _make_fields(TimestampNTZType(), "inserted_at")
)
CHANGE_SCHEMA = StructType(
    _make_fields(LongType(), "change_id")
    + _make_fields(TimestampNTZType(), "changed_at")
    + _make_fields(StringType(), "op")
    + RECORD_SCHEMA.fields
)

# Maps column names in legacy exports and database tables to their canonical names.
COLUMN_ALIASES = {
    "regionSeg1": "region_seg1",
    "productSeg1": "product_seg1",
    "productSeg2": "product_seg2",
    "regionSeg2": "region_seg2",
    "regionSeg3": "region_seg3",
    "productSeg3": "product_seg3",
    "year": "iso_year",
    "week": "iso_week",
}

# For each target type, the source types that can be upcast to it losslessly.
_SAFE_UPCAST_SOURCES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> None:
    """Raise a `SchemaError` listing any `required_columns` missing from `df`."""
    actual_columns = df.columns
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise SchemaError(
            f"{source_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(actual_columns) or 'none'}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select, order and cast columns to match `schema`, rejecting any cast that could lose data."""
    require_columns(df, schema.names, source_name)
    actual_types = dict(df.dtypes)
    for field in schema:
        expected_type = field.dataType.simpleString()
        if actual_types[field.name] not in {
            expected_type,
            "void",
            *_SAFE_UPCAST_SOURCES.get(expected_type, ()),
        }:
            raise SchemaError(
                f"{source_name} holds {field.name} as {actual_types[field.name]}, but it is declared as {expected_type}"
            )
    return _cast_to_schema(df, schema)


def resolve_columns(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the columns of `schema` from an external source and cast them to the declared types.

    A column with no exact name match is resolved case-insensitively or through `COLUMN_ALIASES`.
    """
    aliases = {alias.lower(): name for alias, name in COLUMN_ALIASES.items()}
    resolved_names = list(df.columns)
    for index, name in enumerate(df.columns):
        canonical_name = aliases.get(name.lower(), name.lower())
        if canonical_name in schema.names and canonical_name not in resolved_names:
            resolved_names[index] = canonical_name
    df = df.toDF(*resolved_names)
    require_columns(df, schema.names, source_name)
    return _cast_to_schema(df, schema)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    actual_schema = df.schema
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if actual_schema[field.name].dataType != field.dataType
    }
    return df.withColumns(casts).select(schema.names)
