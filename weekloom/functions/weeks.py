"""ISO week arithmetic.

A week is encoded as the integer ``yyyyww``. Two contiguous numbering schemes simplify week arithmetic:

* the *week index* numbers every ISO week, including week 53;
* the *slot* numbers weeks 1 to 52 only, so the same week in consecutive years is always 52 slots apart.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekloom.functions.columns import ColumnOrName, column

WEEKS_PER_YEAR = 52
WEEK_NUMBERS = range(1, WEEKS_PER_YEAR + 1)

# Valid week range. It limits a series to 10,436 weeks, so its weekly totals can
# safely be collected into one array regardless of the number of input rows.
FIRST_YEARWEEK = 190001
LAST_YEARWEEK = 209953

_FIRST_MONDAY = "DATE '1900-01-01'"


def iso_year(yearweek: ColumnOrName) -> Column:
    return (column(yearweek) / 100).cast("int")


def iso_week(yearweek: ColumnOrName) -> Column:
    return column(yearweek) % 100


def year_and_week(yearweek: ColumnOrName = "yearweek") -> list[Column]:
    """Return the iso_year and iso_week columns."""
    return [iso_year(yearweek).alias("iso_year"), iso_week(yearweek).alias("iso_week")]


def weeks_in_year(year: ColumnOrName) -> Column:
    """Return the number of ISO weeks in the year (52 or 53). 28 December always falls in the last one."""
    return F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))


def is_valid_yearweek(yearweek: ColumnOrName) -> Column:
    """Check whether an integer is a valid ISO week from 1900 to 2099. Returns false for null."""
    week = iso_week(yearweek)
    is_valid_week = week.between(1, WEEKS_PER_YEAR) | (
        week == weeks_in_year(iso_year(yearweek))
    )
    return F.when(
        column(yearweek).between(FIRST_YEARWEEK, LAST_YEARWEEK), is_valid_week
    ).otherwise(False)


def week_start_date(yearweek: ColumnOrName) -> Column:
    """Return the Monday of the ISO week. Week 1 is the week containing 4 January."""
    first_week_start = F.trunc(
        F.make_date(iso_year(yearweek), F.lit(1), F.lit(4)), "week"
    )
    return F.date_add(first_week_start, (iso_week(yearweek) - 1) * 7)


def date_to_yearweek(date_col: ColumnOrName) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), date_col) * 100 + F.weekofyear(date_col)


def shift_weeks_forward(yearweek: ColumnOrName, weeks: ColumnOrName) -> Column:
    """Shift forward by the absolute value of `weeks`."""
    return date_to_yearweek(F.date_add(week_start_date(yearweek), F.abs(weeks) * 7))


def shift_weeks_back(yearweek: ColumnOrName, weeks: ColumnOrName) -> Column:
    """Shift back by the absolute value of `weeks`."""
    return date_to_yearweek(F.date_sub(week_start_date(yearweek), F.abs(weeks) * 7))


def week_index(yearweek: ColumnOrName) -> Column:
    return (F.datediff(week_start_date(yearweek), F.expr(_FIRST_MONDAY)) / 7).cast(
        "int"
    )


def index_to_yearweek(index: ColumnOrName) -> Column:
    return date_to_yearweek(F.date_add(F.expr(_FIRST_MONDAY), column(index) * 7))


def slot_from(yearweek: ColumnOrName) -> Column:
    """Return the first slot at or after a week. Week 53 maps to week 1 of the next year."""
    return iso_year(yearweek) * WEEKS_PER_YEAR + iso_week(yearweek) - 1


def slot_until(yearweek: ColumnOrName) -> Column:
    """Return the last slot at or before a week. Week 53 maps to week 52."""
    return (
        iso_year(yearweek) * WEEKS_PER_YEAR
        + F.least(iso_week(yearweek), F.lit(WEEKS_PER_YEAR))
        - 1
    )


def slot_to_yearweek(slot: ColumnOrName) -> Column:
    slot = column(slot)
    return (slot / WEEKS_PER_YEAR).cast("int") * 100 + slot % WEEKS_PER_YEAR + 1


def add_weeks(yearweek: int, weeks: int) -> int:
    """Add `weeks`, which may be negative, to a week code given as a Python int."""
    try:
        monday = date.fromisocalendar(*divmod(yearweek, 100), 1)
    except ValueError:
        raise ValueError(f"{yearweek} is not an ISO week") from None
    year, week, _ = (monday + timedelta(weeks=weeks)).isocalendar()
    return year * 100 + week
