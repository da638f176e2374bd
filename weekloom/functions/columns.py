"""Helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def array_from_template(template: str, numbers: Iterable[int]) -> Column:
    """Build an array by substituting each number for ``{0}`` in the SQL expression `template`.

    Unlike ``transform``, the elements may be aggregates, and the expression is compiled rather than interpreted.
    """
    return F.expr(f"array({', '.join(map(template.format, numbers))})")


def sum_from_template(template: str, numbers: Iterable[int]) -> Column:
    """Build a sum by substituting each number for ``{0}`` in the SQL expression `template`."""
    return F.expr(" + ".join(map(template.format, numbers)))
