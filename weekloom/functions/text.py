"""Strict parsing of week codes, quantities and CSV lines, and text search."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekloom.functions.columns import ColumnOrName, column
from weekloom.functions.numbers import is_finite
from weekloom.functions.weeks import is_valid_yearweek

# Matches one CSV field: either fully quoted with inner quotes doubled, or containing no quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _contains_only(text: ColumnOrName, allowed_chars: str) -> Column:
    # This runs on every sales row, and trimming is much cheaper than a regex match.
    return F.btrim(text, F.lit(allowed_chars)) == ""


def is_digits(text: ColumnOrName, *lengths: int) -> Column:
    """Check whether the text contains only ASCII digits and has one of the given lengths."""
    return F.octet_length(text).isin(*lengths) & _contains_only(text, digits)


def is_week_code(text: ColumnOrName) -> Column:
    """Check whether the text is exactly six ASCII digits that form a valid ISO week."""
    # A six-byte string that parses as a six-digit number cannot contain a sign or padding.
    return (F.octet_length(text) == 6) & is_valid_yearweek(column(text).try_cast("int"))


def is_quantity(text: ColumnOrName) -> Column:
    """Check whether the text is a finite decimal number with optional sign, exponent and surrounding spaces."""
    # The cast alone would also accept "NaN", hexadecimal numbers, a trailing "d" and surrounding tabs.
    return _contains_only(text, digits + " .+-eE") & is_finite(
        column(text).try_cast("double")
    )


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def parse_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted fields, or return null if its quoting is malformed."""
    line = column(line)
    terminated_line = F.concat(line, F.lit(","))

    def unquote(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)*+\z"),
        F.transform(
            F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1),
            unquote,
        ),
    )


def wildcard_to_regex(pattern: ColumnOrName) -> Column:
    """Convert `pattern` to a substring-search regex: ``%`` matches zero or more characters, ``_`` exactly one.

    Each segment between two ``%`` becomes an atomic group that matches its earliest occurrence. This never
    misses a match and prevents catastrophic backtracking with many wildcards on long text.
    """
    escaped = F.regexp_replace(pattern, r"[\\.^$|?*+()\[\]{}]", r"\\$0")
    regex_body = F.replace(F.translate(escaped, "_", "."), F.lit("%"), F.lit(")(?>.*?"))
    return F.concat(F.lit(r"(?s)\A(?>.*?"), regex_body, F.lit(")"))


def extract_literal_segments(pattern: ColumnOrName) -> Column:
    """Return the literal segments of a wildcard pattern, longest first. Every match must contain all of them."""
    segments = F.transform(
        F.split(pattern, "[%_]"),
        lambda segment: F.struct(F.length(segment), segment.alias("piece")),
    )
    return F.sort_array(segments, asc=False)["piece"]
