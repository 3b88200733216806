"""Null handling, trimming and string matching for spreadsheet cells."""

import operator
from collections.abc import Callable, Iterable
from functools import cache, reduce, wraps

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim, upper, when

# Placeholders that spreadsheets and export tools write for missing values.
NULL_MARKERS = (
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "None",
    "none",
    "NULL",
    "null",
    "NA",
    "<NA>",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace and the four ASCII separators. By default, Spark's `trim` only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def column_function(
    func: Callable[[Column], Column],
) -> Callable[[Column | str], Column]:
    """Decorate a single-column function so that it also accepts a column name.

    Expressions are cached by column name, because each operator costs a JVM call and nearly
    every plan cleans the same few columns.
    """
    cached_expr = cache(lambda name: func(col(name)))

    @wraps(func)
    def wrapper(value: Column | str) -> Column:
        return cached_expr(value) if isinstance(value, str) else func(value)

    return wrapper


@column_function
def is_missing(value: Column) -> Column:
    """Check whether a raw cell is null or exactly matches one of the `NULL_MARKERS`."""
    return value.isNull() | value.isin(*NULL_MARKERS)


@column_function
def cell_text(value: Column) -> Column:
    """Replace a missing cell with an empty string, leaving other values unchanged."""
    return when(is_missing(value), "").otherwise(value)


@column_function
def or_blank(value: Column) -> Column:
    """Replace null with an empty string so that two missing values compare as equal."""
    return coalesce(value, lit(""))


@column_function
def stripped(value: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return trim(value, lit(WHITE_SPACE))


@column_function
def code(value: Column) -> Column:
    """Normalize a code by trimming it and converting it to uppercase."""
    return upper(stripped(value))


@column_function
def has_russian_letter(value: Column) -> Column:
    """Check whether the value contains a letter of the Russian alphabet."""
    return value.rlike("[А-Яа-яЁё]")


@column_function
def partner_text(text: Column) -> Column:
    """Normalize a partner's trimmed master value for the rules: stringified nulls become empty."""
    return when(text.isin("nan", "None", "<NA>"), "").otherwise(text)


@column_function
def report_text(text: Column) -> Column:
    """Format a trimmed value for the mismatch report: blank stringified nulls, ignoring case."""
    return when(text.rlike(r"\A(?i:nan|none|<na>)\z"), "").otherwise(text)


@column_function
def true_or_false(flag: Column) -> Column:
    """Format a boolean as "TRUE" or "FALSE" for the reports."""
    return when(flag, "TRUE").otherwise("FALSE")


def contains_any(value: Column, substrings: Iterable[str]) -> Column:
    """Check whether the value contains any of the literal `substrings`."""
    return reduce(
        operator.or_,
        (value.contains(substring) for substring in substrings),
        lit(False),
    )
