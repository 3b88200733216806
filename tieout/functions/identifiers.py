"""Column expressions that normalize identifiers that a spreadsheet has coerced to numbers.

Nearly all values are plain digits and take the fast path in each expression. The other branches
are kept short because the JVM does not JIT-compile generated methods larger than 8,000 bytes.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    lpad,
    ltrim,
    regexp_replace,
    substring,
    translate,
    when,
)

from tieout.functions.text import WHITE_SPACE, column_function, is_missing, stripped

# The no-break space, typographic spaces, the zero-width space and the byte order mark.
UNICODE_SPACES = r"\u00a0\u2000-\u200b\ufeff"
PADDING_CHARS = WHITE_SPACE + "\u200b\ufeff"

DIGITS_ONLY_PATTERN = r"\A[0-9]*+\z"
SCIENTIFIC_NOTATION_PATTERN = rf"\A[{PADDING_CHARS}]*+[0-9.+\- {UNICODE_SPACES}]++[eE][0-9+\- {UNICODE_SPACES}]++[{PADDING_CHARS}]*+\z"
NULL_TOKEN_PATTERN = "(?i:nan|none|<na>|nat)"
NULL_TOKEN_OR_FLOAT_SUFFIX_PATTERN = rf"\A{NULL_TOKEN_PATTERN}\z|\.0\z"
LEADING_ZEROS_PATTERN = r"\A(?=[0-9]++(\.0)?\z)0+(?=[0-9])"

# Above this magnitude, a double cannot represent every integer exactly.
MAX_EXACT_INTEGER = 2**53
INTEGER_TOLERANCE = Decimal("0.000001")
HALF = Decimal("0.5")
CUSTOMER_NUMBER_WIDTH = 10


@column_function
def repaired(value: Column) -> Column:
    """Restore an identifier corrupted by numeric formatting, preserving leading zeros.

    `7.7E+9` becomes `7700000000`, `0012.0` becomes `0012`, and a null token such as `nan` becomes
    blank. Other values, such as `12.00` or `1e999`, only have surrounding whitespace stripped.
    """
    return when(value.rlike(DIGITS_ONLY_PATTERN), value).otherwise(
        _clean_identifier(value, NULL_TOKEN_OR_FLOAT_SUFFIX_PATTERN)
    )


@column_function
def repairs_to_blank(value: Column) -> Column:
    """Check whether `repaired` would return a blank, without running the repair."""
    return value.rlike(
        rf"\A[{PADDING_CHARS}]*+({NULL_TOKEN_PATTERN}|\.0)?[{PADDING_CHARS}]*+\z"
    )


@column_function
def as_key(value: Column) -> Column:
    """Repair a value and strip its leading zeros if it is all digits (`000` becomes `0`)."""
    unpadded = greatest(ltrim(value, lit("0")), substring(value, 1, 1))
    return when(value.rlike(DIGITS_ONLY_PATTERN), unpadded).otherwise(
        _clean_identifier(
            value, f"{NULL_TOKEN_OR_FLOAT_SUFFIX_PATTERN}|{LEADING_ZEROS_PATTERN}"
        )
    )


@column_function
def repaired_cell(cell: Column) -> Column:
    """Normalize a raw cell to an identifier with significant leading zeros, such as a tax ID."""
    return when(is_missing(cell), "").otherwise(repaired(cell))


@column_function
def customer_key(cell: Column) -> Column:
    """Normalize a raw customer or partner number to the canonical join key."""
    return when(is_missing(cell), "").otherwise(as_key(cell))


@column_function
def padded(key: Column) -> Column:
    """Zero-pad an all-digit key to the full width. Longer and non-numeric keys are unchanged."""
    is_short_number = key.rlike(rf"\A[0-9]{{1,{CUSTOMER_NUMBER_WIDTH}}}\z")
    return when(is_short_number, lpad(key, CUSTOMER_NUMBER_WIDTH, "0")).otherwise(key)


def _clean_identifier(value: Column, removal_pattern: str) -> Column:
    """Expand an integer in scientific notation; otherwise strip and remove `removal_pattern`."""
    text = stripped(regexp_replace(value, f"[{UNICODE_SPACES}]+", " "))
    digits = when(
        value.rlike(SCIENTIFIC_NOTATION_PATTERN),
        _to_integer_string(translate(value, PADDING_CHARS, "")),
    )
    return coalesce(digits, regexp_replace(text, removal_pattern, ""))


def _to_integer_string(text: Column) -> Column:
    """Convert numeric text to an integer string, or null if it is fractional or out of range.

    The text is parsed as a decimal because a double would round the digits being checked. The cast
    to double only handles near-zero values, whose exponent can be out of range for a decimal.
    """
    number = text.try_cast("decimal(36, 20)")
    is_integer = F.abs(F.abs(number % 1) - HALF) > HALF - INTEGER_TOLERANCE
    return when(F.abs(text.try_cast("double")) < 1e-9, "0").when(
        is_integer & (F.abs(number) <= Decimal(MAX_EXACT_INTEGER)),
        F.round(number).cast("string"),
    )
