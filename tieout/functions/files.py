"""Column expressions that derive file metadata from names, timestamps and magic bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_from_unix_date,
    floor,
    octet_length,
    struct,
    substring,
    unix_micros,
    unix_seconds,
    when,
)

from tieout.functions.text import column_function
from tieout.rules import EXCEPTION_KIND, EXTRACT_KINDS

WORKBOOK_SUFFIX = ".xlsx"
EXCEPTION_FILE_NAME = EXCEPTION_KIND + WORKBOOK_SUFFIX
SECONDS_PER_DAY = 86_400

XLSX_ZIP = "xlsx_zip"
XLS_OLE = "xls_ole"
HTML_OR_XML = "html_or_xml"
UNKNOWN_FORMAT = "unknown"
SIGNATURE_BYTES = 16


def is_extract_name(file_name_col: str, suffix: str = WORKBOOK_SUFFIX) -> Column:
    """Check whether a file name ends with `suffix`, excluding hidden files and lock files."""
    name = col(file_name_col)
    return name.endswith(suffix) & ~name.startswith("~$") & ~name.startswith(".")


@column_function
def extract_kinds(file_name: Column) -> Column:
    """Return the extract kinds found in a file name. One file can match more than one kind."""
    return array_compact(
        array(*(when(file_name.contains(kind), kind) for kind in EXTRACT_KINDS))
    )


def newest_first_sort_key(modified_at_col: str, *tie_breakers: str) -> Column:
    """Build an ascending sort key that orders files newest first, then by `tie_breakers`."""
    return struct(-unix_micros(modified_at_col), *tie_breakers)


@column_function
def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


@column_function
def file_size(file_bytes: Column) -> Column:
    """Return the file size in bytes."""
    return octet_length(file_bytes).cast("bigint")


@column_function
def file_format(file_bytes: Column) -> Column:
    """Detect a file's format from its magic bytes; export tools often use the wrong extension."""
    signature_hex = F.hex(substring(file_bytes, 1, SIGNATURE_BYTES))
    return (
        when(signature_hex.startswith("504B"), XLSX_ZIP)
        .when(signature_hex.startswith("D0CF11E0"), XLS_OLE)
        .when(signature_hex.rlike("^(0[9A-D]|20)*3C"), HTML_OR_XML)
        .otherwise(UNKNOWN_FORMAT)
    )
