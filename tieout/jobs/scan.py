"""Read raw rows from arbitrary workbooks, with best-effort recovery of unreadable files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from tieout.functions.files import is_extract_name
from tieout.notices import announce
from tieout.operators.manifest import FILE_COLUMNS
from tieout.sources.directory import repartition_files, with_content
from tieout.sources.salvage import salvage_records
from tieout.sources.workbooks import (
    decode_files,
    is_leading_record,
    is_readable,
    filter_readable,
)
from tieout.storage.scratch import materialize


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Return the non-empty rows of each workbook's first sheet, or an empty row 0 if unreadable."""
    decoded = materialize(decode_files(_load_workbooks(files)))
    unreadable = decoded.filter(~is_readable())
    announce(
        unreadable.select(*FILE_COLUMNS, "file_format", "error"), "Unreadable workbooks"
    )
    rows = filter_readable(decoded).filter(size("cells") > 0).unionByName(unreadable)
    return rows.select("file_id", "row_ord", "cells", is_readable().alias("readable"))


def recover_workbooks(files: DataFrame) -> DataFrame:
    """Return the rows that can be recovered from unreadable workbooks, including the header.

    `recovery` is `whole` if the file's first sheet is known to be complete. It is `partial` if
    rows may be missing, cells were lost (shown as U+FFFD), or the rows may be from another sheet;
    `error` gives the reason. An unrecoverable file gets a single empty row 0 marked `none`.
    """
    decoded = decode_files(_load_workbooks(files), with_data=lit(False))
    salvaged = salvage_records(files, materialize(decoded.filter(~is_readable())))
    metadata_columns = [*FILE_COLUMNS, "file_format", "recovery", "error"]
    outcomes = salvaged.filter(is_leading_record()).select(
        *metadata_columns, "data_rows"
    )
    announce(outcomes, "Damaged workbooks, with the data rows salvaged from each")
    return salvaged.select(*metadata_columns, "row_ord", "cells")


def _load_workbooks(files: DataFrame) -> DataFrame:
    extracts = files.filter(is_extract_name("file_name"))
    return with_content(repartition_files(extracts)).select(*FILE_COLUMNS, "file_bytes")
