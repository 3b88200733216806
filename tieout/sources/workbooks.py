"""Decode a DataFrame of workbook files into a DataFrame of rows.

Zip archives are not splittable, so the file is the unit of parallelism. This is not a bottleneck:
the format allows only about a million rows per sheet, and later stages are distributed by row.

Rows are streamed out as they are parsed. Regardless of sheet size, a task holds only the compressed
file, the workbook's shared strings and one batch of rows in memory.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tieout.functions.files import file_format
from tieout.session import register_pickle_by_value
from tieout.sources import xlsx

register_pickle_by_value(xlsx, sys.modules[__name__])

DECODED_SCHEMA = pa.schema(
    {
        "row_ord": pa.int64(),
        "cells": pa.list_(pa.string()),
        "data_rows": pa.int64(),
        "error": pa.string(),
    }
)
ROWS_PER_BATCH = 10_000


def decode_files(files_df: DataFrame, with_data: Column | None = None) -> DataFrame:
    """Decode each file's first sheet into rows, with the file's other columns and `file_format`.

    Every file yields exactly one *leading* record, the only one whose `data_rows` is not null. It
    is the header row or, if there is none, an empty row 0. Files for which `with_data` is false
    yield only this record.

    Corrupt content never fails the job: the reason is reported in the leading record's `error`.
    An error may surface after some rows have been emitted; `filter_readable` drops those rows.
    """
    input_df = files_df.withColumn("file_format", file_format("file_bytes"))
    passthrough_schema = input_df.drop("file_bytes").schema
    input_df = input_df.withColumn(
        "with_data", lit(True) if with_data is None else with_data
    )
    return input_df.mapInArrow(
        decode_batches,
        StructType([*passthrough_schema, *from_arrow_schema(DECODED_SCHEMA)]),
    )


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode one partition of files. This is the `mapInArrow` function of `decode_files`."""
    for batch in batches:
        files = enumerate(zip(batch["file_bytes"], batch["with_data"].to_pylist()))
        records = (
            (index, *record)
            for index, (content, with_data) in files
            for record in _iter_file_records(content.as_py(), with_data)
        )
        for chunk in batched(records, ROWS_PER_BATCH):
            yield _to_record_batch(
                batch.drop_columns(["file_bytes", "with_data"]), chunk, DECODED_SCHEMA
            )


def filter_readable(records_df: DataFrame) -> DataFrame:
    """Keep only the records of files that decoded without errors. Expects a materialized table."""
    return records_df.join(
        records_df.where(~is_readable()).select("file_id"), "file_id", "left_anti"
    )


def is_leading_record() -> Column:
    """Return whether a decoded record is the one that carries its file's metadata."""
    return col("data_rows").isNotNull()


def is_readable() -> Column:
    """Return whether a leading record belongs to a file that decoded without errors."""
    return col("error").isNull()


def zip_entry_names(content: Column) -> Column:
    """Return a zip archive's entry names; null if `content` is null or has no readable directory."""

    @arrow_udf("array<string>")
    def entry_names(contents: pa.Array) -> pa.Array:
        names = [xlsx.list_entry_names(archive.as_py()) for archive in contents]
        return pa.array(names, pa.list_(pa.string()))

    return entry_names(content)


def sheet_sizes(content: Column) -> Column:
    """Return the `title` and number of `rows` of each sheet. The workbook must be readable."""

    @arrow_udf("array<struct<title: string, rows: bigint>>")
    def count_rows(contents: pa.Array) -> pa.Array:
        sizes = [xlsx.count_sheet_rows(workbook.as_py()) for workbook in contents]
        return pa.array(
            sizes, pa.list_(pa.struct({"title": pa.string(), "rows": pa.int64()}))
        )

    return count_rows(content)


def decode_all_sheets(files_df: DataFrame, content_col: str) -> DataFrame:
    """Decode all sheets of readable workbooks into `sheet_no`, `row_ord` (1-based) and `cells`."""
    passthrough_schema = files_df.drop(content_col).schema
    decoded_schema = pa.schema(
        [
            ("sheet_no", pa.int32()),
            DECODED_SCHEMA.field("row_ord"),
            DECODED_SCHEMA.field("cells"),
        ]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch[content_col]):
                workbook = xlsx.Workbook.of(content.as_py())
                sheets = enumerate(workbook.sheets, start=1)
                records = (
                    (index, sheet_no, *row)
                    for sheet_no, sheet in sheets
                    for row in workbook.rows(sheet)
                )
                for chunk in batched(records, ROWS_PER_BATCH):
                    yield _to_record_batch(
                        batch.drop_columns(content_col), chunk, decoded_schema
                    )

    return files_df.mapInArrow(
        decode, StructType([*passthrough_schema, *from_arrow_schema(decoded_schema)])
    )


def _iter_file_records(content: bytes, with_data: bool) -> Iterator[tuple]:
    """Yield a file's data rows, then its leading record.

    The lowest-numbered row seen so far is buffered as the header candidate.
    """
    header, data_row_count = None, 0
    with xlsx.noting_damage() as errors:
        for row in xlsx.iter_first_sheet_rows(content):
            if header is None or row[0] < header[0]:
                header, row = row, header
            if row is not None:
                data_row_count += 1
                if with_data:
                    yield *row, None, None
    if errors or header is None:
        header, data_row_count = (0, []), 0
    yield *header, data_row_count, next(iter(errors), None)


def _to_record_batch(
    files: pa.RecordBatch, records: Sequence[tuple], decoded_schema: pa.Schema
) -> pa.RecordBatch:
    """Build a batch that combines each record with the columns of its source file.

    A record is an index into `files`, followed by the values for `decoded_schema`.
    """
    file_indexes, *columns = zip(*records)
    batch = files.take(pa.array(file_indexes))
    for field, values in zip(decoded_schema, columns):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch
