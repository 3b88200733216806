"""Best-effort recovery of rows from unreadable extracts.

Python only decodes bytes into the rows of a truncated archive, the cells of a legacy workbook, or
a file's text. Spark parses markup and delimited text, assembles cells into rows, and determines
each file's recovery status.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    contains,
    count,
    element_at,
    greatest,
    isnull,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tieout.functions.delimited import OPEN_QUOTED_CELL_PATTERN, split_cells
from tieout.functions.markup import (
    TABLE_END_PATTERN,
    may_skip_columns,
    plain_text,
    row_cells,
    stated_column,
    table_rows,
)
from tieout.operators.computed import with_columns_evaluated_once
from tieout.session import register_pickle_by_value
from tieout.sources import fragments, xls
from tieout.sources.directory import repartition_files, with_content
from tieout.sources.workbooks import ROWS_PER_BATCH
from tieout.storage.scratch import materialize

register_pickle_by_value(fragments, xls)

# Recovery status of a file's first sheet: known to be complete, possibly incomplete, or no rows.
WHOLE, PARTIAL, NONE = "whole", "partial", "none"
DELIMITERS = ";\t,"
FRAGMENT_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "row_ord": pa.int64(),
        "cells": pa.list_(pa.string()),
        "column_no": pa.int32(),
        "text": pa.string(),
        "document": pa.string(),
        "loss": pa.string(),
    }
)
ROW_KEY = ["file_id", "row_ord"]


class Salvage(NamedTuple):
    """The non-empty `rows` recovered from a set of files, and one `outcomes` row per file.

    An outcome has the file's `recovery` status, the reason it is incomplete (`loss`), its header's
    `row_ord` and `cells` (0 and an empty array if there is no header), and its `data_rows` count.
    """

    rows: DataFrame
    outcomes: DataFrame

    @classmethod
    def of(cls, files: DataFrame) -> "Salvage":
        """Recover each file's rows up to the point of corruption. Never fails on bad content."""
        fragments_df = materialize(_decode_fragments(files))
        documents = fragments_df.where(col("document").isNotNull())
        cells = _parse_sparse_markup_cells(documents).unionByName(
            fragments_df.where("column_no IS NOT NULL"), True
        )
        document_row_dfs = [
            _parse_dense_markup_rows(documents),
            _parse_delimited_rows(documents),
        ]
        row_dfs = [
            _from_cells(cells),
            *document_row_dfs,
            _deduplicate_archive_rows(fragments_df),
        ]
        rows = materialize(reduce(DataFrame.unionByName, row_dfs))

        loss_reasons = fragments_df.groupBy("file_id").agg(
            F.max(coalesce("loss", _text_loss_reason())).alias("loss")
        )
        file_summaries = rows.groupBy("file_id").agg(
            F.min(struct("row_ord", "cells")).alias("header"),
            count("*").alias("n_rows"),
        )
        recovery = (
            when(isnull("header"), NONE).when(isnull("loss"), WHOLE).otherwise(PARTIAL)
        )
        outcomes = loss_reasons.join(file_summaries, "file_id", "left").select(
            "file_id",
            recovery.alias("recovery"),
            "loss",
            coalesce("header.row_ord", lit(0)).alias("row_ord"),
            coalesce("header.cells", array()).alias("cells"),
            coalesce(col("n_rows") - 1, lit(0)).alias("data_rows"),
        )
        return cls(rows, materialize(outcomes))


def salvage_records(files: DataFrame, unreadable_headers: DataFrame) -> DataFrame:
    """Recover `decode_files` records, plus `recovery`, given unreadable files' header records."""
    salvage = Salvage.of(files.join(unreadable_headers, "file_id", "left_semi"))
    headers = (
        unreadable_headers.drop("row_ord", "cells", "data_rows")
        .join(salvage.outcomes, "file_id")
        .withColumn("error", concat_ws("; ", "error", "loss"))
        .drop("loss")
    )
    file_metadata = headers.drop("cells", "data_rows").withColumnRenamed(
        "row_ord", "header_ord"
    )
    rows = salvage.rows.join(file_metadata, "file_id").where(
        col("row_ord") > col("header_ord")
    )
    return headers.unionByName(rows.drop("header_ord"), allowMissingColumns=True)


def _decode_fragments(files: DataFrame) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                indexed_fragments = enumerate(
                    fragments.extract_fragments(content.as_py())
                )
                for chunk in batched(indexed_fragments, ROWS_PER_BATCH):
                    records = [fragment | {"place": index} for index, fragment in chunk]
                    decoded = pa.RecordBatch.from_pylist(records, FRAGMENT_SCHEMA)
                    yield decoded.add_column(
                        0, "file_id", pa.repeat(file_id, len(chunk))
                    )

    schema = StructType([files.schema["file_id"], *from_arrow_schema(FRAGMENT_SCHEMA)])
    contents = with_content(repartition_files(files)).select("file_id", "file_bytes")
    return contents.mapInArrow(decode_batches, schema)


def _is_markup() -> Column:
    return col("document").rlike(r"(?U)\A\s*<")


def _detect_delimiter() -> Column:
    """Return the most frequent delimiter in the first line, or null if the text isn't delimited."""
    header = substring_index("document", "\n", 1)
    counts = array(*(regexp_count(header, lit(delimiter)) for delimiter in DELIMITERS))
    max_count = array_max(counts)
    is_binary = contains("document", lit("\0"))
    most_frequent = element_at(
        lit(list(DELIMITERS)), array_position(counts, max_count).cast("int")
    )
    return when((max_count > 0) & ~_is_markup() & ~is_binary, most_frequent)


def _text_loss_reason() -> Column:
    document = col("document")
    return (
        when(
            _is_markup(),
            when(~document.rlike(TABLE_END_PATTERN), "the table breaks off"),
        )
        .when(
            _detect_delimiter().isNotNull(),
            "delimited text does not show whether it is complete",
        )
        .when(document.isNotNull(), "this is no table")
    )


def _split_markup_rows(documents: DataFrame) -> DataFrame:
    rows = documents.where(_is_markup()).select(
        "file_id", posexplode(table_rows("document"))
    )
    return rows.select("file_id", (col("pos") + 1).cast("long").alias("row_ord"), "col")


def _parse_dense_markup_rows(documents: DataFrame) -> DataFrame:
    """Parse the markup rows whose cells are contiguous, which requires no shuffle."""
    rows = _split_markup_rows(documents).where(~may_skip_columns("col"))
    cell_texts = transform(row_cells("col"), lambda cell: plain_text(cell))
    return _trim_trailing_empty_cells(
        with_columns_evaluated_once(rows, cells=cell_texts)
    )


def _trim_trailing_empty_cells(rows: DataFrame) -> DataFrame:
    cells = col("cells")
    width = array_max(transform(cells, lambda cell, index: when(cell != "", index + 1)))
    return rows.select(*ROW_KEY, F.slice(cells, 1, width).alias("cells")).where(
        cells.isNotNull()
    )


def _parse_sparse_markup_cells(documents: DataFrame) -> DataFrame:
    """Explode the markup rows that may skip columns into cells, each with its `column_no`."""
    rows = _split_markup_rows(documents.where(may_skip_columns("document")))
    cells = rows.where(may_skip_columns("col")).select(
        *ROW_KEY, posexplode(row_cells("col")).alias("place", "cell")
    )
    running_window = Window.partitionBy(ROW_KEY).orderBy("place")
    position = col("place")
    n_skipped = F.max(greatest(stated_column("cell") - 1 - position, lit(0))).over(
        running_window
    )
    return cells.withColumns(
        {"column_no": position + 1 + n_skipped, "text": plain_text("cell")}
    )


def _from_cells(cells: DataFrame) -> DataFrame:
    """Assemble rows up to their last non-empty cell, keeping the last value of duplicate cells."""
    text_by_column = map_from_entries(collect_list(struct("column_no", "text"))).alias(
        "texts"
    )
    column_numbers = sequence(lit(1), "width")
    cell_texts = transform(
        column_numbers,
        lambda column_no: coalesce(try_element_at("texts", column_no), lit("")),
    )
    return (
        cells.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, "column_no")
        .agg(max_by("text", "place").alias("text"))
        .where(col("text") != "")
        .groupBy(ROW_KEY)
        .agg(text_by_column, F.max("column_no").alias("width"))
        .select(*ROW_KEY, cell_texts.alias("cells"))
    )


def _parse_delimited_rows(documents: DataFrame) -> DataFrame:
    quoted_cell_pattern = f'(?<![^\n{DELIMITERS}]){OPEN_QUOTED_CELL_PATTERN}"'
    row_pattern = rf"((?:{quoted_cell_pattern}|[^\r\n])*+)(?:\r\n?|\n|\z)"
    lines = regexp_extract_all("document", lit(row_pattern), 1)
    delimiter = col("delimiter")
    split_exprs = [
        when(delimiter == candidate, split_cells(col("col"), candidate))
        for candidate in DELIMITERS
    ]
    return _trim_trailing_empty_cells(
        documents.withColumn("delimiter", _detect_delimiter())
        .where(delimiter.isNotNull())
        .select("file_id", "delimiter", posexplode(lines))
        .withColumns(
            {"row_ord": (col("pos") + 1).cast("long"), "cells": coalesce(*split_exprs)}
        )
    )


def _deduplicate_archive_rows(found: DataFrame) -> DataFrame:
    rows = found.where(col("cells").isNotNull())
    return rows.groupBy(ROW_KEY).agg(max_by("cells", "place").alias("cells"))
