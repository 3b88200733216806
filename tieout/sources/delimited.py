"""Read delimited text files as numbered rows of cells, in parallel and without Python UDFs.

Spark's CSV reader requires one schema for all files, does not expose line numbers, and cannot
split a file whose cells may contain newlines. This module reads the files line by line in input
splits instead. Each split numbers its own lines, then is offset by the preceding splits. Only the
lines of multiline rows are shuffled, so that they can be merged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    every,
    explode,
    is_valid_utf8,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    sequence,
    sort_array,
    struct,
    translate,
    url_decode,
    when,
    xxhash64,
)

from tieout.errors import InputError
from tieout.functions.delimited import has_odd_quotes, ends_in_quoted_cell, split_cells
from tieout.operators.numbering import number_rows
from tieout.operators.skew import SkewedSide, broadcast_if_small, join_summary
from tieout.storage.folders import escape_glob_path
from tieout.storage.scratch import materialize

UTF_8 = "utf-8"
ENCODINGS = (UTF_8, "cp1251", "cp1252", "cp866", "koi8-r", "latin-1")
# A quoted cell spanning more lines than this is treated as an unterminated quote.
MAX_LINES_PER_ROW = 100_000


@dataclass(frozen=True)
class Dialect:
    """The files' delimiter and encoding. Lines may end in LF or CRLF, and UTF-8 may have a BOM."""

    delimiter: str = ","
    encoding: str = UTF_8

    def __post_init__(self):
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise InputError(f"{self.delimiter!r} cannot be a delimiter")
        if self.encoding not in ENCODINGS:
            raise InputError(f"The encoding must be one of {', '.join(ENCODINGS)}")

    def decoded(self, line: Column) -> Column:
        """Decode a line. Spark lacks code page support, so read Latin-1 and remap bytes 128-255."""
        if self.encoding == UTF_8:
            return line
        high_bytes = bytes(range(128, 256))
        translation = high_bytes.decode("latin-1"), high_bytes.decode(
            self.encoding, "replace"
        )
        return translate(decode(line.cast("binary"), "ISO-8859-1"), *translation)


class DelimitedFiles(NamedTuple):
    """Parsed files, keyed by `sheet_id`, the file's index in the list of paths.

    `headers` has one row per non-empty file, with its `header_cells`, its `n_lines`, and an `error`
    if its rows are unreliable. `rows` has the `cells` of every data row, with the row's starting
    line number as `row_ord`. Empty lines are skipped.
    """

    headers: DataFrame
    rows: DataFrame


def read_delimited(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect = Dialect()
) -> DelimitedFiles:
    """Read the files at these fully qualified paths in one scan, each with its own header."""
    lines = materialize(_read_lines(spark, paths, dialect))
    splits = materialize(_compute_split_offsets(lines, paths))
    split_offsets = splits.drop("uri", "start")
    numbered_lines = join_summary(
        SkewedSide(lines, ["place"]), split_offsets, ["split"]
    ).withColumn("line_no", col("place") + col("shift"))
    files = splits.groupBy("sheet_id").agg(
        F.sum("n_lines").alias("n_lines"),
        when(~every("is_text"), f"the file is not {dialect.encoding}").alias("error"),
    )
    rows = _lines_to_rows(numbered_lines)
    if not splits.filter("has_line_ends").isEmpty():
        spans = materialize(_find_multiline_spans(numbered_lines))
        rows = _merge_multiline_rows(numbered_lines, spans.filter("is_sound"))
        quote_errors = (
            spans.filter("NOT is_sound")
            .groupBy("sheet_id")
            .agg(F.min("first").alias("line"))
        )
        error = coalesce(
            "error", concat(lit("the quotes do not pair up from line "), "line")
        )
        files = (
            files.join(quote_errors, "sheet_id", "left")
            .withColumn("error", error)
            .drop("line")
        )

    text = col("text")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    rows = rows.withColumn("text", text_without_cr).filter(text != "")
    cells = split_cells(text, dialect.delimiter)
    is_header = col("row_ord") == col("header_line")
    headers = rows.filter(is_header).select("sheet_id", cells.alias("header_cells"))
    return DelimitedFiles(
        files.join(headers, "sheet_id", "left"),
        rows.filter(~is_header).select("sheet_id", "row_ord", cells.alias("cells")),
    )


def _read_lines(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Read each line with its input split (`uri`, `start`) and `place`, consecutive within a split.

    `split` is a 64-bit hash of `uri` and `start`, so later joins avoid comparing a path per line.
    """
    raw_lines = spark.read.text(
        [escape_glob_path(path) for path in paths], lineSep="\n"
    )
    lines = raw_lines.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("place"),
        dialect.decoded(col("value")).alias("text"),
    )
    text = col("text")
    quote_flags = {
        "is_odd": has_odd_quotes(text),
        "opens": ends_in_quoted_cell(text, dialect.delimiter),
    }
    return lines.withColumns(quote_flags).withColumn("split", xxhash64("uri", "start"))


def _compute_split_offsets(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Compute each split's offset (`shift`) from `place` to line number, plus file metadata."""
    columns = [pa.array(range(len(paths)), pa.int64()), pa.array(paths, pa.string())]
    path_lookup = lines.sparkSession.createDataFrame(
        pa.table(columns, ["sheet_id", "path"])
    )
    file_window = Window.partitionBy("uri")
    n_lines = col("n_lines")
    return (
        lines.groupBy("split", "uri", "start")
        .agg(
            count("*").alias("n_lines"),
            F.max("place").alias("last_place"),
            F.min(when(~col("text").isin("", "\r"), col("place"))).alias(
                "first_filled"
            ),
            bool_or("opens").alias("has_line_ends"),
            every(is_valid_utf8("text")).alias("is_text"),
        )
        .withColumn(
            "shift",
            F.sum(n_lines).over(file_window.orderBy("start")) - col("last_place"),
        )
        .withColumns(
            {
                "header_line": F.min(col("first_filled") + col("shift")).over(
                    file_window
                ),
                "has_line_ends": bool_or("has_line_ends").over(file_window),
                "path": url_decode(replace("uri", lit("+"), lit("%2B"))),
            }
        )
        .join(path_lookup, "path")
        .drop("path", "last_place", "first_filled")
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Find the `first` and `last` line of each row whose cells contain newlines.

    Lines with an odd number of quotes alternately open and close such rows. This only holds when
    quotes are escaped, so files in which no line ends inside a quoted cell are skipped.
    """
    boundaries = lines.filter(_is_possible_span_boundary()).select(
        "sheet_id", "line_no", "opens"
    )
    first, last = F.min("line_no"), F.max("line_no")
    is_valid = min_by("opens", "line_no") & (last - first).between(
        1, MAX_LINES_PER_ROW - 1
    )
    return (
        number_rows(boundaries, ["sheet_id"], ["line_no"], "turn")
        .groupBy("sheet_id", ceil(col("turn") / 2).alias("pair"))
        .agg(first.alias("first"), last.alias("last"), is_valid.alias("is_sound"))
    )


def _is_possible_span_boundary() -> Column:
    return col("has_line_ends") & col("is_odd")


def _lines_to_rows(lines: DataFrame) -> DataFrame:
    return lines.select(
        "sheet_id", "header_line", col("line_no").alias("row_ord"), "text"
    )


def _merge_multiline_rows(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Convert lines to rows, merging each span into one row. Reading the result needs no shuffle.

    A span's first and last lines are identified by their quotes. Only its inner lines need a join
    against the remaining lines, which are shuffled once, and only if the inner lines are too many
    to broadcast.
    """
    join_keys = ["sheet_id", "row_ord"]
    span_line_no = explode(sequence("first", "last")).alias("row_ord")
    span_lines = spans.select("sheet_id", "first", "last", span_line_no)
    inner_keys = span_lines.filter("first < row_ord AND row_ord < last").select(
        join_keys
    )
    boundary_lines, other_lines = (
        _lines_to_rows(lines.filter(condition))
        for condition in (_is_possible_span_boundary(), ~_is_possible_span_boundary())
    )

    broadcast_keys = broadcast_if_small(inner_keys)
    inner_flags = (inner_keys if broadcast_keys is None else broadcast_keys).withColumn(
        "is_inner", lit(True)
    )
    flagged_lines = other_lines.join(inner_flags, join_keys, "left")
    if broadcast_keys is None:
        flagged_lines = materialize(flagged_lines)

    sorted_lines = sort_array(collect_list(struct("row_ord", "text")))
    merged_rows = (
        boundary_lines.unionByName(flagged_lines.filter("is_inner").drop("is_inner"))
        .join(span_lines, join_keys, "left")
        .groupBy("sheet_id", "header_line", coalesce("first", "row_ord").alias("start"))
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
        .withColumnRenamed("start", "row_ord")
    )
    return (
        flagged_lines.filter(isnull("is_inner"))
        .drop("is_inner")
        .unionByName(materialize(merged_rows))
    )
