"""Load the workbooks of multiple deliveries into the clean tables used for reconciliation.

Each file is decoded once. An invalid file fails only its own organisation within its own delivery;
everything else is still loaded.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    col,
    count_distinct,
    explode,
    when,
)

from tieout.functions.literals import string_array_literal
from tieout.groups import OrgGroups
from tieout.notices import announce
from tieout.operators.exceptions import get_latest_exceptions
from tieout.operators.layouts import SHEET_OK, detect_sheet_layouts
from tieout.operators.links import distinct_links, link_rejects
from tieout.operators.manifest import (
    FILE_COLUMNS,
    FOLDER_KEY,
    filter_exception_files,
    select_files_to_read,
)
from tieout.operators.sheets import (
    parse_exception_rows,
    parse_link_rows,
    parse_master_rows,
)
from tieout.rules import EXCEPTION_KIND, EXTRACT_KINDS, MASTER_KIND, ROLES
from tieout.session import run_concurrently
from tieout.sources.directory import repartition_files, with_content
from tieout.sources.salvage import salvage_records
from tieout.sources.workbooks import (
    decode_files,
    is_leading_record,
    is_readable,
    filter_readable,
)
from tieout.storage.scratch import materialize

DELIVERY_KEY = ("delivery_id",)
STATUS_LOADED = "ok"
STATUS_NO_MASTER = "no_master"
FAILED = "failed"
STATUS_SALVAGED = "salvaged"
ALL_KINDS = (*EXTRACT_KINDS, EXCEPTION_KIND)


def is_invalid_extract() -> Column:
    """Return whether a master or link sheet has a problem that fails its folder.

    Salvaged sheets and link sheets without key columns are tolerated.
    """
    kind, problem = col("kind"), col("problem")
    is_tolerated = (problem == STATUS_SALVAGED) | (
        kind.isin(*ROLES) & (problem == "no_key_columns")
    )
    return (kind != EXCEPTION_KIND) & ~is_tolerated


@dataclass(frozen=True)
class DecodedFiles:
    """The decoded `records` of a set of files, plus one metadata row per file and kind in `sheets`.

    Each `sheets` row holds the file columns, the layout, the `data_rows` count and a `problem`,
    which is null for a valid sheet.
    """

    sheets: DataFrame
    records: DataFrame

    @classmethod
    def of(
        cls,
        files_df: DataFrame,
        salvage: bool = False,
        rows_of: Sequence[str] = ALL_KINDS,
    ) -> "DecodedFiles":
        """Decode files tagged with their `kinds`, keeping data rows for the kinds in `rows_of`.

        An unreadable file's sheet has no header, so any join with the usable sheets drops its rows.
        """
        content_df = with_content(repartition_files(files_df))
        input_df = content_df.select(*FILE_COLUMNS, "kinds", "changed", "file_bytes")
        records_df = materialize(
            decode_files(
                input_df, arrays_overlap("kinds", string_array_literal(rows_of))
            )
        )
        if salvage:
            salvaged_df = materialize(
                salvage_records(files_df, records_df.filter(~is_readable()))
            )
            records_df = filter_readable(records_df).unionByName(
                salvaged_df.drop("recovery")
            )
        decoded_df = records_df.withColumn("sheet_id", col("file_id"))

        headers_df = decoded_df.filter(is_leading_record()).withColumnRenamed(
            "cells", "header_cells"
        )
        is_usable = col("sheet_status") == SHEET_OK
        problem = (
            when(col("changed"), "changed_while_read")
            .when(~is_readable() & is_usable, STATUS_SALVAGED)
            .when(~is_readable(), "unreadable")
            .when(~is_usable, col("sheet_status"))
        )
        sheets_df = (
            detect_sheet_layouts(headers_df.withColumn("kind", explode("kinds")))
            .withColumn("problem", problem)
            .drop("kinds", "row_ord", "header_cells", "labels", "changed")
        )
        return cls(materialize(sheets_df), decoded_df)

    def rows(self, *kinds: str) -> DataFrame:
        """Return the data rows from files of the given kinds."""
        row_filter = ~is_leading_record() & arrays_overlap(
            "kinds", string_array_literal(kinds)
        )
        return self.records.filter(row_filter).select("sheet_id", "row_ord", "cells")

    def problems(self) -> DataFrame:
        """Return the files that cannot be used as is, with the reason for each."""
        return self.sheets.filter(col("problem").isNotNull()).select(
            *FILE_COLUMNS, "kind", "file_format", "problem", "error"
        )

    def announce_problems(self) -> int:
        return announce(self.problems(), "Files with problems")

    def exceptions(self) -> DataFrame:
        """Return the merged exception list for each delivery."""
        return self.ordered_exceptions().drop("reading_order")

    def ordered_exceptions(self) -> DataFrame:
        """Return `exceptions` with the `reading_order` of each entry's source row."""
        parsed_df = parse_exception_rows(
            self.rows(EXCEPTION_KIND), self.sheets, FOLDER_KEY
        )
        renamed_df = parsed_df.withColumnRenamed("folder", "source_folder")
        return get_latest_exceptions(renamed_df, DELIVERY_KEY, ["sheet_id", "row_ord"])


@dataclass(frozen=True)
class Deliveries:
    """Loaded data and load status for the grouped folders of every delivery in `files`."""

    files: DataFrame
    groups: OrgGroups
    decoded: DecodedFiles

    @classmethod
    def load(
        cls,
        files_df: DataFrame,
        groups: OrgGroups,
        rows_of: Sequence[str] = ALL_KINDS,
        salvage: bool = False,
    ) -> "Deliveries":
        """Decode each folder's latest master and link files, keeping rows for the `rows_of` kinds.

        These files are read regardless of `rows_of`, since any of them can fail its folder.
        Exception files are read only if requested.
        """
        selected_df = select_files_to_read(files_df, groups)
        if EXCEPTION_KIND in rows_of:
            selected_df = selected_df.unionByName(filter_exception_files(files_df))
        return cls(files_df, groups, DecodedFiles.of(selected_df, salvage, rows_of))

    @cached_property
    def status(self) -> DataFrame:
        """The `load_status` per delivery and folder: `ok`, `no_master`, `failed` or `empty`.

        A link file without key columns contributes no rows but does not fail the folder. There is
        no fallback from an invalid master to an older one, because the findings would be stale. A
        folder that loads only after salvaging has the status `salvaged`.
        """
        is_master = col("kind") == MASTER_KIND
        problem = col("problem")
        folder_stats_df = (
            self.decoded.sheets.filter(col("kind") != EXCEPTION_KIND)
            .groupBy(FOLDER_KEY)
            .agg(
                F.max(when(is_master, col("file_id"))).alias("master_file_id"),
                F.max(when(is_master, col("data_rows"))).alias("master_rows"),
                count_distinct(when(is_invalid_extract(), col("file_id"))).alias(
                    "bad_files"
                ),
                bool_or(problem == STATUS_SALVAGED).alias("any_salvaged"),
            )
            .filter(col("master_file_id").isNotNull())
        )
        load_status = (
            when(col("master_file_id").isNull(), STATUS_NO_MASTER)
            .when(col("bad_files") > 0, FAILED)
            .when(col("master_rows") == 0, "empty")
            .when(col("any_salvaged"), STATUS_SALVAGED)
            .otherwise(STATUS_LOADED)
        )
        expected_df = self.groups.repeat(self.files.select(*DELIVERY_KEY).distinct())
        folders_df = expected_df.join(folder_stats_df, FOLDER_KEY, "left").fillna(
            0, ["bad_files"]
        )
        return materialize(
            folders_df.select(
                *FOLDER_KEY,
                "group_name",
                "group_pos",
                load_status.alias("load_status"),
                "master_file_id",
                "bad_files",
            )
        )

    @cached_property
    def master(self) -> DataFrame:
        """The conformed master rows from successfully loaded folders."""
        return self.master_rows.drop("sheet_id")

    @cached_property
    def master_rows(self) -> DataFrame:
        """The `master` rows with the `sheet_id` of their source file."""
        return parse_master_rows(
            self.decoded.rows(MASTER_KIND), self.loaded_sheets, FOLDER_KEY
        )

    @cached_property
    def links(self) -> DataFrame:
        """The distinct links from successfully loaded folders."""
        return distinct_links(self.link_rows, DELIVERY_KEY)

    def announce_losses(self) -> None:
        """Report the files, folders and link rows excluded from `master` and `links`."""
        incomplete_df = self.status.filter(col("load_status") != STATUS_LOADED)
        rejects_df = link_rejects(self.link_rows, DELIVERY_KEY).filter(
            col("rows_dropped") > 0
        )
        run_concurrently(
            self.files.sparkSession,
            self.decoded.announce_problems,
            partial(
                announce,
                incomplete_df.select(*FOLDER_KEY, "load_status"),
                "Incomplete folders",
            ),
            partial(announce, rejects_df, "Link lists with rows that lack a key"),
        )

    @cached_property
    def link_rows(self) -> DataFrame:
        """The link rows from successfully loaded folders, once per role. Keys may be blank."""
        return parse_link_rows(
            self.decoded.rows(*ROLES), self.loaded_sheets, FOLDER_KEY
        )

    @cached_property
    def loaded_sheets(self) -> DataFrame:
        """The sheets from successfully loaded folders."""
        loaded_df = self.status.filter(
            col("load_status").isin(STATUS_LOADED, STATUS_SALVAGED)
        )
        return self.decoded.sheets.join(loaded_df, FOLDER_KEY, "left_semi")
