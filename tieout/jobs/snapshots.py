"""Snapshot exactly the files that a run reads, so that its reports are reproducible.

::

    <output>/snapshots/commit=<commit>/table=files/delivery_id=<id>/      the copied files
    <output>/snapshots/commit=<commit>/table=decisions/                   each file's read decision
    <output>/snapshots/commit=<commit>/table=org_groups/                  the group config used
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2
from pyspark.sql.types import StructType

from tieout.errors import InputError
from tieout.functions.files import file_size
from tieout.groups import OrgGroups
from tieout.notices import announce, notices_beside
from tieout.operators.manifest import FILE_COLUMNS, READ_DECISIONS, with_read_decisions
from tieout.session import run_concurrently
from tieout.sources.directory import with_content, with_size
from tieout.storage.commits import PartitionedCommitLog, table_path
from tieout.storage.scratch import materialize, scratch_space, write_table

DELIVERY_ID_COLUMN = "delivery_id"
COPIED_COLUMNS = [*FILE_COLUMNS, "modified_at"]


class Snapshots:
    """Reads and writes the latest snapshot of each delivery."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self._log = PartitionedCommitLog(
            spark, f"{output_dir}/snapshots", [DELIVERY_ID_COLUMN]
        )

    def take(self, files: DataFrame, groups: OrgGroups) -> int:
        """Copy the files a run of `groups` would read, and return the number of failed deliveries.

        For a directory source, no other files are opened. A delivery whose file names, sizes and
        modification times match its snapshot is skipped without being opened. If a file changes
        while being copied, its delivery fails and keeps its previous snapshot.
        """
        with scratch_space(self.spark), notices_beside(self.output_dir):
            manifest = with_size(files).select(*COPIED_COLUMNS, "size_bytes")
            decisions = self._of_altered_deliveries(
                materialize(with_read_decisions(manifest, groups))
            )
            if decisions.isEmpty() and not self._log.is_empty():
                return 0
            files_to_copy = decisions.filter(col("decision").isin(*READ_DECISIONS))
            copies = materialize(
                with_content(files.join(files_to_copy, "file_id", "left_semi"))
            )
            changed_files = copies.filter("changed").select(*FILE_COLUMNS)
            failed_ids = changed_files.select(DELIVERY_ID_COLUMN).distinct()
            valid_dfs = (
                df.join(failed_ids, DELIVERY_ID_COLUMN, "left_anti")
                for df in (copies, decisions)
            )
            self._save(*valid_dfs, groups)
            if not announce(changed_files, "Files that changed while they were copied"):
                return 0
            return announce(failed_ids, "Failed deliveries, which have no new snapshot")

    def files(self) -> DataFrame:
        """Return the copied files as a table that any workbook job accepts as input."""
        metadata_schema = self._as_decided().select(COPIED_COLUMNS).schema
        return self._read("files", metadata_schema.add("file_bytes", "binary"))

    def groups(self) -> OrgGroups:
        """Return the group configuration used for the latest snapshot."""
        return OrgGroups.from_table(self._log.last_table("org_groups"))

    def decisions(self) -> DataFrame:
        """Return every listed file with its `decision`, whether or not it was copied."""
        return self._read("decisions", self._as_decided().schema)

    def contents(self) -> DataFrame:
        """Return `decisions` with the size and SHA-256 digest computed from each stored copy."""
        copies = self.files().select(
            "file_id",
            DELIVERY_ID_COLUMN,
            file_size("file_bytes").alias("size_bytes"),
            sha2("file_bytes", 256).alias("sha256"),
        )
        decisions = self.decisions().select(*FILE_COLUMNS, "decision")
        return decisions.join(copies, ["file_id", DELIVERY_ID_COLUMN], "left")

    def _of_altered_deliveries(self, decisions: DataFrame) -> DataFrame:
        if self._log.is_empty():
            return decisions
        saved = (
            self.decisions()
            .join(decisions, DELIVERY_ID_COLUMN, "left_semi")
            .select(decisions.columns)
        )
        if saved.dtypes != decisions.dtypes:
            raise InputError(
                "Snapshots of directories and of tables cannot share a folder"
            )
        diff = decisions.exceptAll(saved).union(saved.exceptAll(decisions))
        changed = decisions.join(
            diff.select(DELIVERY_ID_COLUMN).distinct(), DELIVERY_ID_COLUMN, "left_semi"
        )
        return materialize(changed.select(decisions.columns))

    def _save(self, copies: DataFrame, decisions: DataFrame, groups: OrgGroups) -> None:
        files_writer = copies.select(*COPIED_COLUMNS, "file_bytes").write.partitionBy(
            DELIVERY_ID_COLUMN
        )
        with self._log.write(decisions) as path:
            run_concurrently(
                self.spark,
                partial(files_writer.parquet, table_path(path, "files")),
                partial(write_table, decisions, table_path(path, "decisions")),
                partial(
                    write_table,
                    groups.table(self.spark),
                    table_path(path, "org_groups"),
                ),
            )

    def _as_decided(self) -> DataFrame:
        if self._log.is_empty():
            raise InputError(f"There is no snapshot under {self.output_dir}")
        return self._log.last_table("decisions")

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        reader = self.spark.read.format("parquet")
        return self._log.saved().table(table_name).scan(reader, schema, never_null=[])
