"""Persistent tables that new extracts are merged into incrementally, avoiding a full reload.

Each merge is one commit, so an interrupted merge leaves the previous state readable and is safe
to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, min_by, struct, when

from tieout.analysis.history import snapshots
from tieout.functions.files import newest_first_sort_key
from tieout.operators.links import (
    LINK_COLUMNS,
    has_both_keys,
    keyed_links,
    blank_invalid_keys,
)
from tieout.operators.master import FILE_KEY, summarize_master_files
from tieout.operators.skew import SkewedSide, join_summary
from tieout.rules import MASTER_VALUES
from tieout.storage.commits import (
    INCREMENTAL_COMMIT,
    CommitLog,
    PartitionedCommitLog,
    table_path,
)
from tieout.storage.scratch import materialize, scratch_space, write_table


class MasterStore:
    """All customers from the merged master files, with values from the latest file each appears in.

    A merge reads and overwrites only the folder partitions that have incoming files.
    """

    CUSTOMERS = f"""
        folder string, customer string, {", ".join(f"{column} string" for column in MASTER_VALUES)},
        first_seen_at timestamp, last_seen_at timestamp, last_file_name string, is_deleted boolean
    """
    CURRENT_FILES = "folder string, file_name string, modified_at timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = PartitionedCommitLog(spark, path, ["folder"])

    def read(self) -> DataFrame:
        """Return the stored customers; `is_deleted` flags those missing from the current file."""
        return self._stored(self.CUSTOMERS, "customers").drop("last_file_name")

    def merge(self, master_rows: DataFrame, files: DataFrame | None = None) -> None:
        """Upsert all files in `master_rows`, or only `files` (rows of `summarize_master_files`).

        Merging is idempotent, and the result does not depend on the order of the files.
        """
        files = materialize(
            summarize_master_files(master_rows) if files is None else files
        )
        folders = files.select("folder").distinct()
        stored = SkewedSide(self._stored(self.CUSTOMERS, "customers"), ["customer"])
        incoming = (
            snapshots(master_rows, files, ["file_name", "modified_at"])
            .withColumn("first_seen_at", col("modified_at"))
            .withColumnsRenamed(
                {"modified_at": "last_seen_at", "file_name": "last_file_name"}
            )
        )
        record_version = struct("last_seen_at", "last_file_name", *MASTER_VALUES)
        merged = (
            join_summary(stored, folders, ["folder"])
            .unionByName(incoming, allowMissingColumns=True)
            .groupBy("customer", "folder")
            .agg(
                F.min("first_seen_at").alias("first_seen_at"),
                min_by(
                    record_version,
                    newest_first_sort_key("last_seen_at", "last_file_name"),
                ).alias("last"),
            )
            .select("folder", "customer", "first_seen_at", "last.*")
        )
        latest_file = min_by(
            struct(*FILE_KEY), newest_first_sort_key("modified_at", "file_name")
        )
        current_files = (
            self._stored(self.CURRENT_FILES, "current_files")
            .join(folders, "folder", "left_semi")
            .unionByName(files.select(*FILE_KEY))
            .groupBy("folder")
            .agg(latest_file.alias("newest"))
            .select("newest.*")
        )
        is_deleted = (col("last_seen_at") != col("modified_at")) | (
            col("last_file_name") != col("file_name")
        )
        with self._log.write(folders) as path:
            current_files = write_table(
                current_files, table_path(path, "current_files")
            )
            customers = join_summary(
                SkewedSide(merged, ["customer"]), current_files, ["folder"]
            )
            flagged = customers.withColumn("is_deleted", is_deleted).drop(
                "file_name", "modified_at"
            )
            write_table(
                flagged.sortWithinPartitions("folder"), table_path(path, "customers")
            )

    def _stored(self, schema: str, table_name: str) -> DataFrame:
        return (
            self._log.saved()
            .table(table_name)
            .scan(self._spark.read.format("parquet"), schema)
        )


class ExceptionStore:
    """A persistent exception list that records the last merge's action for each entry."""

    SCHEMA = """
        so string, customer string, comment_om string, previous_comment string, merge_action string
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def read(self) -> DataFrame:
        return self._log.read(self.SCHEMA)

    def merge(self, exceptions: DataFrame) -> None:
        """Upsert entries from a merged exception list. Existing entries are never deleted."""
        stored = self.read().select(
            "so", "customer", col("comment_om").alias("previous_comment")
        )
        previous = col("previous_comment")
        incoming = col("comment_om")
        action = (
            when(previous.isNull(), "inserted")
            .when(incoming.isNull(), "kept")
            .when(incoming == previous, "unchanged")
            .otherwise("updated")
        )
        merged = stored.join(exceptions, ["customer", "so"], "full").withColumns(
            {"comment_om": coalesce(incoming, previous), "merge_action": action}
        )
        with self._log.write() as path:
            merged.write.parquet(path)


class LinkStore:
    """The deduplicated links from all loaded files, and a load history with per-file counts.

    Each load appends only new links and commits them atomically with its load history rows.
    """

    FILE = ("folder", "link_role", "file_name", "modified_at")
    LINKS = "folder string, link_role string, customer string, partner string"
    RECORD = """
        folder string, link_role string, file_name string, modified_at timestamp,
        rows_read bigint, rows_rejected bigint, links_added bigint, links_known bigint
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def links(self) -> DataFrame:
        return self._log.read(self.LINKS, "links")

    def load_record(self) -> DataFrame:
        return self._log.read(self.RECORD, "files")

    def load(self, link_rows: DataFrame) -> None:
        """Load files not yet in the load history, attributing each new link to its oldest file."""
        loaded_files = self.load_record().select(*self.FILE)
        new_rows = join_summary(
            SkewedSide(link_rows, ["kunnr", "ktonr"]),
            loaded_files,
            self.FILE,
            "left_anti",
        )
        keyed_rows = blank_invalid_keys(keyed_links(new_rows))
        counts_df = keyed_rows.groupBy(*self.FILE, "customer", "partner").count()

        with scratch_space(self._log.spark), self._log.write(
            INCREMENTAL_COMMIT
        ) as path:
            link_counts = materialize(counts_df)
            link_key = ["customer", "partner", "folder", "link_role"]
            valid_links = link_counts.filter(has_both_keys())
            # Semi-join first so a small incremental load scans the store without shuffling it.
            existing_links = self.links().join(valid_links, link_key, "left_semi")
            new_links = (
                valid_links.groupBy(link_key)
                .agg(F.min(struct("modified_at", "file_name")).alias("source"))
                .join(existing_links, link_key, "left_anti")
                .select(*LINK_COLUMNS, "source.*")
            )
            added_links = write_table(new_links, table_path(path, "links"))
            write_table(
                self._record(link_counts, added_links), table_path(path, "files")
            )

    def _record(self, link_counts: DataFrame, added_links: DataFrame) -> DataFrame:
        file_counts = link_counts.groupBy(*self.FILE).agg(
            F.sum("count").alias("rows_read"),
            F.sum(when(~has_both_keys(), col("count"))).alias("rows_rejected"),
            count_if(has_both_keys()).alias("links"),
        )
        added_counts = added_links.groupBy(*self.FILE).agg(
            count("*").alias("links_added")
        )
        return (
            file_counts.join(added_counts, list(self.FILE), "left")
            .fillna(0)
            .withColumn("links_known", col("links") - col("links_added"))
            .drop("links")
        )
