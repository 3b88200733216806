"""Atomic writes of one or more tables.

Spark's `overwrite` mode deletes the old data before the new data is committed. Here each write goes
to its own folder and becomes visible only once an empty marker file with that name exists::

    <path>/commit=00000001-full-5f0c.../         an earlier committed write
    <path>/commit=00000002-full-91ab.../         an interrupted write: no marker, so never read
    <path>/commit=00000002-full-c47e.../         the latest committed write
    <path>/_committed/commit=00000001-full-5f0c...
    <path>/_committed/commit=00000002-full-c47e...

A `full` commit supersedes all earlier ones, and an `added` commit appends to them. In a
`PartitionedCommitLog`, a commit overwrites only the groups or deliveries it covers. Commit and
table folders use Hive-style partition names, so Spark can read any number of them in one scan.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tieout.storage.folders import Folder, ManagedFolder

MARKER_FOLDER = "_committed"
FULL_COMMIT = "full"
INCREMENTAL_COMMIT = "added"


def table_path(commit_path: str, table_name: str) -> str:
    """Return the path of a table within a multi-table commit."""
    return f"{commit_path}/table={table_name}"


class Commit(NamedTuple):
    number: int
    kind: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        number, kind, _ = path.rpartition("commit=")[2].split("-")
        return cls(int(number), kind, path)


@dataclass(frozen=True)
class Saved:
    """A snapshot of folders that are read as one partitioned table rooted at `base`.

    If the folders also contain superseded rows, `current` maps each partition key to its active
    `commit`.
    """

    base: str
    paths: Sequence[str]
    current: DataFrame | None = None

    @classmethod
    def at(cls, source: "Saved | str") -> "Saved":
        """Wrap a single folder path, or return `source` unchanged if it is already a `Saved`."""
        return source if isinstance(source, Saved) else cls(str(source), [str(source)])

    @classmethod
    def of_units(cls, base: str, manifest_df: DataFrame) -> "Saved":
        """Select the commits under `base` that the manifest references, without listing others."""
        commit_names = sorted(
            row.commit for row in manifest_df.select("commit").distinct().collect()
        )
        return cls(
            base, [f"{base}/commit={name}" for name in commit_names], manifest_df
        )

    @classmethod
    def of_logs(cls, spark: SparkSession, base: str, pattern: str) -> "Saved":
        """Select the active commits of all logs whose path relative to `base` matches a glob."""
        markers = Folder(spark, base).matching(f"{pattern}/{MARKER_FOLDER}/*")
        commits_per_log = [
            _get_active_commits(
                "/".join([base, *log_segments, segments[-1]])
                for segments in log_markers
            )
            for log_segments, log_markers in groupby(
                markers, lambda segments: segments[:-2]
            )
        ]
        return cls(
            base, [commit.path for commits in commits_per_log for commit in commits]
        )

    def table(self, name: str) -> "Saved":
        return replace(self, paths=[table_path(path, name) for path in self.paths])

    def scan(
        self,
        reader: DataFrameReader,
        schema: StructType | str,
        never_null: Sequence[str] = ("group_name", "folder"),
        **extra_columns: Column,
    ) -> DataFrame:
        """Read the current rows. `extra_columns` are evaluated directly on the file scan.

        The explicit schema prevents a partition like `folder=0381` from being inferred as numeric.
        Empty partition values are stored as null and restored to "" in the `never_null` columns.
        """
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if self.paths:
            reader = reader.option("basePath", self.base)
        df = reader.schema(struct_type).load(list(self.paths))
        if "commit" not in df.columns:
            # Partition discovery cannot supply this column when there are no files.
            df = df.withColumn("commit", lit(""))
        fill_columns = [name for name in never_null if name in struct_type.names]
        df = df.withColumns(extra_columns).fillna("", fill_columns)
        if self.current is not None:
            df = df.join(self.current, self.current.columns, "left_semi")
        return df.select(
            *(f"`{name}`" for name in [*struct_type.names, *extra_columns])
        )


class CommitLog:
    """A log of the committed writes under one path. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._markers = Folder(spark, f"{self.path}/{MARKER_FOLDER}")

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        return _get_active_commits(
            f"{self.path}/{name}" for name in self._markers.names()
        )

    def unfinished(self) -> list[str]:
        """Return the folders of interrupted writes. They are never read and are safe to delete."""
        committed_names = {MARKER_FOLDER, *self._markers.names()}
        names = Folder(self.spark, self.path).names()
        return [f"{self.path}/{name}" for name in names if name not in committed_names]

    def saved(self, only_last: bool = False) -> Saved:
        """Return a snapshot of the active commits, or of only the latest one."""
        commits = self.commits()[-1:] if only_last else self.commits()
        return Saved(self.path, [commit.path for commit in commits])

    def read(
        self, schema: StructType | str, table_name: str | None = None
    ) -> DataFrame:
        """Read a Parquet table across all active commits. The result is empty if there are none."""
        snapshot = self.saved().table(table_name) if table_name else self.saved()
        return self.spark.read.schema(schema).parquet(*snapshot.paths)

    @contextmanager
    def write(self, kind: str = FULL_COMMIT) -> Iterator[str]:
        """Yield a new folder path, then commit it if the block succeeds or remove it on failure."""
        commit_number = 1 + max((commit.number for commit in self.commits()), default=0)
        staging_folder = ManagedFolder(
            self.spark, self.path, f"commit={commit_number:08d}-{kind}"
        )
        try:
            yield staging_folder.path
        except Exception:
            staging_folder.remove()
            raise
        staging_folder.mark_in(self._markers)


class PartitionedCommitLog:
    """A commit log in which each write overwrites only the partitions it covers, such as groups.

    `unit` lists the partition key columns. Each commit includes a manifest table, `current`, that
    maps every partition written so far to its active `commit`. Older commits that the latest
    manifest does not reference are no longer needed.
    """

    def __init__(self, spark: SparkSession, path: str, unit: Sequence[str]):
        self.unit = list(unit)
        self._log = CommitLog(spark, path)

    def is_empty(self) -> bool:
        """Return whether the log has no commits."""
        return not self._log.commits()

    def last_table(self, name: str) -> DataFrame:
        """Read a Parquet table from the latest commit."""
        if self.is_empty():
            raise FileNotFoundError(f"Nothing has been saved under {self._log.path}")
        return self._log.spark.read.parquet(
            *self._log.saved(only_last=True).table(name).paths
        )

    def saved(self) -> Saved:
        """Return a snapshot of each partition's active commit."""
        if len(self._log.commits()) <= 1:
            return self._log.saved()
        return Saved.of_units(self._log.path, self.last_table("current"))

    @contextmanager
    def write(self, partitions_df: DataFrame) -> Iterator[str]:
        """Yield a new folder path for a commit that overwrites the partitions in `partitions_df`."""
        keys_df = partitions_df.select(self.unit).distinct()
        with self._log.write(INCREMENTAL_COMMIT) as path:
            yield path
            manifest_df = keys_df.withColumn(
                "commit", lit(path.rpartition("commit=")[2])
            )
            if not self.is_empty():
                unchanged_df = self.last_table("current").join(
                    keys_df, self.unit, "left_anti"
                )
                manifest_df = manifest_df.unionByName(unchanged_df)
            manifest_df.hint("rebalance").write.parquet(table_path(path, "current"))


def _get_active_commits(paths: Iterable[str]) -> list[Commit]:
    """Return a log's latest full commit and all later ones, or every commit if none is full."""
    commits = sorted(map(Commit.at, paths))
    full_indexes = [
        index for index, commit in enumerate(commits) if commit.kind == FULL_COMMIT
    ]
    return commits[max(full_indexes, default=0) :]
