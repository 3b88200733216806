"""Read a directory of workbooks on any Hadoop file system as a table of files.

::

    <directory>/Exception.xlsx
    <directory>/3801/3801 Base 27.03.2025.xlsx
    <directory>/3801/3801 BP 27.03.2025.xlsx

A directory can hold multiple deliveries, each in a `delivery_id=<number>` subdirectory. A file's
`file_id` is its path relative to the directory.

A *listing* has a `location` column where a stored table of files has `file_bytes`, and every job
accepts either. Jobs filter files by name and modification time before calling `with_content`, so
older master files and unrelated files are never opened.

Spark's built-in file source skips empty files and names starting with `_`, and a run that missed
such a master file would silently check an older one. Tasks therefore list and open files directly.
"""

from collections.abc import Iterator
from contextlib import suppress
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from tieout.errors import InputError
from tieout.functions.files import EXCEPTION_FILE_NAME, file_size
from tieout.session import get_shuffle_partitions
from tieout.storage.folders import Folder
from tieout.storage.scratch import materialize

PATH_PATTERN = r"(?s)\A(?:delivery_id=([0-9]+)/)?(?:(.*)/)?([^/]*)\z"
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ENTRY_SCHEMA = "path string, modified_at timestamp, size_bytes bigint"


def list_directory(
    spark: SparkSession, directory: str, delivery_id: int = 1
) -> DataFrame:
    """Return a recursive snapshot of the directory's files without opening them.

    Files outside a `delivery_id=<number>` subdirectory are assigned to `delivery_id`.
    """
    root = Folder(spark, directory)
    if not root.is_folder():
        raise InputError(f"{root.path} is not a directory")
    parsed_delivery_id, folder, file_name = (
        nullif(regexp_extract("path", PATH_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    listing = _list_entries(root).select(
        col("path").alias("file_id"),
        coalesce(parsed_delivery_id.cast("bigint"), lit(delivery_id)).alias(
            "delivery_id"
        ),
        folder.alias("folder"),
        file_name.alias("file_name"),
        "modified_at",
        "size_bytes",
        "location",
    )
    return materialize(listing)


def with_shared_exceptions(listing: DataFrame, path: str) -> DataFrame:
    """Add an external exception workbook to every delivery, with the highest precedence."""
    location = Folder(listing.sparkSession, path)
    if location.is_folder() or not location.exists():
        raise InputError(f"{path} is not a file")
    workbook = materialize(_list_entries(location).drop("path"))
    # Top-level files are read in `file_id` order, and this ID sorts after their paths.
    shared_entries = listing.select("delivery_id").distinct()
    shared_entries = shared_entries.withColumns(
        {
            "file_id": concat(lit("shared/"), "delivery_id"),
            "file_name": lit(EXCEPTION_FILE_NAME),
            **{name: workbook.select(name).scalar() for name in workbook.columns},
        }
    )
    return listing.unionByName(materialize(shared_entries), allowMissingColumns=True)


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files evenly across tasks. Decoding a file costs far more than shuffling it."""
    return files.repartition(get_shuffle_partitions(files.sparkSession), "file_id")


def with_size(files: DataFrame) -> DataFrame:
    """Add `size_bytes` if it is missing. Files in a listing are not opened."""
    if "size_bytes" in files.columns:
        return files
    return files.withColumn("size_bytes", file_size("file_bytes"))


def with_content(files: DataFrame) -> DataFrame:
    """Add `file_bytes` and a `changed` flag for files modified since they were listed.

    A listing is repartitioned before its files are read, so their bytes are never shuffled. Each
    file's metadata is rechecked after reading, since an export may still be running. A file that
    no longer exists gets empty content.
    """
    if "file_bytes" in files.columns:
        return (
            files
            if "changed" in files.columns
            else files.withColumn("changed", lit(False))
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_file_system = cache(FileSystem.from_uri)
        for batch in batches:
            for index, entry in enumerate(batch.to_pylist()):
                file_system, root_path = get_file_system(entry["location"]["root"])
                path = f"{root_path}/{entry['location']['path']}".rstrip("/")
                content = b""
                with suppress(FileNotFoundError), file_system.open_input_file(
                    path
                ) as file:
                    content = file.read()
                current_info = file_system.get_file_info(path)
                size_matches = len(content) == current_info.size == entry["size_bytes"]
                changed = not size_matches or current_info.mtime != entry["modified_at"]
                yield (
                    batch.slice(index, 1)
                    .append_column("file_bytes", pa.array([content]))
                    .append_column("changed", pa.array([changed]))
                )

    content_fields = StructType.fromDDL("file_bytes binary, changed boolean")
    return repartition_files(files).mapInArrow(
        read_files, StructType([*files.schema, *content_fields])
    )


def _list_entries(root: Folder) -> DataFrame:
    """List the files at or below `root`: the top level in one task, subdirectories in parallel."""
    uri = root.arrow_uri

    def list_path(relative_path: str, recursive: bool) -> pa.RecordBatch:
        """List the entries at a path relative to `root`. Directories have a null size."""
        file_system, root_path = FileSystem.from_uri(uri)
        entries = [
            file_system.get_file_info(f"{root_path}/{relative_path}".rstrip("/"))
        ]
        if entries[0].type == FileType.Directory:
            entries = file_system.get_file_info(
                FileSelector(entries[0].path, True, recursive)
            )
        file_types = (
            [FileType.File] if recursive else [FileType.File, FileType.Directory]
        )
        entries = [entry for entry in entries if entry.type in file_types]
        return pa.record_batch(
            {
                "path": pa.array(
                    [entry.path[len(root_path) + 1 :] for entry in entries], pa.string()
                ),
                "modified_at": pa.array(
                    [entry.mtime for entry in entries], TIMESTAMP_TYPE
                ),
                "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
            }
        )

    def list_top_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (list_path("", recursive=False) for _ in batches)

    def expand_subdirectories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid())
            for subdirectory in (
                batch["path"].filter(batch["size_bytes"].is_null()).to_pylist()
            ):
                yield list_path(subdirectory, recursive=True)

    return (
        root.spark.range(1, numPartitions=1)
        .mapInArrow(list_top_level, ENTRY_SCHEMA)
        .repartition(get_shuffle_partitions(root.spark), "path")
        .mapInArrow(expand_subdirectories, ENTRY_SCHEMA)
        .withColumn("location", struct(lit(uri).alias("root"), "path"))
    )
