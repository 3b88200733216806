"""Folder operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# The characters Spark escapes in partition folder names, and its placeholder for an empty value.
UNSAFE_PATH_CHARS = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def path_part(value: str) -> str:
    """Encode a partition value the way Spark does in folder names."""
    return (
        UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)
        or HIVE_DEFAULT_PARTITION
    )


def decode_partition_value(part: str) -> str:
    """Decode a partition value encoded by `path_part`."""
    return "" if part == HIVE_DEFAULT_PARTITION else unquote(part)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def estimate_input_bytes(rows: DataFrame, at_most: int) -> int:
    """Return the total size of the input files of `rows`, or `at_most` if larger or unknown."""
    # Measure a table's part files together through their parent folder.
    input_paths = {
        re.sub("/part-[^/]*$", "", unquote(uri)) for uri in rows.inputFiles()
    }
    total_bytes = 0
    for input_path in input_paths:
        total_bytes += Folder(rows.sparkSession, input_path).size()
        if total_bytes >= at_most:
            break
    return min(total_bytes, at_most) if input_paths else at_most


class FileEntry(NamedTuple):
    """A file's full `path`, `name` relative to the listed folder, size and modification time."""

    path: str
    name: str
    size_bytes: int
    modified_millis: int


class Folder:
    """A folder on a file system accessible to Spark. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def arrow_uri(self) -> str:
        """The fully qualified URI that tasks use to access the folder through PyArrow."""
        uri = self._file_system.makeQualified(self._location).toUri().toASCIIString()
        # Arrow expects the s3 scheme instead of Hadoop's s3a or s3n.
        return re.sub(r"^s3[an]:", "s3:", uri)

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_folder(self) -> bool:
        return (
            self.exists()
            and self._file_system.getFileStatus(self._location).isDirectory()
        )

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._location)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        return self._file_system.getContentSummary(self._location).getLength()

    def matching(self, pattern: str) -> list[list[str]]:
        """Return the sorted relative paths that match a glob, each as a list of path segments."""
        statuses = self._file_system.globStatus((self / pattern)._location) or []
        depth = pattern.count("/") + 1
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in statuses
        )

    def files(self) -> Iterator[FileEntry]:
        """List files recursively, including the empty and hidden ones that Spark skips."""
        pending = [("", self._location)]
        while pending:
            prefix, location = pending.pop()
            for status in self._file_system.listStatus(location):
                path = status.getPath().toString()
                name = prefix + path.rpartition("/")[2]
                if status.isDirectory():
                    pending.append((f"{name}/", status.getPath()))
                else:
                    yield FileEntry(
                        path, name, status.getLen(), status.getModificationTime()
                    )


class ManagedFolder(Folder):
    """A folder with a newly generated unique name, which makes it the only kind safe to remove."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex[:16]}"
        super().__init__(spark, f"{str(parent).rstrip('/')}/{self.name}")
        self._marker = None

    def mark_in(self, marker_folder: Folder) -> None:
        """Create an empty marker file with this folder's name in `marker_folder`."""
        self._marker = (marker_folder / self.name)._location
        self._file_system.create(self._marker, False).close()

    def remove(self) -> None:
        """Remove the folder's marker, if it has one, and then the folder."""
        if self._marker is not None:
            self._file_system.delete(self._marker, False)
        self._file_system.delete(self._location, True)
