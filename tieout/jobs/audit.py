"""Validate input files before and after a run."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tieout.groups import OrgGroups
from tieout.notices import announce
from tieout.operators.audit import AUDIT_OK, audit_extracts, summarize_audit
from tieout.operators.manifest import FILE_COLUMNS, FOLDER_KEY, changed_files
from tieout.session import run_concurrently
from tieout.storage.scratch import materialize


class FileCheckResult(NamedTuple):
    """The results of a file check and its failure count."""

    results: DataFrame
    failures: int


def audit(files: DataFrame, groups: OrgGroups) -> FileCheckResult:
    """Audit all extract files. Invalid files fail; missing folders and kinds are only reported."""
    audited = materialize(audit_extracts(files, groups))
    invalid = audited.filter(col("audit_result") != AUDIT_OK).select(
        *FILE_COLUMNS, "audit_result"
    )
    missing = summarize_audit(files, audited, groups).filter(col("file_count") == 0)
    invalid_count, _ = run_concurrently(
        files.sparkSession,
        partial(announce, invalid.distinct(), "Extract files that are not workbooks"),
        partial(
            announce,
            missing.select(*FOLDER_KEY, "kind", "audit_state"),
            "Absent extracts",
        ),
    )
    return FileCheckResult(audited, invalid_count)


def detect_changed_files(files: DataFrame, snapshots: DataFrame) -> FileCheckResult:
    """Find files that changed after they were read. Each affected delivery is one failure."""
    changed = materialize(changed_files(files, snapshots))
    announce(changed, "Files that changed after they were read")
    deliveries = changed.groupBy("delivery_id").agg(count("*").alias("changed_files"))
    return FileCheckResult(
        changed, announce(deliveries, "Failed deliveries, whose input has changed")
    )
