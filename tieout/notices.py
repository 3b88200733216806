"""Log and save notices about rejected, skipped or unreadable input."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Row

from tieout.storage.folders import ManagedFolder
from tieout.storage.scratch import get_shared_folder, write_table

log = logging.getLogger("tieout")

MAX_LOGGED_EXAMPLES = 10

_notice_folder: ContextVar[str | None] = ContextVar("notice_folder", default=None)


@contextmanager
def notices_beside(output_dir: str | None) -> Iterator[None]:
    """Write notices reported within this context to `<output_dir>/notices`."""
    token = _notice_folder.set(output_dir and f"{output_dir}/notices")
    try:
        yield
    finally:
        _notice_folder.reset(token)


def announce(issues: DataFrame, message: str) -> int:
    """Write `issues` to a Parquet table, log a warning and return the row count.

    The warning includes the count, the table path and sample rows. The table is written under the
    current job's output directory, or the shared folder if the job has none. If `issues` is empty,
    the table is removed and no warning is logged.
    """
    spark = issues.sparkSession
    slug = "-".join(re.findall("[a-z0-9]+", message.lower())[:8])
    folder = ManagedFolder(
        spark, _notice_folder.get() or f"{get_shared_folder(spark)}/notices", slug
    )
    saved_df = write_table(issues, folder.path)
    examples = saved_df.orderBy(saved_df.columns).take(MAX_LOGGED_EXAMPLES)
    if not examples:
        folder.remove()
        return 0
    row_count = (
        len(examples) if len(examples) < MAX_LOGGED_EXAMPLES else saved_df.count()
    )
    log.warning(
        "%s: %d, all listed in %s\n%s",
        message,
        row_count,
        folder.path,
        _format_rows(examples),
    )
    return row_count


def _format_rows(rows: list[Row]) -> str:
    return "\n".join(
        "  " + ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())
        for row in rows
    )
