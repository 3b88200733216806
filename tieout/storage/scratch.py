"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing is held only on an executor, so losing one costs a few tasks and never a result.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache, partial

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.session import run_concurrently
from tieout.storage.folders import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scratch_space: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_space", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for when the caller gives no output location."""
    return ManagedFolder(spark, get_shared_folder(spark), f"tieout-{label}").path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Remove the tables materialized inside the block on exit, even if it raises.

    Tables materialized outside any such block are kept until the Python process exits.
    """
    scratch_folder = ManagedFolder(spark, get_shared_folder(spark), "tieout-scratch")
    token = _current_scratch_space.set(scratch_folder)
    try:
        yield
    finally:
        _current_scratch_space.reset(token)
        scratch_folder.remove()


def materialize(
    rows: DataFrame,
    cluster_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so it is computed only once.

    Readers get column pruning, filter pushdown and accurate size statistics for join planning. Rows
    with equal `cluster_by` values are colocated, so filters on those columns can skip other pages.
    """
    if cluster_by:
        rows = rows.sortWithinPartitions(F.hash(*cluster_by))
    return write_table(rows, _new_table_path(rows.sparkSession), options)


def materialize_result(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize the result of `compute`, then clean up its scratch tables and shuffle files."""
    return materialize_results(spark, lambda: [compute()], options)[0]


def materialize_results(
    spark: SparkSession,
    compute: Callable[[], Sequence[DataFrame]],
    options: Mapping[str, str] | None = None,
) -> list[DataFrame]:
    """Like `materialize_result`, but for multiple DataFrames, which are written sequentially."""
    path = _new_table_path(spark)
    with scratch_space(spark), _eager_shuffle_cleanup(spark):
        return [
            write_table(df, f"{path}-{index}", options)
            for index, df in enumerate(compute())
        ]


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def write_table(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back."""
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`, preserving its partitioning and the row order within each partition."""
    spark = rows.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _new_table_path(spark: SparkSession) -> str:
    scratch_folder = _current_scratch_space.get() or _get_session_scratch_space(spark)
    return f"{scratch_folder.path}/{uuid.uuid4().hex}"


@cache
def _get_session_scratch_space(spark: SparkSession) -> ManagedFolder:
    scratch_folder = ManagedFolder(spark, get_shared_folder(spark), "tieout-scratch")
    atexit.register(_remove_if_reachable, scratch_folder)
    return scratch_folder


def _remove_if_reachable(scratch_folder: ManagedFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        scratch_folder.remove()
