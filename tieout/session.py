"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from types import ModuleType
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # All groups reuse the same generated code, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets tasks resolve generated classes without querying the session's class server.
    "spark.sql.artifact.isolation.enabled": "false",
    # The long cleaning expressions make constraint inference and plan descriptions slow.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
MAX_CONCURRENT_ACTIONS = 8


def session_builder(app_name: str = "tieout") -> SparkSession.Builder:
    """Return a builder with `SESSION_SETTINGS` applied. Other settings come from the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def register_pickle_by_value(*modules: ModuleType) -> None:
    """Pickle these modules by value so that executors do not need the package installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Result],
    at_most: int = MAX_CONCURRENT_ACTIONS
) -> list[Result]:
    """Run independent Spark actions concurrently so that none waits on another's stragglers."""
    with_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_group(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
