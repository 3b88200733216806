"""Queries across successive extracts: change detection, incremental loads and backfills."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tieout.analysis import history, what_if
from tieout.analysis.lifetimes import backlog, finding_lifetimes
from tieout.jobs.backfill import backfill
from tieout.jobs.stores import ExceptionStore, LinkStore, MasterStore
from tieout.operators.exceptions import merge_exceptions
from tieout.operators.master import summarize_master_files
from tieout.plans.reconciliation import Reconciliation
from tieout.session import run_concurrently
from tieout.sinks.reports import ReportSet, read_archive
from tieout.sources.tables import ExtractTables, read_table
from tieout.storage.scratch import materialize, new_output_folder

INITIAL_LOAD_CUTOFF = datetime(2025, 3, 15, tzinfo=UTC)
PAST_RUN_DATES = tuple(date(2025, 3, day) for day in (10, 17, 24, 31))


def master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, removed or changed since each organisation's previous master."""
    return history.master_changes(read_table(spark, data_dir, "master_rows"))


def master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's tax ID and order blocks over all extracts."""
    return history.master_history(read_table(spark, data_dir, "master_rows"))


def findings_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify findings as new, resolved, changed or still open since the previous masters."""
    tables = ExtractTables(spark, data_dir)
    master_rows = tables.master_rows
    groups = tables.groups
    reconciliation, previous_accounts = run_concurrently(
        spark,
        lambda: Reconciliation.of(tables),
        lambda: materialize(what_if.previous_accounts(master_rows, groups)),
    )
    return what_if.findings_delta(reconciliation, previous_accounts)


def master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each folder's oldest extract into the master store, then upsert the newer extracts."""
    master_rows = read_table(spark, data_dir, "master_rows")
    is_oldest = col("recency") == F.max("recency").over(Window.partitionBy("folder"))
    files = materialize(
        summarize_master_files(master_rows).withColumn("is_oldest", is_oldest)
    )
    store = MasterStore(spark, output_dir or new_output_folder(spark, "master"))
    store.merge(master_rows, files.filter(col("is_oldest")))
    store.merge(master_rows, files.filter(~col("is_oldest")))
    return store.read()


def exception_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the per-organisation exceptions, then upsert those from the top-level file."""
    exception_rows = read_table(spark, data_dir, "exception_rows")
    store = ExceptionStore(spark, output_dir or new_output_folder(spark, "exceptions"))
    store.merge(
        merge_exceptions(exception_rows.filter(col("source_folder").isNotNull()))
    )
    store.merge(merge_exceptions(exception_rows.filter(col("source_folder").isNull())))
    return store.read()


def link_top_up_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    initial_load_cutoff: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Run an initial and an incremental load of the link store, and return what each file added."""
    link_rows = read_table(spark, data_dir, "partner_links")
    store = LinkStore(spark, output_dir or new_output_folder(spark, "links"))
    store.load(link_rows.filter(col("modified_at") < initial_load_cutoff))
    store.load(link_rows)
    return store.load_record()


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = PAST_RUN_DATES,
) -> DataFrame:
    """Backfill the reports for past weeks and return when each finding opened and closed.

    The `backfill` command does the same for arbitrary dates.
    """
    return finding_lifetimes(_rebuild_archive(spark, data_dir, output_dir, run_dates))


def finding_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = PAST_RUN_DATES,
) -> DataFrame:
    """Summarize the findings opened, closed and still open, per organisation and past run."""
    return backlog(_rebuild_archive(spark, data_dir, output_dir, run_dates))


def _rebuild_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_dates: Sequence[date],
) -> ReportSet:
    output_dir = output_dir or new_output_folder(spark, "reports")
    for outcome in backfill(
        ExtractTables(spark, data_dir), output_dir, run_dates
    ).values():
        outcome.raise_if_failed()
    return read_archive(spark, output_dir)
