"""End-to-end runs over the extract rows in each mode, with summaries and exports for analysts."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tieout.analysis import diagnostics
from tieout.functions.literals import typed_literal
from tieout.jobs.reconcile import reconcile_available
from tieout.operators.reports import REPORTS
from tieout.plans.modes import Mode, RunRequest
from tieout.plans.reconciliation import Reconciliation
from tieout.sinks.reports import GroupReports, ReportSet
from tieout.sinks.text import compute_control_totals, export_text, read_text
from tieout.sources.tables import ExtractTables
from tieout.storage.scratch import new_output_folder

# A fixed run date keeps the queries reproducible. The CLI defaults to today.
RUN_DATE = date(2025, 3, 31)


def reconcile_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the standard reconciliation for every configured group and return the saved report rows.

    If a group fails, the others are still saved and the error is raised at the end. The
    `reconcile` command runs the same job with a configurable mode, folders and date.
    """
    return _run_and_read_lines(spark, data_dir, output_dir, RunRequest(Mode.PAIRS))


def reconcile_one_pair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = "3802_3804",
) -> DataFrame:
    """Rerun a single group, leaving the other groups' reports unchanged."""
    return _run_and_read_lines(
        spark, data_dir, output_dir, RunRequest(Mode.ONE_PAIR, group=group)
    )


def reconcile_each_org(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Reconcile the given organisations (all by default) independently, with one report each."""
    return _run_and_read_lines(
        spark, data_dir, output_dir, RunRequest(Mode.SINGLE, tuple(folders))
    )


def reconcile_custom_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folders: Sequence[str] = ("3804", "3806", "3801", "3802"),
) -> DataFrame:
    """Reconcile the given organisations as one group. Earlier folders' records take precedence."""
    return _run_and_read_lines(
        spark, data_dir, output_dir, RunRequest(Mode.CUSTOM_GROUP, tuple(folders))
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each organisation's master availability, findings, candidates and sheet labels."""
    tables = ExtractTables(spark, data_dir)
    return diagnostics.run_summary(Reconciliation.of(tables), tables.folders, RUN_DATE)


def run_stage_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the standard reconciliation and return the row counts observed after each stage."""
    reports = GroupReports(
        spark, output_dir or new_output_folder(spark, "reports"), RUN_DATE
    )
    outcome = reconcile_available(ExtractTables(spark, data_dir), reports)
    totals = explode(typed_literal(outcome.stage_totals, "map<string, bigint>"))
    return spark.range(1, numPartitions=1).select(totals.alias("stage", "total_rows"))


def report_text_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both reports as delimited text and return control totals for the written files."""
    output_dir = output_dir or new_output_folder(spark, "text")
    reports = _run_and_read_reports(spark, data_dir, output_dir, RunRequest(Mode.PAIRS))
    path = export_text(reports, output_dir, RUN_DATE)
    totals = [
        compute_control_totals(read_text(spark, path, report)).select(
            lit(report.name).alias("sheet"), "*"
        )
        for report in REPORTS
    ]
    return reduce(DataFrame.unionByName, totals)


def _run_and_read_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None, request: RunRequest
) -> DataFrame:
    output_dir = output_dir or new_output_folder(spark, "reports")
    return _run_and_read_reports(spark, data_dir, output_dir, request).lines()


def _run_and_read_reports(
    spark: SparkSession, data_dir: str, output_dir: str, request: RunRequest
) -> ReportSet:
    reports = GroupReports(spark, output_dir, RUN_DATE)
    outcome = reconcile_available(ExtractTables(spark, data_dir), reports, request)
    return reports.read(outcome.saved)
