"""Queries that run each streaming job over all currently available input.

When rerun with the same `output_dir`, a query reads only files that arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tieout.notices import announce
from tieout.sources.tables import ExtractTables, read_groups
from tieout.storage.scratch import new_output_folder
from tieout.streaming.base import read_table_stream
from tieout.streaming.findings import OpenFindings
from tieout.streaming.intake import WorkbookIngest
from tieout.streaming.links import LinkIngest
from tieout.streaming.master import MasterSurvivorship
from tieout.streaming.settling import FileStabilityTracker


def stream_link_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the distinct links so far with counts and arrival times, and report dropped rows."""
    job = LinkIngest(spark, output_dir or new_output_folder(spark, "link-ingest"))
    links = job.catch_up(read_table_stream(spark, data_dir, "partner_links"))
    announce(job.dropped_rows(), "Link lists with rows that lack a key")
    return links


def stream_master_survivorship(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one deduplicated record per customer as new rows and extracts arrive."""
    job = MasterSurvivorship(
        spark, output_dir or new_output_folder(spark, "survivorship")
    )
    return job.catch_up(read_table_stream(spark, data_dir, "master_rows"))


def stream_open_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the open findings based on the links received so far."""
    output_dir = output_dir or new_output_folder(spark, "open-findings")
    job = OpenFindings(ExtractTables(spark, data_dir), output_dir)
    return job.catch_up(read_table_stream(spark, data_dir, "partner_links"))


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily ingestion metrics for the extract files, per organisation and kind."""
    output_dir = output_dir or new_output_folder(spark, "intake")
    job = WorkbookIngest(spark, output_dir, read_groups(spark, data_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "workbooks"))


def stream_file_settling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track which files have stopped changing and are safe to read."""
    job = FileStabilityTracker(
        spark, output_dir or new_output_folder(spark, "settling")
    )
    return job.catch_up(read_table_stream(spark, data_dir, "file_stats"))
