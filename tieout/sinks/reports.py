"""Read and write report tables, partitioned by run date.

::

    <output>/exceptions/<commit>/                                    the merged exception list
    <output>/run_log/run_date=<date>/<commit>/                       block votes and dropped links
    <output>/groups/run_date=<date>/group_name=<group>/<commit>/     a run over extract rows
    <output>/delivery_exceptions/<commit>/                           each delivery's merged list
    <output>/deliveries/run_date=<date>/<commit>/                    a run over workbooks

A report commit contains the tables `mismatch`, `bill_to`, `exceptions` and `summary`. It fully
replaces the previous report for the same date and group, so no stale lines remain for a folder
whose findings have all been fixed. Each table is read in a single scan, regardless of the number
of dates, groups and reruns.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from tieout import settings
from tieout.notices import log
from tieout.operators.numbering import number_rows
from tieout.operators.reports import (
    BILL_TO_REPORT,
    EXCEPTION_REPORT,
    MISMATCH_REPORT,
    build_line_summary,
    count_rows_per_folder,
    with_counts,
    with_sheet_labels,
)
from tieout.session import run_concurrently
from tieout.storage.commits import (
    INCREMENTAL_COMMIT,
    CommitLog,
    Saved,
    PartitionedCommitLog,
    table_path,
)
from tieout.storage.folders import Folder, path_part
from tieout.storage.scratch import write_table

Writer = Callable[[DataFrame, str], object]

EVENT_COLUMNS = {
    "delivery_id": "bigint",
    "event": "string",
    "subject": "string",
    "folder": "string",
    "detail": "string",
    "m_first": "bigint",
    "m_second": "bigint",
    "dropped_rows": "bigint",
    "file_name": "string",
}
_LINE_KEY_COLUMNS = {"group_name": "string", "folder": "string", "line_no": "bigint"}
TABLE_COLUMNS = {
    "mismatch": _LINE_KEY_COLUMNS | dict.fromkeys(MISMATCH_REPORT.headers, "string"),
    "bill_to": _LINE_KEY_COLUMNS | dict.fromkeys(BILL_TO_REPORT.headers, "string"),
    "exceptions": dict.fromkeys(["group_name", *EXCEPTION_REPORT.headers], "string"),
    "summary": {
        "group_name": "string",
        "folder": "string",
        "group_pos": "int",
        "load_status": "string",
        "group_is_partial": "boolean",
        "findings": "bigint",
        "candidates": "bigint",
        "report_date": "string",
        "mismatch_sheet": "string",
        "bill_to_sheet": "string",
    },
}


class ReportSet(NamedTuple):
    """The report tables for a set of groups. `summary` also includes folders with no lines."""

    mismatch: DataFrame
    bill_to: DataFrame
    exceptions: DataFrame
    summary: DataFrame

    @classmethod
    def of(
        cls,
        mismatch: DataFrame,
        bill_to: DataFrame,
        exceptions: DataFrame,
        folders: DataFrame,
        run_date: date | Column,
        by: Sequence[str] = (),
    ) -> "ReportSet":
        """Create a report set, building the summary from the `folders` in scope for the check."""
        findings = count_rows_per_folder(mismatch, "findings", by)
        candidates = count_rows_per_folder(bill_to, "candidates", by)
        summary = build_summary(folders, findings, candidates, run_date, by)
        return cls(mismatch, bill_to, exceptions, summary)

    def of_group(self, group_name: str, **run_key: object) -> "ReportSet":
        """Filter to one group, and to the run whose `by` columns match `run_key`.

        A table with no `group_name` column, such as a shared exception list, applies to all groups.
        """

        def filter_to_group(table: DataFrame) -> DataFrame:
            if "group_name" not in table.columns:
                return table.select(lit(group_name).alias("group_name"), "*")
            for name, value in {"group_name": group_name, **run_key}.items():
                table = table.filter(col(name) == value)
            return table.drop(*run_key)

        return ReportSet(*map(filter_to_group, self))

    @property
    def by(self) -> list[str]:
        """The key columns that identify independent runs."""
        return [
            name
            for name in self.summary.columns
            if name not in TABLE_COLUMNS["summary"]
        ]

    def lines(self, *extra_columns: str) -> DataFrame:
        """Union both reports into one narrow table, including any shared `extra_columns`."""
        return build_line_summary(self.mismatch, self.bill_to, self.by, extra_columns)

    def numbered_exceptions(self) -> DataFrame:
        """Add a per-group `line_no` to the exceptions, splitting across tasks only if large."""
        group_keys = [*self.by, "group_name"]
        sort_keys = ["so", "customer"]
        is_large = col("count") > settings.LINES_PER_PART.of(self.summary.sparkSession)
        if not self.exceptions.groupBy(group_keys).count().filter(is_large).isEmpty():
            return number_rows(self.exceptions, group_keys, sort_keys, "line_no")
        line_no = row_number().over(Window.partitionBy(group_keys).orderBy(sort_keys))
        return self.exceptions.withColumn("line_no", line_no.cast("long"))


def build_summary(
    folders: DataFrame,
    findings: DataFrame,
    candidates: DataFrame,
    run_date: date | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the summary of the in-scope `folders` from their finding and candidate counts."""
    folder_counts = with_counts(folders, findings, candidates, by=by)
    return with_sheet_labels(folder_counts, run_date).select(
        *by, *TABLE_COLUMNS["summary"]
    )


def write_lines(
    lines: DataFrame, path: str, partition_by: Sequence[str], by: Sequence[str] = ()
) -> None:
    """Write report lines as Parquet, sorting each file by the `by` keys, folder and line number."""
    sort_keys = dict.fromkeys([*partition_by, *by, "folder", "line_no"])
    lines.sortWithinPartitions(*sort_keys).write.partitionBy(*partition_by).parquet(
        path
    )


def save_report(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite one report, partitioned by group and folder, and return the saved data."""
    with CommitLog(lines.sparkSession, output_dir).write() as path:
        write_lines(lines, path, ["group_name", "folder"])
    return Saved.at(path).scan(lines.sparkSession.read.format("parquet"), lines.schema)


def save_exceptions(exceptions: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the exception list, even with an empty one, and return the saved data."""
    with CommitLog(exceptions.sparkSession, f"{output_dir}/exceptions").write() as path:
        return write_table(exceptions, path)


def read_saved_exceptions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the most recently saved exception list."""
    commits = CommitLog(spark, f"{output_dir}/exceptions").commits()
    if not commits:
        raise FileNotFoundError(f"No exception list has been saved under {output_dir}")
    return spark.read.parquet(commits[-1].path)


def get_export_log(
    spark: SparkSession, path: str, run_date: date, by: Sequence[str]
) -> PartitionedCommitLog:
    """Return the commit log for one export format and run date, keyed by `by` and group."""
    layout = "by_delivery" if by else "by_group"
    return PartitionedCommitLog(
        spark, f"{path}/{layout}/run_date={run_date}", [*by, "group_name"]
    )


def read_archive(spark: SparkSession, output_dir: str) -> ReportSet:
    """Read the latest committed report for every date and group, with a `run_date` column."""
    return _read_report_set(
        spark, _find_saved_reports(spark, output_dir), {"run_date": "date"}
    )


class GroupReports:
    """Report storage for one run date, where each group is overwritten independently."""

    def __init__(self, spark: SparkSession, output_dir: str, run_date: date):
        self.spark = spark
        self.output_dir = output_dir
        self.run_date = run_date
        self._day = f"{output_dir}/groups/run_date={run_date}"
        self._run_log = CommitLog(spark, f"{output_dir}/run_log/run_date={run_date}")

    def log_of(self, group_name: str) -> CommitLog:
        """Return the commit log for one group's report."""
        return CommitLog(self.spark, f"{self._day}/group_name={path_part(group_name)}")

    def save(
        self, group_name: str, reports: ReportSet, **extra_tables: DataFrame
    ) -> None:
        """Overwrite the group's report, including any `extra_tables` in the same commit.

        Uncommitted output from an interrupted run is ignored rather than resumed.
        """
        commit_log = self.log_of(group_name)
        tables = reports._asdict() | extra_tables
        for uncommitted in commit_log.unfinished():
            log.warning(
                "Disregarding the unfinished output of a stopped run: %s", uncommitted
            )
        write_by_folder = partial(write_lines, partition_by=["folder"])
        with commit_log.write() as path:
            _write_tables(
                tables, path, {"mismatch": write_by_folder, "bill_to": write_by_folder}
            )

    def save_log(self, **tables: DataFrame) -> None:
        """Append one run's tables to the run log for this date."""
        with self._run_log.write(INCREMENTAL_COMMIT) as path:
            _write_tables(tables, path, {})

    def read_last_log(self, name: str) -> DataFrame:
        """Read a table logged by the latest run on this date."""
        return self.spark.read.parquet(
            table_path(self._run_log.commits()[-1].path, name)
        )

    def read_last_extra(self, name: str, columns: dict[str, str]) -> DataFrame:
        """Read an extra table from each group's latest report as of this date, with its `run_date`.

        A group whose latest report was saved without that table contributes no rows.
        """
        saved = _find_saved_reports(self.spark, self.output_dir)
        latest = {}
        for path in sorted(saved.paths):
            date_partition, group_partition, _ = path.split("/")[-3:]
            if date_partition <= f"run_date={self.run_date}":
                latest[group_partition] = path
        paths = [
            p
            for p in latest.values()
            if Folder(self.spark, table_path(p, name)).exists()
        ]
        columns_with_date = {"run_date": "date"} | columns
        return _read_saved_table(
            self.spark, replace(saved, paths=paths), name, columns_with_date
        )

    def read(self, group_names: Sequence[str] | None = None) -> ReportSet:
        """Read the latest committed reports for the given groups, or for all groups by default."""
        saved = Saved.of_logs(self.spark, self._day, "group_name=*")
        if group_names is not None:
            group_partitions = {f"group_name={path_part(name)}" for name in group_names}
            paths = [
                path for path in saved.paths if path.split("/")[-2] in group_partitions
            ]
            saved = replace(saved, paths=paths)
        return _read_report_set(self.spark, saved, {})


class DeliveryReports:
    """Multi-delivery report storage for one run date, overwritten per delivery and group.

    Data is partitioned by group and sorted by delivery. Partitioning by delivery would create at
    least one file per delivery, however small its report.
    """

    UNIT = ["delivery_id", "group_name"]
    RUN_KEY = {"delivery_id": "bigint"}

    def __init__(self, spark: SparkSession, output_dir: str, run_date: date):
        self.spark = spark
        self.output_dir = output_dir
        self.run_date = run_date
        self._log = CommitLog(spark, f"{output_dir}/deliveries/run_date={run_date}")
        self._exceptions = PartitionedCommitLog(
            spark, f"{output_dir}/delivery_exceptions", [*self.RUN_KEY]
        )

    def save_exceptions(
        self, exceptions: DataFrame, deliveries: DataFrame
    ) -> DataFrame:
        """Overwrite these deliveries' exception lists, even with empty ones, and return them."""
        with self._exceptions.write(deliveries) as path:
            return write_table(exceptions, table_path(path, "exceptions"))

    def read_exceptions(self) -> DataFrame:
        """Read each delivery's latest merged exception list, regardless of run date."""
        columns = self.RUN_KEY | dict.fromkeys(EXCEPTION_REPORT.headers, "string")
        return _read_saved_table(
            self.spark, self._exceptions.saved(), "exceptions", columns
        )

    def save(self, reports: ReportSet, events: DataFrame) -> None:
        """Overwrite the reports of only the deliveries and groups present in `reports`."""
        line_writer = partial(
            write_lines, partition_by=["group_name"], by=[*self.RUN_KEY]
        )
        writers = {
            "mismatch": line_writer,
            "bill_to": line_writer,
            "exceptions": self._write_exceptions,
        }
        with self._log.write(INCREMENTAL_COMMIT) as path:
            _write_tables(reports._asdict() | {"log": events}, path, writers)

    def read_last_log(self) -> DataFrame:
        """Read the events of the most recently saved run."""
        events = self._log.saved(only_last=True).table("log")
        return events.scan(
            self.spark.read.format("parquet"), _to_ddl(EVENT_COLUMNS), never_null=[]
        )

    def read_last_run(self) -> ReportSet:
        """Read the reports of the most recently saved run."""
        return _read_report_set(
            self.spark, self._log.saved(only_last=True), self.RUN_KEY
        )

    def read(self) -> ReportSet:
        """Read the report for each delivery and group from the latest run that included it."""
        key_schema = _to_ddl(self.RUN_KEY | {"group_name": "string"})
        summaries = self._log.saved().table("summary")
        history = summaries.scan(
            self.spark.read.format("parquet"), key_schema, run=col("commit")
        )
        latest = history.groupBy(self.UNIT).agg(F.max("run").alias("commit"))
        return _read_report_set(
            self.spark, Saved.of_units(self._log.path, latest), self.RUN_KEY
        )

    def _write_exceptions(self, df: DataFrame, path: str) -> None:
        """Write with range partitioning to split large deliveries and pack small ones together."""
        sorted_df = df.orderBy("group_name", *self.RUN_KEY, "so", "customer")
        sorted_df.write.partitionBy("group_name").parquet(path)


def _write_tables(
    tables: dict[str, DataFrame], path: str, writers: dict[str, Writer]
) -> None:
    """Write each table using its entry in `writers`, defaulting to plain Parquet."""
    writes = [
        partial(writers.get(name, write_table), table, table_path(path, name))
        for name, table in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, *writes)


def _find_saved_reports(spark: SparkSession, output_dir: str) -> Saved:
    return Saved.of_logs(spark, f"{output_dir}/groups", "run_date=*/group_name=*")


def _read_report_set(
    spark: SparkSession, saved: Saved, run_key: dict[str, str]
) -> ReportSet:
    reads = [
        partial(_read_saved_table, spark, saved, name, run_key | TABLE_COLUMNS[name])
        for name in ReportSet._fields
    ]
    return ReportSet(*run_concurrently(spark, *reads))


def _read_saved_table(
    spark: SparkSession, saved: Saved, name: str, columns: dict[str, str]
) -> DataFrame:
    return saved.table(name).scan(spark.read.format("parquet"), _to_ddl(columns))


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
