"""Audit and decode extract files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, size

from tieout.functions.files import utc_day
from tieout.groups import OrgGroups
from tieout.operators.audit import AUDIT_OK, with_audit_result
from tieout.operators.manifest import select_extract_files
from tieout.session import run_concurrently
from tieout.sources.directory import repartition_files
from tieout.sources.workbooks import (
    decode_files,
    is_leading_record,
    is_readable,
    filter_readable,
)
from tieout.streaming.base import StreamJob

_FILE_COLUMNS_DDL = "file_id bigint, delivery_id bigint, folder string, file_name string, modified_at timestamp"
RECORD_SCHEMA = f"""
    {_FILE_COLUMNS_DDL}, kinds array<string>, size_bytes bigint, audit_result string, file_format string,
    row_ord bigint, cells array<string>, data_rows bigint, error string
"""
QUARANTINE_SCHEMA = (
    f"{_FILE_COLUMNS_DDL}, file_format string, error string, file_bytes binary"
)

METRIC_KEY = ("intake_day", "folder", "kind")
METRIC_COLUMNS = (
    "file_count",
    "total_bytes",
    "failed_audit",
    "unreadable",
    "data_rows",
)
METRIC_SCHEMA = "intake_day date, folder string, kind string, " + ", ".join(
    f"{metric} bigint" for metric in METRIC_COLUMNS
)


class WorkbookIngest(StreamJob):
    """Store each file's rows once, quarantine unreadable files, and maintain daily metrics."""

    def __init__(self, spark: SparkSession, output_dir: str, groups: OrgGroups):
        super().__init__(spark, output_dir)
        self._groups = groups
        self._records = self._table("rows", RECORD_SCHEMA)
        self._set_aside = self._table("set_aside", QUARANTINE_SCHEMA)
        self._figures = self._table("figures", METRIC_SCHEMA, _sum_metrics)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        extracts = select_extract_files(batch, self._groups)
        self._records.add(
            batch_id, decode_files(with_audit_result(repartition_files(extracts)))
        )

        files = self._records.added_by(batch_id).filter(is_leading_record())
        unreadable_files = files.filter(~is_readable()).select(
            "file_id", "file_format", "error"
        )
        run_concurrently(
            self.spark,
            partial(
                self._set_aside.add, batch_id, batch.join(unreadable_files, "file_id")
            ),
            partial(
                self._figures.add, batch_id, _sum_metrics(_compute_file_metrics(files))
            ),
        )

    def result(self) -> DataFrame:
        return self._figures.read()

    def decoded_rows(self) -> DataFrame:
        """Return the rows of all readable files ingested so far, including headers."""
        rows = filter_readable(self._records.read()).filter(size("cells") > 0)
        return rows.select("file_id", "row_ord", "cells")

    def set_aside(self) -> DataFrame:
        """Return the files quarantined as unreadable, with their detected format and raw bytes."""
        return self._set_aside.read()


def _compute_file_metrics(files: DataFrame) -> DataFrame:
    return files.select(
        utc_day("modified_at").alias("intake_day"),
        "folder",
        explode("kinds").alias("kind"),
        lit(1).alias("file_count"),
        col("size_bytes").alias("total_bytes"),
        (col("audit_result") != AUDIT_OK).cast("int").alias("failed_audit"),
        (~is_readable()).cast("int").alias("unreadable"),
        "data_rows",
    )


def _sum_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*METRIC_KEY).agg(
        *(F.sum(metric).alias(metric) for metric in METRIC_COLUMNS)
    )
