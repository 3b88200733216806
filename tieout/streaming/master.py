"""Incrementally maintain one surviving record per customer as master rows arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.operators.master import (
    FILE_KEY,
    RAW_COLUMNS,
    unswap_block_columns,
    conformed_columns,
    summarize_master_files,
    merge_master_files,
    merge_deduplicated_records,
    deduplicate_master,
)
from tieout.operators.skew import SkewedSide, join_summary
from tieout.rules import MASTER_VALUES
from tieout.streaming.base import StreamJob

FILE_SCHEMA = """
    folder string, file_name string, modified_at timestamp,
    file_rows bigint, m_first bigint, m_second bigint, swapped boolean, recency int
"""
RECORD_SCHEMA = f"""
    file_name string, modified_at timestamp, folder string, customer string, row_ord bigint,
    {", ".join(f"{column} string" for column in MASTER_VALUES)}, source_rows bigint
"""
FOLDER_ORDER_COLUMNS = ("file_name", "modified_at")


class MasterSurvivorship(StreamJob):
    """Deduplicate each batch and merge the results into the current files' surviving records.

    Whether a file's block columns are detected as swapped can change up to its last row, so the
    columns are stored as exported and only corrected on read.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._files = self._table("files", FILE_SCHEMA, merge_master_files)
        self._records = self._table("records", RECORD_SCHEMA, self._merge_records)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._files.add(batch_id, summarize_master_files(batch))
        raw_rows = self._of_current_files(batch).withColumn("swapped", lit(False))
        conformed_rows = raw_rows.select(
            *FILE_KEY, "row_ord", *conformed_columns(RAW_COLUMNS)
        )
        self._records.add(
            batch_id, deduplicate_master(conformed_rows, FOLDER_ORDER_COLUMNS)
        )

    def result(self) -> DataFrame:
        records = self._of_current_files(self._records.read())
        corrected_records = records.withColumns(
            unswap_block_columns(col("block1"), col("block2"))
        )
        return corrected_records.drop("swapped", *FOLDER_ORDER_COLUMNS)

    def _merge_records(self, records: DataFrame) -> DataFrame:
        return merge_deduplicated_records(
            self._of_current_files(records), FOLDER_ORDER_COLUMNS
        )

    def _of_current_files(self, rows: DataFrame) -> DataFrame:
        """Filter to rows from current files and add each file's `swapped` flag.

        A superseded file never becomes current again, so its rows are safe to drop.
        """
        current_files = (
            self._files.read().filter(col("recency") == 1).select(*FILE_KEY, "swapped")
        )
        return join_summary(SkewedSide(rows, ["row_ord"]), current_files, FILE_KEY)
