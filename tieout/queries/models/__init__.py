"""Queries that train models on the extracts. Each saves and logs its holdout metrics."""

from pyspark.sql import DataFrame, SparkSession

from tieout.learning.accounts import (
    score_bill_to_likelihood,
    score_exception_likelihood,
)
from tieout.learning.columns import suggest_fields
from tieout.operators.layouts import detect_sheet_layouts
from tieout.operators.links import distinct_links, keyed_links
from tieout.operators.master import get_current_master, deduplicate_master
from tieout.plans.reconciliation import Reconciliation
from tieout.rules import MASTER_VALUES
from tieout.sources.tables import ExtractTables, read_table
from tieout.storage.scratch import materialize_concurrently


def learn_exception_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each customer is to get an exception, to prioritize findings for review."""
    return score_exception_likelihood(
        Reconciliation.read(spark, data_dir, MASTER_VALUES)
    )


def learn_bill_to_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each account is to be a bill-to, to detect missing or incorrect markers."""
    tables = ExtractTables(spark, data_dir)
    records, links = materialize_concurrently(
        deduplicate_master(get_current_master(tables.master_rows)),
        distinct_links(keyed_links(tables.link_rows)),
    )
    return score_bill_to_likelihood(records, links)


def learn_column_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which field each master sheet column contains, using only its values."""
    layouts = detect_sheet_layouts(read_table(spark, data_dir, "sheet_headers"))
    return suggest_fields(read_table(spark, data_dir, "sheet_rows"), layouts)
