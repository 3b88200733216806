"""Reconcile a directory of delimited text extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, col, explode, when

from tieout.functions.text import report_text, stripped
from tieout.groups import OrgGroups
from tieout.jobs.reconcile import reconcile_available
from tieout.notices import notices_beside
from tieout.operators.computed import apply_column_transforms
from tieout.operators.master import get_first_row_positions
from tieout.operators.reports import MISMATCH_REPORT
from tieout.operators.skew import SkewedSide, salted_join
from tieout.plans.text_extracts import read_text_extracts
from tieout.session import run_concurrently
from tieout.sinks.reports import GroupReports
from tieout.sources.delimited import Dialect
from tieout.storage.scratch import materialize, materialize_result


def run_text_with_lineage(
    spark: SparkSession,
    directory: str,
    groups: OrgGroups,
    output_dir: str,
    run_date: date,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Reconcile and save all groups, and return the saved report lines with row-level lineage.

    Each line includes its customer's `name` and `tax_id`, plus `source_row`: the 1-based position
    of that customer's first row among the data rows of its master file.
    """
    reports = GroupReports(spark, output_dir, run_date)

    def reconcile_with_lineage() -> DataFrame:
        tables = read_text_extracts(spark, directory, groups, dialect)
        outcome, row_positions = run_concurrently(
            spark,
            lambda: reconcile_available(tables, reports),
            lambda: materialize(
                _key_by_reported_customer(get_first_row_positions(tables.master_rows))
            ),
        )
        lines = reports.read(outcome.saved).lines("name", "tax_id")
        joined = salted_join(
            [SkewedSide(lines, ["line_no"]), row_positions], ["folder", "customer"]
        )
        is_normalized = col("sheet") == MISMATCH_REPORT.name
        source_row = when(is_normalized, coalesce("exact_row", "tidied_row"))
        source_row = source_row.otherwise(coalesce("exact_row", "untidy_row"))
        return joined.select(*lines.columns, source_row.alias("source_row"))

    with notices_beside(output_dir):
        return materialize_result(spark, reconcile_with_lineage)


def _key_by_reported_customer(row_positions: DataFrame) -> DataFrame:
    """Key row positions by raw and normalized customer number (the mismatch report normalizes it).

    A number unchanged by normalization gets an `exact_row`, which takes precedence if keys collide.
    Any other gets an `untidy_row` under its raw key and a `tidied_row` under its normalized key.
    """
    raw_key = col("customer")
    normalized_key = col("tidied")
    report_key = col("shown")
    conditions = {
        "exact_row": raw_key == normalized_key,
        "untidy_row": report_key != normalized_key,
        "tidied_row": report_key != raw_key,
    }
    first_row_aggs = [
        F.min(when(cond, col("source_row"))).alias(name)
        for name, cond in conditions.items()
    ]
    return (
        apply_column_transforms(
            row_positions.withColumn("tidied", raw_key),
            ["tidied"],
            stripped,
            report_text,
        )
        .withColumn("shown", explode(array_distinct(array(raw_key, normalized_key))))
        .groupBy("folder", report_key.alias("customer"))
        .agg(*first_row_aggs)
    )
