"""Row-level lineage for analysts: trace each customer with findings to its source files and rows.

::

    <output>/traces/commit=<commit>/table=trace/delivery_id=<id>/folder=<folder>/

The `evidence` column is one of:

- `master`, `master_repeat`: the customer's first row in its folder's master, and each duplicate;
- `BP`, `PY`, `ZY`: a link row of that role for the customer, however its keys are formatted;
- `partner_master`: the master row that the reconciliation used for one of the customer's partners.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tieout.jobs.workbooks import WorkbookRun
from tieout.notices import notices_beside
from tieout.operators.links import has_both_keys
from tieout.operators.manifest import FOLDER_KEY
from tieout.operators.partners import build_partner_lookup
from tieout.operators.skew import SkewedSide, salted_join
from tieout.operators.verdicts import is_finding
from tieout.plans.deliveries import DELIVERY_KEY, Deliveries
from tieout.plans.reconciliation import Reconciliation
from tieout.storage.commits import PartitionedCommitLog, table_path
from tieout.storage.scratch import materialize, scratch_space

CUSTOMER = [*FOLDER_KEY, "customer"]


def trace_findings(check: Reconciliation, deliveries: Deliveries) -> DataFrame:
    """Return one row per flagged customer, `evidence` type and source row.

    Customers with findings come from `check.tallied`, which avoids expanding partner combinations.
    """
    findings = check.tallied.filter(is_finding("verdict"))
    first_row = col("row_ord").alias("first_row")
    flagged_customers = materialize(
        findings.select(*CUSTOMER, "group_name", first_row).distinct()
    )

    def join_flagged_customers(df: DataFrame) -> DataFrame:
        return salted_join(
            [SkewedSide(df, ["sheet_id", "row_ord"]), flagged_customers], CUSTOMER
        )

    master_rows = join_flagged_customers(
        deliveries.master_rows.select(*CUSTOMER, "sheet_id", "row_ord")
    )
    links = materialize(
        join_flagged_customers(deliveries.link_rows.filter(has_both_keys()))
    )
    partners = _partner_rows(links, check, deliveries)
    is_first = col("row_ord") == col("first_row")
    evidence_dfs = [
        _select_evidence(
            master_rows, when(is_first, "master").otherwise("master_repeat"), lit("")
        ),
        _select_evidence(links, col("link_role"), col("partner")),
        _select_evidence(partners, lit("partner_master"), col("partner")),
    ]
    evidence_rows = SkewedSide(
        materialize(reduce(DataFrame.unionByName, evidence_dfs)),
        ["customer", "row_ord"],
    )
    file_names = deliveries.decoded.sheets.select("file_id", "file_name").distinct()
    return salted_join([evidence_rows, file_names], ["file_id"]).select(
        *CUSTOMER, "evidence", "file_id", "row_ord", "file_name", "partner"
    )


def save_trace(run: WorkbookRun, output_dir: str) -> None:
    """Overwrite the trace partitions of the run's deliveries, leaving all others unchanged."""
    spark = run.files.sparkSession
    with scratch_space(spark), notices_beside(output_dir), run.staged(
        output_dir
    ) as staged:
        staged.deliveries.decoded.announce_problems()
        trace = trace_findings(staged.check, staged.deliveries).hint(
            "rebalance", *FOLDER_KEY
        )
        sorted_trace = trace.sortWithinPartitions(
            *CUSTOMER, "evidence", "file_id", "row_ord"
        )
        with _trace_log(spark, output_dir).write(run.files) as path:
            sorted_trace.write.partitionBy(FOLDER_KEY).parquet(
                table_path(path, "trace")
            )


def read_trace(
    spark: SparkSession, output_dir: str, file_id_type: str = "bigint"
) -> DataFrame:
    """Read the latest trace of each delivery. Directory sources have file IDs of type `string`."""
    schema = f"""
        delivery_id bigint, folder string, customer string, evidence string,
        file_id {file_id_type}, row_ord bigint, file_name string, partner string
    """
    saved = _trace_log(spark, output_dir).saved()
    return saved.table("trace").scan(spark.read.format("parquet"), schema)


def _partner_rows(
    links: DataFrame, check: Reconciliation, deliveries: Deliveries
) -> DataFrame:
    """Look up the partner's master row for each distinct customer and partner pair."""
    master_file_ids = deliveries.status.select(
        *FOLDER_KEY, col("master_file_id").alias("sheet_id")
    )
    lookup = build_partner_lookup(check.accounts, DELIVERY_KEY, ["row_ord"])
    partner_records = SkewedSide(lookup, ["customer"], check.accounts)
    join_key = [*DELIVERY_KEY, "group_name", "partner"]
    source_rows = salted_join(
        [partner_records, master_file_ids], FOLDER_KEY
    ).withColumnRenamed("customer", "partner")
    partners = SkewedSide(
        links.select(*join_key, "folder", "customer").distinct(), ["customer"], links
    )
    return salted_join([partners, source_rows.drop("folder")], join_key)


def _select_evidence(df: DataFrame, evidence: Column, partner: Column) -> DataFrame:
    source_columns = [col("sheet_id").alias("file_id"), "row_ord"]
    return df.select(
        *CUSTOMER, evidence.alias("evidence"), *source_columns, partner.alias("partner")
    )


def _trace_log(spark: SparkSession, output_dir: str) -> PartitionedCommitLog:
    return PartitionedCommitLog(spark, f"{output_dir}/traces", DELIVERY_KEY)
