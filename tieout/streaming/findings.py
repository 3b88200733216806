"""Incrementally update the open findings as partner links arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from tieout.operators.exceptions import merge_exceptions
from tieout.operators.skew import SkewedSide, salted_join, join_summary
from tieout.operators.verdicts import CHECK_KEY, is_finding
from tieout.plans.reconciliation import (
    Reconciliation,
    build_grouped_accounts,
    build_grouped_links,
)
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sources.tables import ExtractTables
from tieout.storage.scratch import materialize, materialize_concurrently
from tieout.streaming.base import StreamJob

LINK_SCHEMA = """
    folder string, link_role string, customer string, partner string, group_name string,
    batch_id bigint
"""
VERDICT_SCHEMA = """
    group_name string, folder string, customer string, bp string, py string, zy string,
    verdict string, batch_id bigint
"""
VERDICT_COLUMNS = ["group_name", *CHECK_KEY, "verdict"]
CUSTOMER_KEY = ["customer", "folder"]


class OpenFindings(StreamJob):
    """Rechecks the customers that receive links in a batch. Master data and exceptions are static.

    A customer's rows from a later batch supersede all of its earlier rows, which is how findings
    are retracted. The first batch checks every customer, to cover those that never receive a link.
    """

    def __init__(
        self, tables: ExtractTables, output_dir: str, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(tables.spark, output_dir)
        self._groups = tables.groups
        self._rules = rules
        self._accounts, self._exceptions = materialize_concurrently(
            build_grouped_accounts(tables.master_rows, tables.groups),
            merge_exceptions(tables.exception_rows),
        )
        self._links = self._table(
            "links", LINK_SCHEMA, _deduplicate_links, ["folder", "customer"]
        )
        self._verdicts = self._table("verdicts", VERDICT_SCHEMA, _get_latest_verdicts)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("bigint").alias("batch_id")
        self._links.add(
            batch_id,
            build_grouped_links(batch_df, self._groups).select("*", batch_id_col),
        )

        links = self._links.unmerged()
        checks_df = (
            self._check_all(links)
            if batch_id == 0
            else self._check_touched(links, batch_id)
        )
        self._verdicts.add(batch_id, checks_df.select(*VERDICT_COLUMNS, batch_id_col))

    def result(self) -> DataFrame:
        if self._verdicts.is_empty():
            verdicts = self._check_all(self._links.read())
        else:
            verdicts = self._verdicts.read()
        return verdicts.filter(is_finding("verdict")).select(VERDICT_COLUMNS)

    def _check_all(self, links: DataFrame) -> DataFrame:
        return Reconciliation(
            self._accounts, links, self._exceptions, rules=self._rules
        ).checks

    def _check_touched(self, links: DataFrame, batch_id: int) -> DataFrame:
        """Recheck only the customers affected by this batch.

        The large tables are filtered first, so a batch reads only the links of its own folders.
        """
        affected_keys_df = (
            links.filter(col("batch_id") == batch_id).select(CUSTOMER_KEY).distinct()
        )
        matched_links_df = join_summary(
            SkewedSide(links, ["partner"]), affected_keys_df, CUSTOMER_KEY
        )
        deduped_links_df = materialize(_deduplicate_links(matched_links_df))
        account_id_col = explode(array("customer", "partner")).alias("customer")
        account_ids_df = materialize(deduped_links_df.select(account_id_col).distinct())
        accounts_df, exceptions_df = materialize_concurrently(
            self._accounts.join(account_ids_df, "customer", "left_semi"),
            self._exceptions.join(account_ids_df, "customer", "left_semi"),
        )
        reconciliation = Reconciliation(
            accounts_df, deduped_links_df, exceptions_df, rules=self._rules
        )
        return reconciliation.check(
            reconciliation.customers.join(affected_keys_df, CUSTOMER_KEY, "left_semi")
        )


def _deduplicate_links(links: DataFrame) -> DataFrame:
    key_columns = [name for name in links.columns if name != "batch_id"]
    return links.groupBy(key_columns).agg(F.min("batch_id").alias("batch_id"))


def _get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    latest_batch_df = verdicts.groupBy(CUSTOMER_KEY).agg(
        F.max("batch_id").alias("batch_id")
    )
    skewed_side = SkewedSide(verdicts, ["bp", "py", "zy"])
    return salted_join(
        [skewed_side, latest_batch_df], latest_batch_df.columns, "left_semi"
    ).select(verdicts.columns)
