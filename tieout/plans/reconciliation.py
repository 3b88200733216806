"""Reconcile deduplicated master records and distinct links into the mismatch and bill-to reports.

::

    accounts --+-- per-group partner lookup ----------+
               |                                      v
               +-- drop exceptions -- in scope -- join partners -- verdicts --+-- mismatch report
               |                                                              |
               |                                                    self-billed ship-tos
               |                                                              v
               +-- bill-to pool ---------------------- join on folder and tax ID -- bill-to report

The lookup and the pool are built before the exception and scope filters, because an account that is
not checked itself can still be another account's partner or bill-to candidate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull

from tieout.groups import OrgGroups
from tieout.operators.bill_to import (
    Candidates,
    build_bill_to_pool,
    count_candidates_per_tax_id,
    is_self_billed_ship_to,
)
from tieout.operators.exceptions import (
    merge_exceptions,
    with_excepted_flag,
    drop_excepted_customers,
)
from tieout.operators.links import (
    count_per_role,
    distinct_links,
    is_self_link,
    keyed_links,
    explode_pairs_to_links,
)
from tieout.operators.master import get_current_master, deduplicate_master
from tieout.operators.partners import (
    attach_partners_by_range,
    attach_partners,
    attach_self_partners,
    attach_weighted_partners,
    enrich_links,
    build_partner_lookup,
    role_columns,
)
from tieout.operators.ranges import RANGE_ID_COLUMN, Ranges
from tieout.operators.reports import (
    build_bill_to_lines,
    build_mismatch_lines,
    sort_checks_within_ranges,
    build_mismatch_lines_from_sorted,
)
from tieout.operators.scope import filter_in_scope
from tieout.operators.skew import SkewedSide, salted_join
from tieout.operators.verdicts import (
    CHECK_RESULTS,
    combinations,
    is_finding,
    with_verdicts,
)
from tieout.plans.totals import StageMetrics
from tieout.rules import DEFAULT_RULES, ROLES, Rules
from tieout.session import run_concurrently
from tieout.sources.tables import ExtractTables
from tieout.storage.scratch import checkpoint, materialize

# Master columns used by the rules. The rest are only displayed in the reports.
RULE_VALUES = ("so", "name", "tax_id", "cgrp", "block1", "block2")


def build_grouped_accounts(
    master_df: DataFrame, groups: OrgGroups, values: Sequence[str] = RULE_VALUES
) -> DataFrame:
    """Deduplicate the current master of each grouped folder and add the group columns."""
    return groups.assign(
        deduplicate_master(
            get_current_master(groups.restrict(master_df)), values=values
        )
    )


def build_grouped_links(link_rows_df: DataFrame, groups: OrgGroups) -> DataFrame:
    """Return the distinct links of the grouped folders, with their `group_name`."""
    return groups.assign(distinct_links(keyed_links(link_rows_df))).drop("group_pos")


def materialize_clean_extracts(
    tables: ExtractTables,
    values: Sequence[str] = RULE_VALUES,
    groups: OrgGroups | None = None,
    only_links: Column | None = None,
) -> list[DataFrame]:
    """Materialize the output of `build_grouped_accounts` and `build_grouped_links` for reuse."""
    groups = groups or tables.groups

    def materialize_accounts() -> DataFrame:
        return materialize(
            build_grouped_accounts(tables.master_rows, groups, values), ["folder"]
        )

    def materialize_links() -> DataFrame:
        links_df = build_grouped_links(tables.link_rows, groups)
        filtered_df = links_df if only_links is None else links_df.filter(only_links)
        return materialize(filtered_df, ["link_role", "folder"])

    return run_concurrently(tables.spark, materialize_accounts, materialize_links)


@dataclass(frozen=True)
class Reconciliation:
    """The reconciliation stages as DataFrames, covering any number of groups and runs at once.

    `accounts` holds deduplicated master records and `links` distinct links, both with their group.
    `exceptions` is the merged exception list. `by` lists the key columns of independent runs.
    `pairs` and `ranges` are set by `of_pairs`.
    """

    accounts: DataFrame
    links: DataFrame
    exceptions: DataFrame
    by: tuple[str, ...] = ()
    rules: Rules = DEFAULT_RULES
    pairs: DataFrame | None = None
    ranges: Ranges | None = None

    @classmethod
    def of(
        cls,
        tables: ExtractTables,
        values: Sequence[str] = RULE_VALUES,
        rules: Rules = DEFAULT_RULES,
    ) -> "Reconciliation":
        """Build a reconciliation of all configured groups, with the master columns in `values`."""
        tables.validate(with_groups=True)
        exceptions_df = merge_exceptions(tables.exception_rows)
        return cls(
            *materialize_clean_extracts(tables, values), exceptions_df, rules=rules
        )

    @classmethod
    def of_pairs(
        cls,
        accounts_df: DataFrame,
        pairs_df: DataFrame,
        exceptions_df: DataFrame,
        by: tuple[str, ...] = (),
        rules: Rules = DEFAULT_RULES,
    ) -> "Reconciliation":
        """Build a reconciliation from materialized accounts and customer-partner pairs.

        Each pair lists all of the partner's `roles`. For the reports, customers are joined to their
        partners in range partitions that follow the report's sort order, so the checked rows are
        numbered in place and never shuffled.
        """
        ranges = Ranges.of(accounts_df, ["group_name", "folder", "customer"])
        return cls(
            accounts_df,
            explode_pairs_to_links(pairs_df),
            exceptions_df,
            by,
            rules,
            pairs_df,
            ranges,
        )

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, values: Sequence[str] = RULE_VALUES
    ) -> "Reconciliation":
        """Build a reconciliation from the extract tables in `data_dir`, using the default rules."""
        return cls.of(ExtractTables(spark, data_dir), values)

    @classmethod
    def for_ship_tos(
        cls, tables: ExtractTables, values: Sequence[str] = RULE_VALUES
    ) -> "Reconciliation":
        """Like `of`, but keep only the self-links `ship_tos` needs. Its findings are not valid."""
        tables.validate(with_groups=True)
        exceptions_df = merge_exceptions(tables.exception_rows)
        return cls(
            *materialize_clean_extracts(tables, values, only_links=is_self_link()),
            exceptions_df
        )

    @classmethod
    def for_one_pass(
        cls, tables: ExtractTables, values: Sequence[str] = RULE_VALUES
    ) -> "Reconciliation":
        """Like `of`, but skip materialization, for queries that read each input only once."""
        tables.validate(with_groups=True)
        return cls(
            build_grouped_accounts(tables.master_rows, tables.groups, values),
            build_grouped_links(tables.link_rows, tables.groups),
            merge_exceptions(tables.exception_rows),
        )

    @property
    def folder_key(self) -> list[str]:
        return ["folder", *self.by]

    @property
    def account_key(self) -> list[str]:
        return ["customer", *self.folder_key]

    @cached_property
    def lookup(self) -> DataFrame:
        """The lookup table that resolves a partner's customer number to a master record."""
        return build_partner_lookup(self.accounts, self.by)

    @cached_property
    def enriched_links(self) -> DataFrame:
        """All links, enriched with the partner's master columns."""
        return enrich_links(self.links, self.lookup, self.by)

    @cached_property
    def link_counts(self) -> DataFrame:
        """The partner count per role for each customer that has links."""
        return self.links.groupBy(self.account_key).agg(*count_per_role("count"))

    @cached_property
    def unexcepted(self) -> DataFrame:
        """The accounts that are not on the exception list."""
        return drop_excepted_customers(self.accounts, self.exceptions, self.by)

    @cached_property
    def customers(self) -> DataFrame:
        """The accounts to check: in scope and not on the exception list."""
        return filter_in_scope(self.unexcepted, self.rules)

    def attach(
        self, customers_df: DataFrame, described: Sequence[str] = ROLES
    ) -> DataFrame:
        """Join the given accounts to their partners, returning one row per partner combination."""
        if RANGE_ID_COLUMN in customers_df.columns:
            return attach_partners_by_range(
                customers_df, self.pairs, self.lookup, self.by, self.ranges
            )
        return attach_partners(
            customers_df, self.links, self.lookup, self.by, described
        )

    def check(
        self, customers_df: DataFrame, described: Sequence[str] = ("BP",)
    ) -> DataFrame:
        """Compute verdicts for the given accounts. The rules need only the BP's master columns."""
        return with_verdicts(self.attach(customers_df, described))

    def tally(self, customers_df: DataFrame, smallest: bool = False) -> DataFrame:
        """Like `check`, but return representative rows weighted by `combinations`, for counting."""
        return with_verdicts(
            attach_weighted_partners(
                customers_df, self.links, self.lookup, self.by, smallest
            )
        )

    def with_links_of(self, subset_df: DataFrame) -> "Reconciliation":
        """Return a copy with only the links of a small, materialized subset of the accounts."""
        subset_links_df = salted_join(
            [SkewedSide(self.links, ["partner"]), subset_df],
            self.account_key,
            "left_semi",
        )
        return replace(
            self, links=materialize(subset_links_df), pairs=None, ranges=None
        )

    @cached_property
    def tallied(self) -> DataFrame:
        """The result of `tally` for all checked customers."""
        return self.tally(self.customers)

    @cached_property
    def checks(self) -> DataFrame:
        """One verdict per checked customer and partner combination."""
        return self.check(self.customers)

    @cached_property
    def findings(self) -> DataFrame:
        """The checked rows that require a correction."""
        return self.checks.filter(is_finding("verdict"))

    @cached_property
    def ship_tos(self) -> DataFrame:
        """The self-billed ship-to accounts that have no findings."""
        checks_df = with_verdicts(
            attach_self_partners(self.customers, self.links, self.lookup, self.by)
        )
        return checks_df.filter(is_self_billed_ship_to()).select(self.accounts.columns)

    @cached_property
    def pool(self) -> DataFrame:
        """All bill-to accounts, including excepted and out-of-scope ones."""
        return build_bill_to_pool(self.accounts, self.rules)

    @cached_property
    def tax_id_counts(self) -> DataFrame:
        """Bill-to report row counts per folder and tax ID, computed without building the pairs."""
        return count_candidates_per_tax_id(self.ship_tos, self.pool, self.by)

    def findings_per_folder(self) -> DataFrame:
        """Count each folder's mismatch report lines without building the report."""
        finding_count = combinations(is_finding("verdict")).alias("findings")
        return self.tallied.groupBy(self.folder_key).agg(finding_count)

    def candidates_per_folder(self) -> DataFrame:
        """Count each folder's bill-to report lines without building the report."""
        candidate_count = F.sum("report_rows").alias("candidates")
        return self.tax_id_counts.groupBy(self.folder_key).agg(candidate_count)

    def mismatch_report(self) -> DataFrame:
        """Build the numbered mismatch report lines. `accounts` must include all master columns."""
        return build_mismatch_lines(
            self._described_checks(is_finding("verdict")), self.by
        )

    def bill_to_report(self) -> DataFrame:
        """Build the numbered bill-to report lines. `accounts` must include all master columns."""
        candidates = Candidates.of(self.pool, self.accounts, self.by)
        return build_bill_to_lines(candidates.match(self.ship_tos), self.by)

    def reports(
        self,
        persist_fn: Callable[[DataFrame], DataFrame] | None = None,
        totals: StageMetrics | None = None,
    ) -> list[DataFrame]:
        """Build both reports in one pass over the customers, using `persist_fn` or checkpoints.

        The same pass records the row count after each stage in `totals`.
        """
        return self._reports(persist_fn, totals)

    def reports_for_each(
        self, run: str, run_ids: Column, persist_fn: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        """Like `reports`, for multiple runs that share their accounts and are checked together.

        `run_ids` is an array of the runs that a checked row applies to. It is exploded into the
        output column named by `run`.
        """
        return self._reports(persist_fn, run=run, more=[run_ids.alias(run)])

    def _reports(
        self,
        persist_fn: Callable[[DataFrame], DataFrame] | None,
        totals: StageMetrics | None = None,
        run: str | None = None,
        more: Sequence[Column] = (),
    ) -> list[DataFrame]:
        spark = self.accounts.sparkSession
        run_cols = [run] if run else []
        by = run_cols or self.by

        def explode_runs(df: DataFrame) -> DataFrame:
            return df.withColumn(run, explode(run)) if run else df

        def materialize_reported_checks() -> DataFrame:
            is_reported = is_finding("verdict") | is_self_billed_ship_to()
            reported_df = self._shown(
                self._counted_checks(totals).filter(is_reported), more
            )
            if RANGE_ID_COLUMN in reported_df.columns:
                return materialize(
                    sort_checks_within_ranges(explode_runs(reported_df), by)
                )
            return checkpoint(reported_df)

        checks_df, candidates = run_concurrently(
            spark,
            materialize_reported_checks,
            partial(Candidates.of, self.pool, self.accounts, self.by),
        )
        is_range_partitioned = RANGE_ID_COLUMN in checks_df.columns

        def build_mismatch_report() -> DataFrame:
            findings_df = checks_df.filter(is_finding("verdict"))
            if is_range_partitioned and persist_fn:
                return build_mismatch_lines_from_sorted(findings_df, by)
            lines_df = build_mismatch_lines(findings_df, by, for_each=run)
            return persist_fn(lines_df) if persist_fn else lines_df

        def build_bill_to_report() -> DataFrame:
            ship_tos_df = checks_df.filter(is_self_billed_ship_to()).select(
                *self._shown_values, *run_cols
            )
            matches = candidates.match(
                ship_tos_df if is_range_partitioned else explode_runs(ship_tos_df),
                run_cols,
            )
            return (persist_fn or checkpoint)(build_bill_to_lines(matches, by))

        return run_concurrently(spark, build_mismatch_report, build_bill_to_report)

    @cached_property
    def _shown_values(self) -> list[str]:
        return self.accounts.drop("row_ord", "source_rows", "group_pos").columns

    def _shown(self, checks_df: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
        partner_cols = [column for role in ROLES for column in role_columns(role)]
        range_cols = [RANGE_ID_COLUMN] if RANGE_ID_COLUMN in checks_df.columns else []
        return checks_df.select(
            *self._shown_values, *partner_cols, *CHECK_RESULTS, *range_cols, *more
        )

    def _described_checks(self, condition: Column) -> DataFrame:
        """Return the checked rows matching `condition`, with partner columns for all roles.

        The result is checkpointed because sorting samples its input and would run the joins twice.
        """
        return checkpoint(
            self._shown(self.check(self.customers, ROLES).filter(condition))
        )

    def _counted_checks(self, totals: StageMetrics | None) -> DataFrame:
        observe = totals.counting if totals else lambda df, **_: df
        n_rows = count("*")
        n_findings = count_if(is_finding("verdict"))
        accounts_df = observe(
            self.accounts, raw_rows=F.sum("source_rows"), after_dedup=n_rows
        )
        if self.ranges is None:
            unexcepted_df = drop_excepted_customers(
                accounts_df, self.exceptions, self.by
            )
            customers_df = filter_in_scope(
                observe(unexcepted_df, after_exceptions=n_rows), self.rules
            )
        else:
            flagged_df = with_excepted_flag(accounts_df, self.exceptions, self.by)
            flagged_df = observe(
                flagged_df, after_exceptions=count_if(~col("is_excepted"))
            )
            customers_df = self._dealt_customers(flagged_df.filter("is_excepted"))
        return observe(
            self.check(customers_df, ROLES), after_scope=n_rows, findings=n_findings
        )

    def _dealt_customers(self, excepted_df: DataFrame) -> DataFrame:
        """Return `customers`, partitioned by range.

        Excepted accounts are dropped after partitioning, so an exception list that is too large to
        broadcast costs an extra shuffle of only the account keys rather than the full rows.
        """
        keys_df = materialize(
            excepted_df.select(*self.account_key, "group_name", "is_excepted")
        )
        in_scope_df, keys_df = map(
            self.ranges.deal, (filter_in_scope(self.accounts, self.rules), keys_df)
        )
        flagged_df = in_scope_df.join(
            keys_df.drop("group_name"), [*self.account_key, RANGE_ID_COLUMN], "left"
        )
        return flagged_df.filter(isnull("is_excepted")).drop("is_excepted")
