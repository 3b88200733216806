"""Backfill reports for past dates from the files that existed as of each date.

Dates are reconciled together in a single plan. Each master and each link is cleaned once, however
many dates it applies to. A group is reconciled once per period in which its masters are unchanged,
and the effective dates of a result row's links determine the run dates on which the row is valid.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    collect_list,
    date_sub,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sort_array,
    when,
)

from tieout.functions.files import utc_day
from tieout.jobs.reconcile import MAX_CONCURRENT_GROUPS, RunOutcome
from tieout.operators.exceptions import merge_exceptions
from tieout.operators.links import (
    PAIR_COLUMNS,
    has_both_keys,
    keyed_links,
    role_bitmask,
)
from tieout.operators.master import (
    FILE_KEY,
    conform_files,
    summarize_master_files,
    deduplicate_master,
)
from tieout.operators.partners import PARTNER_KEYS
from tieout.operators.skew import SkewedSide, join_summary
from tieout.plans.deliveries import STATUS_LOADED, STATUS_NO_MASTER
from tieout.plans.modes import RunRequest, get_job_folders
from tieout.plans.reconciliation import Reconciliation
from tieout.rules import DEFAULT_RULES, ROLES, Rules
from tieout.session import run_concurrently
from tieout.sinks.reports import GroupReports, ReportSet, save_exceptions
from tieout.sources.tables import ExtractTables
from tieout.storage.scratch import materialize, materialize_concurrently, scratch_space

DATE_KEY = ("run_date",)
PERIOD_KEY = ("first_date", "last_date")
DATES_PER_BATCH = 8


def backfill(
    tables: ExtractTables,
    output_dir: str,
    run_dates: Iterable[date],
    rules: Rules = DEFAULT_RULES,
    dates_at_once: int = DATES_PER_BATCH,
) -> dict[date, RunOutcome]:
    """Write every group's report for each date, overwriting any existing report for that date.

    Each run uses the master and link files modified on or before its date (UTC) and the full
    exception list. Other dates are unaffected, so dates can be rerun or processed in any order.
    `dates_at_once` limits scratch storage, which holds the report lines for every date in a batch.
    """
    spark = tables.spark
    tables.validate(with_groups=True)
    exceptions = save_exceptions(merge_exceptions(tables.exception_rows), output_dir)
    group_names = list(tables.groups.folders_by_group(spark))
    outcomes = {run_date: RunOutcome() for run_date in sorted(set(run_dates))}

    def save_group(reports: ReportSet, run_date: date, name: str) -> None:
        group_reports = reports.of_group(name, run_date=run_date)
        with outcomes[run_date].saving(name):
            GroupReports(spark, output_dir, run_date).save(name, group_reports)

    with scratch_space(spark):
        files, pairs = materialize_concurrently(
            summarize_master_files(tables.groups.restrict(tables.master_rows)),
            _pairs_with_start_dates(tables),
        )
        for dates in batched(outcomes, dates_at_once):
            with scratch_space(spark):
                reports = _reports_as_of(dates, tables, files, pairs, exceptions, rules)
                save_tasks = [
                    partial(save_group, reports, day, name)
                    for day in dates
                    for name in group_names
                ]
                run_concurrently(spark, *save_tasks, at_most=MAX_CONCURRENT_GROUPS)
    return outcomes


def effective_masters(files: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Select each folder's latest master file as of each date, with the `run_dates` it applies to.

    `files` is the output of `summarize_master_files`.
    """
    recency_window = Window.partitionBy("folder", "run_date").orderBy("recency")
    return (
        files.withColumn(
            "run_date", _explode_dates_since(utc_day("modified_at"), dates)
        )
        .withColumn("place", row_number().over(recency_window))
        .filter(col("place") == 1)
        .groupBy(*FILE_KEY, "swapped")
        .agg(sort_array(collect_list("run_date")).alias("run_dates"))
    )


def master_periods(masters: DataFrame) -> DataFrame:
    """Return, per group, the run date ranges over which its `effective_masters` are unchanged."""
    return (
        masters.withColumn("run_date", explode("run_dates"))
        .groupBy("group_name", "run_date")
        .agg(F.max(array_min("run_dates")).alias("first_date"))
        .groupBy("group_name", "first_date")
        .agg(F.max("run_date").alias("last_date"))
    )


def _pairs_with_start_dates(tables: ExtractTables) -> DataFrame:
    """Return the customer-partner pairs in grouped folders, with the start date of each role."""
    valid_links = keyed_links(tables.groups.restrict(tables.link_rows)).filter(
        has_both_keys()
    )
    start_dates = [
        F.min(when(col("link_role") == role, utc_day("modified_at"))).alias(
            f"{key}_since"
        )
        for role, key in zip(ROLES, PARTNER_KEYS)
    ]
    return valid_links.groupBy(*PAIR_COLUMNS).agg(*start_dates)


def _with_blank_partners(pairs: DataFrame, first_date: date) -> DataFrame:
    """Add a blank placeholder partner for roles whose first link is later than `first_date`.

    `pairs` is the output of `_pairs_with_start_dates`. In each role, the placeholder is valid until
    `bp_until`, `py_until` or `zy_until` (exclusive).
    """
    end_dates = [F.min(f"{key}_since").alias(f"{key}_until") for key in PARTNER_KEYS]
    placeholders = (
        pairs.groupBy("folder", "customer")
        .agg(*end_dates)
        .withColumn("partner", lit(""))
    )
    has_late_link = greatest(*(f"{key}_until" for key in PARTNER_KEYS)) > first_date
    return pairs.unionByName(
        materialize(placeholders.filter(has_late_link)), allowMissingColumns=True
    )


def _pairs_by_period(pairs: DataFrame, periods: DataFrame) -> DataFrame:
    """Join pairs to the periods they overlap, with a `roles` bitmask of the overlapping roles.

    Role start and end dates on or before the period start are set to null.
    """
    period_start, period_end = map(col, PERIOD_KEY)
    roles = role_bitmask(
        lambda key: (col(f"{key}_since") <= period_end)
        | (col(f"{key}_until") > period_start)
    )
    date_cols = [
        f"{key}_{suffix}" for key in PARTNER_KEYS for suffix in ("since", "until")
    ]
    return (
        join_summary(
            SkewedSide(pairs, ["customer", "partner"]), periods, ["group_name"]
        )
        .withColumn("roles", roles)
        .filter(col("roles") != 0)
        .withColumns(
            {name: when(col(name) > period_start, col(name)) for name in date_cols}
        )
    )


def _fully_matched_dates(dates: Sequence[date]) -> Column:
    """Return the dates in the row's period on which its partner is valid in every role."""
    valid_from = greatest("first_date", *(f"{key}_since" for key in PARTNER_KEYS))
    valid_to = least(
        "last_date", *(date_sub(f"{key}_until", 1) for key in PARTNER_KEYS)
    )
    return F.filter(
        lit(list(dates)), lambda run_date: run_date.between(valid_from, valid_to)
    )


def _reports_as_of(
    dates: Sequence[date],
    tables: ExtractTables,
    files: DataFrame,
    pairs: DataFrame,
    exceptions: DataFrame,
    rules: Rules,
) -> ReportSet:
    groups = tables.groups
    exploded_dates = explode(lit(list(dates)))
    masters = materialize(effective_masters(files, dates))
    periods = materialize(master_periods(groups.assign(masters)))

    def build_accounts() -> DataFrame:
        conformed = conform_files(
            groups.restrict(tables.master_rows), masters, ["run_dates"]
        )
        records = groups.assign(deduplicate_master(conformed, ["run_dates"]))
        with_periods = join_summary(
            SkewedSide(records, ["customer"]), periods, ["group_name"]
        )
        effective_records = with_periods.filter(
            array_contains("run_dates", col("first_date"))
        )
        return materialize(
            effective_records.drop("run_dates", "row_ord", "source_rows")
        )

    def build_effective_pairs() -> DataFrame:
        grouped_pairs = groups.assign(_with_blank_partners(pairs, min(dates))).drop(
            "group_pos"
        )
        return _pairs_by_period(grouped_pairs, periods)

    extracts = run_concurrently(tables.spark, build_accounts, build_effective_pairs)
    reconciliation = Reconciliation.of_pairs(*extracts, exceptions, PERIOD_KEY, rules)
    materialize_clustered = partial(materialize, cluster_by=[*DATE_KEY, "group_name"])
    lines = reconciliation.reports_for_each(
        *DATE_KEY, _fully_matched_dates(dates), materialize_clustered
    )

    available_masters = masters.select(
        "folder", explode("run_dates").alias("run_date"), "file_name"
    )
    expected_folders = groups.table(tables.spark).withColumn("run_date", exploded_dates)
    has_master = isnotnull("file_name")
    folder_status = expected_folders.join(
        available_masters, ["folder", *DATE_KEY], "left"
    ).withColumns(
        {
            "has_master": has_master,
            "load_status": when(has_master, STATUS_LOADED).otherwise(STATUS_NO_MASTER),
            "group_is_partial": lit(False),
        }
    )
    folders = get_job_folders(RunRequest().decide(folder_status, DATE_KEY))
    reports = ReportSet.of(*lines, exceptions, folders, col("run_date"), DATE_KEY)
    return reports._replace(summary=materialize(reports.summary))


def _explode_dates_since(start_date: Column, dates: Sequence[date]) -> Column:
    return explode(F.filter(lit(list(dates)), lambda run_date: run_date >= start_date))
