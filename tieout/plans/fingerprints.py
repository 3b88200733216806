"""Fingerprint the inputs of each group's report to detect when it is stale.

Each part is a sum of 64-bit row hashes. The sum is independent of row order and file layout, and
each task computes a partial sum, so a fingerprint needs a scan but no shuffle of the input rows.
"""

from datetime import date
from enum import StrEnum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tieout.groups import OrgGroups
from tieout.operators.exceptions import EXCEPTION_COLUMNS, with_effective_so
from tieout.operators.master import get_current_master
from tieout.rules import MASTER_COLUMNS, Rules
from tieout.sources.tables import ExtractTables
from tieout.storage.scratch import materialize

# Inputs that affect the report lines. The full `exception_list` is only displayed alongside them.
LINE_FINGERPRINT_PARTS = ("members", "rules", "master", "links", "exceptions")
FINGERPRINT_PARTS = (*LINE_FINGERPRINT_PARTS, "exception_list")
FINGERPRINT_COLUMNS = dict.fromkeys(["group_name", *FINGERPRINT_PARTS], "string")


class RefreshAction(StrEnum):
    """The action required to bring a group's report up to date."""

    CHECK = "check"
    CARRY_OVER = "carry_over"
    KEEP = "keep"


def compute_group_fingerprints(
    tables: ExtractTables, folders_df: DataFrame, exceptions_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return one row per group in `folders_df`, with a column for each fingerprint part.

    `folders_df` must include `group_pos` and `load_status`. The `master` part covers only each
    folder's latest file. The `exceptions` part covers only the listed customers of organisations
    referenced in those files, and ignores their comments.
    """
    groups = OrgGroups.from_table(folders_df)
    master_df = get_current_master(groups.restrict(tables.master_rows))
    # Sums can be re-aggregated, so pre-aggregate to normalize each raw `so` value only once.
    raw_so_digests_df = master_df.groupBy("folder", "so").agg(
        _hash_agg("row_ord", *MASTER_COLUMNS)
    )
    grouped_by_org = with_effective_so(raw_so_digests_df).groupBy(
        "folder", "effective_so"
    )
    org_digests_df = materialize(grouped_by_org.agg(F.sum("digest").alias("digest")))
    exception_digests_df = exceptions_df.groupBy(col("so").alias("effective_so")).agg(
        _hash_agg("so", "customer")
    )
    grouped_links = groups.restrict(tables.link_rows).groupBy("folder")
    digests_by_part = {
        "members": folders_df.groupBy("folder").agg(
            _hash_agg("group_pos", "load_status")
        ),
        "master": org_digests_df,
        "links": grouped_links.agg(_hash_agg("link_role", "kunnr", "ktonr")),
        "exceptions": org_digests_df.drop("digest").join(
            exception_digests_df, "effective_so"
        ),
    }
    part_dfs = [
        df.select("folder", "digest", lit(part).alias("part"))
        for part, df in digests_by_part.items()
    ]
    (exception_list_digest,) = exceptions_df.agg(_hash_agg(*EXCEPTION_COLUMNS)).first()
    return (
        reduce(DataFrame.union, part_dfs)
        .join(folders_df, "folder")
        .groupBy("group_name")
        .pivot("part", list(digests_by_part))
        .agg(_hash_agg("folder", "digest"))
        .withColumns(
            {
                "rules": xxhash64(lit(repr(rules))),
                "exception_list": lit(exception_list_digest),
            }
        )
        .select([col(name).cast(dtype) for name, dtype in FINGERPRINT_COLUMNS.items()])
    )


def decide(current_df: DataFrame, recorded_df: DataFrame, run_date: date) -> DataFrame:
    """Return each current group's refresh `action`, baseline date (`basis`) and `changed` parts.

    `recorded_df` has at most one fingerprint per group, with the `run_date` of its report. A group
    with no recorded fingerprint gets the `check` action, a null `basis` and no changed parts.
    """
    baseline_df = recorded_df.select(
        "group_name",
        col("run_date").alias("basis"),
        struct(*FINGERPRINT_PARTS).alias("before"),
    )
    part_differs = {
        part: ~col(part).eqNullSafe(col("before")[part]) for part in FINGERPRINT_PARTS
    }
    names_if_changed = [
        when(isnotnull("basis") & part_differs[part], part)
        for part in FINGERPRINT_PARTS
    ]
    line_inputs_changed = reduce(or_, map(part_differs.get, LINE_FINGERPRINT_PARTS))
    action = (
        when(line_inputs_changed, RefreshAction.CHECK.value)
        .when(
            part_differs["exception_list"] | (col("basis") != run_date),
            RefreshAction.CARRY_OVER.value,
        )
        .otherwise(RefreshAction.KEEP.value)
    )
    changed_parts = array_compact(array(*names_if_changed))
    joined_df = current_df.join(baseline_df, "group_name", "left")
    return joined_df.select(
        "group_name", action.alias("action"), "basis", changed_parts.alias("changed")
    )


def _hash_agg(*columns: str) -> Column:
    """Return an aggregate that sums the row hashes of `columns`.

    Null flags are hashed too: Spark's hash skips nulls, which would hide a value shifting into an
    adjacent column.
    """
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return F.sum(xxhash64(*hash_inputs).cast("decimal(28, 0)")).alias("digest")
