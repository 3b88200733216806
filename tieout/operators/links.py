"""Normalize and deduplicate raw link rows into customer-to-partner links."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tieout.functions.identifiers import customer_key
from tieout.operators.computed import with_columns_evaluated_once
from tieout.operators.skew import repartition_if_few_splits
from tieout.rules import ROLES

LINK_COLUMNS = ("folder", "link_role", "customer", "partner")
PAIR_COLUMNS = ("folder", "customer", "partner")
ROLE_BITS = {role: 2**index for index, role in enumerate(ROLES)}


def keyed_links(link_rows: DataFrame) -> DataFrame:
    """Filter raw rows to known roles and derive `customer` and `partner` keys (possibly blank)."""
    known_role_rows = repartition_if_few_splits(
        link_rows.filter(col("link_role").isin(*ROLES)), ["kunnr", "ktonr"]
    )
    links = with_columns_evaluated_once(
        known_role_rows, customer=customer_key("kunnr"), partner=customer_key("ktonr")
    )
    return links.drop("kunnr", "ktonr")


def has_both_keys() -> Column:
    """Return whether a link's customer and partner keys are both non-blank."""
    return (col("customer") != "") & (col("partner") != "")


def is_self_link() -> Column:
    """Return whether a link's customer and partner are the same."""
    return col("customer") == col("partner")


def role_bitmask(predicate: Callable[[str], Column]) -> Column:
    """Build a pair's `roles` bitmask from the roles whose column prefix satisfies `predicate`."""
    return sum(
        when(predicate(role.lower()), bit).otherwise(0)
        for role, bit in ROLE_BITS.items()
    )


def has_role(role: str) -> Column:
    """Return whether `role` is set in a customer-partner pair's `roles` bitmask."""
    return col("roles").bitwiseAND(ROLE_BITS[role]) != 0


def explode_pairs_to_links(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one link per role set in its `roles` bitmask."""
    role_names = array_compact(array(*(when(has_role(role), role) for role in ROLES)))
    return pairs.withColumn("link_role", explode(role_names)).drop("roles")


def blank_invalid_keys(links: DataFrame) -> DataFrame:
    """Blank both keys when either is missing, so invalid rows aggregate into a single group."""
    is_valid = has_both_keys()
    key_columns = {
        key: when(is_valid, col(key)).otherwise("") for key in ("customer", "partner")
    }
    return links.withColumns(key_columns)


def distinct_links(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the valid links, deduplicated across source files and raw key formats."""
    return links.filter(has_both_keys()).select(*by, *LINK_COLUMNS).distinct()


def count_links(links: DataFrame) -> DataFrame:
    """Count `occurrences` per link, grouping invalid rows as one blank link per folder and role."""
    return _explode_counted_pairs(count_pairs(links))


def count_pairs(links: DataFrame) -> DataFrame:
    """Like `count_links`, but with one row per customer-partner pair and a count column per role."""
    return (
        blank_invalid_keys(links)
        .groupBy(*PAIR_COLUMNS)
        .agg(*count_per_role("occurrences"))
    )


def split_counted_pairs(pair_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `count_pairs` into valid pairs with `roles`, and `rows_dropped` per folder and role."""
    is_valid = col("customer") != ""
    roles = role_bitmask(lambda prefix: col(f"{prefix}_occurrences") > 0)
    _, dropped_counts = split_counted_links(_explode_counted_pairs(pair_counts))
    return (
        pair_counts.filter(is_valid).select(*PAIR_COLUMNS, roles.alias("roles")),
        dropped_counts,
    )


def _explode_counted_pairs(pairs: DataFrame) -> DataFrame:
    return unpivot_by_role(pairs, "occurrences").filter(col("occurrences") > 0)


def unpivot_by_role(pairs: DataFrame, name: str) -> DataFrame:
    """Unpivot `bp_<name>`, `py_<name>` and `zy_<name>` into `name`, one row per pair and role."""
    role_structs = [
        struct(lit(role).alias("link_role"), col(f"{role.lower()}_{name}").alias(name))
        for role in ROLES
    ]
    return pairs.select(*PAIR_COLUMNS, inline(array(*role_structs))).select(
        *LINK_COLUMNS, name
    )


def split_counted_links(link_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `count_links` into distinct valid links, and `rows_dropped` per folder and role."""
    is_valid = col("customer") != ""
    dropped_counts = link_counts.filter(~is_valid).withColumnRenamed(
        "occurrences", "rows_dropped"
    )
    return link_counts.filter(is_valid).drop("occurrences"), dropped_counts.drop(
        "customer", "partner"
    )


def link_rejects(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows read and the rows dropped for a missing key, per folder and role."""
    return links.groupBy(*by, "folder", "link_role").agg(
        count("*").alias("rows_read"), count_if(~has_both_keys()).alias("rows_dropped")
    )


def count_per_role(suffix: str) -> list[Column]:
    """Return per-role count aggregates named `bp_<suffix>`, `py_<suffix>` and `zy_<suffix>`."""
    return [
        count_if(col("link_role") == role).alias(f"{role.lower()}_{suffix}")
        for role in ROLES
    ]
