"""Join customers to their partners and the partners' master data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from tieout.functions.text import or_blank, partner_text, stripped
from tieout.operators.computed import (
    apply_column_transforms,
    with_columns_evaluated_once,
)
from tieout.operators.links import ROLE_BITS, count_per_role, has_role, is_self_link
from tieout.operators.master import filter_with_customer_number
from tieout.operators.ranges import RANGE_ID_COLUMN, Ranges
from tieout.operators.skew import HotKeys, SkewedSide, salted_join
from tieout.rules import ROLES
from tieout.session import run_concurrently

# Master data columns reported for each partner.
PARTNER_VALUES = ("name", "tax_id", "block1", "block2")
PARTNER_KEYS = tuple(role.lower() for role in ROLES)


def role_columns(role: str) -> list[str]:
    """Return the partner column names for a role, such as `bp`, `bp_name`, ..."""
    prefix = role.lower()
    return [prefix, *(f"{prefix}_{value}" for value in PARTNER_VALUES)]


def build_partner_lookup(
    accounts: DataFrame, by: Sequence[str] = (), values: Sequence[str] = PARTNER_VALUES
) -> DataFrame:
    """Return one record per group and customer number, from the earliest folder containing it.

    `accounts` holds deduplicated master records with their `group_name` and `group_pos`.
    """
    earliest_record = F.min(struct("group_pos", "folder", *values)).alias("record")
    return (
        filter_with_customer_number(accounts)
        .groupBy("customer", "group_name", *by)
        .agg(earliest_record)
        .select(*by, "group_name", "customer", "record.*")
        .drop("group_pos")
    )


def with_partner_values(
    left: DataFrame | SkewedSide,
    partner_col: str,
    master_df: DataFrame,
    extra_keys: Sequence[str],
) -> DataFrame:
    """Left-join master records on the customer number in `partner_col` and on `extra_keys`.

    Adds the `PARTNER_VALUES` (blank if unmatched), `found` and `folder`, all prefixed with the
    name of the partner column.
    """
    value_cols = [f"{partner_col}_{value}" for value in PARTNER_VALUES]
    partner_df = (
        apply_column_transforms(master_df, PARTNER_VALUES, stripped, partner_text)
        .select(*extra_keys, "customer", "folder", *PARTNER_VALUES)
        .toDF(*extra_keys, partner_col, f"{partner_col}_folder", *value_cols)
    )
    joined_df = salted_join([left, partner_df], [partner_col, *extra_keys], "left")
    is_found = isnotnull(f"{partner_col}_folder")
    return apply_column_transforms(
        joined_df.withColumn(f"{partner_col}_found", is_found), value_cols, or_blank
    )


def enrich_links(
    links: DataFrame, lookup: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add partner values from `build_partner_lookup` to links, which must have a `group_name`.

    The join is salted because a retail chain's head office is the partner in a large share of links.
    """
    return with_partner_values(
        SkewedSide(links, ["customer"]), "partner", lookup, ["group_name", *by]
    )


def attach_partners(
    customers: DataFrame,
    links: DataFrame,
    lookup: DataFrame,
    by: Sequence[str] = (),
    enriched_roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Return one row per customer and combination of its BP, PY and ZY partners.

    A role without a link counts as one blank partner. Roles in `enriched_roles` get the columns of
    `enrich_links` under their own prefix; the others get only the partner key, which saves a join.
    """
    customer_keys = ["customer", "folder", *by]
    links_by_role = [links.filter(col("link_role") == role) for role in ROLES]
    hot_keys, enriched_df = run_concurrently(
        links.sparkSession,
        partial(HotKeys.find, links_by_role, customer_keys),
        partial(_enriched_pairs, links, lookup, by, enriched_roles),
    )
    if len(enriched_roles) > 1 and hot_keys.slices is None:
        # Filter by role only after the shuffle, so that all role joins reuse the same exchange.
        enriched_df = with_columns_evaluated_once(
            enriched_df.repartition(*customer_keys), roles=col("roles")
        )

    sides = [
        _build_role_join_side(
            role,
            (
                enriched_df.filter(has_role(role))
                if role in enriched_roles
                else role_links
            ),
            customer_keys,
        )
        for role, role_links in zip(ROLES, links_by_role)
    ]
    return _fill_partner_nulls(
        hot_keys.join([customers, *sides], "left"), enriched_roles
    )


def attach_partners_by_range(
    customers: DataFrame,
    pairs: DataFrame,
    lookup: DataFrame,
    by: Sequence[str],
    ranges: Ranges,
) -> DataFrame:
    """Like `attach_partners` with all roles enriched, from `pairs` that have a `roles` bitmask.

    `customers` must already be partitioned by `ranges`. The result keeps that partitioning and
    `RANGE_ID_COLUMN`, unless a customer has too many combinations for one task. In that case the
    join is salted instead and the column is dropped.
    """
    customer_keys = ["customer", "folder", *by]
    is_blank = col("partner") == ""
    hot_keys, enriched_df = run_concurrently(
        pairs.sparkSession,
        partial(
            HotKeys.find_among, pairs, [has_role(role) for role in ROLES], customer_keys
        ),
        partial(enrich_links, pairs.filter(~is_blank), lookup, by),
    )
    # Blank partners skip the lookup: they have no master record and would only create a hot key.
    enriched_df = enriched_df.unionByName(
        pairs.filter(is_blank), allowMissingColumns=True
    )
    if hot_keys.slices is None:
        hot_keys = HotKeys([*customer_keys, RANGE_ID_COLUMN], None)
        # Reading through one generator makes all roles need the same columns and share the shuffle.
        prefixes = tuple(f"{key}_" for key in PARTNER_KEYS)
        role_cols = [
            "roles",
            *(name for name in pairs.columns if name.startswith(prefixes)),
        ]
        enriched_df = with_columns_evaluated_once(
            ranges.deal(enriched_df), **{name: col(name) for name in role_cols}
        )
    else:
        customers = customers.drop(RANGE_ID_COLUMN)
    sides = [
        _build_role_join_side(role, enriched_df.filter(has_role(role)), hot_keys.keys)
        for role in ROLES
    ]
    return _fill_partner_nulls(hot_keys.join([customers, *sides], "left"), ROLES)


def attach_weighted_partners(
    customers: DataFrame,
    links: DataFrame,
    lookup: DataFrame,
    by: Sequence[str] = (),
    pick_smallest: bool = False,
) -> DataFrame:
    """Return representative rows of `attach_partners`, weighted by a `combinations` count.

    A verdict depends only on the customer, its BP and whether the roles match, and at most one
    combination per BP matches. Two rows per BP link are therefore enough, however many partners
    the other roles have. With `pick_smallest`, the mismatching row is the smallest such combination.
    """
    customer_keys = ["customer", "folder", *by]
    bp_links = (
        links.groupBy(*customer_keys, "group_name", col("partner").alias("bp"))
        .agg(
            count("*").alias("bp_roles"),
            bool_or(col("link_role") == "BP").alias("is_bp"),
        )
        .filter("is_bp")
    )
    skew_probe_df = links.filter(col("link_role") == "BP").withColumnRenamed(
        "partner", "bp"
    )
    enriched_df = with_partner_values(
        SkewedSide(bp_links, ["customer"], skew_probe_df),
        "bp",
        lookup,
        ["group_name", *by],
    ).drop("group_name", "is_bp")
    sides = [
        customers.join(
            _summarize_other_roles(links, customer_keys, pick_smallest),
            customer_keys,
            "left",
        ),
        SkewedSide(enriched_df, ["bp"], skew_probe_df),
    ]
    string_cols = [*role_columns("BP"), "py", "zy"]
    joined_df = apply_column_transforms(
        salted_join(sides, customer_keys, "left"), string_cols, or_blank
    )

    bp, py, zy = map(col, PARTNER_KEYS)
    n_py, n_zy = (greatest(count_col, lit(1)) for count_col in ("py_count", "zy_count"))
    first_matches = (py == bp) & (zy == bp)
    n_matching = (first_matches | col("bp_roles").eqNullSafe(len(ROLES))).cast("bigint")
    matching = struct(bp.alias("py"), bp.alias("zy"), n_matching.alias("combinations"))
    mismatching = struct(
        when(first_matches & (n_zy == 1), col("next_py")).otherwise(py).alias("py"),
        when(first_matches & (n_zy > 1), col("next_zy")).otherwise(zy).alias("zy"),
        (n_py * n_zy - n_matching).alias("combinations"),
    )
    return (
        joined_df.withColumn("kinds", array(matching, mismatching))
        .drop(
            "py",
            "zy",
            "next_py",
            "next_zy",
            "bp_roles",
            "bp_count",
            "py_count",
            "zy_count",
        )
        .selectExpr("* EXCEPT (kinds)", "inline(kinds)")
        .filter(col("combinations") > 0)
    )


def attach_self_partners(
    customers: DataFrame, links: DataFrame, lookup: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `attach_partners` where the customer is its own partner in every role."""
    customer_keys = ["customer", "folder", "group_name", *by]
    self_partners = (
        links.filter(is_self_link())
        .groupBy(customer_keys)
        .count()
        .filter(col("count") == len(ROLES))
        .select(
            *customer_keys, *(col("customer").alias(prefix) for prefix in PARTNER_KEYS)
        )
    )
    enriched_df = with_partner_values(self_partners, "bp", lookup, ["group_name", *by])
    return customers.join(enriched_df, customer_keys)


def _build_role_join_side(
    role: str, links: DataFrame, join_keys: Sequence[str]
) -> SkewedSide:
    """Build a join side from one role's links, with partner and role columns under its prefix."""
    prefix = role.lower()
    source_cols = [
        name for name in links.columns if name.startswith(("partner", f"{prefix}_"))
    ]
    renamed_cols = [name.replace("partner", prefix, 1) for name in source_cols]
    return SkewedSide(
        links.select(*join_keys, *source_cols).toDF(*join_keys, *renamed_cols), [prefix]
    )


def _fill_partner_nulls(df: DataFrame, enriched_roles: Sequence[str]) -> DataFrame:
    string_cols = [
        *PARTNER_KEYS,
        *(column for role in enriched_roles for column in role_columns(role)[1:]),
    ]
    return apply_column_transforms(df, string_cols, or_blank)


def _enriched_pairs(
    links: DataFrame, lookup: DataFrame, by: Sequence[str], roles: Sequence[str]
) -> DataFrame | None:
    """Like `enrich_links`, with one row per customer-partner pair and a `roles` mask of `ROLE_BITS`.

    Most customers have the same partner in every role, so its values are shuffled only once.
    """
    if not roles:
        return None
    role_links = links.filter(col("link_role").isin(*roles))
    role_bit = coalesce(
        *(when(col("link_role") == role, ROLE_BITS[role]) for role in roles)
    )
    pair_cols = links.drop("link_role").columns
    pairs = role_links.select(*pair_cols, role_bit.alias("roles"))
    if len(roles) > 1:
        pairs = pairs.groupBy(pair_cols).agg(bit_or("roles").alias("roles"))
    skewed_side = SkewedSide(pairs, ["customer"], role_links)
    return with_partner_values(skewed_side, "partner", lookup, ["group_name", *by])


def _summarize_other_roles(
    links: DataFrame, customer_keys: list[str], pick_smallest: bool
) -> DataFrame:
    """Aggregate per customer: link counts, the minimum `py` and `zy`, `next_py` and `next_zy`.

    The `next_*` values differ from the minimum when a role has several partners. They default to
    the maximum, which adds no cost; with `pick_smallest` they are the second smallest.
    """

    def partner_for_role(role: str) -> Column:
        return when(col("link_role") == role.upper(), col("partner"))

    base_aggs = count_per_role("count") + [
        F.min(partner_for_role(role)).alias(role) for role in ("py", "zy")
    ]
    next_aggs = [
        F.max(partner_for_role(role)).alias(f"next_{role}") for role in ("py", "zy")
    ]
    if not pick_smallest:
        return links.groupBy(customer_keys).agg(*base_aggs, *next_aggs)
    # Spark applies the per-group row limit within each task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*customer_keys, "link_role").orderBy("partner")
    )
    first_two = links.withColumn("place", row_number).filter(col("place") <= 2)
    return (
        links.groupBy(customer_keys)
        .agg(*base_aggs)
        .join(first_two.groupBy(customer_keys).agg(*next_aggs), customer_keys)
    )
