"""Determine which customers are in scope for the checks, i.e. real, active accounts."""

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from tieout.functions.text import code, contains_any
from tieout.operators.computed import with_columns_evaluated_once
from tieout.rules import DEFAULT_RULES, Rules

EXCLUSION_FLAGS = ("name_hit", "group_hit", "block_hit", "tax_hit")


def with_scope_flags(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a flag for each exclusion rule, and `in_scope`, which is true if none matches."""
    is_excluded = reduce(operator.or_, map(col, EXCLUSION_FLAGS))
    return with_columns_evaluated_once(
        customers, **_exclusion_conditions(rules)
    ).withColumn("in_scope", ~is_excluded)


def filter_in_scope(customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the customers that match no exclusion rule."""
    return (
        with_scope_flags(customers, rules)
        .filter("in_scope")
        .drop("in_scope", *EXCLUSION_FLAGS)
    )


@cache
def _exclusion_conditions(rules: Rules) -> dict[str, Column]:
    name_parts = [part.lower() for part in rules.excluded_name_parts]
    customer_groups = [group.upper() for group in rules.excluded_customer_groups]
    blocking_codes = [block.upper() for block in rules.blocking_codes]
    return {
        "name_hit": contains_any(lower("name"), name_parts),
        "group_hit": code("cgrp").isin(customer_groups),
        "block_hit": code("block1").isin(blocking_codes)
        | code("block2").isin(blocking_codes),
        "tax_hit": contains_any(col("tax_id"), rules.fake_tax_id_parts),
    }
