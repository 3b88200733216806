"""Approximate statistics from mergeable sketches, which need one scan and minimal shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from tieout.functions.identifiers import customer_key, repaired_cell
from tieout.functions.text import cell_text, stripped
from tieout.operators.bill_to import with_normalized_tax_id
from tieout.operators.computed import with_columns_evaluated_once
from tieout.operators.links import has_both_keys
from tieout.operators.master import FILE_KEY, filter_with_customer_number
from tieout.operators.numbering import number_rows

# The standard error is 0.6% with 2**15 HLL registers and 0.3% with 2**17 retained theta hashes.
HLL_SIZE_LOG2 = 15
THETA_SIZE_LOG2 = 17

# Tracking this many items bounds the count error at 0.035% of the rows.
MAX_TRACKED_PARTNERS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.004

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000
SIZE_QUANTILES_PER_MILLE = (500, 900, 990, 999)


def profile_extracts(master_rows: DataFrame) -> DataFrame:
    """Count rows and estimate distinct customers, tax IDs and names per master file."""
    profiled_columns = {
        "approx_customers": customer_key("kunnr"),
        "approx_tax_ids": repaired_cell("tax_number1"),
        "approx_names": stripped(cell_text("name1")),
    }

    def estimate_distinct(name: str) -> Column:
        sketch = hll_sketch_agg(when(col(name) != "", col(name)), HLL_SIZE_LOG2)
        return hll_sketch_estimate(sketch).alias(name)

    return (
        with_columns_evaluated_once(master_rows, **profiled_columns)
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("file_rows"), *map(estimate_distinct, profiled_columns))
    )


def find_heavy_hitter_partners(
    keyed_links: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the partners whose estimated share of a role's valid links is at least `min_share`."""
    max_heavy_hitters = int(1 / min_share) + 1
    top_partners = call_function(
        "approx_top_k",
        col("partner"),
        lit(max_heavy_hitters),
        lit(MAX_TRACKED_PARTNERS),
    )
    return (
        keyed_links.filter(has_both_keys())
        .groupBy("link_role")
        .agg(count("*").alias("role_rows"), top_partners.alias("frequent"))
        .select(
            "link_role", "role_rows", inline("frequent").alias("partner", "approx_rows")
        )
        .filter(col("approx_rows") >= col("role_rows") * min_share)
        .select("link_role", "partner", "role_rows", "approx_rows")
    )


def company_size_quantiles(
    records: DataFrame, per_milles: Sequence[int] = SIZE_QUANTILES_PER_MILLE
) -> DataFrame:
    """Estimate each folder's quantiles of the number of deduplicated records per tax ID."""
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    quantiles = percentile_approx("count", probabilities, QUANTILE_ACCURACY)
    return (
        with_normalized_tax_id(records)
        .filter(col("tax_repaired") != "")
        .groupBy("tax_repaired", "folder")
        .count()
        .groupBy("folder")
        .agg(
            count("*").alias("companies"),
            map_from_arrays(lit(list(per_milles)), quantiles).alias("sizes"),
        )
        .select(
            "folder", "companies", explode("sizes").alias("per_mille", "approx_size")
        )
        .select("folder", "per_mille", "companies", "approx_size")
    )


def estimate_org_overlap(master: DataFrame) -> DataFrame:
    """Estimate how many customer numbers each pair of folders in a conformed master shares.

    Each folder is aggregated to one sketch first, so the self-join pairs sketches, not customers.
    """
    sketches = (
        filter_with_customer_number(master)
        .groupBy("folder")
        .agg(theta_sketch_agg("customer", THETA_SIZE_LOG2).alias("sketch"))
    )
    ranked = number_rows(sketches, [], ["folder"], "place")
    left = ranked.toDF("folder_a", "sketch_a", "place")
    right = (
        ranked.toDF("folder_b", "sketch_b", "place")
        .filter(col("place") > 1)
        .withColumn("place", explode(sequence(lit(1), col("place") - 1)))
    )
    union = theta_union("sketch_a", "sketch_b", THETA_SIZE_LOG2)
    intersection = theta_intersection("sketch_a", "sketch_b")
    return left.join(right, "place").select(
        "folder_a",
        "folder_b",
        theta_sketch_estimate(union).alias("approx_union"),
        theta_sketch_estimate(intersection).alias("approx_shared"),
    )
