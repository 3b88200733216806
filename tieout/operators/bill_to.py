"""Match self-billed ship-to accounts to candidate bill-to accounts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, lit, when

from tieout.functions.blocks import has_bill_to_code
from tieout.functions.identifiers import repaired
from tieout.functions.literals import string_array_literal
from tieout.functions.text import column_function, stripped
from tieout.operators.computed import with_columns_evaluated_once
from tieout.operators.numbering import in_order, with_preceding_sum
from tieout.operators.skew import HotKeys, SkewedSide, salted_join
from tieout.operators.verdicts import CLEAN
from tieout.rules import DEFAULT_RULES, SHIP_TO, Rules
from tieout.session import run_concurrently

# Bill-to status labels as they appear in the report, in priority order.
ACTIVE = "active"
BLOCKED = "block"
BLOCK_ERROR = "Ошибка для OB"
STATUSES = (ACTIVE, BLOCKED, BLOCK_ERROR)

# Master columns reported for each candidate.
CANDIDATE_VALUES = (
    "so",
    "customer",
    "name",
    "tax_id",
    "cgrp",
    "block1",
    "block2",
    "status",
)


def is_self_billed_ship_to() -> Column:
    """Return whether a checked row is a ship-to with a clean verdict that is its own bill-to."""
    return (
        col("self_billed") & (col("cust_type") == SHIP_TO) & (col("verdict") == CLEAN)
    )


@column_function
def bill_to_status(second_block: Column) -> Column:
    """Classify the second order block: active for the bill-to code, error if blank, else blocked."""
    return (
        when(has_bill_to_code(second_block), ACTIVE)
        .when(stripped(second_block) == "", BLOCK_ERROR)
        .otherwise(BLOCKED)
    )


def with_normalized_tax_id(accounts: DataFrame) -> DataFrame:
    """Add `tax_repaired`, the normalized tax ID used to match accounts of the same company."""
    return with_columns_evaluated_once(accounts, tax_repaired=repaired("tax_id"))


def build_bill_to_pool(accounts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the bill-tos from deduplicated master records, adding `tax_repaired` and `status`."""
    bill_tos = with_normalized_tax_id(accounts.filter(has_bill_to_code("block1")))
    if not rules.match_blank_tax_ids:
        bill_tos = bill_tos.filter(col("tax_repaired") != "")
    return bill_tos.withColumn("status", bill_to_status("block2"))


@dataclass(frozen=True)
class Candidates:
    """Ranked bill-to candidates, prepared while the ship-tos are still being computed.

    `ranked` holds the candidate columns with a `bp_` prefix. Within a tax ID, active accounts sort
    first, then blocked accounts, then those with a block error. `stretch` identifies the sorted
    partition, and `place` is a consecutive row index within that partition.
    """

    ranked: DataFrame
    possible_seekers: DataFrame
    hot_tax_ids: HotKeys

    @classmethod
    def of(
        cls, pool: DataFrame, accounts: DataFrame, by: Sequence[str] = ()
    ) -> "Candidates":
        """Rank `pool` and detect hot join keys, for matching ship-tos drawn from `accounts`."""
        join_keys = ["tax_repaired", "folder", *by]
        candidates = pool.select(
            *join_keys, *(col(name).alias(f"bp_{name}") for name in CANDIDATE_VALUES)
        )
        status_rank = array_position(string_array_literal(STATUSES), col("bp_status"))
        potential_ship_tos = with_normalized_tax_id(
            accounts.filter(~has_bill_to_code("block1"))
        )
        ranked, hot_tax_ids = run_concurrently(
            pool.sparkSession,
            partial(in_order, candidates, [*join_keys, status_rank, "bp_customer"]),
            partial(HotKeys.find, [potential_ship_tos, pool], join_keys),
        )
        ranked = ranked.withColumnsRenamed({"_part": "stretch", "_place": "place"})
        return cls(ranked, potential_ship_tos, hot_tax_ids)

    def match(self, ship_tos: DataFrame, run_keys: Sequence[str] = ()) -> DataFrame:
        """Join ship-tos to candidates on folder and tax ID, and give each pair a `line_no`.

        Within a folder, lines are ordered by displayed tax ID, ship-to and candidate rank. Offsets
        are computed before the pair join: each ship-to is joined to its candidate count in each
        partition (usually just one), and a running sum of those counts gives the starting offset.
        The pairs are therefore generated once and need no global sort.

        The report must list every pair. A chain's tax ID, or a blank one, can be a hot key on both
        sides, so both sides are salted to distribute the pairs across tasks.

        Ship-tos with different `run_keys` values share candidates but are numbered independently.
        """
        join_keys = self.hot_tax_ids.keys
        partition_stats = self.ranked.groupBy(
            *join_keys, col("stretch").alias("offer")
        ).agg(count("*").alias("candidates"), F.min("place").alias("first_place"))
        ship_to_side = SkewedSide(
            with_normalized_tax_id(ship_tos), ["customer"], self.possible_seekers
        )
        with_counts = salted_join([ship_to_side, partition_stats], join_keys)
        sort_keys = ["tax_id", "customer", "offer"]
        with_offsets = with_preceding_sum(
            with_counts, [*join_keys[1:], *run_keys], sort_keys, "candidates", "earlier"
        )
        sides = [
            SkewedSide(with_offsets, ["customer"]),
            SkewedSide(self.ranked, ["bp_customer"]),
        ]
        line_no = col("earlier") + col("place") - col("first_place") + 1
        pairs = self.hot_tax_ids.join(sides).filter(col("offer") == col("stretch"))
        return pairs.withColumn("line_no", line_no)


def count_candidates_per_tax_id(
    ship_tos: DataFrame, pool: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows `Candidates.match` would return for each folder and tax ID with ship-tos."""
    group_keys = ["tax_repaired", "folder", *by]
    ship_to_keys = with_normalized_tax_id(ship_tos).select(
        *group_keys, lit(None).alias("status")
    )
    return (
        ship_to_keys.unionByName(pool.select(*group_keys, "status"))
        .groupBy(group_keys)
        .agg(
            count_if(col("status").isNull()).alias("ship_tos"),
            count("status").alias("bill_tos"),
            count_if(col("status") == ACTIVE).alias("active_bill_tos"),
        )
        .filter(col("ship_tos") > 0)
        .withColumn("report_rows", col("ship_tos") * col("bill_tos"))
    )
