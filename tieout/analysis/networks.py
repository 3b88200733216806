"""Graph analyses of partner links, beyond the single hop that the reconciliation checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from tieout.functions.blocks import has_bill_to_code
from tieout.graph.chains import follow_chains
from tieout.graph.components import connected_components
from tieout.graph.rings import find_cycles
from tieout.operators.bill_to import with_normalized_tax_id
from tieout.operators.links import is_self_link
from tieout.operators.master import filter_with_customer_number
from tieout.operators.partners import build_partner_lookup
from tieout.operators.skew import SkewedSide, salted_join
from tieout.storage.scratch import materialize, materialize_concurrently


def bill_to_chain_ends(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Follow each account's bill-to links through ship-to accounts and return the terminal node.

    `chain_end` is `bill_to`, `unknown`, `no_link`, `self_billed` or `cycle`. If an account has
    several bill-to parties, the smallest is followed. A traversal uses only its own folder's
    links, and falls back to the group lookup only for accounts missing from that folder.
    """
    node_key = ["node", "folder", "group_name"]
    accounts, bp_links = materialize_concurrently(
        accounts, links.filter(col("link_role") == "BP")
    )
    folder_accounts = filter_with_customer_number(accounts).withColumn(
        "own_is_bill_to", has_bill_to_code("block1")
    )
    nodes = (
        folder_accounts.select(
            col("customer").alias("node"), *node_key[1:], "own_is_bill_to"
        )
        .unionByName(
            bp_links.select(col("customer").alias("node"), *node_key[1:], "partner"),
            True,
        )
        .unionByName(bp_links.select(col("partner").alias("node"), *node_key[1:]), True)
        .groupBy(node_key)
        .agg(
            F.max("own_is_bill_to").alias("own_is_bill_to"),
            F.min("partner").alias("next"),
        )
    )
    group_lookup = build_partner_lookup(accounts, values=["block1"]).select(
        col("customer").alias("node"),
        "group_name",
        has_bill_to_code("block1").alias("group_is_bill_to"),
    )
    is_bill_to = coalesce("own_is_bill_to", "group_is_bill_to")
    terminal_status = (
        when(is_bill_to, "bill_to")
        .when(is_bill_to.isNull(), "unknown")
        .when(col("next").isNull(), "no_link")
        .when(col("next") == col("node"), "self_billed")
    )
    steps = nodes.join(group_lookup, ["node", "group_name"], "left").withColumn(
        "ending", terminal_status
    )
    return (
        follow_chains(steps, ["folder"])
        .withColumnRenamed("node", "customer")
        .join(accounts, ["customer", "folder"], "left_semi")
        .select(
            "folder",
            "customer",
            coalesce("ending", lit("cycle")).alias("chain_end"),
            col("end_node").alias("end_customer"),
            "hops",
        )
    )


def billing_rings(links: DataFrame) -> DataFrame:
    """Return the accounts in each folder whose bill-to links form a cycle."""
    edges = links.filter(col("link_role") == "BP").withColumnsRenamed(
        {"customer": "source", "partner": "target"}
    )
    members = materialize(find_cycles(edges, ["folder"]))
    cycle_stats = members.groupBy("ring", "folder").agg(
        F.min("node").alias("ring_id"), count("*").alias("ring_size")
    )
    return salted_join(
        [SkewedSide(members, ["node"]), cycle_stats], ["ring", "folder"]
    ).select("folder", col("node").alias("customer"), "ring_id", "ring_size")


def customer_networks(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each group's accounts to networks: connected components over links of any role.

    A network should represent one company, so multiple tax IDs indicate an incorrect link.
    """
    lookup = with_normalized_tax_id(build_partner_lookup(accounts, values=["tax_id"]))
    # The generated IDs are non-deterministic, so materialize them before anything depends on them.
    node_id = monotonically_increasing_id().alias("node")
    non_self_links = links.filter(~is_self_link())
    nodes, link_pairs = materialize_concurrently(
        lookup.select("group_name", "customer", "tax_repaired", node_id),
        non_self_links.select("group_name", "customer", "partner").distinct(),
    )
    edges = link_pairs
    for join_col, other_col, id_col in (
        ("customer", "partner", "a"),
        ("partner", "customer", "b"),
    ):
        node_ids = nodes.drop("tax_repaired").toDF("group_name", join_col, id_col)
        edges = salted_join(
            [SkewedSide(edges, [other_col], link_pairs), node_ids],
            [join_col, "group_name"],
        )

    members = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    networks = members.groupBy("component").agg(
        F.min("customer").alias("network_id"),
        count("*").alias("network_size"),
        count_distinct(nullif("tax_repaired", lit(""))).alias("network_tax_ids"),
    )
    return salted_join([SkewedSide(members, ["node"]), networks], ["component"]).select(
        "group_name", "customer", "network_id", "network_size", "network_tax_ids"
    )
