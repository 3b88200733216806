"""Resolve chains to their terminal nodes in a graph where each node has at most one successor."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tieout.operators.skew import SkewedSide, salted_join
from tieout.storage.scratch import materialize

JUMPS_PER_PASS = 3


def follow_chains(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Follow `next` pointers from each `node` to a terminal node, i.e. one with an `ending`.

    `nodes` must have a row for every node, with either `ending` or `next` set. Returns each node's
    `ending`, `end_node` and `hops`, all of which are null if its path leads into a cycle.

    Uses pointer jumping: each unresolved path is extended by the full path of its current end node.
    """
    is_resolved = col("ending").isNotNull()
    paths = materialize(
        nodes.select(
            *by,
            "node",
            "ending",
            when(is_resolved, col("node")).otherwise(col("next")).alias("end_node"),
            (~is_resolved).cast("bigint").alias("hops"),
        )
    )
    resolved_dfs = [paths.filter(is_resolved)]
    unresolved = paths.filter(~is_resolved)
    num_jumps = 1
    while True:
        extended = unresolved
        for _ in range(num_jumps):
            extended = _extend_paths(extended, paths, by)
        extended = materialize(extended)
        # The path closest to a terminal node always resolves, so no progress means only cycles remain.
        if extended.filter(is_resolved).isEmpty():
            cyclic_nodes = extended.select(*by, "node")
            return reduce(DataFrame.unionByName, resolved_dfs).unionByName(
                cyclic_nodes, True
            )
        resolved_dfs.append(extended.filter(is_resolved))
        unresolved = extended.filter(~is_resolved)
        num_jumps = JUMPS_PER_PASS
        # Prune the lookup table: later jumps only land on the end nodes of unresolved paths.
        frontier = unresolved.select(col("end_node").alias("node"), *by).distinct()
        known_paths = paths.filter(is_resolved).unionByName(extended)
        paths = materialize(known_paths.join(frontier, frontier.columns, "left_semi"))


def _extend_paths(
    paths: DataFrame, lookup_paths: DataFrame, by: Sequence[str]
) -> DataFrame:
    lookup = lookup_paths.select(
        *by,
        col("node").alias("end_node"),
        struct("ending", "end_node", "hops").alias("onward"),
    )
    is_unresolved = col("ending").isNull()
    suffix = col("onward")
    return salted_join(
        [SkewedSide(paths, ["node"]), lookup], ["end_node", *by], "left"
    ).select(
        *by,
        "node",
        coalesce("ending", suffix["ending"]).alias("ending"),
        when(is_unresolved, suffix["end_node"])
        .otherwise(col("end_node"))
        .alias("end_node"),
        when(is_unresolved, col("hops") + suffix["hops"])
        .otherwise(col("hops"))
        .alias("hops"),
    )
