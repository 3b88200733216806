"""Detect cycles in a directed graph as strongly connected components (SCCs) of two or more nodes.

Uses forward-backward decomposition with trimming (Fleischer, Hendrickson and Pinar 2000;
McLendon et al. 2005). Edges that cannot be on a cycle are trimmed, and the rest are split into
subgraphs that no cycle crosses. Each subgraph is split again until it is guaranteed to be small
enough to search within a single task.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    nullif,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tieout import settings
from tieout.graph import search
from tieout.operators.skew import SkewedSide, salted_join, join_summary
from tieout.session import (
    run_concurrently,
    register_pickle_by_value,
    get_shuffle_partitions,
)
from tieout.storage.scratch import materialize

register_pickle_by_value(search)


def find_cycles(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each `node` on a `source`-`target` cycle, with its SCC's representative as `ring`."""
    spark = edges.sparkSession
    edges = edges.where(col("source") != col("target"))
    initial_subgraph = xxhash64(lit(0), *by).alias("part")
    edges = materialize(edges.select(*by, "source", "target", initial_subgraph))
    scc_dfs = []
    for seed in count():
        edges = materialize(_trim_edges(edges, by))
        is_large = col("count") > settings.EDGES_PER_TASK.of(spark)
        large_subgraphs = edges.groupBy("part").count().where(is_large).select("part")
        if large_subgraphs.isEmpty():
            return reduce(
                DataFrame.unionByName, scc_dfs, _find_cycles_locally(edges, by)
            )

        skewed_edges = SkewedSide(edges, ["source", "target"])
        scc_dfs.append(
            _find_cycles_locally(
                join_summary(skewed_edges, large_subgraphs, ["part"], "left_anti"), by
            )
        )
        sccs, edges = _split_by_reachability(
            materialize(join_summary(skewed_edges, large_subgraphs, ["part"])), by, seed
        )
        scc_dfs.append(sccs)


def _trim_edges(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep edges whose source has an incoming edge and whose target has an outgoing edge."""
    trimmed = edges
    for endpoint, opposite in (("source", "target"), ("target", "source")):
        linked_nodes = edges.select(col(opposite).alias(endpoint), *by).distinct()
        trimmed = salted_join(
            [SkewedSide(trimmed, [opposite], edges), linked_nodes],
            [endpoint, *by],
            "left_semi",
        )
    return trimmed


def _split_by_reachability(
    edges: DataFrame, by: Sequence[str], seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the SCCs found in this round and the remaining candidate edges in smaller subgraphs.

    All nodes in an SCC have the same forward and backward reachable sets. Under a random node
    ordering they therefore share the minimum of each set, and if both minima are the same node,
    that node belongs to their SCC.
    """
    reversed_edges = edges.withColumns(
        {"source": col("target"), "target": col("source")}
    )
    forward, backward = run_concurrently(
        edges.sparkSession,
        *(
            partial(_min_reachable_node, graph, by, seed)
            for graph in (edges, reversed_edges)
        ),
    )
    labels = materialize(
        forward.withColumnRenamed("first", "ahead").join(
            backward.withColumnRenamed("first", "behind"), ["node", *by]
        )
    )
    in_pivot_scc = col("ahead") == col("behind")
    sccs = labels.where(in_pivot_scc).select(*by, "node", col("ahead").alias("ring"))
    nontrivial_sccs = sccs.groupBy("ring", *by).count().where(col("count") > 1)
    sccs = salted_join(
        [SkewedSide(sccs, ["node"]), nontrivial_sccs], ["ring", *by], "left_semi"
    )

    subgraph_ids = labels.where(~in_pivot_scc).select(
        *by, "node", xxhash64("ahead", "behind", *by)
    )
    remaining = edges.drop("part")
    for endpoint, opposite in (("source", "target"), ("target", "source")):
        lookup = subgraph_ids.toDF(*by, endpoint, f"{endpoint}_part")
        remaining = salted_join(
            [SkewedSide(remaining, [opposite], edges), lookup], [endpoint, *by]
        )
    internal_edges = remaining.where(col("source_part") == col("target_part"))
    return sccs, materialize(
        internal_edges.withColumnRenamed("source_part", "part").drop("target_part")
    )


def _min_reachable_node(edges: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    """Label each `node` with `first`, the lowest-hash node reachable from it, including itself.

    In each iteration a node pulls labels from its successors, its current minimum, and its `scout`,
    a jump pointer to a reachable node whose distance doubles every iteration. A long cycle
    therefore converges in a logarithmic number of iterations.
    """
    nodes = edges.select(
        *by, explode(array("source", "target")).alias("node"), "target"
    )
    min_successor = F.min(nullif("target", "node"))
    labels = materialize(
        nodes.groupBy("node", *by)
        .agg(coalesce(min_successor, "node").alias("scout"))
        .withColumn("first", col("node"))
    )

    def build_requests(df: DataFrame, node_col: str, lookup_col: str) -> DataFrame:
        is_jump_pointer = lit(lookup_col == "scout")
        return df.select(*by, node_col, lookup_col, is_jump_pointer).toDF(
            *by, "node", "asked", "is_scout"
        )

    rank = struct(xxhash64(lit(seed), "first"), "first")
    while True:
        requests = (
            build_requests(edges, "source", "target")
            .union(build_requests(labels, "node", "first"))
            .union(build_requests(labels, "node", "scout"))
        )
        candidate_labels = salted_join(
            [SkewedSide(requests, ["node"]), labels.withColumnRenamed("node", "asked")],
            ["asked", *by],
        )
        updated = materialize(
            candidate_labels.unionByName(
                labels.withColumn("before", col("first")), True
            )
            .groupBy("node", *by)
            .agg(
                min_by("first", rank).alias("first"),
                F.max(when(col("is_scout"), col("scout"))).alias("scout"),
                F.max("before").alias("before"),
            )
        )
        labels = updated.drop("before")
        if updated.where(col("first") != col("before")).isEmpty():
            return labels.drop("scout")


def _find_cycles_locally(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find cycles in subgraphs known to be small. Each task holds one in memory at a time."""
    schema = edges.select(
        *by, col("source").alias("node"), col("source").alias("ring")
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (_, *group_key), subgraph in groupby(rows, lambda row: row[:-2]):
            if members := search.find_cycle_members(row[-2:] for row in subgraph):
                columns = zip(*((*group_key, *member) for member in members))
                yield pa.record_batch(list(map(list, columns)), schema=arrow_schema)

    num_partitions = get_shuffle_partitions(edges.sparkSession)
    partitioned = edges.repartition(num_partitions, "part").sortWithinPartitions(
        "part", *by
    )
    return partitioned.select("part", *by, "source", "target").mapInArrow(
        search_partition, schema
    )
