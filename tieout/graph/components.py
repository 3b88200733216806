"""Find the connected components of an undirected graph using graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from tieout.operators.skew import SkewedSide, salted_join
from tieout.storage.scratch import materialize

JUMPS_PER_PASS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node`, given edges between numeric IDs `a` and `b`.

    Each iteration merges every node into the lowest-hash node in its neighbourhood. Ordering by
    hash makes chains of ascending IDs contract as fast as any others. The edges between the merged
    nodes form the next iteration's graph, and the per-iteration mappings are composed at the end.
    """
    mappings = []
    edges = materialize(_canonicalize_edges(edges))
    while not edges.isEmpty():
        mappings.append(materialize(_find_representatives(edges)))
        contracted = _relabel(
            _relabel(edges, "a", "b", mappings[-1]), "b", "a", mappings[-1]
        )
        edges = materialize(_canonicalize_edges(contracted))

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", "node", labels)
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _find_representatives(edges: DataFrame) -> DataFrame:
    """Map each node to the representative node that it is merged into."""
    min_endpoint = when(xxhash64("a") <= xxhash64("b"), col("a")).otherwise(col("b"))
    parents = materialize(
        edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        .groupBy("node")
        .agg(min_by("first", xxhash64("first")).alias("component"))
    )
    representatives = parents
    for _ in range(JUMPS_PER_PASS):
        representatives = _relabel(representatives, "component", "node", parents)
    return representatives


def _relabel(
    df: DataFrame, node_col: str, other_col: str, labels: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its `component` from `labels`, if it has one."""
    lookup = labels.select(col("node").alias(node_col), col("component").alias("label"))
    joined = salted_join([SkewedSide(df, [other_col]), lookup], [node_col], "left")
    return joined.select(other_col, coalesce("label", node_col).alias(node_col))
