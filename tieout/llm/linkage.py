"""Cluster sets that share an LSH bucket by exact Jaccard similarity, without enumerating pairs.

Near-duplicates share many buckets, so buckets with the same minimum member (the pivot) are first
merged into one candidate group. Each group is split into tiles of bounded size. A task computes a
tile's exact Jaccard similarities with one matrix product and emits only a spanning forest.

This fully resolves single-tile groups, and handles large groups of near-duplicates in linear time.
If a large group still spans several clusters, a second tiled pass compares the members outside its
largest cluster with all others, so no edge is missed. Templated texts with too many unique words
cannot match each other, so that pass treats them as a single cluster.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tieout.graph.components import connected_components
from tieout.llm.arrays import (
    from_binary_array,
    mix64,
    parent_indices,
    range_sums,
    ranges,
    run_offsets,
    to_binaries,
)
from tieout.llm.blocks import Blocks
from tieout.llm.tally import KeyCounter, aggregate_counts
from tieout.operators.numbering import with_preceding_sum
from tieout.operators.skew import SkewedSide, salted_join
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize

# Target number of sets per tile. Tiles hold fewer when sets exceed SHINGLES_PER_SET shingles.
SETS_PER_TILE = 500
SHINGLES_PER_SET = 1000
MAX_MATRIX_CELLS = 2**21
# Candidate groups that fill at most this fraction of a tile are balanced by hash partitioning.
LIGHT_LOAD_THRESHOLD = 0.1


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, for exact integer comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def fingerprints(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return two order-independent 64-bit hashes for each range of shingles."""
    return np.stack(
        [range_sums(hashes, starts, ends) for hashes in (shingles, mix64(shingles))],
        axis=1,
    )


def to_fingerprint_array(hash_pairs: np.ndarray) -> pa.Array:
    return to_binaries(hash_pairs.ravel(), 2 * np.arange(len(hash_pairs) + 1))


def find_cluster_representatives(
    row_sets: DataFrame, threshold: Fraction, tile_sets: int = SETS_PER_TILE
) -> DataFrame:
    """Map each `fingerprint` in a cluster that spans multiple rows to the cluster's `first` row.

    `row_sets` is a materialized table of each row's sets: `block`, `row`, `doc_id`, `text_hash`,
    `fingerprint`, `buckets` and, if it has buckets, the distinct `shingles`. Identical sets are
    always clustered together, as are sets that share a bucket and whose Jaccard similarity reaches
    `threshold`. `first` is a struct with the `doc_id`, `block` and `row`. Ties between rows with
    the same id are broken by `text_hash`, so the result does not depend on partitioning.
    """
    candidates = row_sets.filter(size("buckets") > 0).select(
        "fingerprint", "shingles", "buckets"
    )
    labels = cluster_similar_sets(candidates, threshold, tile_sets)
    sort_key = struct(
        isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash", "block", "row"
    )
    clustered = materialize(
        row_sets.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .join(labels, "fingerprint", "left")
        .filter(col("cluster").isNotNull() | (col("first") != col("last")))
        .withColumn("cluster", coalesce("cluster", "fingerprint"))
    )
    representatives = (
        clustered.groupBy("cluster")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .filter(col("first") != col("last"))
    )
    members = clustered.select("fingerprint", "cluster")
    return _join_summary(members, representatives, "cluster", "fingerprint").select(
        "fingerprint", "first"
    )


def cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, tile_sets: int = SETS_PER_TILE
) -> DataFrame:
    """Return the `cluster` label of each `fingerprint` that matches another."""
    load = greatest(length("shingles") / (8 * SHINGLES_PER_SET), lit(1)) / tile_sets
    # A hash collision on `member` is harmless: it only causes extra comparisons.
    sets = materialize(
        sets.dropDuplicates(["fingerprint"]).withColumns(
            {"member": xxhash64("fingerprint"), "load": load}
        )
    )
    members = sets.select("member", "load", explode("buckets").alias("bucket"))
    pivots = (
        members.groupBy("bucket")
        .agg(F.min("member").alias("pivot"), count("*").alias("n_members"))
        .filter(col("n_members") > 1)
    )
    group_members = materialize(
        _join_summary(members, pivots, "bucket", "member")
        .select("pivot", "member", "load")
        .distinct()
    )
    heavy_groups = materialize(
        group_members.groupBy("pivot")
        .agg(F.sum("load").alias("load"))
        .filter(col("load") > LIGHT_LOAD_THRESHOLD)
        .select("pivot", ceil("load").alias("n_parts"))
        .transform(_with_tile_offset, "n_parts")
    )
    assignments = salted_join(
        [SkewedSide(group_members, ["member"]), heavy_groups], ["pivot"], "left"
    )
    member_shingles = sets.select(
        "member", col("fingerprint").alias("node"), "shingles"
    )
    tiles = assignments.withColumn("tile", _hash_partition_id("n_parts")).join(
        member_shingles, "member"
    )
    labels = connected_components(_links(tiles, threshold)).toDF(
        "fingerprint", "cluster"
    )
    is_multi_tile = col("n_parts") > 1
    if heavy_groups.filter(is_multi_tile).isEmpty():
        return labels

    labels = materialize(
        sets.join(labels, "fingerprint", "left").select(
            "member", "fingerprint", coalesce("cluster", "fingerprint").alias("node")
        )
    )
    multi_tile_members = materialize(
        assignments.filter(is_multi_tile).select("pivot", "member", "load")
    )
    loner_flags = _loners(
        sets.join(multi_tile_members, "member", "left_semi"), threshold
    )
    # Members with the same `party` need no comparison: they share a cluster or cannot match.
    subgroup_key = when(col("is_loner"), lit(b"")).otherwise(col("node"))
    subgroups = labels.join(loner_flags, "fingerprint").withColumn(
        "party", subgroup_key
    )
    unresolved = materialize(multi_tile_members.join(subgroups, "member"))
    tiles = _tiles_across(unresolved).join(
        sets.select("fingerprint", "shingles"), "fingerprint"
    )
    merged = connected_components(_links(tiles, threshold))
    return _join_summary(labels, merged, "node", "fingerprint", "left").select(
        "fingerprint", coalesce("component", "node").alias("cluster")
    )


def _join_summary(
    rows: DataFrame, summary: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key summary, which is materialized first so that hot keys can be split."""
    return salted_join([SkewedSide(rows, [salt_col]), materialize(summary)], [key], how)


def _with_tile_offset(groups: DataFrame, n_tiles: str) -> DataFrame:
    """Add `first_turn`, the total number of tiles in all preceding candidate groups."""
    return with_preceding_sum(groups, [], ["pivot"], n_tiles, "first_turn")


def _hash_partition_id(n_parts_col: str) -> Column:
    return pmod(xxhash64("pivot", "member"), coalesce(n_parts_col, lit(1)))


def _loners(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add an `is_loner` flag per `fingerprint`. No two flagged sets can match each other.

    A shingle unique to one set counts towards every union but no intersection. A set is flagged if
    it has so many that it cannot reach the threshold with any set that has at least as many.
    """
    blocks = Blocks.of(sets.select("fingerprint", col("shingles").alias("text")))
    counter = KeyCounter(blocks.count)

    def request_counts(block: pa.Table) -> pa.Table:
        return counter.ask(from_binary_array(block["text"], np.uint64)[0])

    def flag_loners(block: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, bounds = from_binary_array(block["text"], np.uint64)
        n_shared = range_sums(
            counter.counts(shingles, totals) > 1, bounds[:-1], bounds[1:]
        )
        min_union_size = 2 * np.diff(bounds) - n_shared
        is_loner = (
            n_shared * threshold.denominator < min_union_size * threshold.numerator
        )
        return pa.table({"fingerprint": block["fingerprint"], "is_loner": is_loner})

    schema = "fingerprint binary, is_loner boolean"
    return blocks.apply(
        flag_loners, schema, totals=aggregate_counts(blocks, request_counts)
    ).drop("block")


def _tiles_across(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside its group's largest `party` with all others."""
    is_inside = col("party") == col("main")
    n_outside = col("n_outside")
    n_parts = n_outside + col("n_inside")

    def count_preceding_tiles(part: Column) -> Column:
        """Count the partition pairs whose lower index is less than `part`."""
        return part * n_parts - shiftright(part * (part + 1), 1)

    tile_plans = (
        members.groupBy("pivot", "party")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
        .agg(
            max_by("party", struct("load", "party")).alias("main"),
            ceil(F.max("load")).alias("n_inside"),
            ceil(F.sum("load") - F.max("load")).alias("n_outside"),
        )
        .filter(n_outside > 0)
        .withColumn("n_tiles", count_preceding_tiles(n_outside))
        .transform(_with_tile_offset, "n_tiles")
    )
    inside_part = n_outside + _hash_partition_id("n_inside")
    n_parts_to_compare = when(is_inside, n_outside).otherwise(n_parts)
    low = least("part", "other")
    high = greatest("part", "other")
    return (
        _join_summary(members, tile_plans, "pivot", "member")
        .withColumn(
            "part",
            when(is_inside, inside_part).otherwise(_hash_partition_id("n_outside")),
        )
        .withColumn("other", explode(sequence(lit(0), n_parts_to_compare - 1)))
        .filter(col("other") != col("part"))
        .withColumn("tile", count_preceding_tiles(low) + high - low - 1)
        .select("pivot", "first_turn", "tile", "fingerprint", "node")
    )


def _dealt(tiles: DataFrame) -> DataFrame:
    """Assign each tile to a `task` and repartition by it.

    There may be too few heavy tiles for hashing to balance them, so they are assigned round-robin.
    """
    n_tasks = get_shuffle_partitions(tiles.sparkSession)
    partition_key = coalesce(col("first_turn") + col("tile"), xxhash64("pivot"))
    task = pmod(partition_key, lit(n_tasks)).cast("int")
    return tiles.withColumn("task", task).repartitionById(n_tasks, "task")


def _links(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges (`a`, `b`) that preserve the connected components of each tile's matches."""

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, encoded_shingles = batch["members"].flatten().flatten()
            shingles, bounds = from_binary_array(encoded_shingles, np.uint64)
            roots, start = np.arange(len(nodes)), 0
            for end in np.cumsum(batch["members"].value_lengths()):
                sizes = np.diff(bounds[start : end + 1])
                intersections = _intersection_sizes(
                    shingles[bounds[start] : bounds[end]], sizes
                )
                unions = sizes[:, None] + sizes - intersections
                adjacency = (
                    intersections * threshold.denominator
                    >= unions * threshold.numerator
                )
                roots[start:end], start = (
                    start + _connected_component_roots(adjacency),
                    end,
                )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"a": nodes.take(non_roots), "b": nodes.take(roots[non_roots])}
            )

    members = collect_list(struct("node", "shingles")).alias("members")
    grouped = _dealt(tiles).groupBy("task", "pivot", "tile").agg(members)
    return grouped.select("members").mapInArrow(compute_edges, "a binary, b binary")


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the number of shingles shared by each pair of distinct sets.

    Shingles that occur in the same sets collapse into one weighted column of the incidence matrix.
    """
    order = np.argsort(shingles)
    set_ids = parent_indices(sizes)[order]
    runs = run_offsets(shingles[order])
    shared = np.flatnonzero(np.diff(runs) > 1)
    starts, ends = runs[shared], runs[shared + 1]
    _, columns, weights = np.unique(
        range_sums(mix64(set_ids), starts, ends), return_index=True, return_counts=True
    )
    intersections = np.zeros((len(sizes), len(sizes)))
    chunk_size = max(1, MAX_MATRIX_CELLS // len(sizes))
    for offset in range(0, len(columns), chunk_size):
        chunk = columns[offset : offset + chunk_size]
        counts = ends[chunk] - starts[chunk]
        incidence = np.zeros((len(sizes), len(chunk)))
        incidence[set_ids[ranges(starts[chunk], counts)], parent_indices(counts)] = 1
        intersections += (
            incidence * weights[offset : offset + chunk_size]
        ) @ incidence.T
    return intersections


def _connected_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest vertex reachable from each vertex of an adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        next_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        next_roots = next_roots[next_roots]
        if np.array_equal(next_roots, roots):
            return roots
        roots = next_roots
