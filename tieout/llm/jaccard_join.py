"""An exact Jaccard self-join on word shingles, using PartEnum (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, and within a size band they differ in at most k shingles. The
shingle domain is hashed into more than k / 2 partitions of three parts each. Two similar sets then
differ in at most one shingle of some partition, and so agree in two of its parts. Each two-part
subset of a partition yields a signature.

Empty or boilerplate signatures would be shared by much of the corpus. To avoid these hot keys, the
join uses extra partitions and applies prefix filtering: each set keeps only its rarest signatures,
just enough that k differences cannot invalidate them all. Of two similar sets, the one with the
earlier cutoff keeps a signature that the other also has and keeps, so there are no false negatives.
Most sets share none of their kept signatures with another set and are pruned at this stage.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tieout.llm.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    range_sums,
    ranges,
    run_offsets,
    to_binaries,
    to_list_array,
)
from tieout.llm.blocks import BLOCK_BYTES, Blocks
from tieout.llm.documents import (
    passthrough_column_names,
    select_id_and_text,
    restore_column_names,
    with_passthrough_columns,
)
from tieout.llm.linkage import (
    SETS_PER_TILE,
    threshold_to_fraction,
    to_fingerprint_array,
    fingerprints,
    find_cluster_representatives,
)
from tieout.llm.tally import KeyCounter, aggregate_counts
from tieout.llm.texts import Texts, shingle_hashes
from tieout.operators.skew import SkewedSide, salted_join
from tieout.storage.scratch import materialize, materialize_result

N_PARTS = 3
PART_COMBINATIONS = list(combinations(range(N_PARTS), N_PARTS - 1))
# Multiplier on the minimum required number of partitions.
SIGNATURE_SURPLUS_FACTOR = 1.3


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity join settings. `block_bytes` and `tile_sets` only affect how work is split."""

    threshold: float = 0.75
    shingle_words: int = 5
    block_bytes: int = BLOCK_BYTES
    tile_sets: int = SETS_PER_TILE


class Signatures(NamedTuple):
    """PartEnum signatures, with one entry for each set and size band that it belongs to.

    Entry `i` belongs to set `sets[i]`, which differs from a similar set in at most `distances[i]`
    shingles. Its partitions are the rows `bounds[i]` up to `bounds[i + 1]` of `hashes`, which has
    a column for each subset of parts.
    """

    sets: np.ndarray
    distances: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def find_similar_components(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the connected component's smallest id.

    Each document is represented by its distinct shingles of `shingle_words` words, after ASCII
    lowercasing; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least the threshold. Null texts and texts without words are never linked. Every
    input row, including duplicates, yields one output row, and `component_id` is null only if all
    ids in the component are null.
    """
    blocks = Blocks.of(select_id_and_text(docs), config.block_bytes)
    component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
    return _with_component_representative(blocks, config).select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per `find_similar_components` group."""
    aliased_docs = with_passthrough_columns(docs)
    aliases = passthrough_column_names(docs)
    text_alias = aliases[docs.columns.index("text")]
    blocks = Blocks.of(aliased_docs.drop(text_alias), config.block_bytes)
    stored_columns = ["text" if alias == text_alias else alias for alias in aliases]

    def drop_duplicate_rows(documents: pa.Table, later: pa.Table) -> pa.Table:
        keep_indices = np.delete(np.arange(documents.num_rows), later["row"].to_numpy())
        return documents.select(stored_columns).take(keep_indices)

    is_duplicate = (col("first.block") != col("block")) | (
        col("first.row") != col("row")
    )
    duplicates = (
        _with_component_representative(blocks, config)
        .filter(is_duplicate)
        .select("block", "row")
    )
    deduplicated = blocks.apply(
        drop_duplicate_rows,
        aliased_docs.select(stored_columns).schema,
        later=duplicates,
    )
    return restore_column_names(
        deduplicated.withColumnRenamed("text", text_alias), like=docs
    )


def compute_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, concatenated, and their offsets."""
    sets, sizes = [], []
    for _, chunk in texts.slices():
        words = chunk.words()
        shingles = shingle_hashes(
            chunk.lowered().hashes(words), words.remaining(), width
        )
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = shingles[ranges(words.bounds[:-1], counts)]
        offsets = sizes_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct_indices = run_offsets(shingles, parent_indices(counts))[:-1]
        sets.append(shingles[distinct_indices])
        sizes.append(np.diff(np.searchsorted(distinct_indices, offsets)))
    return np.concatenate(sets), sizes_to_offsets(np.concatenate(sizes))


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Signatures:
    """Compute the PartEnum signatures of each shingle set.

    A pair is matched in the size band of its larger set, so a set near a band's upper limit also
    gets signatures for the next band.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    sizes = np.diff(offsets)
    max_match_sizes = sizes * denominator // numerator
    band_limits = [1]
    while band_limits[-1] < max_match_sizes.max(initial=0):
        band_limits.append((band_limits[-1] + 1) * denominator**2 // numerator**2)
    band_limits = np.array(band_limits)

    first_band = np.searchsorted(band_limits, sizes)
    n_entries = (np.searchsorted(band_limits, max_match_sizes) - first_band + 1) * (
        sizes > 0
    )
    set_indices = parent_indices(n_entries)
    bands = ranges(first_band, n_entries)
    sizes = sizes[set_indices]
    max_match_sizes = np.minimum(max_match_sizes[set_indices], band_limits[bands])
    distances = (
        (sizes + max_match_sizes)
        * (denominator - numerator)
        // (denominator + numerator)
    )
    band_distances = (
        2 * band_limits[bands] * (denominator - numerator) // (denominator + numerator)
    )
    n_partitions = np.ceil(SIGNATURE_SURPLUS_FACTOR * (band_distances + 1) / 2).astype(
        np.int64
    )
    entry_offsets = sizes_to_offsets(n_partitions)

    entry_shingles = shingles[ranges(offsets[set_indices], sizes)]
    part_indices = (entry_shingles >> 33).view(np.int64) * np.repeat(
        N_PARTS * n_partitions, sizes
    ) >> 31
    part_sums = np.zeros((entry_offsets[-1], N_PARTS), np.uint64)
    np.add.at(
        part_sums.ravel(),
        part_indices + np.repeat(N_PARTS * entry_offsets[:-1], sizes),
        entry_shingles,
    )
    partition_seeds = mix64(ranges(bands << 40, n_partitions))
    hashes = [
        mix64(
            sum((part_sums[:, part] for part in subset), partition_seeds + subset_index)
        )
        for subset_index, subset in enumerate(PART_COMBINATIONS)
    ]
    return Signatures(set_indices, distances, entry_offsets, np.stack(hashes, axis=1))


def select_rarest_shared(
    signatures: Signatures, counts: np.ndarray, is_shared: np.ndarray
) -> np.ndarray:
    """Return a mask of the signatures that pass the prefix filter and also occur in another set.

    One difference invalidates at most two of a partition's signatures, and it takes two to
    invalidate all three. So the prefix tolerates one more difference when it includes a partition's
    rarest signature, and another when it includes the most frequent one.
    """
    offsets = signatures.bounds
    n_shared = is_shared.sum(axis=1)
    min_differences = (n_shared == 0).astype(np.int64) + (
        n_shared < len(PART_COMBINATIONS)
    )
    is_candidate = (
        range_sums(min_differences, offsets[:-1], offsets[1:]) <= signatures.distances
    )
    in_prefix = np.zeros_like(is_shared)
    for entry in np.flatnonzero(is_candidate):
        rows = slice(offsets[entry], offsets[entry + 1])
        distance = signatures.distances[entry]
        rank = np.minimum(counts[rows], 2**30) << 32 | (
            signatures.hashes[rows] >> 32
        ).view(np.int64)
        cutoffs = np.concatenate([rank.min(axis=1), rank.max(axis=1)])
        in_prefix[rows] = rank <= np.partition(cutoffs, distance)[distance]
    return in_prefix & is_shared


def _with_component_representative(
    blocks: Blocks, config: JaccardJoinConfig
) -> DataFrame:
    """Return each row's location, id, set size and, if linked, component representative `first`."""

    def compute() -> DataFrame:
        shingle_sets = materialize(_build_shingle_set_table(blocks, config))
        non_empty_sets = shingle_sets.filter(col("n_shingles") > 0)
        representatives = materialize(
            find_cluster_representatives(
                non_empty_sets,
                threshold_to_fraction(config.threshold),
                config.tile_sets,
            )
        )
        skewed_rows = SkewedSide(
            shingle_sets.drop("shingles", "buckets", "text_hash"), ["block", "row"]
        )
        return salted_join(
            [skewed_rows, representatives], ["fingerprint"], "left"
        ).drop("fingerprint")

    return materialize_result(blocks.table.sparkSession, compute)


def _build_shingle_set_table(blocks: Blocks, config: JaccardJoinConfig) -> DataFrame:
    threshold = threshold_to_fraction(config.threshold)
    signature_counter = KeyCounter(blocks.count)
    set_counter = KeyCounter(blocks.count, exact=True)

    def compute_features(
        documents: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, Signatures]:
        shingles, offsets = compute_shingle_sets(
            Texts.of(documents["text"]), config.shingle_words
        )
        set_fingerprints = fingerprints(shingles, offsets[:-1], offsets[1:])
        return (
            shingles,
            np.diff(offsets),
            set_fingerprints,
            compute_signatures(shingles, offsets, threshold),
        )

    def build_count_requests(documents: pa.Table) -> pa.Table:
        _, _, set_fingerprints, signatures = compute_features(documents)
        requests = signature_counter.ask(signatures.hashes.ravel()), set_counter.ask(
            set_fingerprints[:, 0]
        )
        return pa.concat_tables(requests)

    def build_set_rows(documents: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, sizes, set_fingerprints, signatures = compute_features(documents)
        counts = signature_counter.counts(signatures.hashes.ravel(), totals).reshape(
            -1, len(PART_COMBINATIONS)
        )
        set_indices = np.repeat(signatures.sets, np.diff(signatures.bounds))
        n_copies = set_counter.counts(set_fingerprints[:, 0], totals)
        is_selected = select_rarest_shared(
            signatures, counts, counts > n_copies[set_indices, None]
        )
        n_buckets = np.bincount(
            set_indices[np.nonzero(is_selected)[0]], minlength=len(sizes)
        )
        is_candidate = n_buckets > 0
        return pa.table(
            {
                "row": np.arange(len(sizes)),
                "doc_id": documents["doc_id"],
                "text_hash": Texts.of(documents["text"]).digests(),
                "n_shingles": sizes,
                "fingerprint": to_fingerprint_array(set_fingerprints),
                "shingles": to_binaries(
                    shingles[np.repeat(is_candidate, sizes)],
                    sizes_to_offsets(sizes * is_candidate),
                ),
                "buckets": to_list_array(
                    signatures.hashes[is_selected].view(np.int64),
                    sizes_to_offsets(n_buckets),
                ),
            }
        )

    return blocks.apply(
        build_set_rows,
        "row long, doc_id long, text_hash long, n_shingles long, fingerprint binary,"
        " shingles binary, buckets array<long>",
        totals=aggregate_counts(blocks, build_count_requests),
    )
