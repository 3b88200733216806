from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import documents, replace_random_words, random_text
from tests.support.tables import row_multiset, read_rows
from tieout.llm import linkage, queries
from tieout.llm.arrays import sizes_to_offsets, mix64
from tieout.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    select_rarest_shared,
    compute_signatures,
    find_similar_components,
)


def brute_force_clusters(
    rows: list[corpora.Document], threshold_pct: int = 75
) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    sets = [corpora.shingle_set(corpora.lowercase_words(text)) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b), 1)
        and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    labels = corpora.components(len(rows), edges)
    return [
        (row[0], len(shingles), rows[label][0])
        for row, shingles, label in zip(rows, sets, labels)
    ]


def borderline_documents() -> list[corpora.Document]:
    """Generate documents whose similarity is close to the threshold.

    Covers edited variants, a transitive chain, shared boilerplate and prefixes of varying length.
    """
    texts = [
        replace_random_words(random_text(10, 100), seed, seed % 5) for seed in range(60)
    ]
    texts.append(random_text(11, 200))
    for seed in range(15):
        texts.append(replace_random_words(texts[-1], seed, 4))
    texts += [
        f"{random_text(12, 60)} {random_text(100 + seed, seed)}"
        for seed in range(1, 30)
    ]
    for n_words in range(5, 45):
        max_words = 4 + (n_words - 4) * 4 // 3
        texts += [
            random_text(200 + n_words, n_words),
            random_text(200 + n_words, max_words + n_words % 2),
        ]
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(block_bytes=20_000, tile_sets=4),
        JaccardJoinConfig(threshold=0.5),
    ],
)
def test_components_match_brute_force(spark, join):
    rows = (
        borderline_documents()
        + corpora.edge_case_documents()
        + corpora.duplicate_id_rows()
    )
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    expected = brute_force_clusters(rows, round(100 * join.threshold))
    assert row_multiset(find_similar_components(docs, join)) == row_multiset(expected)


def test_query_matches_brute_force_on_sample(large_spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    result = queries.near_duplicate_components(large_spark, sample_dir)
    assert row_multiset(result) == row_multiset(brute_force_clusters(rows))


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 900), st.floats(0, 1), st.integers(0, 2**32))
def test_sets_at_threshold_share_a_signature_regardless_of_frequency(
    n_common, split_ratio, seed
):
    n_first = round(split_ratio * (n_common // 3))
    shingles = mix64(np.arange(n_common + n_common // 3) + (seed << 16))
    first = shingles[: n_common + n_first]
    second = shingles[n_first:]
    signatures = compute_signatures(
        np.concatenate([first, second]),
        sizes_to_offsets([len(first), len(second)]),
        Fraction(3, 4),
    )
    counts = 2 + (signatures.hashes % 7).astype(np.int64)
    selected = select_rarest_shared(signatures, counts, counts > 1)
    is_first = np.repeat(signatures.sets == 0, np.diff(signatures.bounds))[:, None]
    assert set(signatures.hashes[selected & is_first]) & set(
        signatures.hashes[selected & ~is_first]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(large_spark):
    rows = corpora.duplicate_id_rows() + [
        (7, replace_random_words(random_text(4, 80), 1, 1)),
        (8, ""),
        (9, ""),
    ]
    docs = corpora.with_conflicting_columns(documents(large_spark, rows))
    expected = corpora.with_conflicting_columns(
        documents(large_spark, [rows[2], *rows[4:]])
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert row_multiset(result) == row_multiset(expected)


def test_tie_break_on_duplicate_ids_is_independent_of_row_order(spark):
    rows = [(1, random_text(13, 30)), (1, random_text(13, 30).replace("k", "K"))]
    results = [
        row_multiset(drop_near_duplicates(documents(spark, ordering)))
        for ordering in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and results[0].total() == 1


def test_shared_template_below_threshold_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    def tiles_across_spy(members, original=linkage._tiles_across):
        tiled_row_counts.append(original(members).count())
        return original(members)

    tiled_row_counts = []
    template = random_text(14, 170)
    monkeypatch.setattr(linkage, "_tiles_across", tiles_across_spy)
    rows = [
        (n, " ".join([template, *(f"w{n}x{i}" for i in range(32))])) for n in range(400)
    ]
    result = find_similar_components(
        documents(spark, rows), JaccardJoinConfig(tile_sets=20)
    )
    assert row_multiset(result) == row_multiset((n, 198, n) for n in range(400))
    assert tiled_row_counts == [0]


def test_full_tiles_are_distributed_round_robin_across_tasks(spark, monkeypatch):
    def partitioning_spy(tiles, original=linkage._dealt):
        assignments = (
            original(tiles)
            .selectExpr("spark_partition_id() AS task", "pivot", "tile")
            .distinct()
        )
        tiles_per_task.append(
            sorted(n for _, n in assignments.groupBy("task").count().collect())
        )
        return original(tiles)

    tiles_per_task = []
    monkeypatch.setattr(linkage, "_dealt", partitioning_spy)
    # Two buckets of 128 disjoint sets. Each yields 8 tiles, then 36 for the pairs of its 9 parts.
    rows = [
        (bytes([n]), mix64(np.arange(9) + 9 * n).tobytes(), [n % 2]) for n in range(256)
    ]
    sets = spark.createDataFrame(
        rows, "fingerprint binary, shingles binary, buckets array<long>"
    )
    isolation_flags = sets.selectExpr("fingerprint", "false AS is_loner")
    monkeypatch.setattr(linkage, "_loners", lambda *_: isolation_flags)
    clusters = linkage.cluster_similar_sets(sets, Fraction(3, 4), tile_sets=16)
    assert clusters.filter("cluster != fingerprint").isEmpty()
    assert tiles_per_task == [[2] * 8, [9] * 8]


def test_components_match_brute_force_with_relayed_counts(spark, samples, monkeypatch):
    data_dir = str(samples / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    monkeypatch.setattr("tieout.llm.relays.MAX_DIRECT_SHARDS", 2)
    result = find_similar_components(documents(spark, rows).repartition(9))
    assert row_multiset(result) == row_multiset(brute_force_clusters(rows))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_similar_pairs(spark, rows):
    assert row_multiset(
        find_similar_components(documents(spark, rows))
    ) == row_multiset(brute_force_clusters(rows))
