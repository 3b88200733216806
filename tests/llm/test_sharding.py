import zlib
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest

from tests.llm import corpora
from tests.llm.corpora import documents, random_text
from tests.support.tables import row_multiset, read_rows
from tieout.llm import queries
from tieout.llm.sharding import assign_shards, find_shard_boundaries, write_shards


def validated_shard_sizes(rows: list) -> list[int]:
    sizes_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(sizes_by_shard[row.shard])
        sizes_by_shard[row.shard].append(row["size"])
    return [sum(sizes) for sizes in sizes_by_shard.values()]


def test_balances_sample_and_colocates_duplicates_without_python_udfs(spark, samples):
    data_dir = str(samples / "sf0.1")
    result = queries.shard_assignments(spark, data_dir)
    rows = result.collect()
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(data_dir, "documents")
    }
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes") for i, text in texts.items()
    ]
    assert row_multiset(row[:4] for row in rows) == row_multiset(expected)

    sizes = validated_shard_sizes(rows)
    mean_size = sum(sizes) / 16
    max_doc_size = max(row["size"] for row in rows)
    assert len(sizes) == 16
    assert all(
        abs(size - mean_size) <= max(0.02 * mean_size, max_doc_size) for size in sizes
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_splits_oversized_duplicate_group_across_shards(spark):
    rows = [
        (doc_id, random_text(doc_id * (doc_id % 3 > 0), 5)) for doc_id in range(6000)
    ]
    docs = documents(spark, rows)
    sharded = assign_shards(docs, 7, tolerance=0.002)
    sizes = validated_shard_sizes(sharded.collect())
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 0.008 * sum(sizes) / 7
    assert row_multiset(
        assign_shards(docs.repartition(5), 7, tolerance=0.002)
    ) == row_multiset(sharded)


@pytest.mark.parametrize("tolerance", [0, 0.05])
def test_shard_boundaries_match_exact_sort_within_tolerance(spark, tolerance):
    rng = Random(0)
    keys = sorted({rng.getrandbits(rng.choice([12, 30, 50])) for _ in range(3000)})
    sizes = [rng.randint(1, 40) for _ in keys]
    df = spark.createDataFrame(zip(keys, sizes), "key long, size long")
    prefix_sums = [0, *accumulate(sizes)]
    boundaries = find_shard_boundaries(df, 9, tolerance)
    assert len(boundaries) == 8
    for i, boundary in enumerate(boundaries, start=1):
        error = abs(prefix_sums[bisect_left(keys, boundary)] - prefix_sums[-1] * i / 9)
        assert error <= max(tolerance * prefix_sums[-1] / 9, max(sizes) / 2)


def test_each_pass_collects_fewer_rows_than_shards(spark, monkeypatch):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "lpad(id * sign(id % 3), 9) AS text"
    )
    original_collect = type(docs).collect
    row_counts = []

    def collect_spy(df):
        row_counts.append(len(result := original_collect(df)))
        return result

    with monkeypatch.context() as patch:
        patch.setattr(type(docs), "collect", collect_spy)
        sharded = assign_shards(docs, 20_000)
    assert max(row_counts) < 20_000
    assert validated_shard_sizes(sharded.collect()) == [30] * 20_000


def test_writes_edge_case_rows_once_and_preserves_columns(spark, tmp_path):
    rows = corpora.edge_case_documents() + corpora.duplicate_id_rows()
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    write_shards(
        docs.selectExpr("*", "'stale' AS Shard"), str(tmp_path / "shards"), n_shards=40
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written_df.drop("size", "shard", "slot")) == row_multiset(docs)
    total_size = sum(len((text or "").encode()) + 1 for _, text in rows)
    assert sum(validated_shard_sizes(written_df.collect())) == total_size


def test_empty_table_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []
