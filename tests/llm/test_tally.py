from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tieout.llm import relays
from tieout.llm.arrays import mix64
from tieout.llm.blocks import Blocks
from tieout.llm.tally import MinRankAggregator, KeyCounter, aggregate_counts

N_ROWS = 900


@pytest.fixture(params=["direct", "relayed"])
def route(request, monkeypatch):
    if request.param == "relayed":
        monkeypatch.setattr(relays, "MAX_DIRECT_SHARDS", 2)


@pytest.fixture(scope="module")
def keys():
    """Return skewed keys: one hot key on a third of the rows, plus low-frequency and unique keys."""
    return [(0, 1 + i % 140, 1000 + i)[i % 3] for i in range(N_ROWS)]


@pytest.fixture(scope="module")
def blocks(spark, keys):
    df = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    return Blocks.of(df.withColumn("text", lit("")), block_bytes=2000)


def test_each_block_receives_global_key_counts(route, blocks, keys):
    short_counter = KeyCounter(blocks.count)
    exact_counter = KeyCounter(blocks.count, exact=True)

    def build_requests(rows):
        hashed_keys = mix64(rows["key"].to_numpy())
        return pa.concat_tables(
            [short_counter.ask(hashed_keys), exact_counter.ask(np.tile(hashed_keys, 2))]
        )

    def lookup_counts(rows, totals):
        counts = [
            counter.counts(mix64(rows["key"].to_numpy()), totals)
            for counter in (short_counter, exact_counter)
        ]
        return pa.table([rows["id"], *counts], ["id", "short", "exact"])

    result = blocks.apply(
        lookup_counts,
        "id long, short long, exact long",
        totals=aggregate_counts(blocks, build_requests),
    )
    counts = Counter(keys)
    expected = [(i, counts[key], 2 * counts[key]) for i, key in enumerate(keys)]
    assert sorted(result.drop("block").collect()) == expected


def test_each_block_receives_first_occurrence_of_its_keys(route, blocks, keys):
    aggregator = MinRankAggregator(blocks.count)

    def get_keys_and_ranks(rows):
        return mix64(rows["key"].to_numpy()), rows["id"].to_numpy()

    def lookup_min_ranks(rows, answers):
        return pa.table(
            {
                "id": rows["id"],
                "first": aggregator.ranks(*get_keys_and_ranks(rows), answers),
            }
        )

    answers = aggregator.answers(
        blocks, lambda rows: aggregator.ask(*get_keys_and_ranks(rows))
    )
    result = blocks.apply(
        lookup_min_ranks, "id long, first long", answers=answers
    ).drop("block")
    assert sorted(result.collect()) == [
        (i, keys.index(key)) for i, key in enumerate(keys)
    ]


def test_blocks_without_keys_receive_no_counts(route, blocks):
    counter = KeyCounter(blocks.count)
    assert aggregate_counts(
        blocks, lambda rows: counter.ask(np.zeros(0, np.uint64))
    ).isEmpty()


@pytest.mark.parametrize(
    ("n_blocks", "n_packets"), [(128, 128), (2**18, 512), (25_000_000, 5000)]
)
def test_block_keys_stay_batched_at_any_corpus_size(n_blocks, n_packets):
    keys = mix64(np.arange(600_000))
    assert KeyCounter(n_blocks).ask(keys).num_rows == n_packets
    assert (
        MinRankAggregator(n_blocks).ask(keys, np.arange(len(keys))).num_rows
        == n_packets
    )
