from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tieout.llm.blocks import ROW_BYTES, Blocks

TEXT_BYTES = 1000 - ROW_BYTES


def make_single_row_blocks(spark, n_blocks, n_splits):
    docs = spark.range(n_blocks, numPartitions=n_splits).withColumn(
        "text", lit("x" * TEXT_BYTES)
    )
    return Blocks.of(docs, block_bytes=1000)


def collect_cogrouped(blocks, side_input):
    """Collect each block's row with its cogrouped side input ids and its partition id."""

    def attach_side_input(documents, notes):
        return pa.table({"id": documents["id"], "notes": [notes["id"].to_pylist()]})

    result = blocks.apply(
        attach_side_input, "id long, notes array<long>", notes=side_input
    )
    return result.withColumn("task", spark_partition_id()).collect()


@pytest.mark.parametrize(("n_blocks", "n_splits"), [(8, 8), (8, 1), (24, 4), (24, 24)])
def test_blocks_are_balanced_across_tasks_and_cogrouped_with_side_input(
    spark, n_blocks, n_splits
):
    blocks = make_single_row_blocks(spark, n_blocks, n_splits)
    rows = collect_cogrouped(
        blocks, blocks.apply(lambda documents: documents.select(["id"]), "id long")
    )
    assert sorted((row.id, row.notes) for row in rows) == [
        (i, [i]) for i in range(n_blocks)
    ]
    assert Counter(row.task for row in rows) == dict.fromkeys(range(8), n_blocks // 8)


@pytest.mark.parametrize(("n_blocks", "n_splits"), [(0, 3), (5, 40), (13, 3)])
def test_preserves_blocks_with_uneven_splits_and_empty_side_input(
    spark, n_blocks, n_splits
):
    blocks = make_single_row_blocks(spark, n_blocks, n_splits)
    side_input = blocks.apply(
        lambda documents: documents.select(["id"]).slice(0, 0), "id long"
    )
    rows = collect_cogrouped(blocks, side_input)
    assert sorted((row.id, row.notes) for row in rows) == [
        (i, []) for i in range(n_blocks)
    ]
