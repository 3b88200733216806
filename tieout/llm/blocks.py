"""Documents packed into blocks of a few megabytes, for operators that need corpus-wide lookups.

Such an operator emits small keys, aggregates or compares them in another stage, and joins the
results back to the texts. Each block emits a key only once, however many of its documents contain
it, which prevents a frequent word or passage from becoming a hot key. Texts stay compressed during
the join. Together, `block` and `row` uniquely identify a row, even with duplicate or null ids.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    monotonically_increasing_id,
    shiftright,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tieout.llm.arrays import sizes_to_offsets, run_offsets
from tieout.llm.documents import limit_arrow_batch_size
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize

BLOCK_BYTES = 4 * 2**20
TASK_BYTES = 32 * 2**20
# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
ROW_BYTES = 64
# monotonically_increasing_id() stores the row number in these low bits, and the partition id above.
ROW_COUNT_BITS = 33

# Blocks are already compressed, and one row group per block lets any reader load them one by one.
ROW_GROUP_PER_BLOCK_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Blocks:
    """A materialized table of `count` rows, each a `block` id and a `payload` of its documents.

    The blocks come from `n_splits` input partitions, and are joined with lookup results in
    `n_tasks` tasks.
    """

    table: DataFrame
    count: int
    n_splits: int
    n_tasks: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Materialize all columns of `docs` in blocks that hold about `block_bytes` of `text`."""
        payloads = limit_arrow_batch_size(docs).mapInArrow(
            lambda batches: map(
                _serialize_block, rebatch_by_size(batches, block_bytes)
            ),
            "payload binary",
        )
        with_ids = payloads.select(
            monotonically_increasing_id().alias("block"), "payload"
        )
        table = materialize(with_ids, options=ROW_GROUP_PER_BLOCK_OPTIONS)
        count, max_block_id = table.agg(F.count("*"), F.max("block")).first()
        blocks_per_task = min(
            TASK_BYTES // block_bytes,
            count // get_shuffle_partitions(docs.sparkSession),
        )
        n_tasks = max(1, math.ceil(count / max(1, blocks_per_task)))
        return cls(table, count, ((max_block_id or 0) >> ROW_COUNT_BITS) + 1, n_tasks)

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str | StructType,
        **answers: DataFrame
    ) -> DataFrame:
        """Apply `func` to each block's documents, returning `block` plus the columns of `schema`.

        Each DataFrame in `answers` is a side input with a `block` column. `func` receives the rows
        for its block under the same keyword.
        """
        func_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        output_schema = StructType([StructField("block", LongType()), *func_schema])
        names = list(answers)
        arrow_schema = to_arrow_schema(func_schema)

        def process_block(
            block: pa.Scalar, payload: pa.Scalar, **side_inputs: pa.Table
        ) -> pa.Table:
            result = func(
                pa.ipc.open_stream(payload.as_buffer()).read_all(), **side_inputs
            )
            return result.cast(arrow_schema).add_column(
                0, "block", pa.repeat(block, result.num_rows)
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, payload in zip(batch["block"], batch["payload"]):
                    yield from process_block(block, payload).to_batches()

        def process_cogroup(block_table: pa.Table, side_table: pa.Table) -> pa.Table:
            side_inputs = {
                name: pa.Table.from_struct_array(
                    side_table[name].drop_null().combine_chunks()
                )
                for name in names
            }
            return process_block(
                block_table["block"][0], block_table["payload"][0], **side_inputs
            )

        if not answers:
            return self.table.mapInArrow(process_partition, output_schema)
        struct_dfs = [
            df.select("block", struct(*df.drop("block").columns).alias(name))
            for name, df in answers.items()
        ]
        side_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), struct_dfs
        )
        cogrouped = self._dealt(self.table).cogroup(self._dealt(side_df))
        return cogrouped.applyInArrow(process_cogroup, output_schema)

    def _dealt(self, df: DataFrame) -> GroupedData:
        """Group rows by block, partitioned so that each task gets an equal range of blocks.

        There are too few blocks per task for hash partitioning to balance the load. A block's
        global index is estimated from its id, which is exact if the input partitions are equal in
        size.
        """
        partition_id = shiftright("block", ROW_COUNT_BITS)
        local_index = col("block") % 2**ROW_COUNT_BITS
        global_index = (
            floor(partition_id * self.count / self.n_splits) + local_index
        ) % max(1, self.count)
        task = floor(global_index * self.n_tasks / max(1, self.count)).cast("int")
        repartitioned = df.withColumn("task", task).repartitionById(
            self.n_tasks, "task"
        )
        return repartitioned.groupBy("task", "block")


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's rows into batches that hold about `block_bytes` of `text`."""
    pending, total_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        byte_offsets = total_bytes + sizes_to_offsets(sizes)
        total_bytes = byte_offsets[-1]
        block_indices = byte_offsets // block_bytes
        boundaries = run_offsets(block_indices[:-1])
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            pending.append(batch.slice(start, end - start))
            if block_indices[end] > block_indices[start]:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)


def _serialize_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
        writer.write_batch(documents)
    return pa.record_batch({"payload": [sink.getvalue().to_pybytes()]})
