"""Distributed SentencePiece tokenization using a sharded lookup table of distinct words.

1. Each block of documents is split into *chunks*: words with their leading whitespace markers. The
   block stores a *layout* that maps each position to one of its distinct chunks, and
   hash-partitions those chunks across the table's shards.
2. Each shard tokenizes a chunk once, however many blocks sent it, and responds to each block.
3. The responses are joined with the block's layout to put the token ids in document order.

Chunks are deduplicated within each block, so frequent words do not cause skew. Chunks, ids and
layouts are shuffled as compressed arrays, since one row per word would be several times the size of
the text.
"""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    run_offsets,
    to_binaries,
    to_list_array,
)
from tieout.llm.blocks import ROW_BYTES, ROW_GROUP_PER_BLOCK_OPTIONS, rebatch_by_size
from tieout.llm.documents import select_id_and_text, limit_arrow_batch_size
from tieout.llm.piece_model import PieceModel
from tieout.llm.texts import Texts, hash_ranges
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize, materialize_results

# Packet rows hold `sizes` and `values` for one `shard`. Layout rows have a null `shard` and also
# set `doc_ids` and `routes`.
PACKET_SCHEMA = pa.schema(
    {
        "split": pa.int32(),
        "block": pa.int32(),
        "shard": pa.int32(),
        "sizes": pa.binary(),
        "values": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "routes": pa.binary(),
    }
)
CHUNK_BATCH_SIZE = 20_000
# Compressed array header: the element count and the element width in bytes.
HEADER_FORMAT = "<QB"


@dataclass(frozen=True)
class ChunkTableConfig:
    """Partitioning settings for the chunk lookup table. They do not affect the token ids.

    Each shard handles about `blocks_per_shard` blocks' worth of chunks. A table is capped at
    `max_shards` to keep packets large, so by default each further 64 GiB of text gets its own table.
    """

    block_bytes: int = 8 * 2**20
    blocks_per_shard: int = 8
    max_shards: int = 1024


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    add_start: bool = False,
    add_end: bool = True,
    table: ChunkTableConfig = ChunkTableConfig(),
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching SentencePiece with sampling disabled.

    If the model's pieces can span whitespace markers, each text is treated as a single chunk. A
    unigram model may choose a different segmentation when two scores differ only by rounding.

    Null or empty texts produce only the requested BOS and EOS ids. Duplicate rows and rows with a
    null id are encoded normally, other columns are ignored, and empty input returns no rows. Long
    texts are never truncated. A text needs about 20 times its size in memory, and a single chunk
    about 200 times.
    """
    docs = limit_arrow_batch_size(select_id_and_text(docs))
    (n_bytes,) = docs.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)
    ).first()
    n_blocks = math.ceil((n_bytes or 1) / table.block_bytes)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_shards = max(n_partitions, math.ceil(n_blocks / table.blocks_per_shard))
    n_tables = math.ceil(n_shards / table.max_shards)
    shards_per_table = min(n_shards, table.max_shards)
    special_ids = _bos_eos_ids(model, add_start, add_end)

    def split_into_packets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor = model.processor()
        partition_id = TaskContext.get().partitionId()
        for block_id, documents in enumerate(
            rebatch_by_size(batches, table.block_bytes)
        ):
            chunks, chunk_counts = model.cut(Texts.of(documents["text"]), processor)
            first_shard = (partition_id + block_id) % n_tables * shards_per_table
            rows = _build_layout_and_packets(
                documents["doc_id"], chunks, chunk_counts, first_shard, shards_per_table
            )
            block_key = {"split": partition_id, "block": block_id}
            yield pa.RecordBatch.from_pylist(
                [block_key | row for row in rows], PACKET_SCHEMA
            )

    def encode_shard(packets: pa.Table) -> pa.Table:
        return _encode_shard_packets(packets, model)

    def assemble_block(block_rows: pa.Table) -> pa.Table:
        return _assemble_document_ids(block_rows, *special_ids)

    def shuffle_and_encode() -> list[DataFrame]:
        schema = from_arrow_schema(PACKET_SCHEMA)
        staged_df = materialize(
            docs.mapInArrow(split_into_packets, schema),
            options=ROW_GROUP_PER_BLOCK_OPTIONS,
        )
        packets_df = staged_df.where(isnotnull("shard")).repartitionById(
            n_tables * shards_per_table, "shard"
        )
        encoded_df = packets_df.groupBy("shard").applyInArrow(encode_shard, schema)
        return [encoded_df, staged_df.where(isnull("shard"))]

    responses_df, layouts_df = materialize_results(
        docs.sparkSession, shuffle_and_encode, ROW_GROUP_PER_BLOCK_OPTIONS
    )
    # Assign blocks round-robin: there are too few per task for hash partitioning to balance them.
    (max_split,) = layouts_df.agg(F.max("split")).first()
    global_block_id = col("block") * ((max_split or 0) + 1) + col("split")
    return (
        layouts_df.unionByName(responses_df)
        .withColumn("turn", global_block_id)
        .repartitionById(n_shards, "turn")
        .groupBy("turn")
        .applyInArrow(assemble_block, "doc_id long, ids array<int>")
    )


def decoded(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text with SentencePiece.

    A null array decodes to an empty string. Null and out-of-vocabulary ids map to the unknown token.
    """

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        for batch in batches:
            flat_ids = batch.flatten().fill_null(-1).to_numpy()
            in_vocab = (flat_ids >= 0) & (flat_ids < len(processor))
            flat_ids = np.where(in_vocab, flat_ids, processor.unk_id()).astype(np.int32)
            offsets = sizes_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            rows = (
                flat_ids[start:end].tolist()
                for start, end in zip(offsets[:-1], offsets[1:])
            )
            yield pa.array([processor.decode(row) for row in rows], pa.string())

    return decode_ids(ids)


def _bos_eos_ids(model: PieceModel, add_start: bool, add_end: bool) -> list[list[int]]:
    processor = model.processor()
    special_ids = [[processor.bos_id()] * add_start, [processor.eos_id()] * add_end]
    if -1 in chain(*special_ids):
        raise ValueError("The model lacks the start or end id that was asked for")
    return special_ids


def _build_layout_and_packets(
    doc_ids: pa.Array,
    chunks: Texts,
    chunk_counts: np.ndarray,
    first_shard: int,
    n_shards: int,
) -> Iterator[dict]:
    """Yield a block's layout row, followed by one packet per destination shard.

    Distinct chunks get dictionary codes starting at 1, in descending order of frequency. Chunks
    that occur only once rank last, in text order, so the layout can store them all as 0.
    """
    dict_array = pc.dictionary_encode(chunks.to_binaries())
    frequencies = np.bincount(dict_array.indices.to_numpy())
    frequency_order = np.argsort(-frequencies, kind="stable")
    codes = np.where(frequencies > 1, np.argsort(frequency_order) + 1, 0).astype(
        np.int32
    )
    ranked_chunks = dict_array.dictionary.take(frequency_order)
    distinct = Texts.of(ranked_chunks)
    shard_indices = (
        hash_ranges(distinct.data, distinct.bounds[:-1], distinct.bounds[1:]) % n_shards
    )
    yield {
        "doc_ids": doc_ids.to_pylist(),
        "sizes": _compress_ints(chunk_counts),
        "values": _compress_ints(codes[dict_array.indices.to_numpy()]),
        "routes": _compress_ints(shard_indices),
    }
    shard_order = np.argsort(shard_indices, kind="stable")
    offsets = run_offsets(shard_indices[shard_order])
    for start, end in zip(offsets[:-1], offsets[1:]):
        packet = Texts.of(ranked_chunks.take(shard_order[start:end]))
        yield {
            "shard": first_shard + int(shard_indices[shard_order[start]]),
            "sizes": _compress_ints(packet.sizes),
            "values": _compress_ints(packet.data),
        }


def _encode_shard_packets(packets: pa.Table, model: PieceModel) -> pa.Table:
    """Tokenize one shard's packets, replacing each chunk's bytes with its token ids."""
    requests = [_unpack_lists(packet, np.uint8) for packet in packets.to_pylist()]
    dict_array = pc.dictionary_encode(pa.concat_arrays(requests))
    lookup = _encode_chunks(dict_array.dictionary, model)
    offsets = sizes_to_offsets([len(chunks) for chunks in requests])
    rows = []
    for i, packet_key in enumerate(
        packets.select(["split", "block", "shard"]).to_pylist()
    ):
        ids, id_offsets = from_binary_array(
            lookup.take(dict_array.indices[offsets[i] : offsets[i + 1]]), "<i4"
        )
        rows.append(
            packet_key
            | {
                "sizes": _compress_ints(np.diff(id_offsets)),
                "values": _compress_ints(ids),
            }
        )
    return pa.Table.from_pylist(rows, PACKET_SCHEMA)


def _encode_chunks(chunks: pa.Array, model: PieceModel) -> pa.Array:
    segmenter, encoded_batches = model.segmenter(), []
    for start in range(0, len(chunks), CHUNK_BATCH_SIZE):
        ids = segmenter.encode(
            chunks[start : start + CHUNK_BATCH_SIZE].to_pylist(), num_threads=1
        )
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        encoded_batches.append(
            to_binaries(
                flat_ids, sizes_to_offsets([len(chunk_ids) for chunk_ids in ids])
            )
        )
    return pa.concat_arrays(encoded_batches)


def _assemble_document_ids(
    block_rows: pa.Table, bos: list[int], eos: list[int]
) -> pa.Table:
    """Assemble the token ids of a block's documents from its layout and the shard responses."""
    *responses, layout = block_rows.sort_by("shard").to_pylist()
    chunk_counts, codes, shard_indices = (
        _decompress_ints(layout[name]) for name in ("sizes", "values", "routes")
    )
    special_ids = to_binaries(
        np.array([*bos, *eos], np.int32), sizes_to_offsets([len(bos), len(eos)])
    )
    lookup = pa.concat_arrays(
        [special_ids, *(_unpack_lists(response, np.int32) for response in responses)]
    )

    chunk_to_row = np.empty(len(shard_indices), np.int32)
    chunk_to_row[np.argsort(shard_indices, kind="stable")] = np.arange(
        len(special_ids), len(lookup)
    )
    codes[codes == 0] = np.arange(codes.max(initial=0), len(shard_indices)) + 1
    rows = chunk_to_row[codes - 1]
    # Wrap every document in lookup rows 0 (BOS) and 1 (EOS).
    doc_boundaries = np.repeat(sizes_to_offsets(chunk_counts), 2)[1:-1]
    rows = np.insert(rows, doc_boundaries, np.tile([0, 1], len(chunk_counts)))
    ids, offsets = from_binary_array(lookup.take(rows), np.int32)
    doc_ids = pa.array(layout["doc_ids"], pa.int64())
    return pa.table(
        {
            "doc_id": doc_ids,
            "ids": to_list_array(ids, offsets[sizes_to_offsets(chunk_counts + 2)]),
        }
    )


def _unpack_lists(packet: dict, dtype: type) -> pa.Array:
    return to_binaries(
        _decompress_ints(packet["values"], dtype),
        sizes_to_offsets(_decompress_ints(packet["sizes"])),
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Downcast to the smallest dtype that fits and compress with zstd, byte-shuffling wide types."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    width = downcast.itemsize
    raw_bytes = downcast.view(np.uint8).reshape(-1, width).tobytes(_byte_order(width))
    return struct.pack(HEADER_FORMAT, len(values), width) + pa.Codec(
        "zstd", 6
    ).compress(raw_bytes, True)


def _decompress_ints(data: bytes, dtype: type = np.int32) -> np.ndarray:
    (count, width), payload = (
        struct.unpack_from(HEADER_FORMAT, data),
        data[struct.calcsize(HEADER_FORMAT) :],
    )
    raw_bytes = np.frombuffer(pa.decompress(payload, count * width, "zstd"), np.uint8)
    byte_matrix = raw_bytes.reshape(count, width, order=_byte_order(width))
    return byte_matrix.ravel().view(f"u{width}").astype(dtype)


def _byte_order(width: int) -> str:
    return "F" if width > 2 else "C"
