"""Score documents by their code length under a context-tree model trained on the same corpus.

1. Each block of documents emits its distinct n-grams and words with their training counts.
2. The counts are aggregated and context-tree weighting is applied. The subtrees below each two-byte
   context are processed in parallel; the top levels (at most 65,280 nodes) use their sums.
3. N-gram code lengths and word counts are joined back to the blocks that contain them, and each
   block computes its per-document scores.

The model is a table that grows with the corpus. It is neither pruned nor broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftright, xxhash64

from tieout.llm.arrays import KeyIndex, sizes_to_offsets, run_offsets, to_list_array
from tieout.llm.blocks import Blocks
from tieout.llm.context_tree import (
    BIT_POSITIONS,
    Mixture,
    decision,
    outcome,
    compute_subtree_weights,
    compute_top_mixture,
)
from tieout.llm.texts import SLICE_BYTES, Texts, sliding_uint64
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize, materialize_result

# This byte never occurs in UTF-8. It terminates each text and pads the context before its start.
END_BYTE = 0xFF
END_WORD = 0
TOP_DEPTH = 2
SMOOTHING = 0.1
GRAMS_PER_GROUP = 200_000
# Each slice is merged into the running totals, so counting uses larger slices than scoring.
COUNT_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class ContextModelConfig:
    """Settings for the context-tree model.

    `depth` is the maximum context length in bytes, from 2 to 6. `block_bytes` only affects
    partitioning. All distinct n-grams with the same last two context bytes go to a single task;
    at the default depth there are at most 2^24 of them.
    """

    depth: int = 4
    block_bytes: int = 32 * 2**20

    def __post_init__(self):
        if not TOP_DEPTH <= self.depth <= 6:
            raise ValueError("The context depth must be between 2 and 6 bytes")


class _Vocabulary(NamedTuple):
    n_tokens: int
    n_distinct: int


def score_documents(
    docs: DataFrame,
    is_held_out: Column,
    config: ContextModelConfig = ContextModelConfig(),
) -> DataFrame:
    """Train on the rows where `is_held_out` is false or null, then score all rows.

    Texts are ASCII-lowercased. Each output row has `doc_id`, `held_out`, and:

    - `score`, the log10 probability of the text's bytes and end marker under the context-tree
      model, also expressed as `bits_per_byte`;
    - `base_score`, a word unigram baseline with add-0.1 smoothing. `n_tokens` counts the words and
      end marker, `n_known` those seen in training, and `train_tokens` all training tokens.

    Null text is treated as empty, so only the end marker is scored. Duplicate rows are counted once
    per occurrence. With no training data, every byte costs eight bits.
    """
    labelled_docs = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        is_held_out.eqNullSafe(True).alias("held_out"),
    )

    def compute_scores() -> DataFrame:
        blocks = Blocks.of(labelled_docs, config.block_bytes)
        block_counts = materialize(
            blocks.apply(
                partial(_count, config.depth), "is_word boolean, key long, count long"
            )
        )
        counts = materialize(
            block_counts.groupBy("is_word", "key").agg(F.sum("count").alias("count"))
        )
        words = counts.filter(col("is_word") & (col("count") > 0))
        n_tokens, n_distinct = words.agg(F.sum("count"), count("*")).first()
        code_lengths = compute_code_lengths(
            counts.filter(~col("is_word")).select("key", "count"), config.depth
        )

        # Each key appears at most once per block, so the join below has no hot keys.
        values = words.select(
            "is_word", "key", col("count").cast("double").alias("value")
        ).union(code_lengths.select(lit(False), "key", "bits"))
        return blocks.apply(
            partial(_score_block, config.depth, _Vocabulary(n_tokens or 0, n_distinct)),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
            " base_score double, score double, bits_per_byte double",
            values=block_counts.drop("count").join(values, ["is_word", "key"]),
        ).drop("block")

    return materialize_result(docs.sparkSession, compute_scores)


def compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return the code length in `bits` of each distinct n-gram `key`. Its `count` may be 0."""
    n_groups = max(
        get_shuffle_partitions(counts.sparkSession), counts.count() // GRAMS_PER_GROUP
    )
    subtree_key = shiftright("key", 8 * (depth + 1 - TOP_DEPTH))

    def compute_group_weights(group: pa.Table) -> pa.Table:
        return _build_subtree_table(
            group["key"].to_numpy(), group["count"].to_numpy(), depth
        )

    subtree_weights = materialize(
        counts.withColumn("group", pmod(xxhash64(subtree_key), lit(n_groups)))
        .groupBy("group")
        .applyInArrow(
            compute_group_weights,
            "key long, chances array<double>,"
            " parent long, zeros double, ones double, log_weighted double",
        )
    )
    roots = subtree_weights.filter(col("parent").isNotNull())
    sums = roots.groupBy("parent").sum("zeros", "ones", "log_weighted").toArrow()
    child_sums = np.zeros((3, 256 * 256))
    child_sums[:, sums["parent"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    score_batch = partial(
        _compute_batch_code_lengths,
        compute_top_mixture(*child_sums.reshape(3, 256, 256)),
        depth,
    )
    ngrams = subtree_weights.filter(col("key").isNotNull()).select("key", "chances")
    return ngrams.mapInArrow(
        lambda batches: map(score_batch, batches), "key long, bits double"
    )


def _build_subtree_table(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> pa.Table:
    """Return one row per n-gram with its subtree probabilities, plus one row per subtree root."""
    bit_probs, root_tables = [], []
    for bit in BIT_POSITIONS:
        probs, samples, roots = compute_subtree_weights(
            ngrams, counts, bit, depth - TOP_DEPTH + 1
        )
        parents = samples >> 8 * depth << 8 | decision(samples, bit)
        bit_probs.append(probs)
        root_tables.append(pa.table({"parent": parents, **roots._asdict()}))
    prob_lists = to_list_array(
        np.stack(bit_probs, axis=1).ravel(),
        len(BIT_POSITIONS) * np.arange(len(ngrams) + 1),
    )
    ngram_table = pa.table({"key": ngrams, "chances": prob_lists})
    return pa.concat_tables([ngram_table, *root_tables], promote_options="default")


def _compute_batch_code_lengths(
    top: Mixture, depth: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    ngrams = batch["key"].to_numpy()
    bits = np.zeros(batch.num_rows)
    subtree_probs = (
        batch["chances"].flatten().to_numpy().reshape(-1, len(BIT_POSITIONS))
    )
    for bit in BIT_POSITIONS:
        probs = top.over(
            (ngrams >> 8 * depth, decision(ngrams, bit)), subtree_probs[:, bit]
        )
        bits -= np.log2(np.where(outcome(ngrams, bit), probs, 1 - probs))
    return pa.record_batch({"key": ngrams, "bits": bits})


def _count(depth: int, documents: pa.Table) -> pa.Table:
    """Return the block's distinct words and n-grams with their counts in the training rows."""
    is_train = ~documents["held_out"].to_numpy()
    tables = []
    for is_word, extract_keys in (
        (True, _words),
        (False, partial(_extract_ngrams, depth=depth)),
    ):
        distinct_keys = totals = np.zeros(0, np.int64)
        for rows, texts in _iter_lowercase_slices(documents, COUNT_BATCH_BYTES):
            keys, sizes = extract_keys(texts)
            train_mask = np.repeat(is_train[rows], sizes)
            train_keys, counts = np.unique(keys[train_mask], return_counts=True)
            held_out_keys = np.sort(keys[~train_mask])
            # A stable sort only has to merge these three sorted runs.
            keys = np.concatenate([distinct_keys, train_keys, held_out_keys])
            counts = np.concatenate([totals, counts, np.zeros_like(held_out_keys)])
            order = np.argsort(keys, kind="stable")
            runs = run_offsets(keys[order])
            distinct_keys = keys[order[runs[:-1]]]
            totals = np.add.reduceat(counts[order], runs[:-1])
        columns = {
            "is_word": np.full(len(distinct_keys), is_word),
            "key": distinct_keys,
            "count": totals,
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _score_block(
    depth: int, vocabulary: _Vocabulary, documents: pa.Table, values: pa.Table
) -> pa.Table:
    is_word, keys, key_values = (
        values[name].to_numpy() for name in ("is_word", "key", "value")
    )
    word_index = KeyIndex(keys[is_word])
    word_counts = np.append(key_values[is_word], 0)
    ngram_index = KeyIndex(keys[~is_word])
    ngram_bits = key_values[~is_word]
    smoothed_total = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
    word_scores = np.log10((word_counts + SMOOTHING) / smoothed_total)

    tables = []
    for rows, texts in _iter_lowercase_slices(documents, SLICE_BYTES):
        words, n_tokens = _words(texts)
        word_ids = word_index.find(words)
        doc_starts = sizes_to_offsets(n_tokens)[:-1]
        ngrams, n_bytes = _extract_ngrams(texts, depth)
        bits = np.add.reduceat(
            ngram_bits[ngram_index.find(ngrams)], sizes_to_offsets(n_bytes)[:-1]
        )
        columns = {
            "doc_id": documents["doc_id"][rows],
            "held_out": documents["held_out"][rows],
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(word_ids >= 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(texts), vocabulary.n_tokens),
            "base_score": np.add.reduceat(word_scores[word_ids], doc_starts),
            "score": -bits * math.log10(2),
            "bits_per_byte": bits / n_bytes,
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _iter_lowercase_slices(
    documents: pa.Table, slice_bytes: int
) -> Iterator[tuple[slice, Texts]]:
    for rows, texts in Texts.of(documents["text"]).slices(slice_bytes):
        yield rows, texts.lowered()


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and the token count per text, both including the end marker."""
    words = texts.words()
    hashes = texts.hashes(words).view(np.int64)
    return np.insert(hashes, words.bounds[1:], END_WORD), words.counts + 1


def _extract_ngrams(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams and their count per text, both including the end marker."""
    sizes = texts.sizes + 1
    pad_positions = np.concatenate(
        [np.repeat(texts.bounds[:-1], depth), texts.bounds[1:]]
    )
    padded = np.insert(texts.data, pad_positions, END_BYTE)
    is_ngram_start = np.ones(len(padded), bool)
    is_ngram_start[
        sizes_to_offsets(sizes + depth)[1:, None] - np.arange(1, depth + 1)
    ] = False
    byte_windows = sliding_uint64(padded)[:-1][is_ngram_start].view(np.int64)
    ngrams = (byte_windows & 2 ** (8 * depth) - 1) << 8
    ngrams |= byte_windows.view(np.uint8)[depth::8]
    return ngrams, sizes
