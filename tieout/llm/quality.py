"""Repetition-based quality filters for text.

Word n-grams of length 2 to 10 are hashed with a rolling hash, and the rules check the fraction of
characters in duplicate n-grams and lines (following Rae et al., 2021). An n-gram can only repeat if
its (n-1)-gram prefix does, so each length extends only the duplicates of the previous one. Texts
are measured independently, so no shuffle is required.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, col, size, when

from tieout.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    unique_indices,
    run_offsets,
)
from tieout.llm.documents import (
    select_id_and_text,
    limit_arrow_batch_size,
    restore_column_names,
    with_passthrough_columns,
)
from tieout.llm.texts import Spans, Texts

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
TOP_NGRAM_LENGTHS = range(2, 5)
DUP_NGRAM_LENGTHS = range(5, 11)
BASE_NGRAM_LENGTH = 5

COUNT_FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARE_FIELDS = [
    "dup_line_share",
    "stutter_share",
    *(f"top_{length}gram_share" for length in TOP_NGRAM_LENGTHS),
    *(f"dup_{length}gram_share" for length in DUP_NGRAM_LENGTHS),
]

# Duplicate n-gram thresholds are twice the published values, since first occurrences also count here.
MAX_SHARES = {
    "dup_line_share": 0.20,
    "stutter_share": 0.30,
    "top_2gram_share": 0.20,
    "top_3gram_share": 0.18,
    "top_4gram_share": 0.16,
    "dup_5gram_share": 0.30,
    "dup_6gram_share": 0.28,
    "dup_7gram_share": 0.26,
    "dup_8gram_share": 0.24,
    "dup_9gram_share": 0.22,
    "dup_10gram_share": 0.20,
}
# Two occurrences are not enough: in a short text, any n-gram that appears twice has a large share.
MIN_TOP_OCCURRENCES = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. The first two fields are the base rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_shares: Mapping[str, float] = field(default_factory=MAX_SHARES.copy)

    def base_failures(self, metrics: Column) -> dict[str, Column]:
        n_words = metrics["n_words"]
        return {
            "too_short": n_words < self.min_words,
            "repeat_words": 100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * n_words,
        }

    def failed_rules(self, metrics: Column) -> Column:
        """Return an array column with the names of the rules that these metrics violate."""
        failures = {
            **self.base_failures(metrics),
            "symbols": metrics["n_symbols"]
            > self.max_symbols_per_word * metrics["n_words"],
            **{
                name: metrics[name] > threshold
                for name, threshold in self.max_shares.items()
            },
        }
        return array_compact(
            array(*(when(condition, name) for name, condition in failures.items()))
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's `doc_id`, `repetition_metrics`, `base_failed`, `kept` and `failed_rules`.

    A null or empty text scores zero on every metric and fails as too short. Duplicate rows and rows
    with a null id are evaluated normally.
    """
    docs = limit_arrow_batch_size(select_id_and_text(docs))
    metrics_df = docs.select("doc_id", repetition_metrics("text").alias("measures"))
    metrics = col("measures")
    too_short, too_repetitive = rules.base_failures(metrics).values()
    return metrics_df.withColumn("failed_rules", rules.failed_rules(metrics)).select(
        "doc_id",
        *(metrics[name].alias(name) for name in COUNT_FIELDS),
        (too_short | too_repetitive).alias("base_failed"),
        (size("failed_rules") == 0).alias("kept"),
        "failed_rules",
        *(metrics[name].alias(name) for name in SHARE_FIELDS),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass every rule, preserving all columns."""
    failed_rules = rules.failed_rules(repetition_metrics("text"))
    return restore_column_names(
        limit_arrow_batch_size(with_passthrough_columns(docs)).filter(
            size(failed_rules) == 0
        ),
        like=docs,
    )


def repetition_metrics(text: Column | str) -> Column:
    """Return a struct column of counts and shares (fractions of the characters in words):

    - `n_words`, `word_chars` and `n_symbols`;
    - `n_dup_lines` and `dup_line_share`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in 5-grams that occur more than once;
    - `stutter_share`: words identical to the previous word;
    - `top_<n>gram_share`: the n-gram covering the most characters, with at least three occurrences;
    - `dup_<n>gram_share`: words in n-grams that occur more than once.
    """
    fields = [f"{name} long" for name in COUNT_FIELDS] + [
        f"{name} double" for name in SHARE_FIELDS
    ]

    @arrow_udf(", ".join(fields))
    def measure_repetition(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_metrics(batch) for _, batch in Texts.of(texts).slices()]
        )

    return measure_repetition(text)


def _compute_metrics(texts: Texts) -> pa.StructArray:
    words = texts.words()
    rows = words.rows()
    lengths = texts.code_points(words)
    char_offsets = sizes_to_offsets(lengths)
    # Salt hashes with the row index so that equal hashes imply a duplicate within the same text.
    hashes = mix64(texts.hashes(words) + rows.astype(np.uint64))

    def sum_per_text(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows[positions], weights, len(texts)).astype(np.int64)

    line_starts, line_ends = _find_duplicate_lines(texts, words)
    line_chars = char_offsets[line_ends] - char_offsets[line_starts]
    adjacent_dups = np.flatnonzero(hashes[1:] == hashes[:-1])
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": texts.count(IS_SYMBOL[texts.data]),
        "n_dup_lines": sum_per_text(line_starts),
        "dup_line_share": sum_per_text(line_starts, line_chars),
        "stutter_share": sum_per_text(adjacent_dups, lengths[adjacent_dups]),
    }
    for length, starts, occurrences in _find_repeated_ngrams(hashes, words.remaining()):
        if length in TOP_NGRAM_LENGTHS:
            covered_chars = occurrences * (
                char_offsets[starts + length] - char_offsets[starts]
            )
            max_chars = metrics[f"top_{length}gram_share"] = np.zeros(
                len(texts), np.int64
            )
            np.maximum.at(
                max_chars,
                rows[starts],
                covered_chars * (occurrences >= MIN_TOP_OCCURRENCES),
            )
            continue
        # Clip each n-gram at the start of the next one to avoid double-counting words.
        ends = starts + length
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        metrics[f"dup_{length}gram_share"] = sum_per_text(
            starts, char_offsets[ends] - char_offsets[starts]
        )
        if length == BASE_NGRAM_LENGTH:
            metrics["n_repeat_words"] = sum_per_text(starts, ends - starts)

    shares = [
        np.minimum(metrics[name] / np.maximum(metrics["word_chars"], 1), 1)
        for name in SHARE_FIELDS
    ]
    return pa.StructArray.from_arrays(
        [metrics[name] for name in COUNT_FIELDS] + shares, COUNT_FIELDS + SHARE_FIELDS
    )


def _find_repeated_ngrams(
    hashes: np.ndarray, remaining: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram length with the start positions and occurrence counts of its duplicates."""
    starts = np.arange(len(hashes))
    ngram_hashes = hashes
    for length in (*TOP_NGRAM_LENGTHS, *DUP_NGRAM_LENGTHS):
        in_bounds = remaining[starts] >= length
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * GOLDEN_RATIO_64 + hashes[starts + length - 1]
        )
        order = np.argsort(ngram_hashes)
        group_sizes = np.diff(run_offsets(ngram_hashes[order]))
        occurrences = np.empty(len(starts), np.int64)
        occurrences[order] = np.repeat(group_sizes, group_sizes)
        is_duplicate = occurrences > 1
        starts = starts[is_duplicate]
        ngram_hashes = ngram_hashes[is_duplicate]
        yield length, starts, occurrences[is_duplicate]


def _find_duplicate_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of lines that duplicate an earlier line in the same text."""
    lines = texts.lines()
    starts, ends = np.searchsorted(words.starts, [lines.starts, lines.ends])
    is_duplicate = ends > starts
    is_duplicate[unique_indices(texts.hashes(lines) + mix64(lines.rows()))] = False
    return starts[is_duplicate], ends[is_duplicate]
