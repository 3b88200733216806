"""Tests for collapsing periodic runs. All repetitive test texts are synthetic."""

import hashlib
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from tests.llm import corpora
from tests.llm.corpora import WORD, documents
from tests.support.tables import row_multiset, read_rows
from tieout.llm import queries
from tieout.llm.periodic_runs import (
    PeriodicRunConfig,
    collapse_periodic_runs,
    find_candidate_segments,
)


def brute_force_runs(
    words: list[str], config: PeriodicRunConfig = PeriodicRunConfig()
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    smallest_periods = {}
    for lag in range(1, len(words) // config.min_repeats + 1):
        edges = np.flatnonzero(np.diff(np.pad(word_ids[lag:] == word_ids[:-lag], 1)))
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + lag
        is_long = lengths >= max(config.min_words, config.min_repeats * lag)
        for run in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            smallest_periods.setdefault(run, lag)
    runs = [(*run, period) for run, period in smallest_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_digest_row(
    doc_id: int | None,
    words: list[str],
    config: PeriodicRunConfig = PeriodicRunConfig(),
) -> tuple:
    runs = brute_force_runs(words, config)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    runs_csv = "".join("{},{},{}\n".format(*run) for run in runs)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed_text)
    )
    return doc_id, len(runs), *top_run_stats, *digests


def generate_nested_repeats(rng: Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices(
            ["a", "b", "A", f"rare{rng.randrange(9)}"], k=rng.randint(1, 3)
        )
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (pattern * 7)[
        rng.randrange(len(pattern)) : rng.randint(len(pattern), 7 * len(pattern))
    ]


@pytest.mark.parametrize(
    "rules",
    [PeriodicRunConfig(), PeriodicRunConfig(3, 1), PeriodicRunConfig(5, 12)],
    ids=str,
)
def test_runs_match_brute_force(spark, rules):
    rng = Random(0)
    texts = [
        generate_nested_repeats(rng, n % 4) + generate_nested_repeats(rng, n % 3)
        for n in range(600)
    ]
    texts += [rng.choices("ab", [9, 1], k=200) for _ in range(50)]
    # The two halves of this sequence have the same polynomial hash.
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(2**14)]
    texts += [thue_morse, thue_morse[:2048] * 5]
    rows = [
        (n, rng.choice([" ", "\n", " \t"]).join(text))
        for n, text in enumerate(texts, 100)
    ]
    rows += corpora.edge_case_documents() + corpora.duplicate_id_rows()
    docs = corpora.with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS runs"
    )
    expected = [
        expected_digest_row(doc_id, WORD.findall(text or ""), rules)
        for doc_id, text in rows
    ]
    assert sum(row[1] for row in expected) > 1000
    assert row_multiset(
        queries.run_digests(collapse_periodic_runs(docs, rules))
    ) == row_multiset(expected)


def test_preserves_first_period_and_surrounding_whitespace(spark):
    docs = documents(spark, [(1, "so:\n" + "ha  ho " * 4 + "ha\tend")])
    (row,) = collapse_periodic_runs(docs).collect()
    assert (row.text, row.runs, row.removed_spans) == (
        "so:\nha  ho\tend",
        [(1, 9, 2)],
        [(10, 34)],
    )


def test_splits_recursively_on_rare_words():
    # Word 1 falls below the minimum frequency only after the text is split on word 2.
    words = np.array([1, 1, 2, 1, 0, 0, 0, 0, 0, 0, 1, 0])
    starts, sizes = find_candidate_segments(
        words, np.array([0, len(words)]), PeriodicRunConfig()
    )
    assert (starts.tolist(), sizes.tolist()) == ([4], [6])
    with pytest.raises(ValueError):
        PeriodicRunConfig(min_repeats=2)


def test_scans_10mb_documents_without_truncation(spark):
    long_text = corpora.generate_long_text()
    pattern = corpora.random_text(8, 1001)
    rows = [
        (1, "same " * 2_000_000),
        (2, f"{pattern} " * 1200),
        (3, long_text + " la" * 6),
    ]
    result = collapse_periodic_runs(documents(spark, rows)).orderBy("doc_id").collect()
    expected_runs = [
        [(0, 2_000_000, 1)],
        [(0, 1001 * 1200, 1001)],
        [(len(long_text.split()), 6, 1)],
    ]
    assert [row.runs for row in result] == expected_runs
    assert [row.text for row in result] == ["same ", f"{pattern} ", f"{long_text} la"]


def test_sample_runs_match_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    expected = [
        expected_digest_row(row["doc_id"], WORD.findall(row["text"])) for row in rows
    ]
    assert row_multiset(queries.periodic_runs(spark, sample_dir)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    result = collapse_periodic_runs(documents(spark, rows))
    assert row_multiset(result) == row_multiset(
        (doc_id, "", [], []) for doc_id, _ in rows
    )
