import hashlib
import math
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import documents, random_text
from tests.support.tables import row_multiset, read_rows
from tieout.llm import queries
from tieout.llm.suffix_array import build_lcp_array, build_suffix_array
from tieout.llm.suffix_dedup import SuffixDedupConfig, remove_repeated_strings


def brute_force_dedup(rows: list[corpora.Document], min_bytes: int = 50) -> list[tuple]:
    """Return the ID, original byte size, removed spans and retained bytes for each row."""
    ranked_docs = [
        (math.inf if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_rank_by_substring = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - min_bytes + 1):
            min_rank_by_substring.setdefault(data[start : start + min_bytes], rank)
    result = []
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if min_rank_by_substring[data[start : start + min_bytes]] < rank:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append((doc_id, len(data), spans, retained))
    return result


def overlapping_documents() -> list[corpora.Document]:
    """Return excerpts of one text near the minimum match length, plus a string split across two documents."""
    rng, source = Random(0), random_text(20, 150)
    texts = [source[:30], source[30:60]]
    for seed in range(80):
        start = rng.randrange(len(source) - 100)
        excerpt = source[start : start + rng.randint(35, 90)]
        texts.append(f"{random_text(300 + seed, 3)}{excerpt}{seed}")
    texts += ["ab" * 200 + "c", "ba" * 100, "x" * 49, "x" * 50, "\x00" * 50 + "y"]
    return list(zip(rng.sample(range(100, 200), len(texts)), texts))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 97, 97, 98, 255]), max_size=150),
    st.integers(1, 160),
)
def test_two_stage_sort_builds_valid_suffix_and_lcp_arrays(values, depth):
    data = np.array(values, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [
        bytes(values[start : start + depth]).ljust(depth, b"\0")
        for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(values)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        next((i for i in range(depth) if a[i] != b[i]), depth)
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist()[1:] == expected_lcp


@pytest.mark.parametrize(
    "dedup",
    [
        SuffixDedupConfig(),
        SuffixDedupConfig(hot_anchor_documents=2, block_bytes=3000),
        SuffixDedupConfig(min_bytes=9),
    ],
)
def test_substring_dedup_matches_brute_force(spark, dedup):
    rows = (
        overlapping_documents()
        + corpora.edge_case_documents()
        + corpora.duplicate_id_rows()
    )
    result = remove_repeated_strings(
        corpora.with_conflicting_columns(documents(spark, rows)), dedup
    )
    assert row_multiset(result.collect()) == row_multiset(
        brute_force_dedup(rows, dedup.min_bytes)
    )


def test_sample_digests_match_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_dedup(rows)
    ]
    assert row_multiset(queries.repeated_strings(spark, data_dir)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, rows):
    result = remove_repeated_strings(documents(spark, rows))
    assert row_multiset(result.collect()) == row_multiset(brute_force_dedup(rows))
