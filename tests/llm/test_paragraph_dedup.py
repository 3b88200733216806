from itertools import combinations
from random import Random

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    replace_random_words,
    lowercase_words,
    random_text,
    shingle_set,
)
from tests.support.tables import row_multiset
from tieout.llm import passages, queries
from tieout.llm.banding import Banding
from tieout.llm.paragraph_dedup import ParagraphDedupConfig, remove_repeated_paragraphs


def test_banding_maximizes_rows_per_band_at_target_recall():
    banding = Banding.tuned(threshold=0.75, recall=0.99, max_hashes=64)
    assert banding == (13, 4)
    assert (
        Banding(64 // 5, 5).collision_chance(0.75)
        < 0.99
        <= banding.collision_chance(0.75)
    )
    with pytest.raises(ValueError):
        Banding.tuned(threshold=0.1, recall=0.999, max_hashes=8)


def test_line_dedup_matches_brute_force(spark):
    lines = [
        replace_random_words(random_text(seed % 40, 45), seed, seed % 3)
        for seed in range(160)
    ]
    shingle_sets = [shingle_set(lowercase_words(line)) for line in lines]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 4 * len(a & b) >= 3 * len(a | b)]
    representatives = corpora.components(len(lines), edges)
    config = ParagraphDedupConfig(block_bytes=10_000)
    result = remove_repeated_paragraphs(
        documents(spark, list(enumerate(lines))), config
    )
    expected = [
        (i, line if representatives[i] == i else "") for i, line in enumerate(lines)
    ]
    assert 40 < sum(not line for _, line in expected) < 120
    assert row_multiset(result.select("doc_id", "text")) == row_multiset(expected)


def test_removes_inline_passage_from_later_documents_only(spark):
    passage = random_text(30, 51)
    rows = [
        (100 + n, f"{random_text(400 + n, 70)} {passage} {random_text(500 + n, 70)}")
        for n in range(20)
    ]
    rows.append((120, passage.replace(" ", "\n").replace("k", "K")))
    unique_rows = [
        (200, random_text(31, 300)),
        (201, f"{random_text(32, 40)}\n{random_text(32, 40)}"),
    ]
    rows += unique_rows + corpora.edge_case_documents() + corpora.duplicate_id_rows()
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    result = remove_repeated_paragraphs(docs).collect()
    by_id = {row.doc_id: row for row in result}
    texts = dict(rows)

    assert len(result) == len(rows)
    assert by_id[100].n_shared > 0
    for doc_id in {100, 200, 201, *range(-3, 11)} - {2}:
        assert (by_id[doc_id].text, by_id[doc_id].n_removed) == (texts[doc_id] or "", 0)
    for doc_id in range(101, 120):
        assert passage not in by_id[doc_id].text
        assert by_id[doc_id].text.startswith(random_text(300 + doc_id, 70))
        ((start, end),) = by_id[doc_id].removed_spans
        original = texts[doc_id].encode()
        assert by_id[doc_id].text.encode() == original[:start] + original[end:]
    assert by_id[120].n_removed > 0 and by_id[11].text == ""
    assert (texts[1], texts[2], by_id[2].text) == ("one", "ONE", "")
    assert sorted(row.text == "" for row in result if row.doc_id == 90) == [
        False,
        False,
        True,
    ]


def test_removes_edited_inline_passages_in_full(spark):
    rows, expected = [], []
    for n in range(270):
        rng = Random(n)
        passage = random_text(1000 + n, 51 + n % 30)
        # Synthetic edits: substitute, insert or delete up to two words.
        edited_words = passage.split()
        for i in sorted(
            rng.sample(range(3, len(edited_words) - 3), n // 30 % 3), reverse=True
        ):
            edited_words[i : i + 1] = [["changed"], ["added", edited_words[i]], []][
                n // 90
            ]
        prefix, suffix = (
            " ".join(f"{side}{n}x{i}" for i in range(70)) for side in "ab"
        )
        original_row = (
            2 * n,
            f"{random_text(2000 + n, 70)} {passage} {random_text(3000 + n, 70)}",
        )
        rows += [original_row, (2 * n + 1, " ".join([prefix, *edited_words, suffix]))]
        expected += [original_row, (2 * n + 1, f"{prefix}  {suffix}")]
    result = remove_repeated_paragraphs(
        documents(spark, rows), ParagraphDedupConfig(block_bytes=200_000)
    )
    actual = result.select("doc_id", "text", "n_shared", "n_removed")
    assert row_multiset(actual) == row_multiset(
        (doc_id, text, 1, doc_id % 2) for doc_id, text in expected
    )


def test_earlier_partial_matches_do_not_mask_duplicate_passage(spark):
    passage = random_text(40, 60)
    fragments = [
        " ".join(passage.split()[start : start + 40]) for start in range(0, 25, 5)
    ]
    excerpts = enumerate([*fragments, passage, passage])
    rows = [
        (n, f"{random_text(600 + n, 70)} {text} {random_text(700 + n, 70)}")
        for n, text in excerpts
    ]
    result = remove_repeated_paragraphs(documents(spark, rows)).select("doc_id", "text")
    assert row_multiset(result) == row_multiset(
        [*rows[:6], (6, f"{random_text(606, 70)}  {random_text(706, 70)}")]
    )


def test_removes_repeated_word_run_if_earlier_run_reaches_passage_length(spark):
    # Synthetic low-quality text: runs of a single repeated word.
    run_lengths = enumerate([40, 41, 55, 200])
    rows = [
        (n, f"{random_text(800 + n, 70)} {'so ' * k}{random_text(900 + n, 70)}")
        for n, k in run_lengths
    ]
    result = remove_repeated_paragraphs(documents(spark, rows)).select("doc_id", "text")
    assert row_multiset(result) == row_multiset(
        [*rows[:3], (3, f"{random_text(803, 70)}  {random_text(903, 70)}")]
    )


def test_deduplicates_short_lines_and_short_documents(spark):
    short_lines = "\n".join(random_text(50 + n, 9) for n in range(4))
    texts = [
        short_lines,
        f"{random_text(55, 6)}\n\n{random_text(56, 7)}",
        "just three words",
    ]
    rows = list(enumerate(texts * 3))
    rows.append(
        (9, f"{random_text(57, 30)}\n{short_lines} more\n{random_text(58, 30)}")
    )
    expected = [*texts, *[""] * 6, f"{random_text(57, 30)}\n\n{random_text(58, 30)}"]
    result = remove_repeated_paragraphs(documents(spark, rows)).select("doc_id", "text")
    assert row_multiset(result) == row_multiset(enumerate(expected))


def test_short_duplicate_lines_are_reported_or_removed_per_min_removed_words(spark):
    def build_text(n, *lines):
        filler = [random_text(4000 + 3 * n + i, 30) for i in range(3)]
        return "\n".join([filler[0], lines[0], filler[1], lines[1], filler[2]])

    line, heading = random_text(60, 25), "See also"
    docs = documents(spark, [(n, build_text(n, line, heading)) for n in range(50)])
    first_row = 0, build_text(0, line, heading), 0
    for config, retained in (
        (ParagraphDedupConfig(), heading),
        (ParagraphDedupConfig(min_removed_words=1), ""),
    ):
        result = remove_repeated_paragraphs(docs, config)
        later_rows = [
            (n, build_text(n, "", retained), int(bool(retained))) for n in range(1, 50)
        ]
        actual = result.selectExpr("doc_id", "text", "size(short_repeats)")
        assert row_multiset(actual) == row_multiset([first_row, *later_rows])


def test_frequent_sentence_needs_one_alignment_per_document(spark, monkeypatch):
    def verify_spy(pieces, candidates, rules, original_verify=passages._verified):
        pair_counts.append(candidates.count())
        return original_verify(pieces, candidates, rules)

    pair_counts, sentence = [], random_text(61, 40)
    monkeypatch.setattr(passages, "_verified", verify_spy)
    unique_words = [[f"w{n}x{i}" for i in range(60)] for n in range(5000)]
    rows = [
        (n, " ".join([*words[:30], sentence, *words[30:]]))
        for n, words in enumerate(unique_words)
    ]
    result = remove_repeated_paragraphs(documents(spark, rows))
    assert result.filter("n_shared > 0").isEmpty()
    assert pair_counts[0] == len(rows) - 1 and sum(pair_counts) < 1.01 * len(rows)


def test_near_duplicate_passage_recall_against_brute_force(spark):
    """Twelve documents contain most of each passage, each with up to five words replaced."""
    rng, texts = Random(0), []
    for n in range(360):
        words = replace_random_words(
            random_text(5000 + n % 30, 90), n, rng.randrange(6)
        ).split()
        excerpt = words[rng.randrange(25) : 90 - rng.randrange(25)]
        texts.append(
            [
                *random_text(6000 + n, 60).split(),
                *excerpt,
                *random_text(7000 + n, 60).split(),
            ]
        )
    windows = [
        [shingle_set(t[start : start + 50]) for start in range(60, len(t) - 109)]
        for t in texts
    ]
    expected = {
        later
        for later in range(len(texts))
        for earlier in range(later % 30, later, 30)
        if any(
            7 * len(a & b) >= 3 * 92 for a in windows[later] for b in windows[earlier]
        )
    }
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    actual = {
        row.doc_id
        for row in remove_repeated_paragraphs(docs).collect()
        if row.n_removed
    }
    assert len(expected) > 150 and not actual & set(range(30))
    assert len(actual & expected) >= 0.95 * len(expected)


def test_deduplicated_sample_has_no_cross_document_passages(spark, sample_dir):
    result = queries.repeated_paragraphs(spark, sample_dir).collect()
    doc_id_by_hash = {}
    for row in result:
        tokens = lowercase_words(row.text)
        for start in range(len(tokens) - 49):
            window_hash = hash(tuple(tokens[start : start + 50]))
            assert doc_id_by_hash.setdefault(window_hash, row.doc_id) == row.doc_id
    assert 0 < sum(row.removed_bytes > 0 for row in result) < 0.3 * len(result)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_table_without_paragraphs_is_unchanged(spark, rows):
    result = remove_repeated_paragraphs(documents(spark, rows)).select("doc_id", "text")
    assert row_multiset(result) == row_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
