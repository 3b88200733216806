from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from tests.llm.corpora import WORD, documents, random_text
from tests.support.tables import row_multiset, run_sql
from tieout.llm import queries
from tieout.llm.quality import SHARE_FIELDS, assess_quality, drop_low_quality

LOW_QUALITY_DOCS = {
    100: ("repeat_words", (random_text(7, 12) + " ") * 6),
    101: (
        "stutter_share",
        " ".join(f"{word} {word}" for word in random_text(8, 40).split()),
    ),
    102: ("symbols", random_text(9, 60).replace(" ", " | ")),
    103: (
        "dup_line_share",
        "".join(f"{random_text(n, 2)}\nsubscribetonewsletter\n" for n in range(9)),
    ),
    104: (
        "top_2gram_share",
        " ".join(f"{random_text(n, 3)} cheap watches" for n in range(20)),
    ),
}
ROWS = corpora.edge_case_documents() + [
    (doc_id, text) for doc_id, (_, text) in LOW_QUALITY_DOCS.items()
]


def brute_force_shares(text: str) -> dict[str, float]:
    words, char_counts = WORD.findall(text), {}
    line_counts = Counter(text.split("\n"))
    char_counts["dup_line_share"] = sum(
        (n - 1) * len("".join(WORD.findall(x))) for x, n in line_counts.items()
    )
    char_counts["stutter_share"] = sum(
        len(a) for a, b in zip(words, words[1:]) if a == b
    )
    for length in range(2, 11):
        ngrams = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        ngram_counts = Counter(ngrams)
        if length < 5:
            chars_per_ngram = [
                n * len("".join(ngram)) for ngram, n in ngram_counts.items() if n >= 3
            ]
            char_counts[f"top_{length}gram_share"] = max(chars_per_ngram, default=0)
        else:
            duplicate_starts = [
                start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
            ]
            covered_indices = {
                start + offset for start in duplicate_starts for offset in range(length)
            }
            char_counts[f"dup_{length}gram_share"] = sum(
                len(words[i]) for i in covered_indices
            )
    return {
        name: min(1, n / max(1, len("".join(words)))) for name, n in char_counts.items()
    }


def test_base_metrics_match_reference_sql(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    cases = [
        (assess_quality(documents(spark, ROWS)), corpora.document_table(ROWS)),
        (queries.quality_verdicts(spark, sample_dir), sample),
    ]
    for result, table in cases:
        expected = run_sql(
            corpora.read_reference_sql("quality_base_measures"), documents=table
        )
        assert row_multiset(result.select(expected.column_names)) == row_multiset(
            expected
        )


def test_shares_match_brute_force_and_failed_rules_are_reported(spark):
    result = {
        row.doc_id: row for row in assess_quality(documents(spark, ROWS)).collect()
    }
    for doc_id, text in ROWS:
        row = result[doc_id]
        assert {name: row[name] for name in SHARE_FIELDS} == pytest.approx(
            brute_force_shares(text or "")
        )
        assert not (row.kept and row.base_failed)
    for doc_id, (rule, _) in LOW_QUALITY_DOCS.items():
        assert rule in result[doc_id].failed_rules and not result[doc_id].kept


def test_filter_decisions_agree_with_labels(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    labeled_df = queries.quality_verdicts(spark, sample_dir).join(labels, "doc_id")
    confusion_matrix = row_multiset(
        labeled_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_drop_low_quality_preserves_duplicate_rows_and_all_columns(spark):
    docs = corpora.with_conflicting_columns(
        documents(spark, corpora.duplicate_id_rows())
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df) == row_multiset(docs.filter("text IS NOT NULL"))


def test_empty_table_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
