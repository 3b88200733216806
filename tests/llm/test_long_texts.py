"""Check that a 10 MB text, far larger than a batch, slice or block, is never truncated."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpora import documents, generate_long_text, random_text
from tests.support.tables import row_multiset
from tieout.llm.chat import format_conversations
from tieout.llm.jaccard_join import find_similar_components
from tieout.llm.lm_scoring import score_documents
from tieout.llm.packing import pack_documents
from tieout.llm.paragraph_dedup import remove_repeated_paragraphs
from tieout.llm.quality import assess_quality
from tieout.llm.queries import train_seeded_secret_model
from tieout.llm.sharding import assign_shards
from tieout.llm.suffix_dedup import remove_repeated_strings

# The password is a dummy test value.
TEXT_SUFFIX = f"{random_text(20, 60)} password=Xk39vPq2z"


@pytest.fixture(scope="module")
def text():
    return f"{generate_long_text()} {TEXT_SUFFIX}"


@pytest.fixture(scope="module")
def docs(spark, text):
    assert len(text.encode()) > 10_000_000
    return documents(spark, [(1, TEXT_SUFFIX), (2, text)])


def get_long_text_row(result, *columns):
    return result.filter("doc_id = 2").selectExpr(*columns).first()


def test_quality_scoring_and_sharding_count_full_text(docs, text):
    n_words = len(text.split())
    assert get_long_text_row(assess_quality(docs), "n_words") == (n_words,)
    assert get_long_text_row(score_documents(docs, lit(False)), "n_tokens") == (
        n_words + 1,
    )
    assert get_long_text_row(assign_shards(docs, 2), "size") == (
        len(text.encode()) + 1,
    )


def test_removes_duplicate_suffix(docs, text):
    n_bytes = len(text.encode())
    for deduplicate in (remove_repeated_paragraphs, remove_repeated_strings):
        (spans,) = get_long_text_row(deduplicate(docs), "removed_spans")
        assert spans == [(n_bytes - len(TEXT_SUFFIX.encode()), n_bytes)]


def test_clusters_long_text_with_near_duplicate(spark, text):
    rows = [(1, text[len(text) // 10 :]), (2, text)]
    assert row_multiset(
        find_similar_components(documents(spark, rows)).select("component_id")
    ) == row_multiset([(1,)] * 2)


def test_packing_and_chat_formatting_do_not_truncate(docs, text):
    pieces = pack_documents(docs).filter("doc_id = 2")
    n_packed, n_tokens = pieces.agg(F.sum("length"), F.max("doc_tokens")).first()
    assert n_packed == n_tokens > len(text.split())

    # Synthetic chat turn.
    message = docs.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "'assistant' AS role", "text"
    )
    (span,) = format_conversations(message).filter("conv_id = 2").first().loss_spans
    assert span.end - span.start == len(text)
