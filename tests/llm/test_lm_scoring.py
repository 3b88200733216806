import math
import zlib
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, median

from tests.llm import corpora
from tests.llm.corpora import documents, random_text
from tests.support.tables import run_sql
from tieout.llm import queries
from tieout.llm.lm_scoring import ContextModelConfig, score_documents


class ReferenceContextTree:
    """Reference implementation of context-tree weighting, bit by bit with exact fractions."""

    def __init__(self, depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.estimated, self.children, self.weighted = (
            defaultdict(lambda: Fraction(1)) for _ in range(3)
        )

    def log10_probability(self, text: str | None, learn: bool = False) -> float:
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        total = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for n in range(8):
                path = [
                    (bits[:n], data[pos - size : pos])
                    for size in range(self.depth, -1, -1)
                ]
                total += math.log10(self._growth_of_root(path, int(bits[n]), learn))
        return total

    def _growth_of_root(self, path: list[tuple], bit: int, learn: bool) -> Fraction:
        ratio = None
        for node in path:
            counts = self.counts[node]
            estimated = self.estimated[node] * Fraction(
                2 * counts[bit] + 1, 2 * sum(counts) + 2
            )
            children = self.children[node] * (ratio or 1)
            weighted = estimated if ratio is None else (estimated + children) / 2
            ratio = weighted / self.weighted[node]
            if learn:
                counts[bit] += 1
                self.estimated[node], self.children[node] = estimated, children
                self.weighted[node] = weighted
        return ratio


def assert_unigram_columns(result: pa.Table, table: pa.Table):
    expected = run_sql(
        corpora.read_reference_sql("unigram_scores"), documents=table
    ).sort_by("doc_id")
    result = result.sort_by("doc_id")
    for name in expected.column_names:
        assert result[name].to_pylist() == pytest.approx(expected[name].to_pylist())


@pytest.mark.parametrize(
    "model", [ContextModelConfig(block_bytes=200), ContextModelConfig(depth=6)]
)
def test_scores_match_sequential_context_tree_weighting(spark, model):
    train = [
        (1, random_text(1, 12)),
        (1, random_text(1, 12)),
        (None, "Abab " * 30),
        (2, None),
        (3, "a\x00é"),
    ]
    held_out = [(10, random_text(2, 6)), (11, "ABAB abab"), (12, ""), (13, "😀 unseen")]
    tree = ReferenceContextTree(model.depth)
    for _, text in train:
        tree.log10_probability(text, learn=True)
    result = score_documents(
        documents(spark, train + held_out), col("doc_id") >= 10, model
    )
    expected = {
        doc_id: tree.log10_probability(text) for doc_id, text in train + held_out
    }
    assert result.count() == 9
    assert {row.doc_id: row.score for row in result.collect()} == pytest.approx(
        expected, rel=1e-9
    )


def test_unigram_scores_match_reference_sql_on_edge_cases(spark):
    docs = documents(spark, corpora.edge_case_documents())
    is_held_out = col("doc_id") % 3 == 0
    result = score_documents(
        corpora.with_conflicting_columns(docs), is_held_out
    ).toArrow()
    assert_unigram_columns(result, docs.withColumn("held_out", is_held_out).toArrow())


def test_sample_scores_match_sql_and_penalize_low_quality_held_out_docs(
    spark, sample_dir
):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in table["doc_id"].to_pylist()
    ]
    result = queries.language_model_scores(spark, sample_dir)
    assert_unigram_columns(
        result.toArrow(), table.append_column("held_out", pa.array(held_out))
    )
    labels = queries.read_table(spark, sample_dir, "labels")
    labelled = result.filter("held_out").join(labels, "doc_id")
    median_bpb = dict(
        labelled.groupBy("quality").agg(median("bits_per_byte")).collect()
    )
    assert median_bpb[1] < median_bpb[0] < 8


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_documents(documents(spark, [(1, "abc")]), lit(True)).collect()
    assert (row.bits_per_byte, row.train_tokens, row.n_known) == (
        pytest.approx(8),
        0,
        0,
    )
    assert score_documents(documents(spark, []), lit(False)).collect() == []
