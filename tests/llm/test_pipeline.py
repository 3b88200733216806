import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import documents, replace_random_words, random_text
from tests.support.tables import row_multiset
from tieout.llm.tokens import default_tokenizer_file

QUESTION = random_text(50, 25)


def write_corpus(
    spark, data_dir, rows: list[corpora.Document]
) -> list[tuple[str, str]]:
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    pq.write_table(
        corpora.document_table([(1, QUESTION)], "item_id"),
        data_dir / "benchmark.parquet",
    )
    return docs.dtypes


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The password is a fake test value.
    text_with_secret = f"{random_text(54, 30)} password=Xk39vPq2z {random_text(55, 30)}"
    clean_rows = [
        (1, random_text(51, 3000)),
        (2, random_text(52, 200)),
        (None, random_text(56, 40)),
    ]
    low_quality_rows = [(3, None), (4, ""), (5, "spam and eggs " * 50)]
    duplicate_rows = [
        (2, random_text(52, 200)),
        (6, replace_random_words(random_text(52, 200), 1, 2)),
    ]
    contaminated_rows = [(7, f"{random_text(53, 100)} {QUESTION}")]
    rows = [
        *clean_rows,
        (8, text_with_secret),
        *contaminated_rows,
        *duplicate_rows,
        *low_quality_rows,
    ]
    input_dtypes = write_corpus(spark, tmp_path, rows)

    segments = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    final_rows = [*clean_rows, (8, text_with_secret.replace("Xk39vPq2z", "[REDACTED]"))]
    for (stage_name, _), expected in zip(
        corpus_pipeline.STAGES, [rows[:7], rows[:5], rows[:4], final_rows]
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        assert stage_df.dtypes == input_dtypes
        assert row_multiset(stage_df.select("doc_id", "text")) == row_multiset(expected)

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert {segment.doc_id for segment in segments} == dict(final_rows).keys()
    for doc_id, text in final_rows:
        doc_segments = sorted(
            (segment.start, segment.ids)
            for segment in segments
            if segment.doc_id == doc_id
        )
        *ids, eos_id = np.frombuffer(
            b"".join(ids for _, ids in doc_segments), "<u4"
        ).tolist()
        assert (tokenizer.decode(ids), eos_id) == (text, 1)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
