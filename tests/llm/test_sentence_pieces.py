import hashlib
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support.tables import row_multiset, read_rows
from tieout.llm import queries
from tieout.llm.piece_model import WHITESPACE_MARKER, PieceModel
from tieout.llm.sentence_pieces import ChunkTableConfig, decoded, encode_documents

FRAGMENTS = [
    *f"   {WHITESPACE_MARKER}\n\r\t\xa0\x00é😀語7",
    "the",
    "of",
    "<s>",
    "</s>",
    "<0x41>",
    " " * 40,
]
MULTI_SHARD_TABLE = ChunkTableConfig(
    block_bytes=2000, blocks_per_shard=20, max_shards=3
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def adversarial_documents() -> list[corpora.Document]:
    """Return synthetic documents mixing whitespace, markers, control tokens and out-of-vocabulary characters."""
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(400)]
    return (
        list(enumerate(texts, 100))
        + corpora.edge_case_documents()
        + corpora.duplicate_id_rows()
    )


def encode_with_sentencepiece(model, rows, **encode_kwargs):
    encode = model.processor().encode
    return [(doc_id, encode(text or "", **encode_kwargs)) for doc_id, text in rows]


@pytest.mark.parametrize("table", [ChunkTableConfig(), MULTI_SHARD_TABLE])
def test_encode_and_decode_match_sentencepiece(spark, model, table):
    rows = adversarial_documents()
    decode = model.processor().decode
    docs = corpora.with_conflicting_columns(documents(spark, rows)).withColumn(
        "ids", lit(1)
    )
    encoded = encode_documents(docs, model, table=table).select(
        "*", decoded("ids", model)
    )
    expected = encode_with_sentencepiece(model, rows, add_eos=True)
    assert model.splits_at_markers
    assert row_multiset(encoded) == row_multiset(
        (doc_id, ids, decode(ids)) for doc_id, ids in expected
    )


def test_supports_custom_normalizer_and_multiword_pieces(spark, model):
    # Synthetic model variants: one collapses repeated spaces, the other adds a two-word piece.
    piece = f"{WHITESPACE_MARKER}of{WHITESPACE_MARKER}the".encode()
    normalizing_model = PieceModel.of(model.proto + bytes.fromhex("1a02 2001"))
    multiword_model = PieceModel.of(
        model.proto + bytes([10, len(piece) + 2, 10, len(piece)]) + piece
    )
    assert normalizing_model.splits_at_markers and not multiword_model.splits_at_markers

    rows = [*adversarial_documents(), (1000, "most of the time")]
    for variant in (normalizing_model, multiword_model):
        encoded = encode_documents(
            documents(spark, rows), variant, add_start=True, add_end=False
        )
        expected = encode_with_sentencepiece(variant, rows, add_bos=True)
        assert (
            row_multiset(encoded)
            == row_multiset(expected)
            != row_multiset(encode_with_sentencepiece(model, rows, add_bos=True))
        )


def test_handles_invalid_utf8_and_invalid_token_ids(spark, model):
    processor = model.processor()
    invalid_utf8 = b"a\xff \xe2\x96 b"
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(invalid_utf8).alias("text")
    )
    assert encode_documents(docs, model).first().ids == processor.encode(
        invalid_utf8, add_eos=True
    )

    invalid_ids_df = spark.createDataFrame(
        [(None,), ([],), ([300, None, -1, 2**40],)], "ids array<long>"
    )
    expected = ["", "", processor.decode([300, *[processor.unk_id()] * 3])]
    assert row_multiset(invalid_ids_df.select(decoded("ids", model))) == row_multiset(
        zip(expected)
    )


def test_10mb_document_round_trips(spark, model):
    text = corpora.generate_long_text()
    encoded = encode_documents(documents(spark, [(1, text)]), model)
    assert encoded.select(decoded("ids", model)).first()[0] == text


def test_sample_digests_match_sentencepiece(spark, model, sample_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    decode = model.processor().decode
    assert row_multiset(
        queries.sentence_piece_round_trip(spark, sample_dir)
    ) == row_multiset(
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decode(ids)))
        for doc_id, ids in encode_with_sentencepiece(model, rows, add_eos=True)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, model, rows):
    expected = encode_with_sentencepiece(model, rows, add_eos=True)
    assert row_multiset(
        encode_documents(documents(spark, rows), model)
    ) == row_multiset(expected)
