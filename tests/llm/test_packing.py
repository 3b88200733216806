import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support.tables import read_rows
from tieout.llm import queries
from tieout.llm.packing import (
    PackingConfig,
    assemble_windows,
    fit_windows,
    pack_documents,
    partition_by_differencing,
)
from tieout.llm.texts import Texts
from tieout.llm.tokens import Encoder, default_tokenizer_file

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　aZé×я中😀1.'-",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(default_tokenizer_file()).with_name(request.param).read_text()
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def validated_window_sizes(pieces: list) -> list[int]:
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(windows[piece.sequence_id]) and piece.length > 0
        windows[piece.sequence_id].append(piece.length)
    return [sum(lengths) for lengths in windows.values()]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(both_encoders, texts):
    tokenizer, encoder = both_encoders
    ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


def test_differencing_matches_textbook_partitions():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(partition_by_differencing(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(partition_by_differencing(sizes, 3), sizes)) == [
        8,
        11,
        11,
    ]


@pytest.mark.parametrize("n_windows", [1, 2, 3, 7, 50])
def test_differencing_loads_match_naive_karmarkar_karp(n_windows):
    for seed in range(40):
        sizes = np.random.default_rng(seed).integers(1, 10**12, seed + 1)
        partitions = [[0] * (n_windows - 1) + [size] for size in sizes.tolist()]
        while len(partitions) > 1:
            *partitions, second_widest, widest = sorted(
                partitions, key=lambda p: p[-1] - p[0]
            )
            partitions.append(
                sorted(a + b for a, b in zip(widest, reversed(second_widest)))
            )
        loads = np.bincount(
            partition_by_differencing(sizes, n_windows), sizes, n_windows
        )
        assert sorted(loads) == partitions[0]


def test_adds_windows_before_splitting_documents():
    sizes = np.full(30, 60)
    all_false = np.zeros(30, bool)
    unsplit_sizes, windows = fit_windows(
        sizes, all_false, PackingConfig(capacity=100, max_padding=1.0)
    )
    assert unsplit_sizes.tolist() == sizes.tolist() and len(set(windows)) == 30
    split_sizes, windows = fit_windows(
        sizes, all_false, PackingConfig(capacity=100, max_padding=0.0)
    )
    assert np.bincount(windows, split_sizes).tolist() == [100] * 18
    assert set(accumulate(sizes)) <= set(accumulate(split_sizes))


def test_every_token_is_packed_into_exactly_one_window(spark, tokenizer):
    rows = corpora.edge_case_documents() + corpora.duplicate_id_rows()
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    packed = pack_documents(docs, PackingConfig(capacity=256, pool_pieces=100))
    pieces = packed.collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    token_ids = [
        (doc_id, [*encode_token_ids(tokenizer, text), 1]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (i, len(ids), *pair) for i, ids in token_ids for pair in enumerate(ids)
    )
    assert max(validated_window_sizes(pieces)) <= 256

    windows = {
        row.sequence_id: row
        for row in assemble_windows(packed, 256, pad_id=7).collect()
    }
    for piece in pieces:
        window = windows[piece.sequence_id]
        assert window.ids[4 * piece.offset :].startswith(piece.ids)
        assert window.ids[4 * window.n_tokens :] == b"\x07\0\0\0" * (
            256 - window.n_tokens
        )


def test_packs_sample_with_under_two_percent_padding(spark, sample_dir, tokenizer):
    rows = read_rows(sample_dir, "documents")
    token_ids = {
        row["doc_id"]: np.array([*encode_token_ids(tokenizer, row["text"]), 1], "<u4")
        for row in rows
    }
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    window_sizes = validated_window_sizes(pieces)
    assert max(window_sizes) <= 2048
    assert (
        sum(map(len, token_ids.values()))
        == sum(window_sizes)
        > 0.98 * 2048 * len(window_sizes)
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []
