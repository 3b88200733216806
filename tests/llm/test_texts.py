import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import WORD
from tieout.llm.texts import Texts

PIECES = [*" \t\n\x0b\x1c\x00\xa0aAé", "abcdefgh"]
BATCHES = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES)).map("".join), max_size=6
)


@settings(deadline=None)
@given(BATCHES)
def test_words_split_per_text_and_hash_without_collisions(batch):
    texts = Texts.of(pa.array(["skipped", *batch], pa.string())[1:])
    words = texts.words()
    expected = [WORD.findall(text or "") for text in batch]
    decoded_words = [
        texts.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert (decoded_words, words.counts.tolist()) == (
        sum(expected, []),
        [*map(len, expected)],
    )
    hashes = texts.hashes(words).tolist()
    assert (
        len(set(decoded_words))
        == len(set(hashes))
        == len(set(zip(decoded_words, hashes)))
    )
    assert [
        text for _, chunk in texts.slices(9) for text in chunk.to_strings()
    ] == texts.to_strings()


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=12), max_size=6))
def test_cut_out_merges_overlapping_ranges_per_text(batch):
    texts = Texts.of(pa.array(batch, pa.string()))
    offset_texts = zip(texts.bounds, batch)
    match_starts = [
        offset + match.start()
        for offset, text in offset_texts
        for match in re.finditer("(?=aa)", text)
    ]
    starts = np.array(match_starts[::-1], np.int64)
    retained, spans = texts.cut_out(starts, starts + 2)
    assert retained.to_strings() == [re.sub("aa+", "", text) for text in batch]
    for text, actual_spans in zip(batch, spans.to_pylist(), strict=True):
        expected_spans = [match.span() for match in re.finditer("aa+", text)]
        assert [(span["start"], span["end"]) for span in actual_spans] == expected_spans
