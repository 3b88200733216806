"""Encode batches of texts to token ids using a Hugging Face `tokenizers` file.

A byte-level BPE never merges across the start of a word or the end of a run of letters. For these
tokenizers, texts are split at those boundaries and each distinct piece is encoded once, which gives
the same ids in a fraction of the time. Other tokenizers fall back to encoding whole texts.
"""

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tieout.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    range_sums,
    to_binaries,
)
from tieout.llm.texts import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_PIECES = 600_000

BYTE_VALUES = np.arange(256)
IS_LETTER = ((BYTE_VALUES | 32) >= ord("a")) & ((BYTE_VALUES | 32) <= ord("z"))
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
MAY_START_SPACE = (BYTE_VALUES <= ord(" ")) | np.isin(
    BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)

# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CODEPOINT = {
    byte: 0x100 + index for index, byte in enumerate(UNPRINTABLE_BYTES)
}
# Latin and basic Cyrillic letters, with an optional leading space, are pre-tokenized as one word.
PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes texts with the tokenizer defined by `tokenizer_json`, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _uses_byte_level_pretokenizer(self._tokenizer)
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and per-text offsets. Invalid UTF-8 is decoded as U+FFFD."""
        strings = texts.to_strings()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        is_splittable = [
            self._may_cut and not any(token in text for token in added_tokens)
            for text in strings
        ]
        texts = Texts.of(pa.array(strings, pa.string()))
        splits = _piece_bounds(texts, np.array(is_splittable, bool))

        pieces = pc.dictionary_encode(to_binaries(texts.data, splits).view(pa.string()))
        ids, bounds = from_binary_array(
            self._ids_of(pieces.dictionary).take(pieces.indices), np.uint32
        )
        first_piece_idx = np.searchsorted(splits, texts.bounds)
        return ids, sizes_to_offsets(
            range_sums(np.diff(bounds), first_piece_idx[:-1], first_piece_idx[1:])
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        if len(self._remembered) > MAX_CACHED_PIECES:
            self._remembered.clear()
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        cache = self._remembered
        uncached = [piece for piece in pieces if piece not in cache]
        plain_word_mask = pc.match_substring_regex(
            pa.array(uncached, pa.string()), PLAIN_WORD_PATTERN
        )
        tokenize_word = self._tokenizer.model.tokenize
        for piece, is_plain_word in zip(
            uncached, plain_word_mask.to_numpy(zero_copy_only=False).tolist()
        ):
            if is_plain_word and self._may_cut:
                byte_level_piece = (
                    piece.encode().decode("latin-1").translate(BYTE_TO_CODEPOINT)
                )
                ids = [token.id for token in tokenize_word(byte_level_piece)]
            else:
                ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
            cache[piece] = array("I", ids).tobytes()
        return pa.array([cache[piece] for piece in pieces], pa.binary())


def _uses_byte_level_pretokenizer(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            re.match(PLAIN_WORD_PATTERN, token.content) for token in added_tokens
        )
    )


def _piece_bounds(texts: Texts, is_splittable: np.ndarray) -> np.ndarray:
    """Return split offsets: before a word's leading space and between a letter and other ASCII."""
    data = texts.data
    is_letter = IS_LETTER[texts.data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~MAY_START_SPACE[data[1:]]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-1] &= np.repeat(is_splittable, texts.sizes)
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
