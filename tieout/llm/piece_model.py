"""SentencePiece model wrapper that separates text normalisation from word segmentation."""

import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tieout.llm.texts import Texts

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 2**20
WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Serialised protobuf for a normaliser with no character map, dummy prefix or whitespace collapsing.
# Appending it to a serialised model overrides that model's normaliser.
IDENTITY_NORMALISER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece model, small enough to ship with every job.

    `splits_at_markers` is true if no piece has a whitespace marker after a non-marker character. A
    word and its leading markers are then segmented the same way regardless of context.
    """

    proto: bytes
    splits_at_markers: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model from `path`, defaulting to the BPE model in `$TOKENIZER_DIR`."""
        return cls.of(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @classmethod
    def of(cls, proto: bytes) -> "PieceModel":
        if len(proto) > MAX_MODEL_BYTES:
            raise ValueError(f"A model may have at most {MAX_MODEL_BYTES} bytes")
        processor = SentencePieceProcessor(model_proto=proto)
        pieces = processor.id_to_piece(list(range(len(processor))))
        crosses_word_boundary = re.compile(
            f"[^{WHITESPACE_MARKER}]{WHITESPACE_MARKER}"
        ).search
        has_markers = WHITESPACE_MARKER in pieces and " " not in processor.normalize(
            "a b"
        )
        return cls(proto, has_markers and not any(map(crosses_word_boundary, pieces)))

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    def segmenter(self) -> SentencePieceProcessor:
        """Return a processor for the already normalised chunks produced by `cut`."""
        return SentencePieceProcessor(model_proto=self.proto + IDENTITY_NORMALISER_SPEC)

    def cut(
        self, texts: Texts, processor: SentencePieceProcessor
    ) -> tuple[Texts, np.ndarray]:
        """Split texts into normalised chunks that no piece spans; return them and per-text counts.

        Whitespace markers are stored as spaces, which take one byte instead of three.
        """
        normalised = [
            processor.normalize(text) or b"" for text in texts.to_binaries().to_pylist()
        ]
        if self.splits_at_markers:
            normalised = [
                text.replace(WHITESPACE_MARKER.encode(), b" ") for text in normalised
            ]
        normalised_texts = Texts.of(pa.array(normalised, pa.binary()))
        is_boundary = np.zeros(len(normalised_texts.data) + 1, bool)
        if self.splits_at_markers:
            is_marker = normalised_texts.data == ord(" ")
            is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
        is_boundary[normalised_texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return Texts(normalised_texts.data, offsets), np.diff(
            np.searchsorted(offsets, normalised_texts.bounds)
        )
