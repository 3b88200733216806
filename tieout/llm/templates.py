"""Normalise texts into templates by masking numbers, units and names with typed placeholders.

Case, punctuation and whitespace are dropped. Any capitalised word counts as a name, since nothing
else distinguishes `Tom` from `How` at the start of a sentence. A text whose case was changed would
therefore not match its own template, so every text is templated at three masking levels, each
masking more token kinds than the last.
"""

import unicodedata
from enum import IntEnum
from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import (
    sizes_to_offsets,
    find,
    mix64,
    parent_indices,
    range_sums,
    ranges,
)
from tieout.llm.texts import hash_ranges


class TokenKind(IntEnum):
    WORD = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


# Each level is the highest token kind replaced by a placeholder. WORD masks nothing.
MASKING_LEVELS = (TokenKind.WORD, TokenKind.UNIT, TokenKind.NAME)

NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen half"""

# Units of length, mass, volume, time, money and proportion. Plurals also match.
UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch
inches foot feet yard mile milligram gram kilogram ounce pound ton tonne milliliter millilitre liter
litre cup pint quart gallon second minute hour day week month year cent dollar euro yen rupee
percent degree"""

# Abbreviations count as units only when they follow a number.
UNIT_ABBREVIATIONS = (
    "mm cm m km ft yd mi mg g kg oz lb lbs ml l gal s sec min h hr hrs mph kph"
)
UNIT_SIGNS = "%‰°"
SENTENCE_DELIMITERS = '\n\r.?!:;…"“”«»。？！：'

SEPARATOR, SMALL_LETTER, CAPITAL, DIGIT, UNIT_SIGN, IDEOGRAPH = range(6)


class Template(NamedTuple):
    """The tokens of a batch of texts.

    `shapes` holds the masked hashes used for comparison, `values` the unmasked hashes, and `kinds`
    the token kinds. `opens` flags whether a sentence or line starts at each token, with one extra
    entry for the end.
    """

    shapes: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray
    opens: np.ndarray

    def rows(self) -> np.ndarray:
        return parent_indices(np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.shapes)
        )


class Canonicaliser:
    def __init__(self):
        plurals = " ".join(f"{unit}s" for unit in UNIT_WORDS.split())
        lexicons = [NUMBER_WORDS, f"{UNIT_WORDS} {plurals}", UNIT_ABBREVIATIONS]
        self._listed, _, _, bounds, _ = _tokenize(lexicons)
        self._list_of = np.append(parent_indices(np.diff(bounds)), -1).astype(np.int8)

    def templates(self, texts: list[str]) -> dict[TokenKind, Template]:
        """Build a template of the texts for each of the `MASKING_LEVELS`."""
        values, first_class, second_class, bounds, is_sentence_start = _tokenize(texts)
        lexicon_idx = self._list_of[find(values, self._listed)]
        is_number = (first_class == DIGIT) | (lexicon_idx == 0)
        follows_number = np.insert(is_number, 0, False)
        follows_number[bounds] = False

        kinds = np.zeros(len(values), np.int8)
        kinds[(first_class == CAPITAL) & (second_class == SMALL_LETTER)] = (
            TokenKind.NAME
        )
        kinds[(first_class == UNIT_SIGN) | (lexicon_idx == 1)] = TokenKind.UNIT
        kinds[(lexicon_idx == 2) & follows_number[:-1]] = TokenKind.UNIT
        kinds[is_number] = TokenKind.NUMBER
        return {
            level: _build_template(
                values, kinds * (kinds <= level), bounds, is_sentence_start
            )
            for level in MASKING_LEVELS
        }


def _build_template(
    values: np.ndarray,
    kinds: np.ndarray,
    bounds: np.ndarray,
    is_sentence_start: np.ndarray,
) -> Template:
    """Build a template, merging adjacent placeholders of one kind, as in `1,250.5` or `Mary Ann`."""
    is_continuation = np.zeros(len(kinds) + 1, bool)
    is_continuation[1:-1] = (kinds[1:] == kinds[:-1]) & (kinds[1:] != TokenKind.WORD)
    is_continuation[bounds] = False
    edges = np.flatnonzero(~is_continuation)
    merged = values[edges[:-1]]
    kinds = kinds[edges[:-1]]

    multi_token_idx = np.flatnonzero(np.diff(edges) > 1)
    sizes = edges[multi_token_idx + 1] - edges[multi_token_idx]
    positional_hashes = mix64(
        values[ranges(edges[multi_token_idx], sizes)] + ranges(0, sizes).view(np.uint64)
    )
    merged[multi_token_idx] = range_sums(
        positional_hashes, sizes_to_offsets(sizes)[:-1], sizes_to_offsets(sizes)[1:]
    )

    shapes = merged.copy()
    placeholder_idx = np.flatnonzero(kinds)
    shapes[placeholder_idx] = mix64(kinds[placeholder_idx])
    return Template(
        shapes, merged, kinds, np.searchsorted(edges, bounds), is_sentence_start[edges]
    )


def _tokenize(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Split texts into tokens: runs of letters, runs of digits, unit signs and ideographs.

    Returns each token's case-insensitive hash, the classes of its first and second characters,
    the token offsets of each text, and the sentence-start flags.
    """
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    alphabet = np.concatenate(
        [np.arange(128), np.unique(code_points[code_points >= 128])]
    )
    class_table = np.zeros(alphabet[-1] + 1, np.uint8)
    casefold_table = np.zeros(alphabet[-1] + 1, np.uint16)
    for code_point in alphabet.tolist():
        class_table[code_point] = _classify_char(chr(code_point))
        casefold_table[code_point] = (
            ord(unicodedata.normalize("NFKC", chr(code_point)).casefold()[0]) % 0xFFFF
        )

    classes = class_table[code_points]
    caseless_classes = classes - (classes == CAPITAL)
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = (caseless_classes[1:] != caseless_classes[:-1]) | (
        caseless_classes[1:] >= UNIT_SIGN
    )
    in_token = caseless_classes != SEPARATOR
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
    hashes = hash_ranges(
        casefold_table[code_points].view(np.uint8), 2 * starts, 2 * ends
    )
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    delimiter_pos = np.flatnonzero(~in_token & (code_points != ord(" ")))
    delimiter_pos = delimiter_pos[
        np.isin(code_points[delimiter_pos], list(map(ord, SENTENCE_DELIMITERS)))
    ]
    is_decimal = (code_points[delimiter_pos] == ord(".")) & (
        classes.take(delimiter_pos + 1, mode="clip") == DIGIT
    )
    is_sentence_start = np.zeros(len(starts) + 1, bool)
    is_sentence_start[bounds] = is_sentence_start[
        np.searchsorted(starts, delimiter_pos[~is_decimal])
    ] = True
    return hashes, classes[starts], classes[starts + 1], bounds, is_sentence_start


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Sc" or character in UNIT_SIGNS:
        return UNIT_SIGN
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category in ("Lu", "Lt"):
        return CAPITAL
    return {"L": SMALL_LETTER, "M": SMALL_LETTER, "N": DIGIT}.get(
        category[0], SEPARATOR
    )
