"""Regex-based secret detection and candidate extraction for the classifier."""

import re
from collections.abc import Iterator
from typing import NamedTuple

CONTEXT_BEFORE, CONTEXT_AFTER = 24, 8
# Longer candidates are split into pieces of at most this many characters for scoring.
MAX_PIECE_CHARS = 256


class Span(NamedTuple):
    """A half-open character range `[start, end)` in a text."""

    kind: str
    start: int
    end: int


class Finding(NamedTuple):
    """Classifier input: a candidate value and its surrounding context."""

    before: str
    value: str
    after: str


# Maps each kind to (pattern, minimum secret length). The last capture group is the secret.
BASE_DETECTION_RULES = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# A run of typical key characters. Mixed case or letters next to digits distinguish it from a word.
KEY_LIKE_PATTERN = re.compile(
    r"(?<![\w+/-])[\w+/-][\w+/.-]{10,}[\w+/-]={0,2}", re.ASCII
)
MIXED_CHARS_PATTERN = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")
# Passwords also mix character classes, but can be any length and contain symbols.
PASSWORD_CHAR_CLASS = r"[\w!#$%&*?]"
PASSWORD_LIKE_PATTERN = re.compile(
    rf"(?<!{PASSWORD_CHAR_CLASS})(?={PASSWORD_CHAR_CLASS}*?(?:{MIXED_CHARS_PATTERN.pattern})){PASSWORD_CHAR_CLASS}+"
)
# Matches the password in a URL or the right-hand side of an assignment.
ASSIGNMENT_PATTERN = re.compile(
    r"""://[^\s:/@]+:([^\s/@]{4,})@|[\w"'] ?[:=](?!//) *["']?([^\s"',;=][^\s"',;]{5,})"""
)
PLAIN_WORD_PATTERN = re.compile(r"[^\W\d_]+[.!?)]*")

# Matches every text containing a base rule match or a candidate, and runs much faster in Arrow.
PREFILTER_PATTERN = r"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{24}"


def find_base_spans(text: str, full_match: bool = False) -> list[Span]:
    """Return each base rule's leftmost matches that meet its minimum length.

    Spans are sorted by start offset, then by rule order. Each covers only the secret unless
    `full_match` is set, in which case it also includes the name the secret is assigned to.
    """
    spans = [
        Span(kind, *match.span(0 if full_match else 1))
        for kind, (pattern, min_length) in BASE_DETECTION_RULES.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span.start)


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted `(start, end)` offsets of all potential credentials."""
    spans = {
        match.span()
        for match in KEY_LIKE_PATTERN.finditer(text)
        if MIXED_CHARS_PATTERN.search(match[0])
    }
    if ":" in text or "=" in text:
        for match in ASSIGNMENT_PATTERN.finditer(text):
            if match[1] or not PLAIN_WORD_PATTERN.fullmatch(match[2]):
                spans.add(match.span(match.lastindex))
    sorted_spans = sorted(
        spans | set(_find_password_spans(text)), key=lambda span: (span[0], -span[1])
    )
    max_end = 0
    for span in sorted_spans:
        if span[1] > max_end:
            spans.add(span)
            max_end = span[1]
    return sorted(spans)


def _find_password_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield password-like spans, skipping ahead to each mixed-character word since few occur."""
    pos = 0
    while mixed_match := MIXED_CHARS_PATTERN.search(text, pos):
        match = PASSWORD_LIKE_PATTERN.search(
            text, max(pos, text.rfind(" ", pos, mixed_match.start()))
        )
        yield match.span()
        pos = match.end()


def extract_findings(text: str, start: int, end: int) -> Iterator[Finding]:
    """Yield the candidate in pieces of at most `MAX_PIECE_CHARS`, each with its context."""
    for piece_start in range(start, end, MAX_PIECE_CHARS):
        piece_end = min(piece_start + MAX_PIECE_CHARS, end)
        before = text[max(0, piece_start - CONTEXT_BEFORE) : piece_start]
        yield Finding(
            before,
            text[piece_start:piece_end],
            text[piece_end : piece_end + CONTEXT_AFTER],
        )
