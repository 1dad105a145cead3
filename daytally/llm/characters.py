"""Compute text shapes by replacing each character with a symbol for its character class."""

from __future__ import annotations

import unicodedata

import numpy as np

# Whitespace, lowercase or caseless letter, uppercase, digit, sentence end, other punctuation, other.
SHAPES = b" aA0.,#"

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?。！？।؟"
_MARKUP = "#*%&@/\\_"
# No letter, digit or punctuation mark lies beyond the first four planes of Unicode.
_NUM_CODE_POINTS = 0x40000


def _char_shape(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "A" if category in ("Lu", "Lt") else "a"
    if category[0] == "P" and character not in _MARKUP:
        return "." if character in _SENTENCE_ENDS else ","
    if category[0] == "N":
        return "0"
    return " " if character in _WHITE_SPACE else "#"


_SHAPE_TABLE = np.frombuffer(
    "".join(map(_char_shape, map(chr, range(_NUM_CODE_POINTS)))).encode(), np.uint8
)


def code_points(text: str) -> np.ndarray:
    """Convert the text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def shapes(codes: np.ndarray) -> np.ndarray:
    """Map each code point to its character class byte in `SHAPES`."""
    return _SHAPE_TABLE.take(codes, mode="clip")


def text_shape(text: str) -> bytes:
    """Return one `SHAPES` byte per character, e.g. `Aaa, 00.` for `Née, 42!`."""
    return shapes(code_points(text)).tobytes()
