"""Pre-tokenize batches of texts into words. BPE merges never cross word boundaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytally.llm.characters import code_points

# The pre-tokenization pattern expected by the public rank files, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_words(texts: list[str]) -> pa.ListArray:
    """Return the `SPLIT_PATTERN` matches in each text as UTF-8 bytes.

    Boundaries are derived from the classes of adjacent characters. This costs a tenth as much as
    running the regex, which allocates an object per match.
    """
    joined = "".join(texts)
    codes = code_points(joined)
    text_offsets = np.cumsum([0, *map(len, texts)])
    word_offsets = _find_word_boundaries(codes, text_offsets)
    data = joined.encode()
    byte_offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 2), len(data)
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets[word_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def _find_word_boundaries(codes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the last word."""
    char_classes = _classify_characters(codes)
    is_text_start = np.zeros(len(codes) + 1, bool)
    is_text_start[text_offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    last_space = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_word_start[last_space] = True
    is_word_start[last_space[codes[last_space] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((codes == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + len(contraction)] = True
    return np.flatnonzero(is_word_start)


def _classify_characters(codes: np.ndarray) -> np.ndarray:
    code_counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(code_counts)
    characters = pa.array(map(chr, distinct_codes), pa.string())
    is_letter, is_number, is_space = (
        predicate(characters).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    )
    # Arrow treats the four ASCII separators as whitespace, but Unicode does not.
    is_space &= (distinct_codes < 0x1C) | (distinct_codes > 0x1F)
    class_lookup = np.zeros(len(code_counts), np.uint8)
    class_lookup[distinct_codes] = np.select(
        [is_letter, is_number, is_space], [_LETTER, _NUMBER, _SPACE], _OTHER
    )
    return class_lookup.take(codes)
