"""Text statistics used by the quality rules."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from daytally.llm.batches import map_texts
from daytally.llm.characters import text_shape

SYMBOLS = b"#*$%&|<>"

# These patterns match word shapes (see `text_shape`).
_PLAIN_WORD = re.compile(rb",?[Aa]a*(?:,[Aa]a*)*,?[.,]?,?")
_NOISY_WORD = re.compile(rb"[.#]{2}")
_SENTENCE_END = re.compile(rb"a,?\.,?\Z")


class TextSignals(NamedTuple):
    """Document-level text statistics. Line counts exclude blank lines.

    `word_chars` counts code points in words, `n_symbols` characters in `SYMBOLS`, `n_dup_lines`
    duplicates of an earlier line, and `n_repeat_words` words covered by a repeated trigram.
    Plain words are alphabetic with ordinary casing and punctuation; noisy words contain consecutive
    symbols or sentence punctuation. `n_top_word` is the count of the most frequent word.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_plain_words: int
    n_noisy_words: int
    n_sentences: int
    n_top_word: int


def compute_signals(text: Column) -> Column:
    """Compute the text's `TextSignals` as a struct column."""
    return_type = pa.struct([(name, pa.int64()) for name in TextSignals._fields])
    return map_texts(lambda texts: list(map(measure, texts)), text, return_type)


def measure(text: str) -> TextSignals:
    """Compute the signals for a single text."""
    data, shape = text.encode(), text_shape(text)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    shape_counts = Counter(shape.split()).items()
    return TextSignals(
        n_words=len(words),
        word_chars=len(shape) - shape.count(b" "),
        n_symbols=len(data) - len(data.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_letters=shape.count(b"a") + shape.count(b"A"),
        n_capitals=shape.count(b"A"),
        n_digits=shape.count(b"0"),
        n_plain_words=sum(n for word, n in shape_counts if _PLAIN_WORD.fullmatch(word)),
        n_noisy_words=sum(n for word, n in shape_counts if _NOISY_WORD.search(word)),
        n_sentences=sum(n for word, n in shape_counts if _SENTENCE_END.search(word)),
        n_top_word=max(Counter(words).values(), default=0),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    first_seen: dict[tuple, int] = {}
    repeat_mask = bytearray(len(words))
    for start, trigram in enumerate(zip(words, words[1:], words[2:])):
        if (first := first_seen.setdefault(trigram, start)) != start:
            repeat_mask[first : first + 3] = repeat_mask[start : start + 3] = b"\1\1\1"
    return repeat_mask.count(1)
