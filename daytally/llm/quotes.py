"""Separate a message's original text from quoted text, using only built-in Spark functions.

Literal replacements and single-character splits are used where possible. Regular expressions
are several times more expensive, and `split` recompiles its pattern for every value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    btrim,
    concat,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from daytally.llm.columns import make_struct

_QUOTE_MARKS = " \t>"
# Everything after this marker line is quoted, even without quote marks.
_ORIGINAL_MESSAGE_MARKER = r"(?im)^-{2,} ?Original Message ?-{2,}[ \t]*$"
# Attribution lines that email clients put before a quote, in English, German, French and Spanish.
_ATTRIBUTION = r"(?i)(?:wrote|writes|said|schrieb.{0,80}|a écrit|escribió)\s?:\s*\z"
_SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")
# Parsed lines never contain these characters, so they are safe paragraph and sentence delimiters.
_NEW_PARAGRAPH, _NEW_SENTENCE = "\n", "\r"
# Anything but letters, digits and the delimiters. The first class is only a fast path for a-z.
_IGNORED_CHARS = r"[\P{Lower}&&[^\p{L}\p{N}\n\r]]"


def parse_lines(text: Column) -> Column:
    """Parse text into structs of the raw `line`, its quote `depth` and its unprefixed `body`."""

    def parse_line(line: Column, base_depth: Column) -> Column:
        body = ltrim(line, lit(_QUOTE_MARKS))
        prefix = left(line, octet_length(line) - octet_length(body))
        depth = base_depth + octet_length(_replace_all(prefix, [" ", "\t"], ""))
        return make_struct(line=line, depth=depth, body=body)

    def parse_part(part: Column, base_depth: Column) -> Column:
        normalized = _replace_all(part, ["\r\n", "\r"], "\n")
        lines = split(when(part.contains("\r"), normalized).otherwise(part), "\n")
        return transform(lines, lambda line: parse_line(line, base_depth))

    parts = when(text.contains("--"), split(text, _ORIGINAL_MESSAGE_MARKER)).otherwise(
        array(text)
    )
    return flatten(transform(parts, parse_part))


def strip_quotes(lines: Column) -> Column:
    """Rebuild the text from parsed lines, dropping quoted lines and attribution lines."""
    unquoted = F.filter(
        lines,
        lambda line, index: (line.depth == 0) & ~_is_attribution(lines, line, index),
    )
    return btrim(
        regexp_replace(array_join(unquoted.line, "\n"), r"\n\n\n+", "\n\n"), lit("\n")
    )


def extract_passages(lines: Column) -> Column:
    """Return the `depth`, `hash` and `length` of each sentence in the parsed lines, quoted or not.

    Sentences are normalized to lowercase letters and digits, so rewrapping has no effect. A sentence
    also ends at the end of its paragraph: consecutive non-blank lines with the same quote depth.
    """

    def add_paragraph_marker(line: Column, index: Column) -> Column:
        prev_line = get(lines, index - 1)
        is_continuation = (prev_line.depth == line.depth) & (prev_line.body != "")
        marker = concat(lit(_NEW_PARAGRAPH), line.depth, lit(_NEW_SENTENCE))
        body = when(_is_attribution(lines, line, index), "").otherwise(line.body)
        return concat(when(is_continuation, " ").otherwise(marker), body)

    def hash_sentences(segments: Column) -> Column:
        depth = get(segments, 0).try_cast("int")
        sentences = array_remove(F.slice(segments, 2, size(segments)), "")
        return transform(
            sentences,
            lambda s: make_struct(depth=depth, hash=xxhash64(s), length=length(s)),
        )

    joined = lower(array_join(transform(lines, add_paragraph_marker), ""))
    delimited = _replace_all(
        _replace_all(joined, ["\t"], " "), _SENTENCE_ENDS, _NEW_SENTENCE
    )
    paragraphs = split(
        regexp_replace(_replace_all(delimited, [" "], ""), _IGNORED_CHARS, ""),
        _NEW_PARAGRAPH,
    )
    segmented = transform(paragraphs, lambda paragraph: split(paragraph, _NEW_SENTENCE))
    return flatten(transform(segmented, hash_sentences))


def unquoted_hash(passages: Column) -> Column:
    """Return a combined hash of the unquoted passages, or null if there are none."""
    return _hash_at_depth(passages, lit(0))


def quotation_hash(passages: Column) -> Column:
    """Hash the shallowest quote level. Matches the `unquoted_hash` of a fully quoted message."""
    min_depth = array(array_min(array_remove(passages.depth, 0)))
    return get(transform(min_depth, lambda depth: _hash_at_depth(passages, depth)), 0)


def context_hash(passages: Column) -> Column:
    """Hash the second-shallowest quote level. Matches the quoted message's `quotation_hash`."""
    depths = sort_array(array_distinct(array_remove(passages.depth, 0)))
    return get(
        transform(F.slice(depths, 2, 1), lambda depth: _hash_at_depth(passages, depth)),
        0,
    )


def _hash_at_depth(passages: Column, depth: Column) -> Column:
    matching = F.filter(passages, lambda passage: passage.depth == depth)
    return when(array_contains(passages.depth, depth), xxhash64(matching.hash))


def _replace_all(text: Column, substrings: Iterable[str], replacement: str) -> Column:
    for substring in substrings:
        text = replace(text, lit(substring), lit(replacement))
    return text


def _is_attribution(lines: Column, line: Column, index: Column) -> Column:
    next_line = get(lines, index + 1)
    after_next = get(lines, index + 2)
    next_depth = greatest(
        next_line.depth, when(next_line.body == "", after_next.depth), lit(0)
    )
    return (
        (next_depth > line.depth)
        & line.body.contains(":")
        & line.body.rlike(_ATTRIBUTION)
    )
