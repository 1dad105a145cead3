"""Detect and redact PII using regex patterns and a trained character-level tagger.

The patterns match email addresses, IPv4 addresses, valid card numbers and international phone
numbers. The tagger also scans the full text and adds what they miss: other formats of those kinds,
ID and account numbers, and access keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from daytally.functions.cells import named
from daytally.llm.batches import map_texts
from daytally.llm.char_tagger import CharTagger, LabelledText
from daytally.llm.char_tagger_training import train_tagger
from daytally.llm.columns import make_struct, text_or_empty, with_struct_fields
from daytally.llm.pii_examples import generate_examples
from daytally.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from daytally.llm.training import SampleLimits, sample_texts_by_label, text_key_columns

TRAINING_SAMPLE = SampleLimits(rows=500, characters=1_000_000)
NUM_SYNTHETIC_EXAMPLES = 3_000

# The minimal pattern a predicted span must contain to be accepted as its kind.
_PLAUSIBILITY_PATTERNS = {
    "email": r"(?i)\w(@| ?[\[(]at[\])] ?)\w",
    "ip": r"(?i)([0-9a-f]{1,4}[.:]){3}[0-9a-f]",
    "card": r"(\d\D?){13}",
    "phone": r"(\d\D{0,2}){9}",
    "id_number": r"(\d\D?){9}",
    "secret": r"(?=\D{0,19}\d)\w{20}",
}
_UNCOVERED = re.compile(b"\0+")
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("by_pattern", pa.bool_()),
    ]
)


def fit_pii_tagger(
    docs: DataFrame,
    labelled_examples: Sequence[LabelledText] = (),
    *,
    limits: SampleLimits = TRAINING_SAMPLE,
    text_col: str = "text",
) -> CharTagger:
    """Train the tagger on a document sample, capped by `limits` and labelled by the patterns.

    Synthetic examples built from the sample's words cover formats that the patterns miss.
    Hand-annotated `labelled_examples` can add further kinds, such as names.
    """
    text = text_or_empty(text_col)
    candidates_df = docs.select(
        *text_key_columns(text), text.rlike("[0-9@]").alias("label")
    )
    texts_by_label = sample_texts_by_label(docs, text_col, candidates_df, limits)
    texts = [text for group in texts_by_label.values() for text in group]
    pattern_examples = (
        LabelledText(text, list(find_pattern_spans(text))) for text in texts
    )
    return train_tagger(
        [
            *pattern_examples,
            *generate_examples(texts, NUM_SYNTHETIC_EXAMPLES),
            *labelled_examples,
        ]
    )


def find_pii(
    docs: DataFrame, tagger: CharTagger, *, text_col: str = "text"
) -> DataFrame:
    """Add `spans`: structs of `kind`, `start`, exclusive `end` (code points) and `by_pattern`.

    All pattern matches are kept, even where two kinds overlap. Parts of a tagger span that no
    pattern covers are added if they pass the plausibility check for their kind. Spans are sorted
    by kind (`PATTERN_KINDS` first), then by start.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows get
    identical spans, and empty input produces empty output. No shuffle is required.
    """
    spans = map_texts(
        lambda texts: find_all_spans(texts, tagger),
        text_or_empty(text_col),
        pa.list_(_SPAN_TYPE),
    )
    return with_struct_fields(docs, make_struct(spans=spans))


def redact_pii(
    docs: DataFrame, tagger: CharTagger, *, text_col: str = "text"
) -> DataFrame:
    """Replace each `find_pii` span in the text column with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder. Null texts stay null, and no column is added.
    """

    def redact_batch(texts: list[str]) -> list[str]:
        return list(map(_redact_spans, texts, find_all_spans(texts, tagger)))

    redacted = map_texts(redact_batch, text_or_empty(text_col), pa.string())
    return docs.withColumn(text_col, when(named(text_col).isNotNull(), redacted))


def find_all_spans(
    texts: list[str], tagger: CharTagger
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans of each text, as described in `find_pii`."""
    return list(map(_merge_pattern_spans, texts, tagger.find_spans(texts)))


def _merge_pattern_spans(
    text: str, tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans, coverage_mask = [], bytearray(len(text))
    for kind, start, end in find_pattern_spans(text):
        spans.append((kind, start, end, True))
        coverage_mask[start:end] = b"\1" * (end - start)
    for kind, start, end in tagged:
        plausibility_regex = re.compile(_PLAUSIBILITY_PATTERNS.get(kind, r"\w"))
        gaps = (gap.span() for gap in _UNCOVERED.finditer(coverage_mask, start, end))
        spans += [
            (kind, *gap, False) for gap in gaps if plausibility_regex.search(text, *gap)
        ]
    return sorted(
        spans, key=lambda span: ((*PATTERN_KINDS, span[0]).index(span[0]), span)
    )


def _redact_spans(text: str, spans: Iterable[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
