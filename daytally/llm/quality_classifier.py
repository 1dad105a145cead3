"""Score documents by the fraction of their text that is in good lines.

A conditional random field predicts the probability that each line is good, using the surrounding
lines as context. It is trained on document-level labels, so no line-level annotation is needed.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from daytally.functions.cells import named
from daytally.llm.batches import map_texts
from daytally.llm.columns import text_or_empty, with_struct_fields
from daytally.llm.line_crf import LineCrf
from daytally.llm.line_features import extract_line_features
from daytally.llm.training import SampleLimits, sample_texts_by_label, text_key_columns

TRAINING_SAMPLE = SampleLimits(rows=2_000, characters=6_000_000)

# Beyond this precision, a marginal depends on which other texts are in the same batch.
_ROUNDING_DIGITS = 9
_SCORES_TYPE = pa.struct(
    [("score", pa.float64()), ("line_scores", pa.list_(pa.float64()))]
)


def fit_quality_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    *,
    limits: SampleLimits = TRAINING_SAMPLE,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> LineCrf:
    """Train on a sample, capped by `limits`, of the documents labelled 1 (good) or 0 (bad).

    Null ids, other label values and ids with conflicting labels are skipped; duplicate rows count
    once. A model trained without any labels predicts 0.5 for every line.
    """
    doc_id = named(id_col).alias("id")
    label = named(label_col).try_cast("int").alias("label")
    labels_by_id = (
        labels_df.select(doc_id, label).filter("label IN (0, 1)").groupBy("id")
    )
    consistent_labels_df = labels_by_id.agg(avg("label").alias("label")).filter(
        "label IN (0, 1)"
    )
    candidates_df = docs.select(
        doc_id, *text_key_columns(text_or_empty(text_col))
    ).join(consistent_labels_df, "id")
    texts_by_label = sample_texts_by_label(docs, text_col, candidates_df, limits)
    examples = [
        (text, label) for label, texts in texts_by_label.items() for text in texts
    ]
    random.Random(0).shuffle(examples)
    lines = extract_line_features([text for text, _ in examples])
    return LineCrf.fit(lines, np.array([label for _, label in examples]))


def score_documents(
    docs: DataFrame, model: LineCrf, *, text_col: str = "text"
) -> DataFrame:
    """Add `line_scores`, one per non-blank line, and `score`, their length-weighted mean.

    Only the text column is read, without truncation. Null, empty and blank texts have no lines and
    score 0. Duplicate rows get identical scores, and empty input produces empty output.
    """

    def score_batch(texts: list[str]) -> list[tuple[float, np.ndarray]]:
        lines = extract_line_features(texts)
        split_indices = np.cumsum(lines.counts)[:-1]
        marginals_by_text = np.split(
            model.marginals(lines).round(_ROUNDING_DIGITS), split_indices
        )
        return [
            ((marginals * lengths).sum() / max(lengths.sum(), 1), marginals)
            for marginals, lengths in zip(
                marginals_by_text, np.split(lines.lengths, split_indices)
            )
        ]

    return with_struct_fields(
        docs, map_texts(score_batch, text_or_empty(text_col), _SCORES_TYPE)
    )
