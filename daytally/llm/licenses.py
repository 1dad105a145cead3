"""Scan documents for licence notices, using only built-in Spark functions.

A trained classifier predicts the licence family of each paragraph, or labels it unknown. Each
paragraph with a predicted family is then compared with that family's templates to confirm the
prediction and identify the exact licence. The model is embedded in the query plan as a literal, so
a scan needs neither a join nor a shuffle.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    crc32,
    exp,
    explode,
    from_json,
    get,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    xxhash64,
    zip_with,
)

from daytally.functions.cells import named
from daytally.llm.columns import make_struct, text_or_empty, with_struct_fields
from daytally.llm.license_model import SPELLINGS, TOKEN_PATTERN, LicenseModel, ngrams
from daytally.llm.license_templates import TEMPLATES, UNKNOWN, USAGES, LicenseTemplate

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8
# Limits on the corpus sample that provides the classifier's examples of non-licence text.
TRAINING_PARAGRAPHS = 2_000
TRAINING_PARAGRAPH_BYTES = 4_000

# A line break ends a paragraph if it follows a sentence's end or precedes a line without words.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[^\p{L}\p{N}\n]*\n))"


def fit_license_classifier(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    max_paragraphs: int = TRAINING_PARAGRAPHS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LicenseModel:
    """Train on the templates and a hash-based sample of at most `max_paragraphs` paragraphs."""
    doc_id = named(id_col).alias("id")
    paragraph = explode(_split_paragraphs(text_col)).alias("text")
    # Downsample to about `max_paragraphs` documents first, or every task would return a full top N.
    sample_modulus = max(docs.count() // max_paragraphs, 1)
    sampled_docs = docs.filter(
        pmod(xxhash64(named(id_col), text_or_empty(text_col)), lit(sample_modulus)) == 0
    )
    paragraphs_df = sampled_docs.select(doc_id, paragraph).filter(
        octet_length("text") <= TRAINING_PARAGRAPH_BYTES
    )
    sorted_df = paragraphs_df.select(
        xxhash64("text", "id").alias("lot"), "text"
    ).orderBy("lot", "text")
    return LicenseModel.fit(
        [row.text for row in sorted_df.take(max_paragraphs)], templates
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
    text_col: str = "text",
) -> DataFrame:
    """Add all `notices`, and the `license_family`, `license` and `usage` of the strictest one.

    A notice is a paragraph for which the model predicts a family. It holds the `paragraph` index,
    the `family` and its `probability`, the `license` and `usage` of the best-matching template, the
    fraction of that template's n-grams found in the paragraph (`similarity`), and whether that
    fraction reaches `min_similarity` (`confirmed`).

    Only confirmed notices are ranked, and ties go to the earliest. If there are none, as for null
    and empty texts, the three columns are `unknown`. Long texts are not truncated, duplicate rows
    get identical results, and empty input produces empty output.
    """
    lookup_weights = _build_weight_lookup(model)
    paragraph_tokens = transform(_split_paragraphs(text_col), _tokenize)
    paragraph_grams = transform(
        paragraph_tokens, lambda tokens: _known_ngrams(tokens, lookup_weights)
    )
    scored = transform(
        paragraph_grams,
        lambda grams, i: _score_paragraph(grams, i, lookup_weights, model),
    )
    predictions = F.filter(
        transform(scored, _predict_family),
        lambda prediction: (prediction.label > 0)
        & (prediction.probability >= min_probability),
    )
    notices = transform(
        predictions,
        lambda prediction: _match_template(prediction, model, min_similarity),
    )
    return with_struct_fields(
        with_struct_fields(docs, make_struct(notices=notices)),
        _strictest_notice(col("notices")),
    )


def _split_paragraphs(text_col: str) -> Column:
    return split(text_or_empty(text_col), _PARAGRAPH_BREAK)


def _tokenize(paragraph: Column) -> Column:
    normalized = replace(lower(paragraph), *map(lit, SPELLINGS))
    return regexp_extract_all(normalized, lit(TOKEN_PATTERN), 0)


def _build_weight_lookup(model: LicenseModel) -> Callable[[Column], Column]:
    """Build a function that returns an n-gram's weights, or null if it is unknown.

    Spark map lookups are linear scans, so the weights are hashed into many small maps.
    """
    buckets = [{} for _ in range(2 * len(model.weights))]
    for gram, weights in model.weights.items():
        buckets[zlib.crc32(gram.encode()) % len(buckets)][gram] = weights
    hash_table = _nested_literal(buckets, "ARRAY<MAP<STRING, ARRAY<DOUBLE>>>")
    return lambda gram: get(hash_table, (crc32(gram) % len(buckets)).cast("int"))[gram]


def _known_ngrams(tokens: Column, lookup_weights: Callable[[Column], Column]) -> Column:
    bigrams = transform(
        tokens, lambda token, i: concat(token, lit(" "), get(tokens, i + 1))
    )
    return array_distinct(
        F.filter(concat(tokens, bigrams), lambda g: lookup_weights(g).isNotNull())
    )


def _score_paragraph(
    grams: Column,
    index: Column,
    lookup_weights: Callable[[Column], Column],
    model: LicenseModel,
) -> Column:
    def add_weights(acc: Column, gram: Column) -> Column:
        return zip_with(acc, lookup_weights(gram), lambda score, weight: score + weight)

    scores = aggregate(
        grams, _nested_literal(model.biases, "ARRAY<DOUBLE>"), add_weights
    )
    return make_struct(paragraph=index, grams=grams, scores=scores)


def _predict_family(scored: Column) -> Column:
    exp_sum = aggregate(scored.scores, lit(0.0), lambda acc, score: acc + exp(score))
    max_score = array_max(scored.scores)
    return make_struct(
        paragraph=scored.paragraph,
        grams=scored.grams,
        label=array_position(scored.scores, max_score).cast("int") - 1,
        probability=exp(max_score) / exp_sum,
    )


def _match_template(
    prediction: Column, model: LicenseModel, min_similarity: float
) -> Column:
    """Build a notice from the predicted family's most similar template. Ties go to the longest."""
    templates_by_family = [
        [
            t._asdict() | {"grams": sorted(ngrams(t.text))}
            for t in model.templates
            if t.family == f
        ]
        for f in model.families
    ]
    fields = "usage: STRING, family: STRING, license: STRING, grams: ARRAY<STRING>"
    templates = get(
        _nested_literal(templates_by_family, f"ARRAY<ARRAY<STRUCT<{fields}>>>"),
        prediction.label,
    )

    def score_template(template: Column) -> Column:
        similarity = size(array_intersect(template.grams, prediction.grams)) / size(
            template.grams
        )
        notice = make_struct(
            paragraph=prediction.paragraph,
            family=template.family,
            probability=prediction.probability,
            license=template.license,
            usage=template.usage,
            similarity=similarity,
            confirmed=similarity >= min_similarity,
        )
        return make_struct(
            similarity=similarity, length=size(template.grams), notice=notice
        )

    return array_max(transform(templates, score_template)).notice


def _strictest_notice(notices: Column) -> Column:
    def with_sort_keys(notice: Column) -> Column:
        license_info = make_struct(
            license_family=notice.family, license=notice.license, usage=notice.usage
        )
        strictness = array_position(lit(list(USAGES)), notice.usage)
        return make_struct(
            strictness=strictness, earliness=-notice.paragraph, verdict=license_info
        )

    strictest = array_max(
        transform(F.filter(notices, lambda n: n.confirmed), with_sort_keys)
    ).verdict
    unknown = lit(UNKNOWN)
    return coalesce(
        strictest, make_struct(license_family=unknown, license=unknown, usage=unknown)
    )


def _nested_literal(value: object, sql_type: str) -> Column:
    """Encode a nested value as a single JSON literal, which Catalyst parses once during planning."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), sql_type)
