"""Reports that each apply one operator to an entire corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from daytally.llm.bpe import encode_documents
from daytally.llm.bpe_vocabulary import Vocabulary
from daytally.llm.chats import format_chats, link_conversations
from daytally.llm.corpus import is_held_out, read_documents, read_table
from daytally.llm.language import fit_language_model, identify_languages
from daytally.llm.licenses import fit_license_classifier, scan_licenses
from daytally.llm.mixing import MixConfig, mix_sources
from daytally.llm.pii import find_pii, fit_pii_tagger
from daytally.llm.pii_patterns import PATTERN_KINDS
from daytally.llm.quality_classifier import fit_quality_classifier, score_documents
from daytally.llm.quality_rules import judge_documents
from daytally.llm.simhash import near_duplicate_groups
from daytally.llm.sketches import sketch_documents

# Source weights cycle through 1, 2 and 3. The total budget equals the corpus word count.
STANDARD_MIX = MixConfig(weights=(1, 2, 3), budget_share=1.0, max_epochs=3)
MIN_QUALITY_SCORE = 0.3


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the word count the standard mix takes from each document, and its source's target."""
    mixed = mix_sources(read_documents(spark, folder), STANDARD_MIX)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex-encoded SimHash and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic counts and whether it passes the quality rules' weighted vote."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = judge_documents(read_documents(spark, folder))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "probability")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_documents(spark, folder), Vocabulary.load(), round_trip=True
    )
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. Held-out documents can be used to measure accuracy."""
    docs = read_documents(spark, folder).withColumn("held_out", is_held_out())
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    docs = read_documents(spark, folder).withColumn("held_out", is_held_out())
    model = fit_quality_classifier(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_documents(docs, model).select("doc_id", "held_out", "score", predicted)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's most restrictive declared license and all detected notices."""
    docs = read_documents(spark, folder)
    scanned = scan_licenses(docs, fit_license_classifier(docs))
    return scanned.select("doc_id", "license_family", "license", "usage", "notices")


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the pattern-matched spans."""
    docs = read_documents(spark, folder)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(pattern_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_pii(docs, fit_pii_tagger(docs)).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def document_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's sketch for estimating its overlap with other documents."""
    return sketch_documents(read_documents(spark, folder)).select("doc_id", "sketch")


def quoted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format the messages in `conversations` as chats, inferring reply order from their quotes."""
    return format_chats(link_conversations(read_table(spark, folder, "conversations")))


REPORTS = (
    quality_verdicts,
    quality_scores,
    language_predictions,
    license_findings,
    personal_data_findings,
    simhash_groups,
    document_sketches,
    source_mix,
    bpe_round_trip,
    quoted_chats,
)
