"""Convert raw documents to token ids: filter, deduplicate, redact, resample and tokenize.

Every stage takes the session, the previous stage's output, and the corpus directory.
All but the last preserve their input columns. The cheap filters run first to reduce the input to
the PII tagger and the tokenizer.

Each stage processes very long texts without truncation, passes through extra columns regardless of
name, and returns empty output for empty input. See each operator's docstring for how it handles
nulls, ties and duplicate rows.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from daytally.frames import materialize_to_storage
from daytally.llm.batches import use_small_batches
from daytally.llm.bpe import encode_documents
from daytally.llm.bpe_vocabulary import Vocabulary
from daytally.llm.corpus import read_documents
from daytally.llm.mixing import resample
from daytally.llm.pii import fit_pii_tagger, redact_pii
from daytally.llm.quality_rules import drop_low_quality
from daytally.llm.reports import STANDARD_MIX
from daytally.llm.simhash import drop_near_duplicates

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_batches(stage: Stage) -> Stage:
    """Enable small batches to bound the stage's memory usage, even when it runs standalone."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        use_small_batches(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, such as null and empty texts."""
    return drop_low_quality(docs)


@_with_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping exactly one row per group: the one with the lowest id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@_with_small_batches
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`, preserving all rows and nulls."""
    redacted = redact_pii(docs, fit_pii_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


@_with_small_batches
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix, one row per copy. Null counts as its own source."""
    return resample(docs, STANDARD_MIX)


@_with_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `lossless` round-trip flag.

    Null text is treated as empty.
    """
    encoded = encode_documents(docs, Vocabulary.load(), round_trip=True)
    lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded.withColumn("lossless", lossless).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Every stage accepts empty input.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir` and read back by the
    next stage, so losing an executor only reruns its in-flight tasks.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline with the input and output paths given on the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--corpus", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder that does not exist yet"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("daytally corpus pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
