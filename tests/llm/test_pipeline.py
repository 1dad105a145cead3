"""Test the corpus pipeline end to end, from filtering to tokenization. All PII is synthetic."""

import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql.functions import col, length

import corpus_pipeline
from daytally.frames import materialize_to_storage
from daytally.llm.bpe import decode_documents
from daytally.llm.bpe_vocabulary import Vocabulary
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    junk,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
)
from tests.support import to_multiset

STANDALONE_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from daytally.llm.bpe import Vocabulary, encode_documents
from daytally.llm.language import LanguageModel, identify_languages

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", False).getOrCreate()
docs = identify_languages(spark.sql("SELECT 'some words' AS text"), LanguageModel({"en": ["a"]}))
print(encode_documents(docs, Vocabulary.load()).select("lang_pred", "n_tokens").first())
"""


def test_each_stage_consumes_previous_stage_output(spark):
    clean_rows = [(n, prose(n), "en", "abc"[n % 3]) for n in range(30)]
    pii_row = (30, f"{prose(30)} Write to jo@example.org now.", None, "c")
    rows_to_drop = [
        (31, prose(3)),
        (32, prose(4).replace(" ", "  ")),
        (33, junk(0)),
        (34, junk(3)),
    ]
    raw_df = make_documents(
        spark, [*clean_rows, pii_row, *rows_to_drop, *make_edge_case_rows(2000)]
    )
    docs = with_colliding_columns(
        raw_df.withColumn("n_chars", length("text").cast("long"))
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_to_storage(stage(spark, docs, ""), name)
        stage_outputs.append(docs.collect())
        assert_colliding_columns_preserved(stage_outputs[-1])
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    def get_ids(rows):
        return to_multiset((row.doc_id,) for row in rows)

    assert get_ids(filtered) == to_multiset(
        zip([*range(33), 1006, 2000, 2000, 2000, None])
    )
    assert (
        get_ids(deduplicated)
        == get_ids(redacted)
        == to_multiset(zip([*range(31), 1006, 2000, 2000, None]))
    )
    (changed,) = set(redacted) - set(deduplicated)
    assert changed.text.endswith("Write to [EMAIL] now.") and changed.n_chars == len(
        changed.text
    )
    assert set(mixed) < set(redacted) and len(mixed) > len(set(mixed))
    assert all(row.lossless for row in encoded)
    decoded_df = decode_documents(docs, Vocabulary.load()).selectExpr(
        "doc_id", "string(decoded)"
    )
    assert to_multiset(decoded_df) == to_multiset(
        (row.doc_id, row.text) for row in mixed
    )


def test_downstream_stages_handle_unfiltered_rows(spark):
    docs = with_colliding_columns(
        make_documents(spark, make_edge_case_rows(2000))
    ).withColumn("n_chars", length("text"))
    assert to_multiset(
        corpus_pipeline.redact_personal_data(spark, docs, "")
    ) == to_multiset(docs)
    # A single source gets the whole budget: exactly one epoch.
    non_blank_df = docs.filter(col("text").rlike(r"\S"))
    assert to_multiset(corpus_pipeline.mix_to_weights(spark, docs, "")) == to_multiset(
        non_blank_df
    )
    encoded_df = corpus_pipeline.tokenize(spark, docs, "").selectExpr(
        "n_tokens > 0", "lossless"
    )
    assert to_multiset(encoded_df) == to_multiset(
        (bool(text), True) for _, text in make_edge_case_rows(2000)
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
