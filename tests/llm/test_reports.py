"""Test full-corpus reports against reference implementations and held-out labels."""

import hashlib
import zlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import broadcast

from daytally.llm import reports
from daytally.llm.__main__ import main
from daytally.llm.bpe_vocabulary import Vocabulary
from daytally.llm.corpus import read_documents, read_table
from daytally.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tests.llm.test_bpe import expected_ids
from tests.llm.test_quality_rules import COUNT_COLUMNS, reference_counts
from tests.llm.test_simhash import reference_simhash


@pytest.fixture
def rows_of(spark, snapshot_dir):
    """Return a function that collects a report joined with document text, language and label."""
    corpus_dir = snapshot_dir("sf0.001")
    docs = read_documents(spark, corpus_dir).select("doc_id", "text", "lang")
    labeled_docs = docs.join(read_table(spark, corpus_dir, "labels"), "doc_id", "left")

    def collect_report(report):
        rows = (
            report(spark, corpus_dir).join(broadcast(labeled_docs), "doc_id").collect()
        )
        assert len(rows) == len({row.doc_id for row in rows}) == docs.count()
        return rows

    return collect_report


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(rows):
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    return [row for row in rows if row.held_out]


def test_source_mix_is_within_tolerance_of_targets(rows_of):
    rows = rows_of(reports.source_mix)
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2


def test_bpe_digests_match_token_ids_and_original_text(rows_of):
    rows = rows_of(reports.bpe_round_trip)
    for row, ids in zip(
        rows, expected_ids(Vocabulary.load(), [row.text for row in rows])
    ):
        assert row[1:4] == (len(ids), sha256(",".join(map(str, ids))), sha256(row.text))


def test_language_accuracy_on_held_out_documents(rows_of):
    rows = held_out(rows_of(reports.language_predictions))
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.95 * len(rows)


def test_quality_accuracy_on_held_out_documents(rows_of):
    rows = [
        row
        for row in held_out(rows_of(reports.quality_scores))
        if row.quality is not None
    ]
    assert sum(row.predicted == row.quality for row in rows) >= 0.9 * len(rows)


def test_detects_license_only_when_mentioned(rows_of):
    for row in rows_of(reports.license_findings):
        assert (row.license != "unknown") == (
            "icense" in row.text or "rights" in row.text
        )


def test_pii_report_counts_and_retains_all_pattern_spans(rows_of):
    for row in rows_of(reports.personal_data_findings):
        spans = [":".join(map(str, span)) for span in find_pattern_spans(row.text)]
        assert row[1:5] == tuple(
            sum(kind in span for span in spans) for kind in PATTERN_KINDS
        )
        assert row.base_sha256 == sha256(",".join(spans))
        assert set(spans) <= set(row.spans.split(","))


def test_fingerprints_are_unsigned_hexadecimal(rows_of):
    for row in rows_of(reports.simhash_groups):
        assert row.fingerprint == f"{reference_simhash(row.text) % 2**64:016x}"
        assert row.component_id <= row.doc_id


def test_verdicts_match_labels_when_base_rules_pass(rows_of):
    for row in rows_of(reports.quality_verdicts):
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(row.text)
        assert row.quality is None or row.kept == (row.quality and not row.base_failed)


def test_cli_writes_report_and_does_not_overwrite(spark, snapshot_dir, tmp_path):
    corpus_dir = snapshot_dir("sf0.001")
    output = str(tmp_path / "sketches")
    command = ["document_sketches", "--corpus", corpus_dir, "--output", output]
    main(command)
    assert (
        spark.read.parquet(output).count() == read_documents(spark, corpus_dir).count()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(command)
