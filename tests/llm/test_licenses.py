"""Test that license detection generalizes to unseen wording without false positives."""

import re

import numpy as np
import pytest

from daytally.llm.license_model import ngrams
from daytally.llm.licenses import fit_license_classifier, scan_licenses
from daytally.llm.training import softmax
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    with_colliding_columns,
)

# These notices are synthetic and their authors are fictional.
NOTICES = {
    "This project is published under the MIT licence.": "MIT",
    "# Licensed to you under the Apache\n# License, Version 2.0 (the 'License').": "Apache-2.0",
    "Our code is covered by the GNU General Public License, version 2.": "GPL-2.0",
    "Shared subject to the GNU Lesser General Public License.": "LGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "Photo: CC BY-SA 4.0": "CC-BY-SA-4.0",
    "Photo: CC BY-NC-SA": "CC-BY-NC-SA",
    "Provided under CC BY 4.0.": "CC-BY-4.0",
    "© 2019 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Licensed under the Frobnicate Public License, Version 7.": "unknown",
    "Sie fuhr mit der Bahn, denn ihre License war weg.": "unknown",
    "An Apache helicopter was shown to the general public.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [*map(prose, range(100)), *["Released under the MIT License."] * 50]
    docs = make_documents(spark, [*enumerate(texts), *make_edge_case_rows(900)])
    return fit_license_classifier(with_colliding_columns(docs))


def test_identifies_notices_embedded_in_text(spark, model):
    texts = [f"{prose(n)}\n{notice}\n\n{prose(-n)}" for n, notice in enumerate(NOTICES)]
    rows = sorted(
        scan_licenses(make_documents(spark, enumerate(texts)), model).collect()
    )
    assert dict(zip(NOTICES, (row.license for row in rows))) == NOTICES


def test_probabilities_match_reference_softmax_regression(spark, model):
    scanned_df = scan_licenses(
        make_documents(spark, enumerate(NOTICES)), model, min_probability=0
    )
    for row in scanned_df.collect():
        weights = [
            model.weights[ngram] for ngram in ngrams(row.text) if ngram in model.weights
        ]
        probs = softmax(np.sum([model.biases, *weights], axis=0))
        expected = [(model.families[probs.argmax()], pytest.approx(probs.max()))]
        actual = [(notice.family, notice.probability) for notice in row.notices]
        assert actual == (expected if probs.argmax() else [])


def test_selects_most_restrictive_confirmed_license(spark, model):
    fragment = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy."
    )
    texts = [
        f"MIT License.\n{prose(1, 30_000)}\nUnder CC BY-NC 4.0.\nGNU GPL.",
        fragment,
    ]
    scanned_df = scan_licenses(make_documents(spark, enumerate(texts)), model)
    multi_license, unconfirmed = sorted(scanned_df.collect())
    assert [notice.family for notice in multi_license.notices] == [
        "mit",
        "cc-by-nc",
        "gpl",
    ]
    assert (multi_license.license_family, multi_license.usage) == (
        "cc-by-nc",
        "non-commercial",
    )
    assert [(notice.family, notice.confirmed) for notice in unconfirmed.notices] == [
        ("mit", False)
    ]
    assert unconfirmed.license == "unknown"


def test_edge_case_rows_are_unknown_and_plan_has_no_udf_or_shuffle(spark, model):
    scanned_df = scan_licenses(
        with_colliding_columns(
            make_documents(spark, make_edge_case_rows()), "notices", "usage"
        ),
        model,
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(scanned_df))
    rows = scanned_df.collect()
    assert [row[-4:] for row in rows] == [([], "unknown", "unknown", "unknown")] * len(
        make_edge_case_rows()
    )
    assert_colliding_columns_preserved(rows)


def test_classifier_trains_on_templates_when_corpus_is_empty(spark):
    model = fit_license_classifier(make_documents(spark, []))
    assert scan_licenses(make_documents(spark, []), model).collect() == []
    assert (
        scan_licenses(make_documents(spark, [(1, "ISC License")]), model)
        .first()
        .license
        == "ISC"
    )
