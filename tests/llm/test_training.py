"""Test training sample limits and optimiser convergence."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from daytally.llm.training import (
    SampleLimits,
    sample_texts_by_label,
    minimise,
    text_key_columns,
)
from tests.llm.support import make_documents, prose


def sample_documents(docs, limits):
    candidates = docs.select(*text_key_columns(col("text")), col("lang").alias("label"))
    return sample_texts_by_label(docs, "text", candidates, limits)


def test_sample_respects_label_quotas_regardless_of_partitioning(spark):
    rows = [(n, prose(n % 200, 10), "many") for n in range(900)]
    docs = make_documents(
        spark, [*rows, (1, "rare", "one"), (2, "x" * 9000, "long"), (3, "text", None)]
    )
    sample = sample_documents(docs, SampleLimits(rows=30, characters=3000))
    assert sample.keys() == {"many", "one", "long"}
    assert len(set(sample["many"])) == 10 and sample["one"] == ["rare"]
    assert all(sum(map(len, texts)) <= 1000 for texts in sample.values())
    assert (
        sample_documents(docs.repartition(3), SampleLimits(rows=30, characters=3000))
        == sample
    )
    with pytest.raises(ValueError, match="3 labels cannot be learned"):
        sample_documents(docs, SampleLimits(rows=2, characters=3000))


def test_minimise_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1, 30, 1000])
    optimum = np.array([3, -2, 0.5])

    def loss_and_gradient(params):
        return curvature @ (params - optimum) ** 2, 2 * curvature * (params - optimum)

    assert minimise(loss_and_gradient, np.zeros(3)) == pytest.approx(optimum, abs=1e-4)
