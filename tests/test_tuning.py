"""Library Spark settings are scoped to a single step and never override the caller's config."""

import pytest
from pyspark.sql import SparkSession

from daytally.tuning import defaults, clone_session
from tests.support import setting

OPEN = "spark.sql.files.maxRecordsPerFile"
CHOSEN = "spark.sql.shuffle.partitions"


def test_defaults_apply_only_to_unset_keys_and_revert_on_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError), defaults(spark, {OPEN: 3, CHOSEN: 3}):
        assert [spark.conf.get(OPEN), spark.conf.get(CHOSEN)] == [
            "3",
            original_conf[CHOSEN],
        ]
        raise RuntimeError
    assert spark.conf.getAll == original_conf


def test_clone_session_inherits_runtime_config(spark):
    with setting(spark, "spark.sql.caseSensitive", True):
        original_conf = spark.conf.getAll
        cloned_conf = clone_session(spark, {CHOSEN: 3}).conf.getAll
        for key in filter(spark.conf.isModifiable, original_conf):
            assert cloned_conf[key] == ("3" if key == CHOSEN else original_conf[key])
        assert spark.conf.getAll == original_conf


def test_clone_session_succeeds_after_repeated_get_or_create(spark):
    reused_session = SparkSession.builder.config(
        "spark.executor.memory", "3g"
    ).getOrCreate()
    assert reused_session.conf.get("spark.executor.memory") == "3g"
    assert clone_session(reused_session, {CHOSEN: 3}).conf.get(CHOSEN) == "3"
