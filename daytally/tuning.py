"""Scope session-level Spark settings to a single step so they do not leak into later steps."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Settings = Mapping[str, object]

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# A cluster that is still scaling up reports few cores.
_MIN_LISTING_PARALLELISM = 16


@contextmanager
def defaults(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    to_apply = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in to_apply.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in to_apply:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core.

    Spark's default is one task per path, and starting a task takes longer than listing a path.
    """
    parallelism = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM)
    return defaults(spark, {_LISTING_PARALLELISM_KEY: parallelism})


def clone_session(spark: SparkSession, settings: Settings) -> SparkSession:
    """Clone the session and apply `settings`, so they still hold when a lazy scan is executed."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A second `getOrCreate` leaves cluster configs on a session, where they have no effect.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
