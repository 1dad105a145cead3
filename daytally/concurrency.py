"""Concurrently run small per-date operations that cannot be combined into one Spark job."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_DATES = 16


def for_each_date(
    spark: SparkSession, func: Callable[[date], Result], dates: Iterable[date]
) -> dict[date, Result]:
    """Run `func` for each date concurrently. Errors are raised only after all dates finish."""
    dates = list(dates)
    # Each thread needs its own copy of the caller's job group and scheduler pool.
    initializers = [
        inheritable_thread_target(spark)(lambda: None)
        for _ in dates[:MAX_CONCURRENT_DATES]
    ]
    with ThreadPoolExecutor(
        MAX_CONCURRENT_DATES, initializer=lambda: initializers.pop()()
    ) as pool:
        futures = {day: pool.submit(func, day) for day in dates}
    return {day: future.result() for day, future in futures.items()}


def filter_dates(
    spark: SparkSession, predicate: Callable[[date], bool], dates: Iterable[date]
) -> list[date]:
    """Filter dates concurrently with an I/O-bound predicate, preserving input order."""
    return [
        day for day, passed in for_each_date(spark, predicate, dates).items() if passed
    ]
