"""Value distributions of a label column. Null is always counted as a separate value."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
)

from daytally.frames import create_literal_df
from daytally.functions.cells import named
from daytally.operators.columns import find_column, require_column
from daytally.schemas import LABEL


def value_counts(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the row `count` for each label value."""
    return rows.groupBy(named(require_column(rows, label))).count()


def guarded_value_counts(rows: DataFrame, label: str) -> DataFrame:
    """Return `found`, `label_value`, `count` and `available` for a possibly missing label column.

    If it is missing, return one row listing the available columns without scanning any data.
    """
    if find_column(rows, label) is None:
        not_found_row = (False, None, None, ",".join(rows.columns))
        ddl = "found BOOLEAN, label_value INT, count BIGINT, available STRING"
        return create_literal_df(rows.sparkSession, [not_found_row], ddl)
    counts = value_counts(rows, label).toDF("label_value", "count")
    return counts.select(
        lit(True).alias("found"), "*", lit(None).cast("string").alias("available")
    )


def value_counts_per_date(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the `count` of each label value per date, and its `share` of that date's rows."""
    counts = rows.groupBy("date", named(label)).count()
    date_total = F.sum("count").over(Window.partitionBy("date"))
    return counts.withColumn("share", col("count") / date_total)


def value_counts_by_alias(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count `label` values across `exports`, which are keyed by their label column name.

    Returns the total `count` and an `as_<name>` column with the count from each export.
    """
    sources = {f"as_{name}": rows.select(named(name)) for name, rows in exports.items()}
    total = reduce(operator.add, map(named, sources)).alias("count")
    return _count_values_by_source(sources, "label").select(
        "label", total, *map(named, sources)
    )


def fraud_counts(
    rows: DataFrame, key: str = "terminal_id", label: str = LABEL
) -> DataFrame:
    """Return total, fraud and unlabelled counts per key, with the fraud rate of labelled rows."""
    value = named(label)
    fraud_count = count_if(value == 1)
    labelled_count = count_if(value.isin(0, 1))
    return rows.groupBy(named(key)).agg(
        count("*").alias("count"),
        fraud_count.alias("frauds"),
        (count("*") - labelled_count).alias("unlabelled"),
        try_divide(fraud_count, labelled_count).alias("fraud_share"),
    )


def with_label_count(sample: DataFrame, label: str = LABEL) -> DataFrame:
    """Add `label_count`, the number of rows with the same label, to a small sample."""
    return sample.withColumn(
        "label_count", count("*").over(Window.partitionBy(named(label)))
    )


def compare_with_sample(
    rows: DataFrame, sample: DataFrame, label: str = LABEL
) -> DataFrame:
    """Compare each label value's count and share between a sample and the full dataset."""
    sources = {
        "sample_count": sample.select(named(label)),
        "count": rows.select(named(label)),
    }
    counts = _count_values_by_source(sources, label)
    totals = _totals(counts, "sample_count", "count")
    return counts.select(
        "*",
        try_divide("sample_count", totals["sample_count"]).alias("sample_share"),
        try_divide("count", totals["count"]).alias("share"),
    )


def value_shares(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return each label value's `share` of all rows."""
    counts = value_counts(rows, label)
    share = col("count") / _totals(counts, "count")["count"]
    return counts.select(named(label), share.alias("share"))


def _count_values_by_source(sources: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Count each `label` value in each named single-column DataFrame, defaulting to 0."""
    # Aggregating before the union keeps each scan and its count in one whole-stage codegen loop.
    counts = (
        source.toDF(label).groupBy(named(label)).agg(count("*").alias(name))
        for name, source in sources.items()
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
    sums = (coalesce(F.sum(named(name)), lit(0)).alias(name) for name in sources)
    return unioned.groupBy(named(label)).agg(*sums)


def _totals(counts: DataFrame, *names: str) -> Column:
    """Sum the columns into a struct via a scalar subquery. Spark reuses the `counts` shuffle."""
    return counts.agg(struct(*(F.sum(name).alias(name) for name in names))).scalar()
