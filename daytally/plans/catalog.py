"""Registry of the snapshot reports exposed by the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from daytally.plans import (
    checks,
    counts,
    csv_totals,
    estimates,
    labels,
    redelivery,
    runs,
    samples,
)


def _index_by_name(
    *plans: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {plan.__name__: plan for plan in plans}


READ_ONLY_PLANS = _index_by_name(
    counts.row_count,
    counts.row_count_per_file,
    counts.date_control_totals,
    counts.file_inventory,
    csv_totals.csv_file_totals,
    csv_totals.copied_csv_files,
    runs.job_argument_check,
    runs.hourly_csv_sum_runs,
    runs.hourly_row_count_runs,
    runs.published_row_counts,
    runs.published_count_audit,
    redelivery.reissue_diff,
    labels.label_counts,
    labels.label_counts_per_date,
    labels.label_counts_either_spelling,
    labels.terminal_label_counts,
    labels.amount_summary_per_label,
    labels.label_column_guard,
    samples.ordered_sample,
    samples.sample_label_bias,
    samples.sample_per_label,
    checks.column_null_counts,
    checks.column_top_values,
    checks.repeated_transaction_check,
    checks.daily_volume_check,
    checks.arrival_delay_check,
    estimates.approx_label_shares,
    estimates.approx_frequent_terminals,
    estimates.approx_distinct_per_date,
    estimates.fraud_label_model,
    estimates.fraud_model_quality,
)

WRITE_PLANS = _index_by_name(
    runs.stale_date_recount,
    runs.unrequested_date_backfill,
    redelivery.row_count_rerun_upsert,
    redelivery.write_once_row_counts,
    redelivery.reissue_table_replace,
    redelivery.latest_transaction_merge,
    samples.sample_per_date,
    samples.random_sample_export,
    samples.capped_file_write,
    checks.folder_date_check,
)
