"""Count, sum, sample and validate the files in a bucket with Spark.

Commands exit with 0 on success and 1 on full or partial failure.
"""

from __future__ import annotations

import inspect
import itertools
import logging
import textwrap
import time
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from daytally.bucket import DATE_FOLDERS_PREFIX, Bucket
from daytally.jobs import count_table, csv_sum, exports, row_count, sampling
from daytally.jobs.inspection import INSPECTIONS, compare_redelivery, read_transactions
from daytally.operators.fraud_model import score_later_dates, evaluate_scores
from daytally.operators.samples import SAMPLE_SIZE
from daytally.plans import catalog
from daytally.schemas import LABEL
from daytally.sinks.parquet import write_table
from daytally.sources.date_folders import Dates
from daytally.sources.object_store import ObjectStore
from daytally.storage import Folder
from daytally.streaming.jobs import STREAMS, start_broken_file_log
from daytally.streaming.runner import StreamSettings, run_stream

log = logging.getLogger("daytally")

Command = Callable[[SparkSession, Namespace], DataFrame | None]
CallableRegistry = Mapping[str, Callable[..., object]]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    _set_up_logging(args.log_file)
    owns_session = SparkSession.getActiveSession() is None
    spark = _create_session(args.command) if owns_session else SparkSession.active()
    start_time = time.monotonic()
    try:
        _validate_no_input_overlap(spark, args)
        result = args.run(spark, args)
        if result is not None:
            display_df = write_table(result, args.save) if args.save else result
            display_df.show(args.show, truncate=False)
    except Exception:
        log.exception(
            "%s failed after %.1f s", args.command, time.monotonic() - start_time
        )
        return 1
    else:
        log.info("%s finished in %.1f s", args.command, time.monotonic() - start_time)
        return 0
    finally:
        if owns_session:
            spark.stop()


def _csv_sum(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sum the integers in all CSV files and write the total."""
    return csv_sum.sum_csv(spark, _get_bucket(spark, args))


def _csv_quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine CSV lines that are not a single integer."""
    return csv_sum.quarantine_bad_lines(spark, _get_bucket(spark, args))


def _row_count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the row count of each given date. A failed date does not stop the others."""
    bucket = _get_bucket(spark, args)
    replace = not args.write_once
    status_df = row_count.count_dates(spark, bucket, args.date, replace=replace)
    return row_count.require_success(status_df)


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill row counts for date folders that have no published result."""
    status_df = row_count.count_unpublished_dates(spark, _get_bucket(spark, args))
    return row_count.require_readable(status_df)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Republish only the row counts changed by late-arriving or redelivered files."""
    audit_df = row_count.refresh_published(spark, _get_bucket(spark, args), args.date)
    return row_count.require_readable(audit_df)


def _empty_check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find empty date folders and publish an empty result for each."""
    return row_count.check_empty_folders(spark, _get_bucket(spark, args))


def _count_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the row counts of all date folders to one table, or overwrite selected dates."""
    if args.date:
        return count_table.recount_dates(spark, _get_bucket(spark, args), args.date)
    job = count_table.count_resumably if args.resumable else count_table.count_all_dates
    return job(spark, _get_bucket(spark, args))


def _sample_file(spark: SparkSession, args: Namespace) -> None:
    """Write a sample of a date's first file, and log its schema, size and labels."""
    sampling.sample_first_file(
        spark,
        _get_bucket(spark, args),
        args.date,
        args.size,
        args.output,
        label=args.label,
        cell_width=args.cell_width,
        max_rows_per_file=args.max_rows_per_file,
    )


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Log sample rows from a date folder and their labels."""
    bucket = _get_bucket(spark, args)
    options = {"label": args.label, "cell_width": args.cell_width}
    sampling.preview_folder(spark, bucket, args.date, args.size, **options)


def _sample_dates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a deterministic sample containing the first rows of each date."""
    return exports.export_daily_samples(
        _read_transactions(spark, args), args.output, args.size
    )


def _sample_random(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a random sample of the transactions."""
    df = _read_transactions(spark, args)
    return exports.export_random_sample(df, args.output, args.fraction, args.seed)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the transactions partitioned by date, with a row limit per file."""
    return exports.export_with_row_limit(
        _read_transactions(spark, args), args.output, args.max_rows_per_file
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Upsert whole date partitions into the transactions table."""
    exports.upsert_delivery(_read_transactions(spark, args), args.output)


def _date_check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count transactions in the wrong date folder and copy them to quarantine."""
    return exports.quarantine_misplaced_rows(
        _read_transactions(spark, args), args.output
    )


def _diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare a redelivery with the date folders it will replace."""
    return compare_redelivery(
        spark, _get_bucket(spark, args), args.reissued_prefix, args.date
    )


def _baseline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a baseline fraud model on earlier dates and evaluate it on later dates."""
    scored_df = score_later_dates(_read_transactions(spark, args), args.first_scored)
    return evaluate_scores(
        write_table(scored_df, args.output) if args.output else scored_df
    )


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on the files currently in a bucket."""
    return INSPECTIONS[args.name](
        spark, _get_bucket(spark, args), _get_dates(spark, args)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a result incrementally by reading only new files."""
    settings = StreamSettings(every=args.every, skip_broken=args.skip_broken)
    auxiliary_streams = (
        [start_broken_file_log] if args.skip_broken and args.name != "csv-sum" else []
    )
    run_stream(
        STREAMS[args.name], spark, _get_bucket(spark, args), settings, auxiliary_streams
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on a bucket snapshot."""
    return catalog.READ_ONLY_PLANS[args.name](spark, args.snapshot)


def _store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write results computed from a bucket snapshot."""
    return catalog.WRITE_PLANS[args.name](spark, args.snapshot, args.output)


def _create_session(command: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"daytally {command}")
    # Capturing the Python call site of every column expression makes plan construction much slower.
    return builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", False
    ).getOrCreate()


def _validate_no_input_overlap(spark: SparkSession, args: Namespace) -> None:
    """Reject output paths that overlap an input, because writing overwrites the entire path."""
    if "bucket" in args:
        bucket = _get_bucket(spark, args)
        inputs = [bucket.csv_folder, bucket.date_folders]
        if "reissued_prefix" in args:
            inputs.append(Bucket(args.bucket, args.reissued_prefix).date_folders)
    else:
        inputs = [args.snapshot]
    targets = filter(None, (vars(args).get(option) for option in ("output", "save")))
    for target, source in itertools.product(targets, inputs):
        if Folder(spark, target).overlaps(Folder(spark, source)):
            raise ValueError(f"Writing to {target} would change the input in {source}")


def _get_bucket(spark: SparkSession, args: Namespace) -> Bucket:
    bucket = Bucket(args.bucket, args.dates_prefix)
    if args.endpoint or args.region or args.path_style:
        ObjectStore(args.endpoint, args.region, args.path_style).connect(spark, bucket)
    return bucket


def _get_dates(spark: SparkSession, args: Namespace) -> Dates | None:
    if args.skip_broken:
        return row_count.get_readable_dates(spark, _get_bucket(spark, args), args.date)
    return args.date


def _read_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_transactions(spark, _get_bucket(spark, args), _get_dates(spark, args))


def _shared_option(*flags: str, **kwargs: object) -> ArgumentParser:
    """Wrap an option in a parent parser so that multiple subcommands can share it."""
    parent_parser = ArgumentParser(add_help=False)
    parent_parser.add_argument(*flags, **kwargs)
    return parent_parser


def _build_parser() -> ArgumentParser:
    bucket_options = (
        _shared_option(
            "--bucket", required=True, help="bucket name, or any path or URI"
        ),
        _shared_option(
            "--dates-prefix",
            default=DATE_FOLDERS_PREFIX,
            help="where the date folders lie in it",
        ),
        _shared_option("--endpoint", help="address of an S3-compatible store"),
        _shared_option("--region", help="region of that store"),
        _shared_option(
            "--path-style",
            action="store_true",
            default=None,
            help="bucket is in the path",
        ),
    )
    multi_date_kwargs = {"nargs": "+", "action": "extend", "metavar": "YYYY-MM-DD"}
    single_date = _shared_option("--date", required=True, metavar="YYYY-MM-DD")
    required_dates = _shared_option("--date", required=True, **multi_date_kwargs)
    optional_dates = _shared_option(
        "--date", help="default: all date folders", **multi_date_kwargs
    )
    skip_broken = _shared_option(
        "--skip-broken", action="store_true", help="leave out unreadable dates"
    )
    input_options = (*bucket_options, optional_dates, skip_broken)
    snapshot = _shared_option(
        "--snapshot", required=True, help="folder of the snapshot's tables"
    )
    output = _shared_option(
        "--output", required=True, help="folder for the result, which is replaced"
    )
    size = _shared_option(
        "--size", type=int, default=SAMPLE_SIZE, help="rows in the sample"
    )
    max_rows_per_file = _shared_option(
        "--max-rows-per-file", type=int, default=sampling.MAX_ROWS_PER_FILE
    )
    preview_options = (
        *bucket_options,
        single_date,
        size,
        _shared_option(
            "--label", default=LABEL, help="column whose values are counted"
        ),
        _shared_option(
            "--cell-width", type=int, help="cut previewed cells to this many characters"
        ),
    )
    sampling_options = (
        _shared_option("--fraction", type=float, default=exports.SAMPLE_FRACTION),
        _shared_option("--seed", type=int, default=exports.SAMPLE_SEED),
    )
    result_options = (
        _shared_option(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="rows of the table to print",
        ),
        _shared_option(
            "--save", metavar="PATH", help="also store the whole table as Parquet"
        ),
    )
    log_file = _shared_option(
        "--log-file", help="also append the log to this local file"
    )

    parser = ArgumentParser(prog="daytally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Command,
        *options: ArgumentParser,
        registry: CallableRegistry | None = None,
    ) -> None:
        name_options = (
            [_shared_option("name", choices=registry, metavar="NAME", help="see below")]
            if registry
            else []
        )
        subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_descriptions(registry or {}),
            parents=[*name_options, *options, log_file],
            formatter_class=RawDescriptionHelpFormatter,
        ).set_defaults(run=handler)

    add_command("csv-sum", _csv_sum, *bucket_options, *result_options)
    add_command("csv-quarantine", _csv_quarantine, *bucket_options, *result_options)
    write_once = _shared_option(
        "--write-once", action="store_true", help="never replace a result"
    )
    add_command(
        "row-count",
        _row_count,
        *bucket_options,
        required_dates,
        write_once,
        *result_options,
    )
    add_command("backfill", _backfill, *bucket_options, *result_options)
    add_command("refresh", _refresh, *bucket_options, optional_dates, *result_options)
    add_command("empty-check", _empty_check, *bucket_options, *result_options)
    scope_parser = ArgumentParser(add_help=False)
    scope_group = scope_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--resumable", action="store_true", help="keep dates that are finished"
    )
    scope_group.add_argument(
        "--date", help="replace only these dates", **multi_date_kwargs
    )
    add_command("count-all", _count_all, *bucket_options, scope_parser, *result_options)
    sample_path = _shared_option(
        "--output", help="default: sample_data.parquet in the output folder"
    )
    add_command(
        "sample-file", _sample_file, *preview_options, sample_path, max_rows_per_file
    )
    add_command("preview", _preview, *preview_options)
    add_command(
        "sample-dates", _sample_dates, *input_options, output, size, *result_options
    )
    add_command(
        "sample-random",
        _sample_random,
        *input_options,
        output,
        *sampling_options,
        *result_options,
    )
    add_command(
        "export", _export, *input_options, output, max_rows_per_file, *result_options
    )
    add_command("load", _load, *input_options, output)
    add_command("date-check", _date_check, *input_options, output, *result_options)
    reissued_prefix = _shared_option(
        "--reissued-prefix", required=True, help="where the new date folders lie"
    )
    add_command(
        "diff", _diff, *bucket_options, optional_dates, reissued_prefix, *result_options
    )
    first_scored = _shared_option("--first-scored", required=True, metavar="YYYY-MM-DD")
    scores_path = _shared_option(
        "--output", help="also store the scored rows in this folder"
    )
    add_command(
        "baseline",
        _baseline,
        *input_options,
        first_scored,
        scores_path,
        *result_options,
    )
    add_command(
        "inspect", _inspect, *input_options, *result_options, registry=INSPECTIONS
    )
    trigger_interval = _shared_option(
        "--every", metavar="INTERVAL", help='keep running, such as "10 minutes"'
    )
    skip_broken_files = _shared_option(
        "--skip-broken", action="store_true", help="give up on unreadable files"
    )
    add_command(
        "stream",
        _stream,
        *bucket_options,
        trigger_interval,
        skip_broken_files,
        registry=STREAMS,
    )
    add_command(
        "report", _report, snapshot, *result_options, registry=catalog.READ_ONLY_PLANS
    )
    add_command(
        "store", _store, snapshot, output, *result_options, registry=catalog.WRITE_PLANS
    )
    return parser


def _format_descriptions(registry: CallableRegistry) -> str:
    descriptions = {
        name: textwrap.indent(inspect.getdoc(func), "    ")
        for name, func in registry.items()
    }
    return "\n\n".join(f"{name}\n{text}" for name, text in descriptions.items())


def _set_up_logging(log_file: str | None) -> None:
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(log_file)] if log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    log.setLevel(logging.INFO)
