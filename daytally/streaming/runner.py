"""Configure and run streaming queries: file source options, triggers and checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from daytally.bucket import Bucket
from daytally.tuning import limit_listing_parallelism, clone_session

_FILE_SOURCE_OPTIONS = {
    # By default, Spark ignores files modified more than a week before the latest file it has seen.
    "maxFileAge": "36500d",
    # Without this, Spark 4.1 rereads a batch's files for each glob-like name in it (`a[1].csv`).
    "recursiveFileLookup": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, state and file source settings for a streaming query.

    `every` is the trigger interval, such as "10 minutes". If unset, the query processes the
    available files and stops.

    `state_partitions` takes effect only on a query's first start. The queries keep one state row
    per date or hour, so using the cluster's shuffle partition count would mostly write empty files.
    Spark reads this count from the session, so the query runs in a clone of the caller's session.
    With None, it runs in the caller's session and appears in its `streams.active`.

    An unreadable file blocks the query until the file is uploaded again. With `skip_broken`, the
    query skips the unreadable data and never retries that file; `start_broken_file_log` records
    those files.
    """

    every: str | None = None
    files_per_batch: int = 10_000
    state_partitions: int | None = 4
    skip_broken: bool = False

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that ingests each new file exactly once."""
        if self.state_partitions is not None:
            spark = clone_session(
                spark, {"spark.sql.shuffle.partitions": self.state_partitions}
            )
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            ignoreCorruptFiles=self.skip_broken,
            ignoreMissingFiles=self.skip_broken,
            **_FILE_SOURCE_OPTIONS,
        )

    def start(self, writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
        """Start a streaming query, resuming from the checkpoint if it exists."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


CATCH_UP = StreamSettings()

StreamStarter = Callable[[SparkSession, Bucket, StreamSettings], StreamingQuery]


def run_stream(
    starter: StreamStarter,
    spark: SparkSession,
    bucket: Bucket,
    settings: StreamSettings = CATCH_UP,
    extra_starters: Sequence[StreamStarter] = (),
) -> None:
    """Start or resume a query and any in `extra_starters`, then wait for all to terminate."""
    with limit_listing_parallelism(spark), ExitStack() as stack:
        queries = []
        for start_query in (starter, *extra_starters):
            queries.append(start_query(spark, bucket, settings))
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
