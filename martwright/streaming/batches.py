"""Helpers for writing streaming micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.models.landing import split_validated_feed, validate_feed
from martwright.session import new_session, run_concurrently
from martwright.sources.files import Folder
from martwright.sources.scratch import staged
from martwright.sources.tables import Mark, Namespace

BatchHandler = Callable[[DataFrame, Mark], None]

LISTING_TASKS = 16
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_stream_session(
    spark: SparkSession,
    state_partitions: int | None = None,
    listing_tasks: int = LISTING_TASKS,
) -> SparkSession:
    """Clone a session so that a stream's configuration is isolated from other jobs.

    `state_partitions` stops a small aggregation from opening thousands of state stores.
    `listing_tasks` caps file listing parallelism unless the session already sets it; by default,
    Spark would launch one task per file in a batch.
    """
    settings = {LISTING_SETTING: listing_tasks, **spark.conf.getAll}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = state_partitions
    stream_session = new_session(spark)
    for key in filter(spark.conf.isModifiable, settings):
        stream_session.conf.set(key, settings[key])
    return stream_session


def start_stream(
    writer: DataStreamWriter, warehouse: Namespace, name: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream, or resume it from the checkpoint stored in the warehouse under `name`.

    `every` is the trigger interval, such as '5 minutes'. If omitted, the stream processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=_checkpoint_folder(warehouse, name).path
    )


def start_foreach_batch(
    df: DataFrame,
    warehouse: Namespace,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Call `handler` with each micro-batch of `df` and the mark to commit with its writes.

    On restart, Spark replays the unfinished batch and tables that committed its mark skip it.
    """
    has_commits = any(
        warehouse[table].has(Mark(name, 0)) for table in warehouse.table_names()
    )
    if has_commits and not _checkpoint_folder(warehouse, name).exists():
        # Batch IDs would restart at 0, so tables would skip new batches as already committed.
        raise RuntimeError(
            f"The stream {name} has lost its progress; use a new warehouse"
        )
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, Mark(name, batch_id))
    )
    return start_stream(writer, warehouse, name, every)


def await_streams(streams: Sequence[StreamingQuery]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([stream.awaitTermination(1) for stream in streams]):
            continue
    finally:
        for stream in streams:
            stream.stop()


def _checkpoint_folder(warehouse: Namespace, name: str) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/_streams/{name}")


def with_quarantine(
    warehouse: Namespace,
    feed: str,
    required_columns: Sequence[str],
    handler: BatchHandler,
) -> BatchHandler:
    """Wrap `handler` so it receives valid, typed rows and invalid ones go to `<feed>_quarantine`."""

    def process_raw_batch(batch_df: DataFrame, mark: Mark) -> None:
        with staged(validate_feed(batch_df, feed, required_columns)) as validated_df:
            split = split_validated_feed(validated_df)
            quarantine = warehouse[f"{feed}_quarantine"]
            run_concurrently(
                batch_df.sparkSession,
                lambda: quarantine.append(
                    split.quarantined, partition_by="reason", mark=mark
                ),
                lambda: handler(split.typed, mark),
            )

    return process_raw_batch
