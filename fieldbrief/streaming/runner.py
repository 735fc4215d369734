"""Utilities for streaming input files and upserting micro-batches into a stored table."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldbrief.sources.store import KeyedTable
from fieldbrief.sources.tables import SCHEMAS

# Rows can arrive arbitrarily late and must still be deduplicated, so no watermark evicts state.
# RocksDB keeps state off-heap, and changelog checkpointing keeps commits proportional to batch size.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming query.

    With an ``interval``, such as ``"1 minute"``, the query runs until stopped; without one it
    processes the available data and terminates. ``state_partitions`` defaults to the session's
    shuffle partitions and cannot be changed after the first run.
    """

    interval: str | None = None
    state_partitions: int | None = None


CATCH_UP = StreamOptions()


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that updates it."""

    table: KeyedTable
    query: StreamingQuery

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def read_inbox(
    spark: SparkSession,
    table_name: str,
    input_path: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table's Parquet files from ``input_path`` and its subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_path)


def get_output_table(
    spark: SparkSession, output: str, keys: Sequence[str]
) -> KeyedTable:
    """Return the table that :func:`start_upsert_stream` maintains at ``output``."""
    return KeyedTable(spark, f"{output}/table", keys)


def start_upsert_stream(
    stream_df: DataFrame,
    output: str,
    keys: Sequence[str],
    options: StreamOptions = CATCH_UP,
    merge: Callable[[KeyedTable, DataFrame], object] = KeyedTable.merge,
) -> LiveTable:
    """Start a query that upserts the stream's updated rows into the table at ``output``.

    Restarting with the same ``output`` resumes from the checkpoint. Rows hold absolute values
    rather than deltas, so replaying a micro-batch after a crash is idempotent.
    """
    table = get_output_table(stream_df.sparkSession, output, keys)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: merge(table, batch_df))
    )
    settings = dict(_STATE_STORE_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _override_settings(stream_df.sparkSession, settings):
        return LiveTable(table, writer.start())


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings.

    A query copies the session's settings when it starts, so they can be restored right afterwards.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
