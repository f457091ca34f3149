"""Helpers to start and await streaming queries, and to replay a table as a stream."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_SETTINGS_LOCK = Lock()


@dataclass(frozen=True)
class StreamLauncher:
    """Starts streaming queries with shared checkpoint and trigger settings.

    With an `interval` such as "1 minute", a query runs until it is stopped. Without one, it processes the available
    data and terminates, which suits scheduled jobs. Either way, the next run resumes from the checkpoint. Tables track
    batches by ID, so a checkpoint folder and its output namespace must be retained or deleted together.

    State is only kept for aggregations, which are partially aggregated before the shuffle, and each state partition
    writes files in every micro-batch. `state_partitions` therefore defaults to one per four cores.
    """

    checkpoint_folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def append_to(
        self, name: str, stream: DataFrame, table: str, file_format: str
    ) -> StreamingQuery:
        """Append a stream to a catalog table, exactly once."""
        return self._writer(name, stream).toTable(table, file_format)

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and its ID. An uncommitted batch is retried after a restart."""
        return self._writer(name, stream).foreachBatch(write_batch).start()

    def for_each_result(
        self,
        name: str,
        aggregated_df: DataFrame,
        output_mode: str,
        write_result: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Call `write_result` after each micro-batch with the aggregation's updated rows, or all rows in complete mode."""
        writer = (
            self._writer(name, aggregated_df)
            .outputMode(output_mode)
            .foreachBatch(lambda df, _: write_result(df))
        )
        # There is no per-query option for this. A query copies the session config at start, so override it temporarily.
        spark = aggregated_df.sparkSession
        conf_key = "spark.sql.shuffle.partitions"
        with _SETTINGS_LOCK:
            original_value = spark.conf.get(conf_key)
            spark.conf.set(
                conf_key,
                self.state_partitions
                or max(spark.sparkContext.defaultParallelism // 4, 2),
            )
            try:
                return writer.start()
            finally:
                spark.conf.set(conf_key, original_value)

    def _writer(self, name: str, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option(
            "checkpointLocation", f"{self.checkpoint_folder}/{name}"
        ).trigger(**trigger)


@contextmanager
def kept(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the block. Lost partitions are recomputed from the source."""
    batch_df.persist()
    try:
        yield batch_df
    finally:
        batch_df.unpersist()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        pending = list(queries)
        while pending:
            pending = [
                query for query in pending if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def replay_as_stream(
    df: DataFrame, time_column: str, folder: str, num_chunks: int = 3
) -> Iterator[DataFrame]:
    """Replay a table as a stream, split into `num_chunks` equal ranges of `time_column`.

    Each iteration appends the next chunk to `folder` and yields a streaming DataFrame over that folder.
    """
    min_ts, max_ts = df.selectExpr(
        f"unix_micros(min({time_column}))", f"unix_micros(max({time_column}))"
    ).first()
    min_ts, span = min_ts or 0, (max_ts or 0) - (min_ts or 0) + 1
    for start, end in pairwise(
        min_ts + span * i // num_chunks for i in range(num_chunks + 1)
    ):
        time_filter = f"{time_column} >= timestamp_micros({start}) AND {time_column} < timestamp_micros({end})"
        is_last = end == min_ts + span
        df.filter(
            f"{time_filter} OR {time_column} IS NULL" if is_last else time_filter
        ).write.mode("append").parquet(folder)
        yield df.sparkSession.readStream.schema(df.schema).parquet(folder)
