"""Streaming job execution: output and checkpoint locations, triggers and access to results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardwatch.sources import folders

GROUPS_PER_TASK_SETTING = "spark.cardwatch.groupsPerTask"
_DEFAULT_GROUPS_PER_TASK = 500_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_UNLOAD_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"

# Defaults for streaming queries, applied unless already set on the session.
_STREAM_SETTINGS = {
    # Aggregation state has an entry per card, or even per payment, and would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Avoid small files: otherwise cached data keeps all shuffle partitions and writes a file each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. After a failure, Spark replays the same rows with the same ID."""

    rows: DataFrame
    id: int
    _cached: list[DataFrame] = field(default_factory=list)

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a reused DataFrame until this batch finishes."""
        self._cached.append(df.persist())
        return df

    def release(self) -> None:
        for df in reversed(self._cached):
            df.unpersist()


@dataclass(frozen=True)
class StreamJob:
    """Configuration for one streaming job. Restart it with the same locations to resume.

    `output` holds the output tables, and `restart` holds the checkpoint and any other state.
    With a trigger `interval` such as "30 seconds", the job runs until stopped; otherwise it
    processes the available data and terminates. `prepare` takes each batch and its ID and returns
    the rows to process. `batch_rows` is the expected row count of the largest batch, such as the
    initial backlog. It only tunes aggregation parallelism and does not affect results.
    """

    output: str
    restart: str
    interval: str | None = None
    prepare: Callable[[DataFrame, int], DataFrame] | None = None
    batch_rows: int = 0

    @classmethod
    def under(cls, base_path: str) -> StreamJob:
        return cls(f"{base_path}/output", f"{base_path}/restart")

    def start_batches(
        self,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
        ordered_by: str | None = None,
    ) -> StreamingQuery:
        """Call `process_batch` for every micro-batch. The callback must be idempotent.

        Set `ordered_by` to the position column if results depend on input order. The job then
        fails unless every position in a batch is greater than those in all previous batches.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(batch_df, batch_id)
            try:
                if self.prepare is not None:
                    prepared_df = self.prepare(batch.cache(batch_df), batch_id)
                    batch = replace(batch, rows=batch.cache(prepared_df))
                if ordered_by is not None:
                    self._require_order(batch, ordered_by)
                process_batch(batch)
            finally:
                batch.release()

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
        return self._start(stream.sparkSession, writer)

    def start_aggregation(
        self,
        stream: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        process_batch: Callable[[MicroBatch], None],
        groups_per_row: int = 1,
    ) -> StreamingQuery:
        """Run `aggregate(stream)` in update mode, passing the changed rows to `process_batch`.

        Each task holds its groups for a batch in memory, and adaptive query execution does not
        apply to stateful streams. The state partition count is therefore derived from `batch_rows`,
        with the session's setting as a minimum. A resumed job keeps its original partition count.
        """
        spark = stream.sparkSession
        groups_per_task = int(
            spark.conf.get(GROUPS_PER_TASK_SETTING, str(_DEFAULT_GROUPS_PER_TASK))
        )
        num_tasks = math.ceil(self.batch_rows * groups_per_row / groups_per_task)
        if groups_per_row > 1 and num_tasks > 1:
            # Repartition before the fan-out so one task doesn't hold every group of a file split.
            stream = stream.repartition(
                max(num_tasks, spark.sparkContext.defaultParallelism)
            )
        settings = {}
        if num_tasks > int(spark.conf.get(_PARTITIONS_SETTING)):
            settings[_PARTITIONS_SETTING] = str(num_tasks)
            if not self.interval:
                # Loaded state partitions use native memory, only worthwhile if more batches follow.
                settings |= _get_unset_settings(spark, {_UNLOAD_SETTING: "true"})
        with _temporary_settings(spark, settings):
            return self.start_batches(aggregate(stream), process_batch, "update")

    def start_files(
        self, stream: DataFrame, table_name: str, *partition_by: str
    ) -> LiveTable:
        """Append a stream to the named output table with Spark's exactly-once file sink."""
        path = f"{self.output}/{table_name}"
        writer = stream.writeStream.format("parquet").option("path", path)
        query = self._start(stream.sparkSession, writer.partitionBy(*partition_by))
        reader = stream.sparkSession.read.schema(stream.schema)
        return LiveTable(query, lambda: reader.parquet(path))

    def _require_order(self, batch: MicroBatch, position_col: str) -> None:
        """Raise ValueError unless the batch starts after the highest position seen so far.

        This high-water mark is stored as the name of an empty directory in each batch's directory.
        """
        spark = batch.rows.sparkSession
        markers_path = f"{self.restart}/positions"
        markers = folders.list_child_names(spark, f"{markers_path}/{batch.id - 1}")
        bounds = batch.rows.agg(F.min(position_col), F.max(position_col)).first()
        if bounds[0] is not None:
            # A decoded payment's position is a (msg_seq, item_pos) struct.
            min_position, max_position = (
                list(bound) if isinstance(bound, Row) else [bound] for bound in bounds
            )
            if markers and min_position <= [
                int(part) for part in markers[0].split("_")
            ]:
                raise ValueError(
                    f"input is out of order: {position_col} {bounds[0]} came after {markers[0]}. Files "
                    "must arrive in order of position, or be read in one batch."
                )
            markers = ["_".join(map(str, max_position))]
        for marker in markers:
            folders.make_folder(spark, f"{markers_path}/{batch.id}/{marker}")

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger)
        # A streaming query copies the session's settings when it starts.
        with _temporary_settings(spark, _get_unset_settings(spark, _STREAM_SETTINGS)):
            return writer.start(checkpointLocation=f"{self.restart}/checkpoint")


@dataclass(frozen=True)
class LiveTable:
    """A started streaming query and a `read` function that returns its current main output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def _get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not already set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings temporarily, restoring the previous values on exit."""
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
