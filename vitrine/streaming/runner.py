"""Helpers for running streaming queries with the configuration shared by all jobs."""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitrine.functions.clock import format_duration
from vitrine.session import is_local, session_settings
from vitrine.sinks.files import MicroBatch
from vitrine.sinks.keyed_table import KeyedTable
from vitrine.storage import is_on_local_disk, create_work_dir, write_text

TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# Keep state off-heap in RocksDB with changelog checkpointing. State row tracking is disabled because
# it costs a lookup per write. Explicit session settings take precedence.
DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    TRACK_STATE_ROWS_KEY: "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a local disk, Spark's default checkpoint file manager spawns several shell processes per rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Makes a query with one stateful operator filter late events by the current watermark, not the previous one.
STRICT_LATENESS_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}

ROWS_PER_FILE = 100_000

BatchTransform = Callable[[DataFrame, MicroBatch], DataFrame]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` in milliseconds, the query runs until stopped. Without one, it processes
    the backlog and terminates. In both cases it resumes from the checkpoint if one exists.
    """

    checkpoint: str
    interval: int | None = None

    @classmethod
    def once(cls, spark: SparkSession) -> "StreamRun":
        """Create a run that processes the backlog with a fresh checkpoint."""
        return cls(create_work_dir(spark))

    def append(self, df: DataFrame, path: str) -> StreamingQuery:
        """Start appending to a Parquet table with exactly-once semantics."""
        return self._start(
            df.sparkSession,
            self._prompted(df).writeStream.format("parquet").option("path", path),
        )

    def upsert(
        self, df: DataFrame, table: KeyedTable, transform: BatchTransform
    ) -> StreamingQuery:
        """Start upserting each non-empty micro-batch into a keyed table, creating the table if needed.

        ``transform`` is applied to the batch first, for operations that streaming plans do not support.
        """
        return self.upsert_all(df, [(table, transform)])

    def upsert_all(
        self,
        df: DataFrame,
        targets: Sequence[tuple[KeyedTable, BatchTransform]],
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Like :meth:`upsert`, for multiple tables. Each batch is computed once and retried until all writes succeed."""

        def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            shared_df = batch.cached(batch_df) if len(targets) > 1 else batch_df
            for table, transform in targets:
                upsert_changes(transform(shared_df, batch), table, batch)

        for table, _ in targets:
            table.create()
        return self._start(
            df.sparkSession,
            _create_batch_writer(self._prompted(df), write_batch),
            settings,
        )

    def for_each(
        self, df: DataFrame, write_batch: Callable[[DataFrame, MicroBatch], None]
    ) -> StreamingQuery:
        """Start passing each micro-batch of a stateless stream to ``write_batch``, which must be idempotent."""
        return self._start(df.sparkSession, _create_batch_writer(df, write_batch))

    def step(self, name: str) -> "StreamRun":
        """Return a run with its own checkpoint subdirectory, for one query of a multi-query job."""
        return StreamRun(f"{self.checkpoint}/{name}", self.interval)

    def _prompted(self, df: DataFrame) -> DataFrame:
        """Union the stream with a marker file source to force a micro-batch on every start.

        Spark emits closed windows one batch after reading the event that closed them, and after a restart
        it waits for new input first. An empty marker file provides that input even if the topic is idle.
        """
        spark = df.sparkSession
        marker_dir = f"{self.checkpoint}/starts"
        write_text(spark, f"{marker_dir}/{uuid.uuid4().hex}", "")
        return df.unionByName(
            spark.readStream.text(marker_dir).select(), allowMissingColumns=True
        )

    def _start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": format_duration(self.interval)}
        )
        # A query copies the session's settings when it starts.
        with session_settings(spark, {**self._defaults(spark), **(settings or {})}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _defaults(self, spark: SparkSession) -> dict[str, str]:
        """Return the default settings for this run, excluding any already set on the session."""
        defaults = dict(DEFAULT_SETTINGS)
        if is_on_local_disk(spark, self.checkpoint):
            defaults.update(LOCAL_DISK_SETTINGS)
        if is_local(spark):
            # Every state partition is checkpointed in every batch, so the default of 200 is too many for local mode.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        return {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }


def _create_batch_writer(
    df: DataFrame, write_batch: Callable[[DataFrame, MicroBatch], None]
) -> DataStreamWriter:
    post_commit_cleanup = ExitStack()

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        post_commit_cleanup.close()
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with ExitStack() as batch_cleanup:
            write_batch(
                batch_df,
                MicroBatch(query_id, batch_id, batch_cleanup, post_commit_cleanup),
            )

    return df.writeStream.foreachBatch(run_batch)


def upsert_changes(changes: DataFrame, table: KeyedTable, batch: MicroBatch) -> None:
    """Upsert a micro-batch's changes, if any, coalescing to avoid small files."""
    batch.once_done.callback(changes.persist().unpersist)
    # Unlike isEmpty(), count() runs every task, so every partition commits its state.
    if count := changes.count():
        table.upsert(changes.coalesce(ceil(count / ROWS_PER_FILE)))


def start_queries(
    query_factories: Iterable[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start a job's queries. If one fails to start, stop those already running."""
    queries = []
    with ExitStack() as on_failure:
        for start_query in query_factories:
            queries.append(start_query())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def drain_to_table(df: DataFrame) -> DataFrame:
    """Write a stream's backlog to a Parquet table in a work directory and return its contents."""
    spark = df.sparkSession
    table_path = create_work_dir(spark)
    await_queries(StreamRun.once(spark).append(df, table_path))
    return spark.read.schema(df.schema.toDDL()).parquet(table_path)
