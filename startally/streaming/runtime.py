"""Shared runtime for streaming jobs: file sources, exactly-once sinks and the job directory layout."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from startally.sources.delimited import VISIBLE_FILE_OPTIONS, with_file_metadata
from startally.sources.filesystem import FileSystem
from startally.sources.sinks import check_no_path_overlap
from startally.store import TableStore, Table

RESULT = "result"
QUARANTINE = "set_aside"

_POLL_SECONDS = 30

# By default, Spark ignores new files whose modification time is over a week older than the newest file's.
_UNLIMITED_FILE_AGE = "36500d"

# Keep state on disk instead of on the heap, and merge session windows before the shuffle.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Mounted file systems already have atomic renames and Hadoop checksums. On them, Spark's default rename and
# checksum handling spawns several shell commands per checkpoint file, which doubles a small batch's runtime.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_query_start_lock = threading.Lock()


def distinct_periods(df: DataFrame, period: Column) -> set[int]:
    """Collect the distinct periods in a batch. The result is bounded by the date range, not the row count."""
    return {period_id for (period_id,) in df.select(period).distinct().collect()}


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries started in this context keep their own copy."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StreamJob:
    """A group of streaming queries that share one directory for output and checkpoints.

    Declare sources and sinks, then call ``run``. Later runs, in this process or another, resume from the
    checkpoints with exactly-once semantics. ``state_partitions`` defaults to the session's shuffle
    partitions and cannot change after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.store = TableStore(spark, f"{path}/tables")
        self._max_files_per_batch = max_files_per_batch
        self._state_partitions = state_partitions
        self._writers: dict[str, DataStreamWriter] = {}
        self._appended: dict[str, DataFrame] = {}

    def _reader(self, folder: str) -> DataStreamReader:
        check_no_path_overlap(self.spark, self.path, [folder])
        reader = self.spark.readStream.options(
            **VISIBLE_FILE_OPTIONS, maxFileAge=_UNLIMITED_FILE_AGE
        )
        return (
            reader.option("maxFilesPerTrigger", self._max_files_per_batch)
            if self._max_files_per_batch
            else reader
        )

    def watch_parquet(self, folder: str, schema: str) -> DataFrame:
        """Read the Parquet files in a folder as a stream."""
        return self._reader(folder).schema(schema).parquet(folder)

    def watch_text(self, folder: str) -> DataFrame:
        """Read the text files in a folder as a stream with ``file``, ``file_id`` and ``line`` columns."""
        return with_file_metadata(self._reader(folder).text(folder))

    def append_to(self, name: str, df: DataFrame) -> None:
        """Register a sink that appends the stream to the Parquet table in subfolder ``name``."""
        self._appended[name] = df
        self._writers[name] = df.writeStream.format("parquet").option(
            "path", f"{self.path}/{name}"
        )

    def update_store(
        self,
        df: DataFrame,
        compute_updates: Callable[[DataFrame], Mapping[Table, DataFrame]],
        output_mode: str = "append",
    ) -> None:
        """Register a sink that commits each micro-batch as a single update to the job's store."""

        def commit_once(batch: DataFrame, batch_id: int) -> None:
            n_updates = self.store.n_updates
            if batch_id == n_updates:
                self.store.commit(compute_updates(batch))
            elif batch_id == n_updates - 1:
                # Replay of a batch committed just before the job stopped. It must still run to persist its state.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint and the tables under {self.path} do not belong together"
                )

        self._writers["tables"] = df.writeStream.outputMode(output_mode).foreachBatch(
            commit_once
        )

    def appended(self, name: str = RESULT) -> DataFrame:
        """Read all rows committed to an ``append_to`` table."""
        return self.spark.read.schema(self._appended[name].schema).parquet(
            f"{self.path}/{name}"
        )

    def _settings(self, more_follows: bool) -> dict[str, str]:
        is_mounted = FileSystem(self.spark).segments(self.path)[0] == "file://"
        defaults = _STATE_DEFAULTS | (_MOUNTED_FOLDER_DEFAULTS if is_mounted else {})
        settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        if self._state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self._state_partitions)
        return settings | {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                not more_follows
            ).lower()
        }

    def run(self, interval: str | None = None, more_follows: bool = False) -> None:
        """Process all available data and return, or keep running if a trigger ``interval`` is given.

        ``more_follows`` skips the no-data micro-batch, deferring newly closed windows to the next run.
        If one query fails, the others are stopped and its error is raised.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        active_queries: list[StreamingQuery] = []
        try:
            with _query_start_lock, _override_settings(
                self.spark, self._settings(more_follows)
            ):
                for name, writer in self._writers.items():
                    checkpoint_path = f"{self.path}/checkpoints/{name}"
                    active_queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()
