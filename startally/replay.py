"""Replay archived tables as files to backfill file-based batch and streaming jobs.

Rows are written unchanged and in parallel to the shared scratch directory.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds

from startally.operators.skew import find_hot_keys
from startally.sources.filesystem import FileSystem
from startally.sources.scratch import scratch_path
from startally.sources.sinks import line_writer, partitioned_line_writer

NUM_BATCHES = 3


def restore_text_files(lines: DataFrame) -> str:
    """Write an archived delivery as text files and return the output directory."""
    output_dir = scratch_path(lines.sparkSession, "delivery")
    line_writer(lines).save(output_dir)
    return output_dir


def split_into_batches(
    rows: DataFrame, order: Column, n_batches: int
) -> tuple[Column, int]:
    """Bucket numeric ``order`` into equal-width ranges. Return the zero-based batch index column and the row count."""
    low, high, n_rows = rows.select(F.min(order), F.max(order), count("*")).first()
    boundaries = (
        [low + (high - low) * i // n_batches for i in range(1, n_batches)]
        if n_rows
        else []
    )
    return (
        sum(((order > boundary).cast("int") for boundary in boundaries), lit(0)),
        n_rows,
    )


class Replay:
    """Replays archived rows into the landing directory ``folder``, one batch per iteration."""

    def __init__(
        self,
        rows: DataFrame,
        order: Column,
        n_batches: int = NUM_BATCHES,
        as_text: bool = False,
    ):
        spark = rows.sparkSession
        self.folder = scratch_path(spark, "landing")
        self._waiting = scratch_path(spark, "waiting")
        self._n_batches = n_batches
        self._files = FileSystem(spark)
        self._files.make_folder(self.folder)
        batch_index, self.n_rows = split_into_batches(rows, order, n_batches)
        batches = rows.withColumn("batch", batch_index)
        if as_text:
            partition_cols = ["batch", "file_id"]
            partitioned_line_writer(
                batches, partition_cols, find_hot_keys(batches, partition_cols)
            ).save(self._waiting)
        else:
            batches.write.partitionBy("batch").parquet(self._waiting)

    @classmethod
    def of_feed(cls, feed: DataFrame, n_batches: int = NUM_BATCHES) -> "Replay":
        """Replay the review feed as Parquet files, batched by ``received_at``."""
        return cls(feed, unix_seconds("received_at"), n_batches)

    @classmethod
    def of_changes(cls, changes: DataFrame, n_batches: int = NUM_BATCHES) -> "Replay":
        """Replay the change log as Parquet files, batched by ``change_id``."""
        return cls(changes, col("change_id"), n_batches)

    @classmethod
    def of_delivery(cls, lines: DataFrame, n_batches: int = NUM_BATCHES) -> "Replay":
        """Replay a raw delivery as one text file per partition, such as ``file_id=7``. Large files are split."""
        return cls(lines, col("file_id"), n_batches, as_text=True)

    def __iter__(self) -> Iterator[bool]:
        """Move each batch into the landing directory and yield whether it is the last one."""
        for batch_index in range(self._n_batches):
            batch_dir = f"{self._waiting}/batch={batch_index}"
            if self._files.exists(batch_dir):
                self._files.move(batch_dir, f"{self.folder}/batch-{batch_index}")
            yield batch_index == self._n_batches - 1
