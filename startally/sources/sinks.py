"""Text and table sinks that replace a job's previous output and keep it as a backup."""

import re
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from startally.operators.skew import TASK_COL, repartition_with_salt
from startally.sources.filesystem import FileSystem, escape_glob, is_hidden

COLUMN_SEPARATOR = "\t"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_NUMBER_BITS = 33

# Output subdirectory holding backups of replaced files. Spark readers skip it.
BACKUP_DIR = "_replaced"

# Entries that a completed or interrupted job leaves in its output directory.
_JOB_OUTPUT_PATTERN = re.compile(
    r"part-.+|place=.+|_SUCCESS|_DONE-.+|_places|_temporary|\..+\.crc|\.spark-staging-.+"
)


class UnsafeOutputError(ValueError):
    """Raised when writing to the output path would destroy an input or unrelated data."""


def check_no_path_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise ``UnsafeOutputError`` if the output path equals, contains or is nested in an input.

    Input globs are also checked against paths they would match once the output has been written.
    """
    fs = FileSystem(spark)
    output_segments = fs.segments(output)
    for source in inputs:
        glob_overlaps = all(map(fs.name_matches, fs.segments(source), output_segments))
        if glob_overlaps or any(
            all(map(str.__eq__, fs.segments(match), output_segments))
            for match in fs.glob(source)
        ):
            raise UnsafeOutputError(f"output {output} overlaps input {source}")


def _escape_leading_bom(is_first: Column) -> Column:
    """Double a byte order mark (BOM) at the start of a file, since readers strip the first one."""
    line = col("line")
    return when(
        is_first & line.startswith(BYTE_ORDER_MARK), concat(lit(BYTE_ORDER_MARK), line)
    ).otherwise(line)


def line_writer(df: DataFrame) -> DataFrameWriter:
    """Return a text writer for the ``line`` column that preserves row order and round-trips exactly."""
    is_first = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) == 0
    return (
        df.select(_escape_leading_bom(is_first))
        .write.format("text")
        .option("maxRecordsPerFile", 0)
    )


def partitioned_line_writer(
    df: DataFrame, partition_cols: Sequence[str], hot_keys: DataFrame | None
) -> DataFrameWriter:
    """Like ``line_writer``, but unordered, with one file per partition value, or several for ``hot_keys``."""
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    numbered_df = repartition_with_salt(df, partition_cols, hot_keys).withColumn(
        "_number",
        row_number().over(
            Window.partitionBy(*partition_cols, TASK_COL).orderBy(has_bom)
        ),
    )
    lines = numbered_df.sortWithinPartitions(
        *partition_cols, TASK_COL, "_number"
    ).select(*partition_cols, _escape_leading_bom(col("_number") == 1))
    return (
        lines.write.format("text")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
    )


class Output:
    """An output directory validated as safe to overwrite.

    It must not overlap any input, and must be missing, empty or contain only the output of a previous run.
    Existing files stay in place until all new files are written, so a job that fails on its input leaves them intact.
    They are then moved to ``_replaced``, where they remain until deleted manually.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: Iterable[str]):
        check_no_path_overlap(spark, path, inputs)
        self.spark = spark
        self.path = path
        self.earlier_files = self._current_files()
        unexpected_files = [
            name
            for name in self.earlier_files
            if not _JOB_OUTPUT_PATTERN.fullmatch(name)
        ]
        if unexpected_files:
            raise UnsafeOutputError(
                f"output {path} holds {unexpected_files[0]}, which no job wrote"
            )

    def _current_files(self) -> list[str]:
        return [
            name
            for name in FileSystem(self.spark).names_in(self.path)
            if name != BACKUP_DIR
        ]

    def replace_with(self, writer: DataFrameWriter) -> None:
        """Replace the existing files with the writer's output.

        Markers such as ``_SUCCESS`` are moved out first and moved in last, so a partial swap never looks complete.
        """
        fs = FileSystem(self.spark)
        existing_files = self._current_files()
        if not existing_files:
            writer.mode("append").save(self.path)
            return
        backup_dir = f"{self.path}/{BACKUP_DIR}/{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"{backup_dir}/_incoming"
        writer.save(staging_dir)
        for name in sorted(existing_files, key=is_hidden, reverse=True):
            fs.move(f"{self.path}/{name}", f"{backup_dir}/{name}")
        for name in sorted(fs.names_in(staging_dir), key=is_hidden):
            fs.move(f"{staging_dir}/{name}", f"{self.path}/{name}")

    def write_lines(self, df: DataFrame) -> None:
        """Write the ``line`` column as text, preserving row order."""
        self.replace_with(line_writer(df))

    def write_table(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and return the written table."""
        self.replace_with(df.write.format("parquet"))
        return self.spark.read.schema(df.schema).parquet(escape_glob(self.path))

    def read_lines(self) -> DataFrame:
        """Read the text output into a single ``line`` column."""
        return self.spark.read.schema("line string").text(escape_glob(self.path))
