"""A Parquet table store with atomic multi-table commits.

Each update writes a new directory followed by an empty commit marker. Readers only see committed updates,
so a crash at any point leaves either the old tables or the new ones. Nothing is rewritten in place.
A store supports only one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from startally.operators.upserts import merge_into
from startally.sources.filesystem import FileSystem, escape_glob, is_hidden

COMPACTION_INTERVAL = 32

_PERIOD_COL = "period"
_QUARANTINE = "set_aside"
_COPIES_COL = "_copies"

_MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let a task write two output partitions without sorting. Spark falls back to sorting on reaching the limit."""
    previous_limit = spark.conf.get(_MAX_CONCURRENT_WRITERS)
    spark.conf.set(_MAX_CONCURRENT_WRITERS, max(int(previous_limit), 3))
    try:
        yield
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS, previous_limit)


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    With ``merge``, an update contains only changed rows, and ``merge`` reduces the rows of any number of
    updates, in any order, to one row per value of ``keys``. Without it, each update replaces the table.
    With ``period``, rows are partitioned by that numeric expression and read with ``read_periods``.
    With ``quarantine``, rows with a non-null ``reason`` are routed to that table instead. ``merge`` must then
    also accept a list of extra grouping keys, followed by extra aggregates.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    merge: Callable[..., DataFrame] | None = None
    period: Callable[[], Column] | None = None
    quarantine: "Table | None" = None

    @classmethod
    def filed(cls, name: str, schema: str, period: Callable[[], Column]) -> "Table":
        """Define an append-only table partitioned by period."""
        return cls(name, schema, merge=lambda df: df, period=period)

    @property
    def columns(self) -> list[str]:
        """Column names in the schema."""
        return StructType.fromDDL(self.schema).names


class TableStore:
    """Manages the tables under one root directory, with tiered compaction.

    Every ``compaction_interval``-th update compacts the preceding deltas, and compacted updates are in turn compacted
    at the same interval. Readers therefore open few directories, and a changed row is rewritten only a few times.
    The first update, which holds the bulk of a table, is never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compaction_interval: int = COMPACTION_INTERVAL,
    ):
        self.spark = spark
        self.path = path
        self._fold_every = compaction_interval
        self._files = FileSystem(spark)

    def _marker(self, version: int) -> str | None:
        """Return the update ID, ``<version>-<first included version>-<uuid>``, or None if it is not committed."""
        names = self._files.names_in(f"{self.path}/_committed/{version}")
        return next((name for name in names if not is_hidden(name)), None)

    @property
    def n_updates(self) -> int:
        """Number of committed updates, found by binary search to avoid listing them all."""
        upper = 1
        while self._marker(upper):
            upper *= 2
        return bisect_left(
            range(upper),
            True,
            lo=upper // 2,
            key=lambda version: not self._marker(version),
        )

    def _unfolded(self, since: int = 0) -> list[str]:
        """Return the IDs of updates not yet compacted into a later one, oldest first."""
        update_ids, version = [], self.n_updates - 1
        while version >= since:
            update_ids.append(self._marker(version))
            version = int(update_ids[-1].split("-")[1]) - 1
        return update_ids[::-1]

    def _first_to_fold(self, version: int) -> int:
        span = 1
        while version and version % (span * self._fold_every) == 0:
            span *= self._fold_every
        return version - span + 1

    def _scan(
        self,
        table: Table,
        update_ids: list[str],
        periods: Collection[int] | None = None,
    ) -> DataFrame:
        paths = [f"{self.path}/{update_id}/{table.name}" for update_id in update_ids]
        if periods is not None:
            partitions = {f"{_PERIOD_COL}={period}" for period in periods}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in partitions & {*self._files.names_in(path)}
            ]
        return self.spark.read.schema(table.schema).parquet(
            *map(escape_glob, paths), recursiveFileLookup=True
        )

    def unmerged(self, table: Table) -> DataFrame:
        """Return the rows that ``read`` would merge. Filter them by key first to merge only a subset of keys."""
        return self._scan(table, self._unfolded())

    def read_periods(self, table: Table, periods: Collection[int]) -> DataFrame:
        """Read the unmerged rows of the given periods, pruning all other partitions."""
        return self._scan(table, self._unfolded(), periods)

    def read(self, table: Table) -> DataFrame:
        """Read the current state of a table, which is empty before the first update."""
        update_ids = self._unfolded()
        if table.merge is None or len(update_ids) < 2:
            return self._scan(table, update_ids[-1:])
        base, *deltas = update_ids
        return merge_into(
            self._scan(table, [base]),
            self._scan(table, deltas),
            table.keys,
            table.merge,
            len(deltas),
        )

    def read_log(self, table: Table) -> DataFrame:
        """Read the rows from all updates of a table without ``merge``, such as a quarantine table."""
        markers = self._files.glob(f"{escape_glob(self.path)}/_committed/*/[0-9]*")
        return self._scan(table, [marker.rsplit("/", 1)[-1] for marker in markers])

    def _write(self, table: Table, df: DataFrame, update_id: str) -> None:
        writer = (
            df.withColumn(_PERIOD_COL, table.period()).write.partitionBy(_PERIOD_COL)
            if table.period
            else df.write
        )
        writer.parquet(f"{self.path}/{update_id}/{table.name}")

    def _write_with_quarantine(
        self, table: Table, df: DataFrame, update_id: str
    ) -> str:
        """Route each row to the table or its quarantine in a single pass, and return the quarantine directory."""
        table_dir, quarantine_dir = (
            f"{self.path}/{update_id}/{name}"
            for name in (table.name, table.quarantine.name)
        )
        is_invalid = col("reason").isNotNull()
        quarantine_cols = {
            name: when(is_invalid, col(name))
            for name in df.columns
            if name not in table.columns
        }
        with _allow_concurrent_writers(df.sparkSession):
            df.withColumns(
                {**quarantine_cols, _QUARANTINE: is_invalid}
            ).write.partitionBy(_QUARANTINE).parquet(table_dir)
        if self._files.exists(f"{table_dir}/{_QUARANTINE}=true"):
            self._files.move(f"{table_dir}/{_QUARANTINE}=true", quarantine_dir)
        else:
            self._files.make_folder(quarantine_dir)
        return quarantine_dir

    def _merge_with_quarantine(
        self, table: Table, df: DataFrame, update_id: str
    ) -> None:
        """Like ``_write_with_quarantine``, but merge the valid rows before writing.

        The merge groups an invalid row only with its duplicates from the same input partition. It is written once
        with a count, and the remaining duplicates are then restored from the quarantine files and appended.
        """
        fields = [name for name in table.quarantine.columns if name in df.columns]
        invalid_row = when(
            col("reason").isNotNull(), struct(*fields, spark_partition_id())
        )
        merged = table.merge(
            df.withColumn("_row", invalid_row),
            ["_row"],
            count("_row").alias(_COPIES_COL),
        )
        restored = merged.withColumns(
            {name: col("_row")[name] for name in fields if name not in merged.columns}
        )
        quarantine_dir = self._write_with_quarantine(
            table, restored.drop("_row"), update_id
        )

        quarantined = self.spark.read.schema(
            restored.select(*fields, _COPIES_COL).schema
        ).parquet(escape_glob(quarantine_dir))
        duplicates = quarantined.where(col(_COPIES_COL) > 1).withColumn(
            _COPIES_COL, explode(sequence(lit(2), _COPIES_COL))
        )
        duplicates.drop(_COPIES_COL).write.mode("append").parquet(quarantine_dir)

    def commit(self, updates: Mapping[Table, DataFrame]) -> None:
        """Atomically commit one update to all tables in the store."""
        version = self.n_updates
        first_version = self._first_to_fold(version)
        update_id = f"{version:012d}-{first_version}-{uuid.uuid4().hex}"
        to_compact = self._unfolded(since=first_version)
        for table, df in updates.items():
            if table.merge is not None and to_compact:
                df = df.unionByName(self._scan(table, to_compact), True)
            if table.quarantine is None:
                self._write(table, table.merge(df) if table.merge else df, update_id)
            elif version == 0 or to_compact:
                self._merge_with_quarantine(table, df, update_id)
            else:
                # No merge is needed here: all updates after the first are merged on read.
                self._write_with_quarantine(table, df, update_id)
        if self._marker(version):
            raise RuntimeError(f"another job has updated {self.path} in the meantime")
        self._files.create_marker(f"{self.path}/_committed/{version}/{update_id}")
