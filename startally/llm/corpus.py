"""Utilities for processing a corpus as UTF-8 bytes in size-bounded Arrow chunks."""

import ctypes
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from startally.llm.arrays import counts_to_offsets, changes, run_offsets
from startally.operators.joins import Lookup

# Small enough for the arrays derived from one chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 64

# By default Spark sends Python batches of up to 64 MB, and the JVM and the worker each hold several copies.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = "4m"

Columns = Mapping[str, Any]


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value with its class definition, which a plain broadcast omits."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model to the executors. Its size must not depend on the corpus."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def select_text_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as bytes, and any extra columns. Null text is treated as empty."""
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one row per id, for operators whose results reference rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest ``content_col`` value is kept.
    Ids are normally unique, so the key column is checked first and full rows are shuffled only if it has duplicates.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("_rows")).where(col("_rows") > 1).isEmpty():
        return df
    sort_key = struct(col(content_col), xxhash64(to_json(struct("*"))))
    return (
        df.groupBy(key)
        .agg(max_by(struct("*"), sort_key).alias("_row"))
        .select("_row.*")
    )


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs``, which has one row per id, with ``excluded_ids`` on ``doc_id``, keeping all columns.

    The ids are packed into a bitmap with 64 consecutive ids per row. This lets far more of them fit in a broadcast,
    which avoids shuffling the texts.
    """
    doc_id = col("doc_id").cast("long")
    word_index = shiftright(doc_id, 6).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(doc_id, lit(64)).cast("int")
    )
    bitmap = Lookup.of(
        excluded_ids.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    keyed_df = docs.select(struct("*").alias("row"), word_index, bit_mask.alias("bit"))
    joined_df = bitmap.join_to(keyed_df, ["word"], "left", unique=True)
    return joined_df.where(zeroifnull("bits").bitwiseAND(col("bit")) == 0).select(
        "row.*"
    )


def sort_within_partitions(texts: DataFrame) -> DataFrame:
    """Sort each partition so that tasks that combine rows produce deterministic output on retry."""
    return texts.sortWithinPartitions("doc_id", "text")


def get_text_bytes(chunk: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return the ``text`` column as bytes. Null text is treated as empty."""
    return [text or b"" for text in chunk["text"].cast(pa.large_binary()).to_pylist()]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` of text, excluding each chunk's last row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(
            run_offsets(changes(counts_to_offsets(sizes)[:-1] // max_bytes)).tolist()
        ):
            yield batch.slice(start, end - start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per run of values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def release_memory() -> None:
    """Release freed memory to the OS, since the Arrow and glibc allocators defer doing so."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a small batch size, unless the session already configures one.

    Each task releases memory when it finishes, since reused Python workers would otherwise stay at their peak usage.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _DEFAULT_BATCH_BYTES)
    return df.mapInArrow(process_batches, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield mappings from column names to lists or arrays."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)

    return map_batches(df, process_partition, spark_schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame that has a ``text`` column."""
    return map_partitions(df, lambda batches: map(func, iter_chunks(batches)), schema)


def count_slots(
    df: DataFrame, extract_slots: Callable[[pa.RecordBatch], np.ndarray], n_slots: int
) -> np.ndarray:
    """Count the occurrences of each of ``n_slots`` slots, pre-aggregating per partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_slots, dtype=np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(counts, extract_slots(chunk), 1)
        nonzero_slots = np.flatnonzero(counts)
        yield {"slot": nonzero_slots, "n": counts[nonzero_slots]}

    totals = (
        map_partitions(df, count_partition, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(n_slots, dtype=np.int64)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return counts
