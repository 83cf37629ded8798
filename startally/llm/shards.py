"""Partitions the suffixes of a corpus into fixed-size shards, co-locating suffixes with equal windows.

Suffixes are shuffled as segments (see ``segments``) in compressed blocks. On a large corpus, a task that wrote to
every shard would put only a few segments in each block, so above ``fan_out`` shards the shuffle runs in stages that
each narrow the target range. Before every stage, identical segments are deduplicated, keeping the lowest document id.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from startally.llm.arrays import changes, merge_spans, mix64, run_offsets
from startally.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    sort_within_partitions,
    map_partitions,
    release_memory,
    get_text_bytes,
)
from startally.llm.segments import (
    ROUTE_SLOT_BITS,
    Segments,
    TextSlice,
    split_into_segments,
    route_slots,
    compute_routes,
)
from startally.session import shuffle_partitions
from startally.sources.scratch import materialize

_SEGMENTS_PER_BUFFER = 400_000
_SEGMENTS_PER_BATCH = 25_000
_SAMPLED_SUFFIXES_PER_SHARD = 20_000
_SHUFFLE_BLOCKS_SCHEMA = "shard int, headers binary, text binary, settled binary"


@dataclass(frozen=True)
class ShardLayout:
    """Sharding settings: suffixes per shard, suffixes per sort bucket, and target shards per map task."""

    shard_suffixes: int = 3_000_000
    bucket_suffixes: int = 50_000
    fan_out: int = 2_048

    def __post_init__(self):
        if min(self.shard_suffixes, self.bucket_suffixes, self.fan_out) < 2:
            raise ValueError("shards, buckets and the fan-out must each be at least 2")

    def strides(self, n_shards: int) -> list[int]:
        """Return, for each shuffle stage, the size of the shard range that it narrows a segment's target down to."""
        n_stages = 1
        while self.fan_out**n_stages < n_shards:
            n_stages += 1
        return [
            math.ceil(n_shards ** (1 / n_stages)) ** power
            for power in reversed(range(n_stages))
        ]


def _build_hot_slot_mask(hot_slots: Broadcast) -> np.ndarray | None:
    if not len(hot_slots.value):
        return None
    is_hot = np.zeros(1 << ROUTE_SLOT_BITS, dtype=bool)
    is_hot[hot_slots.value] = True
    return is_hot


def _iter_segments(
    batches: Iterable[pa.RecordBatch], window: int, is_hot: np.ndarray | None
) -> Iterator[Segments]:
    """Yield the segments of all texts in bounded batches. Long texts are processed in overlapping slices."""
    for chunk in iter_chunks(batches):
        short_texts = []
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), get_text_bytes(chunk)):
            if len(text) > CHUNK_BYTES:
                for start in range(0, len(text) - window + 1, CHUNK_BYTES):
                    text_slice = TextSlice(
                        doc_id, start, text[start : start + CHUNK_BYTES + window - 1]
                    )
                    yield split_into_segments([text_slice], window, is_hot)
            elif len(text) >= window:
                short_texts.append(TextSlice(doc_id, 0, text))
        if short_texts:
            yield split_into_segments(short_texts, window, is_hot)


def _buffer_segments(
    parts: Iterable[Segments], is_hot: np.ndarray | None
) -> Iterator[tuple[Segments, np.ndarray]]:
    """Buffer segments and their routes into batches large enough to compress well per target shard."""
    buffer, routes, n_buffered = [], [], 0

    def flush() -> tuple[Segments, np.ndarray]:
        release_memory()
        combined = Segments.concatenate(buffer), np.concatenate(routes)
        buffer.clear()
        routes.clear()
        release_memory()
        return combined

    for part in parts:
        buffer.append(part)
        routes.append(compute_routes(part, is_hot))
        n_buffered += len(part)
        if n_buffered >= _SEGMENTS_PER_BUFFER:
            n_buffered = 0
            yield flush()
    if buffer:
        yield flush()


def _count_suffixes_per_route(
    batches: Iterable[pa.RecordBatch], window: int, hot_slots: Broadcast
) -> Iterator[Columns]:
    """Yield the route slot and suffix count of each segment left after map-side deduplication."""
    is_hot = _build_hot_slot_mask(hot_slots)
    for segments, routes in _buffer_segments(
        _iter_segments(batches, window, is_hot), is_hot
    ):
        keep_mask = ~segments.later_copies()
        yield {
            "slot": route_slots(routes[keep_mask]),
            "suffixes": segments.n_windows[keep_mask],
        }


def find_hot_slots(
    texts_df: DataFrame, window: int, shard_suffixes: float
) -> Broadcast:
    """Broadcast the slots (at most ``2 ** ROUTE_SLOT_BITS``) of skewed routes that would fill over half a shard.

    Estimating them from a sample is safe: they only affect which shard sorts a suffix, never whether it is sorted.
    """
    sample_modulus = max(int(shard_suffixes) // _SAMPLED_SUFFIXES_PER_SHARD, 1)
    sample_df = materialize(
        texts_df.where(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
    )
    sc = texts_df.sparkSession.sparkContext
    slots = np.empty(0, dtype=np.int32)
    for _ in ("minimizers", "minimizers with a flank"):
        count_suffixes = partial(
            _count_suffixes_per_route, window=window, hot_slots=sc.broadcast(slots)
        )
        counts_df = map_partitions(sample_df, count_suffixes, "slot int, suffixes long")
        slot_totals_df = counts_df.groupBy("slot").agg(F.sum("suffixes").alias("n"))
        new_slots = (
            slot_totals_df.where(col("n") * sample_modulus > shard_suffixes / 2)
            .toArrow()["slot"]
            .to_numpy()
        )
        if not len(new_slots):
            break
        slots = np.union1d(slots, new_slots)
    return sc.broadcast(slots)


def _pack_shuffle_blocks(
    segments: Segments, routes: np.ndarray, n_shards: int, stride: int
) -> Iterator[Columns]:
    """Pack segments into one block per range of ``stride`` shards, each assigned to a single shard in its range."""
    shards = (mix64(routes) % np.uint64(n_shards)).astype(np.int64)
    range_starts = shards - shards % stride
    shards = range_starts + int(mix64(routes).sum() >> np.uint64(1)) % np.minimum(
        stride, n_shards - range_starts
    )
    is_duplicate = segments.later_copies()
    kept_rows = np.flatnonzero(~is_duplicate)
    kept_rows = kept_rows[
        np.argsort(
            shards[kept_rows].astype(np.min_scalar_type(n_shards)), kind="stable"
        )
    ]
    runs = run_offsets(changes(shards[kept_rows]))
    compressor = zstandard.ZstdCompressor()
    resolved_spans = [
        part.tobytes()
        for part in np.array_split(
            merge_spans(segments.spans(is_duplicate)), len(runs) - 1
        )
    ]
    for first, last in pairwise(run_offsets(changes(runs[:-1] // _SEGMENTS_PER_BATCH))):
        offsets = runs[first : last + 1]
        headers, text = zip(
            *(
                segments.take(kept_rows[start:end]).pack(compressor)
                for start, end in pairwise(offsets)
            )
        )
        yield {
            "shard": shards[kept_rows[offsets[:-1]]],
            "headers": headers,
            "text": text,
            "settled": resolved_spans[first:last],
        }


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over a partition's rows as dicts, one per shuffle block."""
    return (row for batch in batches for row in batch.to_pylist())


def unpack_resolved_spans(block: dict) -> np.ndarray:
    """Decode the (doc_id, start, end) spans dropped before the shuffle as duplicates of an earlier document."""
    return np.frombuffer(block["settled"], dtype=np.int64).reshape(-1, 3)


def partition_into_shards(
    texts_df: DataFrame, window: int, layout: ShardLayout
) -> DataFrame:
    """Return blocks of packed ``headers``, ``text`` and resolved spans (``settled``), contiguous for each ``shard``.

    Blocks that only forward resolved spans have null headers and text.
    """
    n_partitions = shuffle_partitions(texts_df.sparkSession)
    n_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    n_shards = max(
        -(-n_bytes // layout.shard_suffixes),
        min(n_partitions, n_bytes // CHUNK_BYTES),
        1,
    )
    n_tasks = min(n_shards, max(n_partitions, layout.fan_out))
    hot_slots = find_hot_slots(texts_df, window, n_bytes / n_shards)

    def pack_segments(
        parts: Iterable[Segments], is_hot: np.ndarray | None, stride: int
    ) -> Iterator[Columns]:
        return chain.from_iterable(
            starmap(
                partial(_pack_shuffle_blocks, n_shards=n_shards, stride=stride),
                _buffer_segments(parts, is_hot),
            )
        )

    def pack_texts(batches: Iterator[pa.RecordBatch], stride: int) -> Iterator[Columns]:
        is_hot = _build_hot_slot_mask(hot_slots)
        return pack_segments(_iter_segments(batches, window, is_hot), is_hot, stride)

    def repack_blocks(
        batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[Columns]:
        is_hot = _build_hot_slot_mask(hot_slots)
        for batch in batches:
            nulls = [None] * len(batch)
            yield {
                "shard": batch["shard"],
                "headers": nulls,
                "text": nulls,
                "settled": batch["settled"],
            }
            parts = (
                Segments.unpack(window, row["headers"], row["text"])
                for row in iter_rows([batch])
                if row["text"]
            )
            yield from pack_segments(parts, is_hot, stride)

    stage_df = sort_within_partitions(texts_df)
    stage_fn = pack_texts
    for stride in layout.strides(n_shards):
        blocks_df = map_partitions(
            stage_df, partial(stage_fn, stride=stride), _SHUFFLE_BLOCKS_SCHEMA
        )
        non_empty_df = blocks_df.where(
            col("text").isNotNull() | (length("settled") > 0)
        )
        stage_df = non_empty_df.repartitionById(n_tasks, "shard").sortWithinPartitions(
            *blocks_df.columns
        )
        stage_fn = repack_blocks
    return stage_df
