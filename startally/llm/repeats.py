"""Exact substring deduplication: uses suffix arrays to remove passages that appear in an earlier document.

Spark partitions the suffixes of the corpus into fixed-size shards, so that suffixes with the same first
``min_length`` bytes are co-located (see ``shards``). Each task builds its shard's suffix array one bucket at a time
(see ``suffix_sort``). Suffixes that share such a prefix are adjacent in the array, and all but those with the lowest
document id are marked as duplicates. The duplicate spans are then grouped by document and removed from its text.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct
from pyspark.sql.types import StructType

from startally.llm.arrays import (
    counts_to_offsets,
    merge_spans,
    offsets_to_run_ids,
    concat_ranges,
)
from startally.llm.corpus import (
    Columns,
    to_list_array,
    map_chunks,
    map_partitions,
    deduplicate_by_id,
    select_text_bytes,
    get_text_bytes,
)
from startally.llm.segments import Segments
from startally.llm.shards import (
    ShardLayout,
    partition_into_shards,
    iter_rows,
    unpack_resolved_spans,
)
from startally.llm.suffix_sort import SuffixSorter

MIN_LENGTH = 50


def _find_repeated_spans(segments: Segments, bucket_suffixes: int) -> np.ndarray:
    """Scan the segments' suffix array for windows that also occur in a document with a lower id."""
    window = segments.window
    doc_ids = segments.field("doc_id")
    lengths = segments.field("length")
    offsets = counts_to_offsets(lengths)
    byte_to_segment = np.repeat(np.arange(len(segments), dtype=np.int32), lengths)
    sorter = SuffixSorter(segments.text())
    is_duplicate = np.zeros(offsets[-1], dtype=bool)
    for suffixes in sorter.buckets(
        concat_ranges(offsets[:-1], segments.n_windows), bucket_suffixes
    ):
        runs = sorter.prefix_runs(suffixes, window)
        suffix_doc_ids = doc_ids[byte_to_segment[suffixes]]
        is_duplicate[
            suffixes[
                suffix_doc_ids
                > np.repeat(
                    np.minimum.reduceat(suffix_doc_ids, runs[:-1]), np.diff(runs)
                )
            ]
        ] = True

    boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    first = boundaries[::2]
    last = boundaries[1::2] - 1
    segment_indices = byte_to_segment[first]
    offset_deltas = (segments.field("start") - offsets[:-1])[segment_indices]
    return np.column_stack(
        [doc_ids[segment_indices], first + offset_deltas, last + window + offset_deltas]
    )


def _find_shard_spans(
    blocks: Iterable[dict], window: int, layout: ShardLayout
) -> Iterator[np.ndarray]:
    """Yield the duplicate spans of one shard. An oversized shard is deduplicated incrementally as blocks arrive."""
    buffer = []
    resolved_spans = []
    n_suffixes = 0
    max_suffixes = 2 * layout.shard_suffixes
    for block in blocks:
        resolved_spans.append(unpack_resolved_spans(block))
        if block["text"]:
            buffer.append(Segments.unpack(window, block["headers"], block["text"]))
            n_suffixes += buffer[-1].n_windows.sum()
        if n_suffixes > max_suffixes:
            segments = Segments.concatenate(buffer)
            is_duplicate = segments.later_copies()
            yield np.concatenate([*resolved_spans, segments.spans(is_duplicate)])
            buffer = [segments.take(np.flatnonzero(~is_duplicate))]
            resolved_spans = []
            n_suffixes = buffer[0].n_windows.sum()
            max_suffixes = max(max_suffixes, 2 * n_suffixes)
    if buffer:
        segments = Segments.concatenate(buffer)
        buffer.clear()
        segments = segments.take(np.flatnonzero(segments.may_repeat()))
        resolved_spans.append(_find_repeated_spans(segments, layout.bucket_suffixes))
    yield np.concatenate(resolved_spans)


def _find_spans(texts_df: DataFrame, window: int, layout: ShardLayout) -> DataFrame:
    """Return the byte spans (``doc_id``, ``start``, ``end``) to remove. Spans may overlap."""

    def find_partition_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, blocks in groupby(iter_rows(batches), itemgetter("shard")):
            for spans in _find_shard_spans(blocks, window, layout):
                yield {"doc_id": spans[:, 0], "start": spans[:, 1], "end": spans[:, 2]}

    return map_partitions(
        partition_into_shards(texts_df, window, layout),
        find_partition_spans,
        "doc_id long, start int, end int",
    )


def _compress_texts(chunk: pa.RecordBatch) -> Columns:
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        "doc_id": chunk["doc_id"],
        "text": list(map(compress, get_text_bytes(chunk))),
        "others": chunk["others"],
    }


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    raw_spans = chunk["marks"].flatten()
    row_indices = offsets_to_run_ids(
        counts_to_offsets(chunk["marks"].value_lengths().fill_null(0).to_numpy())
    )
    spans = merge_spans(
        np.column_stack(
            [
                row_indices,
                raw_spans.field("start").to_numpy(),
                raw_spans.field("end").to_numpy(),
            ]
        )
    )
    offsets = np.searchsorted(spans[:, 0], np.arange(len(chunk) + 1))
    texts = list(map(zstandard.ZstdDecompressor().decompress, get_text_bytes(chunk)))
    kept_parts = []
    for text, (first, last) in zip(texts, pairwise(offsets)):
        boundaries = [0, *spans[first:last, 1:].ravel().tolist(), len(text)]
        kept_parts.append(
            [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
        )
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": list(map(len, texts)),
        "spans": to_list_array(
            pa.StructArray.from_arrays([spans[:, 1], spans[:, 2]], ["start", "end"]),
            offsets,
        ),
        "kept_bytes": [b"".join(parts) for parts in kept_parts],
        "kept_text": [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in kept_parts
        ],
        "others": chunk["others"],
    }


def remove_repeats(
    docs_df: DataFrame,
    min_length: int = MIN_LENGTH,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a lower id.

    Matching uses the UTF-8 bytes of the original texts. The result is exact and independent of ``layout``.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive
    ``end``), the remaining ``kept_bytes``, their decoded form ``kept_text`` (dropping characters split by a span
    boundary), and ``others``, a struct of all input columns except the text.

    Null text is treated as empty, and long text is not truncated. Repeats within a single document are kept. Rows
    are deduplicated by id, keeping the maximum text, and null ids are dropped. Empty input produces empty output.
    """
    if not 16 <= min_length <= 1000:
        raise ValueError(f"min_length must be from 16 to 1000 bytes, not {min_length}")
    docs_df = deduplicate_by_id(docs_df)
    spans_df = _find_spans(select_text_bytes(docs_df), min_length, layout)
    doc_spans_df = (
        spans_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("marks"))
    )

    texts_df = select_text_bytes(
        docs_df, struct("*").dropFields("text").alias("others")
    )
    # Compress before the join: Spark's shuffle codec favors speed and only shrinks prose by a quarter.
    compressed_df = map_chunks(texts_df, _compress_texts, texts_df.schema)
    schema = StructType.fromDDL(
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"
    ).add(texts_df.schema["others"])
    return map_chunks(
        compressed_df.join(doc_spans_df.hint("merge"), "doc_id", "left"),
        _remove_spans,
        schema,
    )
