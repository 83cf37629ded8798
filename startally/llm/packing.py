"""Packs tokenized documents into fixed-length training sequences using Karmarkar-Karp differencing.

Each task tokenizes its own documents and packs them in blocks of bounded size, so tokens are never shuffled.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from startally.llm.corpus import (
    Columns,
    broadcast_model,
    iter_chunks,
    sort_within_partitions,
    map_partitions,
    select_text_bytes,
    get_text_bytes,
)
from startally.llm.differencing import partition
from startally.llm.tokens import Tokenizer, default_tokenizer_path

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
MAX_PADDING_RATIO = 0.008
BLOCK_TOKENS = 4_000_000

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """A contiguous span of a document's tokens. ``document`` is the document's index within its block."""

    document: int
    start: int
    length: int


def pack_lengths(
    lengths: Iterable[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths into sequences, splitting as few as the padding budget allows.

    Long documents first fill complete sequences. The remainders are balanced across the fewest sequences that could
    hold them, and more sequences are added whenever one overflows. Once the padding budget is exhausted, overflowing
    tokens are also split off, giving the next iteration small pieces to balance the sequences with.
    """
    full_sequences, pieces = [], []
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        full_sequences += [
            [Piece(doc_index, start, capacity)]
            for start in range(0, length - remainder, capacity)
        ]
        if remainder:
            pieces.append(Piece(doc_index, length - remainder, remainder))

    n_tokens = sum(piece.length for piece in pieces)
    n_bins = -(-n_tokens // capacity)
    bin_budget = int(
        (len(full_sequences) + n_tokens / capacity) / (1 - max_padding)
    ) - len(full_sequences)
    while True:
        bins = partition([piece.length for piece in pieces], n_bins)
        overfull_bins = [
            (load - capacity, indices) for load, indices in bins if load > capacity
        ]
        if not overfull_bins:
            return full_sequences + [
                _merge_adjacent_pieces([pieces[i] for i in indices])
                for _, indices in bins
            ]
        n_bins += max((bin_budget - n_bins) * 2 // 3, 1)
        if n_bins >= bin_budget:
            for overflow, indices in overfull_bins:
                longest_index = max(indices, key=lambda i: pieces[i].length)
                doc_index, start, length = pieces[longest_index]
                if overflow < length:
                    pieces[longest_index] = Piece(doc_index, start, length - overflow)
                    pieces.append(Piece(doc_index, start + length - overflow, overflow))


def _merge_adjacent_pieces(window: list[Piece]) -> list[Piece]:
    """Sort a sequence's pieces in document order and merge contiguous pieces of the same document."""
    merged = []
    for piece in sorted(window):
        if merged and (merged[-1].document, merged[-1].start + merged[-1].length) == (
            piece.document,
            piece.start,
        ):
            merged[-1] = merged[-1]._replace(length=merged[-1].length + piece.length)
        else:
            merged.append(piece)
    return merged


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    eos_token_id: int,
    block_tokens: int,
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Yield a partition's document ids and tokens in blocks, flushing each once it has at least ``block_tokens``."""
    eos = np.array([eos_token_id], dtype=np.uint32)
    doc_ids, tokens, n_tokens = [], [], 0
    for chunk in iter_chunks(batches):
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), get_text_bytes(chunk)):
            doc_ids.append(doc_id)
            tokens.append(
                np.concatenate(
                    [tokenizer.encode(text.decode(errors="replace")), eos], dtype="<u4"
                )
            )
            n_tokens += len(tokens[-1])
            if n_tokens >= block_tokens:
                yield doc_ids, tokens
                doc_ids, tokens, n_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, tokens


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    max_padding: float = MAX_PADDING_RATIO,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and pack every token into exactly one sequence.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``sequence_id``, its ``offset`` in that sequence (contiguous from 0), and its token ``ids`` as little-endian
    uint32. Sequence ids are unique but not consecutive, and the output is deterministic for a given partitioning.
    ``max_padding`` is the padding ratio at which documents that would fit in a sequence are split to reduce padding.

    Null or empty texts produce only the EOS token, and long texts span several sequences. Every row is packed,
    including duplicates and rows with a null id. Ties in length are broken by id. Empty input returns an empty
    DataFrame.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "capacity must be positive, and max_padding at least 0 and below 1"
        )
    tokenizer_bc = broadcast_model(
        docs.sparkSession, Tokenizer(tokenizer_path or default_tokenizer_path())
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequence_id = TaskContext.get().partitionId() << 32
        for doc_ids, tokens in _iter_token_blocks(
            batches, tokenizer_bc.value, eos_token_id, block_tokens
        ):
            rows = []
            for sequence in pack_lengths(map(len, tokens), capacity, max_padding):
                offset = 0
                for doc_index, start, length in sequence:
                    token_ids = tokens[doc_index][start : start + length].tobytes()
                    rows.append(
                        (
                            doc_ids[doc_index],
                            start,
                            length,
                            len(tokens[doc_index]),
                            sequence_id,
                            offset,
                            token_ids,
                        )
                    )
                    offset += length
                sequence_id += 1
            yield dict(
                zip(
                    (
                        "doc_id",
                        "start",
                        "length",
                        "doc_tokens",
                        "sequence_id",
                        "offset",
                        "ids",
                    ),
                    zip(*rows),
                )
            )

    return map_partitions(
        sort_within_partitions(select_text_bytes(docs)), pack_partition, PIECES_SCHEMA
    )
