"""NumPy utilities for ragged arrays: many short runs stored contiguously in one flat array."""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_LONG_SPAN_BYTES = 64


def counts_to_offsets(counts) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs that begin wherever ``is_run_start`` is true."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or zero for an empty run."""
    sums = np.zeros(len(offsets) - 1, dtype=np.result_type(values, np.int64))
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    sums[non_empty_runs] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty_runs], dtype=sums.dtype
    )
    return sums


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort (key, start, end) rows and merge adjacent or overlapping spans with the same key."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    key_shifts = np.cumsum(changes(spans[:, 0])) << 32
    max_ends = np.maximum.accumulate(spans[:, 2] + key_shifts)
    offsets = run_offsets(spans[:, 1] + key_shifts > np.append(0, max_ends)[:-1])
    return np.column_stack(
        [spans[offsets[:-1], :2], (max_ends - key_shifts)[offsets[1:] - 1]]
    )


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask marking every value that occurs more than once."""
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(~changes(values[order]))
    repeated = np.zeros(len(values), dtype=bool)
    repeated[order[duplicate_indices]] = repeated[order[duplicate_indices - 1]] = True
    return repeated


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * ODD_MULTIPLIER
    values ^= values >> np.uint64(29)
    values *= ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=data + bytes(8), strides=(1,))


def hash_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit hash of each span of the data. The hash depends only on the span's bytes."""
    lengths = np.broadcast_to(lengths, starts.shape)
    view = sliding_uint64_view(data)
    hashes = mix64(
        (view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * ODD_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hashes_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each 64-bit hash to a slot in a table of ``2 ** bits`` entries."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format, with row offsets (``bounds``), column indices (``slots``) and ``values``."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, slots: np.ndarray, offsets: np.ndarray) -> "SparseRows":
        """Build a matrix with one row per run, counting the occurrences of each slot in that run."""
        sorted_slots = slots.astype(np.int32)
        for start, end in pairwise(offsets.tolist()):
            sorted_slots[start:end].sort()
        is_run_start = changes(sorted_slots)
        is_run_start[offsets[offsets < len(sorted_slots)]] = True
        slot_offsets = run_offsets(is_run_start)
        return cls(
            np.searchsorted(slot_offsets, offsets),
            sorted_slots[slot_offsets[:-1]],
            np.diff(slot_offsets).astype(np.float32),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def with_values(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and the given values."""
        return replace(self, values=values.astype(np.float32, copy=False))

    def normalized(self) -> "SparseRows":
        """Return the matrix with L2-normalized rows. All-zero rows are unchanged."""
        norms = np.sqrt(run_sums(self.values**2, self.bounds)).astype(np.float32)
        return self.with_values(
            self.values / np.repeat(np.maximum(norms, 1e-12), np.diff(self.bounds))
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per slot."""
        product = np.zeros((len(self), matrix.shape[1]))
        for row, (start, end) in enumerate(pairwise(self.bounds.tolist())):
            product[row] = self.values[start:end] @ matrix.take(
                self.slots[start:end], axis=0
            )
        return product
