"""Splits texts into overlapping segments, so that suffixes with a common prefix can be shuffled to the same task.

The *window* of a suffix is its first ``window`` bytes, and a window's *minimizer* is its 12-byte substring with the
smallest hash. Equal windows have equal minimizers, so the minimizer serves as the partition key (*route*). Adjacent
windows usually share one and are shuffled as a single segment, costing about three bytes per suffix instead of fifty.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from startally.llm.arrays import (
    ODD_MULTIPLIER,
    counts_to_offsets,
    changes,
    is_repeated,
    mix64,
    sliding_uint64_view,
    concat_ranges,
    run_offsets,
    hashes_to_slots,
    hash_spans,
)

MINIMIZER_BYTES = 12
ROUTE_SLOT_BITS = 24

# ``anchor`` is the minimizer's offset in the segment. ``wanders`` is set if that offset differs between its windows.
_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<u4"),
        ("length", "<u2"),
        ("anchor", "<u2"),
        ("wanders", "?"),
    ]
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class TextSlice:
    """A slice of a document's text, beginning at byte offset ``start``."""

    doc_id: int
    start: int
    text: bytes


def _max_windows_per_segment(window: int) -> int:
    """Return the number of windows that can contain one minimizer occurrence, which is also the limit per segment."""
    return window - MINIMIZER_BYTES + 1


def _min_flank_bytes(window: int) -> int:
    """Return the number of bytes that every window is guaranteed to have on at least one side of its minimizer."""
    return (window - MINIMIZER_BYTES) // 2


def _segment_mask(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of each segment's non-padding bytes. Rows fit any segment and are aligned to 64-bit words."""
    width = -(-(window - 1 + _max_windows_per_segment(window)) // 8) * 8
    return np.tri(width + 1, width, -1, dtype=bool).take(lengths, axis=0)


@dataclass(frozen=True)
class Segments:
    """A batch of document segments, each stored as a header and a zero-padded row of bytes."""

    window: int
    headers: np.ndarray
    content: np.ndarray

    def __len__(self) -> int:
        return len(self.headers)

    def take(self, indices: np.ndarray) -> "Segments":
        """Return the segments at the given indices."""
        return Segments(
            self.window, self.headers.take(indices), self.content.take(indices, axis=0)
        )

    @classmethod
    def concatenate(cls, parts: Sequence["Segments"]) -> "Segments":
        """Concatenate one or more batches of segments."""
        headers = np.concatenate([part.headers for part in parts])
        return cls(
            parts[0].window, headers, np.concatenate([part.content for part in parts])
        )

    def field(self, name: str) -> np.ndarray:
        """Return one header field of all segments as an int64 array."""
        return self.headers[name].astype(np.int64)

    @property
    def n_windows(self) -> np.ndarray:
        """The number of windows in each segment."""
        return self.field("length") - self.window + 1

    def spans(self, mask: np.ndarray) -> np.ndarray:
        """Return the (doc_id, start, end) byte span of each selected segment."""
        headers = self.headers[mask]
        starts = headers["start"].astype(np.int64)
        return np.column_stack([headers["doc_id"], starts, starts + headers["length"]])

    def text(self) -> bytes:
        """Return the concatenated bytes of all segments, without padding."""
        return self.content[
            _segment_mask(self.headers["length"], self.window)
        ].tobytes()

    def pack(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Compress headers and text for the shuffle. Ids are delta-encoded and headers are split into byte planes."""
        headers = self.headers.copy()
        headers["doc_id"] = np.diff(headers["doc_id"], prepend=0)
        planes = headers.view(np.uint8).reshape(-1, _HEADER_DTYPE.itemsize).T
        stream = compressor.compressobj(planes.size)
        blocks = [
            stream.compress(plane.tobytes())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        return b"".join([*blocks, stream.flush()]), compressor.compress(self.text())

    @classmethod
    def unpack(
        cls, window: int, packed_headers: bytes, packed_text: bytes
    ) -> "Segments":
        """Deserialize segments from the output of ``pack``."""
        planes = np.frombuffer(
            zstandard.decompress(packed_headers), dtype=np.uint8
        ).reshape(_HEADER_DTYPE.itemsize, -1)
        headers = planes.T.copy().view(_HEADER_DTYPE).ravel()
        headers["doc_id"] = np.cumsum(headers["doc_id"])
        mask = _segment_mask(headers["length"], window)
        content = np.zeros(mask.shape, dtype=np.uint8)
        content[mask] = np.frombuffer(zstandard.decompress(packed_text), dtype=np.uint8)
        return cls(window, headers, content)

    def later_copies(self) -> np.ndarray:
        """Return a mask of the segments that exactly duplicate a segment from a document with a lower id."""
        doc_ids = self.field("doc_id")
        lengths = self.headers["length"]
        words = self.content.view(np.uint64)
        hashes = words @ (
            mix64(np.arange(1, words.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
        )
        candidates = np.flatnonzero(is_repeated(hashes))
        candidates = candidates[np.lexsort((doc_ids[candidates], hashes[candidates]))]
        group_offsets = run_offsets(changes(hashes[candidates]))
        first_in_group = np.repeat(
            candidates[group_offsets[:-1]], np.diff(group_offsets)
        )
        is_equal = lengths[candidates] == lengths[first_in_group]
        for column in words.T:
            is_equal &= column[candidates] == column[first_in_group]
        is_duplicate = np.zeros(len(self), dtype=bool)
        is_duplicate[candidates] = is_equal & (
            doc_ids[candidates] > doc_ids[first_in_group]
        )
        return is_duplicate

    def may_repeat(self) -> np.ndarray:
        """Return a mask of the segments that may share a window with another. The rest can be pruned before sorting.

        Segments that share a window match on its minimizer plus the flanking bytes on one side. That check is
        unreliable if a segment's anchor varies (``wanders``), so all segments with that minimizer remain candidates.
        """
        flank = _min_flank_bytes(self.window)
        data = self.content.tobytes()
        anchors = self.field("anchor")
        positions = np.arange(len(self)) * self.content.shape[1] + anchors
        minimizers = hash_spans(data, positions, MINIMIZER_BYTES)
        is_candidate = np.isin(minimizers, minimizers[self.headers["wanders"]])
        for left_flank in (flank, 0):
            end = anchors - left_flank + MINIMIZER_BYTES + flank
            rows = np.flatnonzero(
                (anchors >= left_flank) & (end <= self.headers["length"])
            )
            is_candidate[
                rows[
                    is_repeated(
                        hash_spans(
                            data, positions[rows] - left_flank, MINIMIZER_BYTES + flank
                        )
                    )
                ]
            ] = True
        return is_candidate


def _minimizer_hashes(
    leading_words: np.ndarray, trailing_words: np.ndarray
) -> np.ndarray:
    return (leading_words * ODD_MULTIPLIER + trailing_words) * ODD_MULTIPLIER


def _find_anchors(
    data: bytes, window_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's leftmost minimizer."""
    view = sliding_uint64_view(data).copy()
    hashes = _minimizer_hashes(view[: 8 - MINIMIZER_BYTES], view[MINIMIZER_BYTES - 8 :])
    rolling_min = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    while step := min(n_covered, _max_windows_per_segment(window) - n_covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered += step
    anchors = (rolling_min[window_starts] & _LOW_32_MASK).view(np.int64)
    return anchors, hashes[anchors]


def route_slots(routes: np.ndarray) -> np.ndarray:
    """Hash each route to its slot in the hot route lookup table."""
    return hashes_to_slots(routes * ODD_MULTIPLIER, ROUTE_SLOT_BITS)


def _reroute_hot_windows(
    data: bytes,
    window_starts: np.ndarray,
    anchors: np.ndarray,
    minimizers: np.ndarray,
    window: int,
    is_hot: np.ndarray,
) -> np.ndarray:
    """Reduce skew by extending hot minimizers into their longer flank, or to the whole window if still hot."""
    flank = _min_flank_bytes(window)
    routes = minimizers.copy()
    hot_indices = np.flatnonzero(is_hot[route_slots(routes)])
    key_starts = anchors[hot_indices] - flank * (
        anchors[hot_indices] - window_starts[hot_indices] >= flank
    )
    routes[hot_indices] = hash_spans(data, key_starts, MINIMIZER_BYTES + flank)
    hot_indices = hot_indices[is_hot[route_slots(routes[hot_indices])]]
    routes[hot_indices] = hash_spans(data, window_starts[hot_indices], window)
    return routes


def compute_routes(segments: Segments, is_hot: np.ndarray | None) -> np.ndarray:
    """Compute each segment's route, the partition key shared by all of its windows.

    A window's route depends only on its bytes and on the optional hot route lookup table.
    """
    data = segments.content.tobytes()
    window_starts = np.arange(len(segments)) * segments.content.shape[1]
    anchors = window_starts + segments.field("anchor")
    view = sliding_uint64_view(data)
    minimizers = _minimizer_hashes(view[anchors], view[anchors + MINIMIZER_BYTES - 8])
    return (
        minimizers
        if is_hot is None
        else _reroute_hot_windows(
            data, window_starts, anchors, minimizers, segments.window, is_hot
        )
    )


def split_into_segments(
    slices: Sequence[TextSlice], window: int, is_hot: np.ndarray | None
) -> Segments:
    """Split text slices into segments wherever the route changes. Each window belongs to exactly one segment."""
    data = b"".join(text_slice.text for text_slice in slices)
    offsets = counts_to_offsets([len(text_slice.text) for text_slice in slices])
    n_windows = np.diff(offsets) - window + 1
    window_starts = concat_ranges(offsets[:-1], n_windows)
    anchors, minimizers = _find_anchors(data, window_starts, window)
    is_segment_start = changes(minimizers)
    is_segment_start[counts_to_offsets(n_windows)[:-1]] = True
    if is_hot is not None:
        is_segment_start |= changes(
            _reroute_hot_windows(
                data, window_starts, anchors, minimizers, window, is_hot
            )
        )
    runs = run_offsets(is_segment_start)
    for run in np.flatnonzero(np.diff(runs) > _max_windows_per_segment(window)):
        is_segment_start[
            runs[run] : runs[run + 1] : _max_windows_per_segment(window)
        ] = True

    runs = run_offsets(is_segment_start)
    first, last = runs[:-1], runs[1:] - 1
    starts = window_starts[first]
    slice_ids = np.searchsorted(offsets, starts, "right") - 1
    headers = np.empty(len(starts), dtype=_HEADER_DTYPE)
    headers["doc_id"] = np.array([text_slice.doc_id for text_slice in slices])[
        slice_ids
    ]
    headers["start"] = (
        np.array([text_slice.start for text_slice in slices])[slice_ids]
        + starts
        - offsets[slice_ids]
    )
    headers["length"] = last - first + window
    headers["anchor"] = anchors[first] - starts
    headers["wanders"] = anchors[first] != anchors[last]
    mask = _segment_mask(headers["length"], window)
    padded = np.frombuffer(data + bytes(mask.shape[1]), dtype=np.uint8)
    content = (
        np.lib.stride_tricks.sliding_window_view(padded, mask.shape[1])[starts] * mask
    )
    return Segments(window, headers, content)
