"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only a sample of the suffixes is ranked up front. The full suffix array is never held in memory: it is generated one
bucket at a time, and each comparison reads at most ``PERIOD`` bytes, regardless of the common prefix length.
"""

from collections.abc import Iterator

import numpy as np

from startally.llm.arrays import changes, run_offsets

# Every residue modulo PERIOD is the difference of two elements of DIFFERENCE_COVER. For any two positions, some
# shift below PERIOD therefore maps both to sampled positions, i.e. those whose residue is in DIFFERENCE_COVER.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_SHIFTS = np.array(
    [
        min(
            shift
            for shift in range(PERIOD)
            if {(first + shift) % PERIOD, (second + shift) % PERIOD}
            <= set(DIFFERENCE_COVER)
        )
        for first in range(PERIOD)
        for second in range(PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_SPLITTER_OVERSAMPLING = 64


class _PartialOrdering:
    """Partially sorted items, stored as ordered groups of ties."""

    def __init__(self, items: np.ndarray, keys: np.ndarray):
        key_order = np.argsort(keys)
        self.items = items[key_order]
        self.opens = np.append(changes(keys[key_order]), True)

    def tied(self) -> np.ndarray:
        """Return the indices of all items in groups with more than one member."""
        return np.flatnonzero(~(self.opens[:-1] & self.opens[1:]))

    def refine(self, tied_indices: np.ndarray, keys: np.ndarray) -> None:
        """Sort each group of ties by a secondary key and split it where the key changes."""
        is_group_start = self.opens[tied_indices]
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(tied_indices) + 1, dtype=bool)
        needs_split[group_ids[changes(keys) & ~is_group_start]] = True
        active_indices = np.flatnonzero(needs_split[group_ids])
        key_order = active_indices[
            np.argsort(
                keys[active_indices], kind="stable" if keys.itemsize == 1 else None
            )
        ]
        source_indices = key_order[
            np.sort(group_ids[key_order] << 32 | np.arange(len(key_order))) & 0xFFFFFFFF
        ]
        target_indices = tied_indices[active_indices]
        self.items[target_indices] = self.items[tied_indices[source_indices]]
        self.opens[target_indices[changes(keys[source_indices])]] = True

    def ranks(self) -> np.ndarray:
        """Return the dense rank of each item. Items must be numbered consecutively from zero."""
        ranks = np.empty(len(self.items), dtype=np.int32)
        ranks[self.items] = np.cumsum(self.opens[:-1], dtype=np.int32)
        return ranks


class SuffixSorter:
    """Sorts any subset of a text's suffixes using precomputed ranks of the difference cover sample."""

    def __init__(self, text: bytes):
        self._text = text + bytes(3 * PERIOD)
        self._sample_ranks = self._rank_sample(n_periods=len(text) // PERIOD + 2)

    def _words(self, positions: np.ndarray, n_words: int) -> np.ndarray:
        """Read a row of ``n_words`` 64-bit words starting at each position."""
        width = 8 * n_words
        windows = np.ndarray(
            len(self._text) - width + 1,
            dtype=f"V{width}",
            buffer=self._text,
            strides=(1,),
        )
        return windows[positions].view("<u8").reshape(-1, n_words)

    def _leading(self, positions: np.ndarray) -> np.ndarray:
        """Read the eight bytes at each position as an integer key that preserves lexicographic order."""
        return self._words(positions, 1).ravel().byteswap(inplace=True)

    def _rank_sample(self, n_periods: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Advancing by whole periods stays within the sample."""
        sample = (np.arange(n_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        order = _PartialOrdering(np.arange(len(sample)), self._leading(sample))
        for depth in range(8, PERIOD, 8):
            tied_indices = order.tied()
            order.refine(
                tied_indices, self._leading(sample[order.items[tied_indices]] + depth)
            )
        step = len(DIFFERENCE_COVER)
        while len(tied_indices := order.tied()):
            shifted = order.items[tied_indices] + step
            order.refine(
                tied_indices,
                np.where(
                    shifted < len(sample),
                    order.ranks().take(shifted, mode="clip"),
                    -shifted,
                ),
            )
            step *= 2
        return order.ranks()

    def _rank_at(self, sample_positions: np.ndarray) -> np.ndarray:
        periods = sample_positions // PERIOD
        return self._sample_ranks[
            periods * len(DIFFERENCE_COVER)
            + _COVER_INDEX[sample_positions - periods * PERIOD]
        ]

    def _compare_tied(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compare suffixes that share their first ``PERIOD`` bytes, returning -1, 0 or 1 for each pair."""
        shift = _SHIFTS[(first & (PERIOD - 1)) * PERIOD + (second & (PERIOD - 1))]
        return np.sign(
            self._rank_at(first + shift) - self._rank_at(second + shift)
        ).astype(np.int8)

    def _sort_bucket(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then break ties with a vectorized quicksort on sample ranks."""
        order = _PartialOrdering(suffixes, self._leading(suffixes))
        for depth in range(8, PERIOD, 8):
            tied_indices = order.tied()
            order.refine(tied_indices, self._leading(order.items[tied_indices] + depth))
        while len(tied_indices := order.tied()):
            tied_suffixes = order.items[tied_indices]
            group_offsets = run_offsets(order.opens[tied_indices])
            pivots = np.repeat(
                tied_suffixes[(group_offsets[:-1] + group_offsets[1:]) // 2],
                np.diff(group_offsets),
            )
            order.refine(tied_indices, self._compare_tied(tied_suffixes, pivots))
        return order.items

    def buckets(self, suffixes: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in consecutive buckets of about ``bucket_size``.

        Suffixes that share their first eight bytes are always in the same bucket.
        """
        stride = max(bucket_size // _SPLITTER_OVERSAMPLING, 1)
        splitters = np.sort(self._leading(suffixes[::stride]))[
            :: bucket_size // stride
        ][1:]
        bucket_ids = np.searchsorted(splitters, self._leading(suffixes)).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters) + 1):
            bucket_suffixes = suffixes[np.flatnonzero(bucket_ids == bucket_id)]
            if len(bucket_suffixes):
                yield self._sort_bucket(bucket_suffixes)

    def prefix_runs(
        self, sorted_suffixes: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Return the offsets of runs of suffixes that share their first ``prefix_length`` bytes (at least 8)."""
        n_words = -(-prefix_length // 8)
        prefixes = self._words(sorted_suffixes, n_words)
        prefixes[:, -1] <<= np.uint64(8 * (8 * n_words - prefix_length))
        is_run_start = np.zeros(len(sorted_suffixes), dtype=bool)
        for word in prefixes.T:
            is_run_start |= changes(word)
        return run_offsets(is_run_start)
