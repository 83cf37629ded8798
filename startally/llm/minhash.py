"""Shingle sets, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit of a bitmap for each MinHash value. Values shared by two documents cancel in the XOR
of their bitmaps, so its population count measures only their differences. For similar documents, a 64-byte sketch
estimates Jaccard similarity nearly as well as the 960-byte signature it was built from.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, bit_count, size

from startally.llm.arrays import counts_to_offsets, changes, mix64
from startally.llm.corpus import Columns, to_list_array, get_text_bytes
from startally.llm.words import WHITESPACE, Words, hash_ngrams

NUM_PERMUTATIONS = 240
SKETCH_WORDS = 8
MISS_PROBABILITY = 1e-5

SKETCHES_SCHEMA = "doc_id long, n_shingles long, set_high long, set_low long, buckets array<long>, sketch array<long>"
SHINGLE_SETS_SCHEMA = "doc_id long, shingles array<long>"

_SKETCH_BITS = 64 * SKETCH_WORDS
_PERMUTATION_SEEDS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))
_MULTIPLIERS = _PERMUTATION_SEEDS.astype(np.uint32) | np.uint32(1)
_MARGIN_STDDEVS = 5


def build_shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than one shingle is hashed whole."""
    words = Words.of([text.lower() for text in texts], WHITESPACE)
    word_hashes = words.hashes()
    shingles = hash_ngrams(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            doc_shingles = np.sort(shingles[start : end - shingle_words + 1])
        else:
            doc_shingles = hash_ngrams(word_hashes[start:end], end - start)
        shingle_sets.append(doc_shingles[changes(doc_shingles)])
    return shingle_sets


def _compute_signatures(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute MinHash signatures: each set's minimum under each permutation, hashed with that permutation's seed."""
    offsets = counts_to_offsets(list(map(len, shingle_sets)))
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    elements = np.concatenate(shingle_sets).astype(np.uint32)
    min_hashes = np.zeros((len(shingle_sets), NUM_PERMUTATIONS), dtype=np.uint64)
    min_hashes[non_empty] = np.array(
        [
            np.minimum.reduceat(elements * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ]
    ).T
    return mix64(min_hashes ^ _PERMUTATION_SEEDS)


def _build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    bits = (signatures % np.uint64(_SKETCH_BITS)).view(np.int64) + np.arange(
        len(signatures)
    )[:, None] * _SKETCH_BITS
    return np.packbits(
        np.bincount(bits.ravel(), minlength=len(signatures) * _SKETCH_BITS) & 1
    ).view(np.int64)


def sketch_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two odd sketches."""
    return sum(bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_WORDS))


def expected_distance(similarity: float) -> float:
    """Return the expected sketch distance for two sets with the given Jaccard similarity."""
    return (
        _SKETCH_BITS
        / 2
        * -math.expm1(-4 * NUM_PERMUTATIONS * (1 - similarity) / _SKETCH_BITS)
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: Jaccard similarity of at least ``percent`` on shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and odd sketches a similarity from 50 to 100 percent"
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per LSH band with a false negative rate of at most ``MISS_PROBABILITY`` at the threshold."""
        threshold = self.percent / 100
        return max(
            rows
            for rows in range(1, 31)
            if (1 - threshold**rows) ** (NUM_PERMUTATIONS // rows) <= MISS_PROBABILITY
        )

    @property
    def likely_distance(self) -> int:
        """The largest sketch distance at which a pair is more likely than not to meet the threshold."""
        return math.floor(expected_distance(self.percent / 100))

    @property
    def max_distance(self) -> int:
        """The sketch distance cutoff for candidate pairs: five standard deviations above the mean at the threshold."""
        threshold = self.percent / 100
        load = 4 * NUM_PERMUTATIONS * (1 - threshold) / _SKETCH_BITS
        sampling_variance = (
            4 * NUM_PERMUTATIONS * threshold * (1 - threshold) * math.exp(-2 * load)
        )
        collision_variance = (
            _SKETCH_BITS / 4 * (1 - (1 + 2 * load) * math.exp(-2 * load))
        )
        return math.ceil(
            expected_distance(threshold)
            + _MARGIN_STDDEVS * math.sqrt(sampling_variance + collision_variance)
        )

    def is_plausible(self, left: Column, right: Column) -> Column:
        """Check whether two odd sketches are close enough to justify an exact comparison."""
        return sketch_distance(left, right) <= self.max_distance

    def is_reached(
        self, n_shared: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their sizes and intersection size."""
        return (100 + self.percent) * n_shared.cast("long") >= self.percent * (
            left_size.cast("long") + right_size
        )

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether two full shingle sets meet the Jaccard threshold."""
        return self.is_reached(
            size(array_intersect(left, right)), size(left), size(right)
        )

    def sketches(self, chunk: pa.RecordBatch) -> Columns:
        """Compute each document's shingle count, 128-bit set digest, LSH buckets (one per band) and odd sketch."""
        shingle_sets = build_shingle_sets(get_text_bytes(chunk), self.shingle_words)
        signatures = _compute_signatures(shingle_sets)
        n_bands = NUM_PERMUTATIONS // self.band_rows
        buckets = (
            signatures[:, : n_bands * self.band_rows]
            .reshape(-1, self.band_rows)
            .sum(axis=1)
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), dtype=np.int64
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": list(map(len, shingle_sets)),
            "set_high": digests[::2],
            "set_low": digests[1::2],
            "buckets": to_list_array(
                buckets.view(np.int64), np.arange(len(shingle_sets) + 1) * n_bands
            ),
            "sketch": to_list_array(
                _build_odd_sketches(signatures),
                np.arange(len(shingle_sets) + 1) * SKETCH_WORDS,
            ),
        }

    def sets(self, chunk: pa.RecordBatch) -> Columns:
        """Compute each document's full shingle set."""
        shingle_sets = build_shingle_sets(get_text_bytes(chunk), self.shingle_words)
        shingles = to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            counts_to_offsets(list(map(len, shingle_sets))),
        )
        return {"doc_id": chunk["doc_id"], "shingles": shingles}
