"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

# Each matrix cell packs its score into the high bits and its alignment's start index into the low bits.
_START_BITS = 16


class Alignments(NamedTuple):
    """The best score for each pair, and the aligned passage words from ``start`` to ``end`` (exclusive)."""

    score: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _pad_sequences(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(sequence) for sequence in sequences])
    mask = np.arange(lengths.max()) < lengths[:, None]
    words = np.zeros(mask.shape, dtype=np.int64)
    words[mask] = np.concatenate(sequences)
    return words, mask


def align(items: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> Alignments:
    """Align each item with its passage. Requires at least one pair, with every sequence under 8,000 words.

    The scoring matrix is filled row by row for all pairs at once. Horizontal gaps are computed as a running maximum
    after offsetting each cell by its cumulative gap penalty. Ties go to the first alignment to reach the score.
    """
    (item_words, item_mask), (passage_words, passage_mask) = _pad_sequences(
        items
    ), _pad_sequences(passages)
    columns = np.arange(passage_words.shape[1] + 1, dtype=np.int32)
    gap_offsets = columns * (-GAP_SCORE << _START_BITS)
    pair_indices = np.arange(len(items))
    row = np.tile(columns, (len(items), 1))
    best, best_end = np.zeros((2, len(items)), dtype=np.int32)
    for word, is_word in zip(item_words.T, item_mask.T):
        is_match = (passage_words == word[:, None]) & passage_mask & is_word[:, None]
        diagonal = (
            row[:, :-1]
            + (MISMATCH_SCORE << _START_BITS)
            + is_match * np.int32((MATCH_SCORE - MISMATCH_SCORE) << _START_BITS)
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] + (GAP_SCORE << _START_BITS)), columns[1:]
        )
        row = np.maximum.accumulate(row + gap_offsets, axis=1) - gap_offsets
        ends = (row >> _START_BITS).argmax(axis=1)
        is_better = row[pair_indices, ends] >> _START_BITS > best >> _START_BITS
        best[is_better], best_end[is_better] = (
            row[pair_indices, ends][is_better],
            ends[is_better],
        )
    return Alignments(best >> _START_BITS, best & ((1 << _START_BITS) - 1), best_end)
