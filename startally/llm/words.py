"""Tokenize batches of texts and compute 64-bit hashes of their words and word n-grams."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from startally.llm.arrays import (
    ODD_MULTIPLIER,
    counts_to_offsets,
    mix64,
    concat_ranges,
    hash_spans,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Non-ASCII spaces and punctuation from the Latin-1, General Punctuation and CJK Symbols blocks.
_UNICODE_PUNCTUATION_PATTERN = re.compile(r"[\xa0-\xbf\u2000-\u206f\u3000-\u303f]")


def normalize_text(text: bytes) -> bytes:
    """Lowercase UTF-8 text and replace each non-ASCII space or punctuation mark with an ASCII space."""
    if text.isascii():
        return text.lower()
    return _UNICODE_PUNCTUATION_PATTERN.sub(
        " ", text.decode(errors="replace").lower()
    ).encode()


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``, a buffer of newline-terminated texts. Text ``i`` starts at word ``bounds[i]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], separators: bytes) -> "Words":
        """Split texts on runs of separator bytes. ``separators`` must include the line feed."""
        data = b"\n".join([*texts, b""])
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))),
            dtype=bool,
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        text_offsets = np.searchsorted(
            starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(data, starts, boundaries[1::2] - starts, text_offsets)

    @classmethod
    def folded(cls, texts: Sequence[bytes]) -> "Words":
        """Normalize texts and split them into lowercase alphanumeric words."""
        return cls.of([normalize_text(text) for text in texts], NOT_ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, size):
        hashes = hashes * ODD_MULTIPLIER + word_hashes[offset : offset + count]
    return mix64(hashes)


@dataclass(frozen=True)
class Ngrams:
    """Start word indices, hashes and per-text offsets of word n-grams that do not cross text boundaries."""

    first_words: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, word_bounds: np.ndarray, size: int
    ) -> "Ngrams":
        """Build all n-grams of ``size`` words. Texts with fewer words produce none."""
        counts = np.maximum(np.diff(word_bounds) - size + 1, 0)
        start_indices = concat_ranges(word_bounds[:-1], counts)
        return cls(
            start_indices,
            hash_ngrams(word_hashes, size)[start_indices],
            counts_to_offsets(counts),
        )
