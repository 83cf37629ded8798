"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations, groupby

from tests.brute_force import components


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def ngrams(words: list, size: int) -> list[tuple]:
    """Return all word n-grams of the given size."""
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def compute_baseline_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams; flag baseline failure."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_ngrams = ngrams(words, 8)
    counts = Counter(word_ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def remove_duplicate_spans(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list[tuple], bytes]]:
    """Remove substrings that also occur in a lower-id document. Return (removed spans, remaining bytes) by id."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                duplicate_mask[start : start + length] = b"\1" * length
        seen.update(substrings)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], remaining_bytes
    return results


def shingles(text: str | None, size: int) -> set[tuple]:
    """Return the distinct word shingles of a text. Fewer than ``size`` words form a single shingle."""
    words = split_words(ascii_lower(text))
    return set(ngrams(words, min(size, len(words)))) if words else set()


def near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Cluster by all-pairs Jaccard similarity. Return (id, shingle count, cluster's minimum id, is minimum) rows."""
    shingles_by_id = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_near_duplicate(first: set, second: set) -> bool:
        passes_size_filter = 100 * min(len(first), len(second)) >= threshold_pct * max(
            len(first), len(second), 1
        )
        return passes_size_filter and 100 * len(first & second) >= threshold_pct * len(
            first | second
        )

    edges = [
        pair
        for pair in combinations(shingles_by_id, 2)
        if is_near_duplicate(shingles_by_id[pair[0]], shingles_by_id[pair[1]])
    ]
    cluster_ids = {
        doc_id: min(cluster) for cluster in components(edges) for doc_id in cluster
    }
    return [
        (
            id_,
            len(doc_shingles),
            cluster_ids.get(id_, id_),
            cluster_ids.get(id_, id_) == id_,
        )
        for id_, doc_shingles in shingles_by_id.items()
    ]


def smith_waterman(
    query: list, passage: list, match: int, mismatch: int, gap: int
) -> int:
    """Return the best Smith-Waterman local alignment score."""
    best_score = 0
    previous_row = [0] * (len(passage) + 1)
    for query_word in query:
        row = [0]
        for column, passage_word in enumerate(passage):
            diagonal_score = previous_row[column] + (
                match if query_word == passage_word else mismatch
            )
            row.append(
                max(0, diagonal_score, previous_row[column + 1] + gap, row[-1] + gap)
            )
        best_score = max(best_score, *row)
        previous_row = row
    return best_score


def karmarkar_karp(sizes: list[int], n_subsets: int) -> list[int]:
    """Return the sorted Karmarkar-Karp subset sums, storing every partial partition as a dense list."""
    partials = [[0] * (n_subsets - 1) + [size] for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda sums: sums[-1] - sums[0])
        partials.append(sorted(map(sum, zip(partials.pop(), reversed(partials.pop())))))
    return partials[0]
