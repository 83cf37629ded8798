"""Filters low-quality documents with a rule cascade that short-circuits on the first rejection.

Rule order affects the cost but not whether a document is kept, so the rules are profiled on a sample and those
that reject the most documents per second run first.
"""

import re
import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from startally.llm.arrays import changes, mix64, offsets_to_run_ids, run_sums
from startally.llm.corpus import (
    Columns,
    iter_chunks,
    map_batches,
    map_chunks,
    select_text_bytes,
    get_text_bytes,
)
from startally.llm.training import SampleSize, collect_bounded_sample
from startally.llm.words import WHITESPACE, Ngrams, Words

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
PLANNING_SAMPLE = SampleSize(rows=1_000, text_bytes=4 << 20)

VERDICTS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, rejected_by string"
)

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BULLETS = tuple(mark.encode() for mark in "-*•‣◦")
_ELLIPSES = (b"...", "…".encode())
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()
_HTML_TAG_PATTERN = re.compile(rb"</?[A-Za-z][^<>]{0,200}>")


class Document:
    """A document's text and the features that rules use. Metrics are computed once; ``words`` is cached lazily."""

    def __init__(self, text: bytes, n_words: int, n_repeat_words: int):
        self.text = text
        self.n_words = n_words
        self.n_repeat_words = n_repeat_words
        self.word_chars = len(text) - self.count(WHITESPACE + _CONTINUATION_BYTES)
        self.n_symbols = self.count(_SYMBOLS)
        self.lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        self.n_dup_lines = len(self.lines) - len(set(self.lines))
        self.base_failed = (
            n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )

    def count(self, byte_values: bytes) -> int:
        """Count the bytes of the text that are in ``byte_values``."""
        return len(self.text) - len(self.text.translate(None, byte_values))

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.text.split()


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count, for each text, the words covered by n-grams that occur more than once in that text."""
    ngrams = Ngrams.of(words.hashes(), words.bounds, REPEAT_WINDOW)
    keys = (
        ngrams.hashes
        ^ mix64(np.arange(len(words.counts), dtype=np.uint64))[
            offsets_to_run_ids(ngrams.bounds)
        ]
    )
    sorted_keys = np.sort(keys)
    dup_keys = sorted_keys[~changes(sorted_keys)]
    is_covered = np.zeros(len(words.starts), dtype=bool)
    if len(dup_keys):
        first_words = ngrams.first_words[
            dup_keys.take(np.searchsorted(dup_keys, keys), mode="clip") == keys
        ]
        for offset in range(REPEAT_WINDOW):
            is_covered[first_words + offset] = True
    return run_sums(is_covered, words.bounds)


def _build_documents(chunk: pa.RecordBatch) -> list[Document]:
    texts = get_text_bytes(chunk)
    words = Words.of(texts, WHITESPACE)
    return list(
        map(
            Document,
            texts,
            words.counts.tolist(),
            _count_repeated_words(words).tolist(),
        )
    )


Rule = Callable[[Document], bool]


def symbol_heavy(document: Document) -> bool:
    """Reject documents with a symbol-to-word ratio above 0.2, such as menus and decorated spam."""
    return document.n_symbols > 0.2 * document.n_words


def odd_word_length(document: Document) -> bool:
    """Reject documents with a mean word length below 2 or above 20, such as spaced-out letters and encoded data."""
    return not 2 * document.n_words <= document.word_chars <= 20 * document.n_words


def duplicate_lines(document: Document) -> bool:
    """Reject documents where duplicate lines make up over half of the lines and over a third of the text."""
    if 2 * document.n_dup_lines <= len(document.lines):
        return False
    return 3 * sum(map(len, set(document.lines))) < 2 * sum(map(len, document.lines))


def shouting(document: Document) -> bool:
    """Reject largely Latin-script documents with more uppercase than lowercase letters."""
    n_upper = document.count(string.ascii_uppercase.encode())
    return 4 * n_upper > document.word_chars and n_upper > document.count(
        string.ascii_lowercase.encode()
    )


def few_real_words(document: Document) -> bool:
    """Reject documents where over 30% of the words are only digits and punctuation, such as tables and logs."""
    return (
        len(document.text.translate(None, _DIGITS_AND_PUNCTUATION).split())
        < 0.7 * document.n_words
    )


def stuttering(document: Document) -> bool:
    """Reject documents where over 30% of the words repeat the previous word."""
    return (
        sum(map(bytes.__eq__, document.words, document.words[1:]))
        > 0.3 * document.n_words
    )


def keyword_stuffing(document: Document) -> bool:
    """Reject documents where the most frequent word accounts for over 40% of all words."""
    return max(Counter(document.words).values()) > 0.4 * document.n_words


def bullet_list(document: Document) -> bool:
    """Reject documents where over 90% of the lines, and at least three, start with a bullet."""
    n_bullet_lines = sum(line.lstrip().startswith(_BULLETS) for line in document.lines)
    return n_bullet_lines > max(0.9 * len(document.lines), 2)


def teasers(document: Document) -> bool:
    """Reject documents where over 30% of the lines, and at least three, end with an ellipsis."""
    return sum(line.rstrip().endswith(_ELLIPSES) for line in document.lines) > max(
        0.3 * len(document.lines), 2
    )


def leftover_markup(document: Document) -> bool:
    """Reject documents with at least three HTML tags and a tag-to-word ratio above 0.05."""
    return len(_HTML_TAG_PATTERN.findall(document.text)) > max(
        0.05 * document.n_words, 2
    )


def broken_encoding(document: Document) -> bool:
    """Reject documents where over 2% of the non-whitespace characters are Unicode replacement characters."""
    return (
        document.text.count("\N{REPLACEMENT CHARACTER}".encode())
        > 0.02 * document.word_chars
    )


RULES: tuple[Rule, ...] = (
    symbol_heavy,
    odd_word_length,
    duplicate_lines,
    shouting,
    few_real_words,
    stuttering,
    keyword_stuffing,
    bullet_list,
    teasers,
    leftover_markup,
    broken_encoding,
)


@dataclass(frozen=True)
class Step:
    """A rule with its estimated cost (seconds per document) and rejection rate among the documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order."""

    steps: tuple[Step, ...]

    def rejection(self, document: Document) -> str | None:
        """Return the name of the first rule that rejects the document, or None. Later rules are skipped."""
        if document.base_failed:
            return "base"
        return next(
            (step.rule.__name__ for step in self.steps if step.rule(document)), None
        )


def _profile_rule(
    rule: Rule, documents: Sequence[Document]
) -> tuple[float, np.ndarray]:
    """Return a rule's seconds per document and its rejection mask. Timed with a cold cache, as if it ran first."""
    uncached_docs = [
        Document(document.text, document.n_words, document.n_repeat_words)
        for document in documents
    ]
    start_time = time.thread_time()
    is_rejected = np.array([rule(document) for document in uncached_docs], dtype=bool)
    return (
        max(time.thread_time() - start_time, 1e-9) / max(len(documents), 1),
        is_rejected,
    )


def plan_cascade(
    docs_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample: SampleSize = PLANNING_SAMPLE,
) -> Cascade:
    """Order rules greedily by rejection rate per unit cost, measured on sampled documents that pass the base rules.

    Each rule is scored only on the documents that earlier rules accept, so overlapping rules rank lower.
    Rules that reject nothing in the sample go last, cheapest first. If the sample is empty, the order is arbitrary.
    """
    chunks = iter_chunks(
        collect_bounded_sample(select_text_bytes(docs_df), sample).to_batches()
    )
    documents = [
        document
        for chunk in chunks
        for document in _build_documents(chunk)
        if not document.base_failed
    ]
    profiles = {rule: _profile_rule(rule, documents) for rule in rules}
    steps, is_remaining = [], np.ones(len(documents), dtype=bool)
    while profiles:
        candidates = [
            Step(
                rule,
                cost,
                int(is_rejected[is_remaining].sum()) / max(int(is_remaining.sum()), 1),
            )
            for rule, (cost, is_rejected) in profiles.items()
        ]
        steps.append(
            max(candidates, key=lambda step: (step.selectivity / step.cost, -step.cost))
        )
        is_remaining &= ~profiles.pop(steps[-1].rule)[1]
    return Cascade(tuple(steps))


def evaluate_quality_rules(docs_df: DataFrame, cascade: Cascade) -> DataFrame:
    """Return each document's quality metrics, whether it is ``kept`` and, if not, the rule it was ``rejected_by``.

    Words are split on ASCII whitespace. The metrics are the counts of words (``n_words``), code points in words
    (``word_chars``), symbols (``n_symbols``), non-blank lines that duplicate an earlier line (``n_dup_lines``), and
    words covered by repeated 8-grams (``n_repeat_words``). If a document has fewer than 20 words or over 30% of them
    are such repeats, ``base_failed`` is set and the other rules are skipped.

    Null text is treated as empty and fails; long text is not truncated. Every input row produces one output row,
    including duplicates and rows with a null id. Empty input produces empty output.
    """

    def evaluate_chunk(chunk: pa.RecordBatch) -> Columns:
        documents = _build_documents(chunk)
        rejections = [cascade.rejection(document) for document in documents]
        metric_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        )
        return {
            "doc_id": chunk["doc_id"],
            **{
                name: [getattr(document, name) for document in documents]
                for name in metric_names
            },
            "kept": [rejection is None for rejection in rejections],
            "rejected_by": rejections,
        }

    return map_chunks(select_text_bytes(docs_df), evaluate_chunk, VERDICTS_SCHEMA)


def drop_rejected(docs_df: DataFrame, cascade: Cascade) -> DataFrame:
    """Filter to the rows that ``evaluate_quality_rules`` keeps, preserving all columns and avoiding a shuffle."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield chunk.filter(
                [
                    cascade.rejection(document) is None
                    for document in _build_documents(chunk)
                ]
            )

    return map_batches(docs_df, filter_batches, docs_df.schema)
