"""Scores document quality with a factorization machine (Rendle, 2010).

Each feature has a weight and a short vector of latent factors, and pairwise interactions are the dot products of
those vectors. This lets the model learn how, for example, uppercase text interacts with short lines or with certain
words, without a weight per pair. The features are hashed words, structural text statistics, and metadata.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log2, xxhash64
from pyspark.sql.types import NumericType

from startally.llm.arrays import (
    SparseRows,
    counts_to_offsets,
    changes,
    offsets_to_run_ids,
    concat_ranges,
    run_sums,
    hashes_to_slots,
)
from startally.llm.corpus import (
    Columns,
    broadcast_model,
    iter_chunks,
    map_chunks,
    select_text_bytes,
    get_text_bytes,
)
from startally.llm.training import Adam, SampleSize, collect_labelled_sample, sigmoid
from startally.llm.words import WHITESPACE, Words

TRAINING_SAMPLE = SampleSize(rows=8_000, text_bytes=20 << 20)
FEATURE_BITS = 16
RANK = 8

# Character classes whose relative frequencies are included in the text statistics.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    "#*$%&<>",
    "|",
    "!?",
    ".,",
    "\n",
)
_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ],
    dtype=float,
)
_N_STATISTICS = len(_CHARACTER_CLASSES) + 5
_N_FEATURES = (1 << FEATURE_BITS) + _N_STATISTICS

_STATISTIC_CLIP_LIMIT = 5.0
_DENSE_WEIGHT = 0.3
_MINIBATCH_BYTES = 1 << 17


def _metadata_hashes(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash the name and value of each metadata column. Numeric values are first bucketed on a log2 scale."""
    hashes = []
    for name in columns:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = floor(log2(F.abs(value.cast("double")) + 1))
        hashes.append(xxhash64(lit(name), value))
    return array(*hashes).cast("array<long>").alias("metadata")


def _compute_text_statistics(
    texts: Sequence[bytes], words: Words, hashes: np.ndarray, term_counts: SparseRows
) -> np.ndarray:
    """Compute each text's sqrt-scaled character class and repetition ratios, log word count and log bytes per word."""
    n_bytes = np.maximum(list(map(len, texts)), 1)
    n_words = np.maximum(words.counts, 1)
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
            for text in texts
        ]
    )
    repeats_previous = ~changes(hashes)
    repeats_previous[words.bounds[words.bounds < len(hashes)]] = False
    lines_per_doc = [text.split(b"\n") for text in texts]
    ratios = np.column_stack(
        [
            histograms @ _CLASS_OF_BYTE / n_bytes[:, None],
            np.diff(term_counts.bounds) / n_words,
            run_sums(repeats_previous, words.bounds) / n_words,
            [
                1 - sum(map(len, set(lines))) / max(sum(map(len, lines)), 1)
                for lines in lines_per_doc
            ],
        ]
    )
    return np.column_stack(
        [np.sqrt(ratios), np.log(n_words), np.log(n_bytes / n_words)]
    )


@dataclass(frozen=True)
class _Measures:
    """Raw features for a chunk of documents, before the statistics are standardized."""

    words: SparseRows
    statistics: np.ndarray
    metadata_slots: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> "_Measures":
        texts = get_text_bytes(chunk)
        words = Words.of(texts, WHITESPACE)
        hashes = words.hashes()
        term_counts = SparseRows.counting(
            hashes_to_slots(hashes, FEATURE_BITS), words.bounds
        )
        metadata = chunk["metadata"].flatten().to_numpy().view(np.uint64)
        return cls(
            term_counts.with_values(np.sqrt(term_counts.values)).normalized(),
            _compute_text_statistics(texts, words, hashes, term_counts),
            hashes_to_slots(metadata, FEATURE_BITS).reshape(len(texts), -1),
        )

    def features(self, mean: np.ndarray, scale: np.ndarray) -> SparseRows:
        """Build one sparse feature row per document: hashed words, then standardized statistics and metadata."""
        standardized = np.clip(
            (self.statistics - mean) / scale,
            -_STATISTIC_CLIP_LIMIT,
            _STATISTIC_CLIP_LIMIT,
        )
        statistic_slots = np.broadcast_to(
            np.arange(1 << FEATURE_BITS, _N_FEATURES), standardized.shape
        )
        dense_slots = np.hstack([statistic_slots, self.metadata_slots])
        dense_values = (
            np.hstack([standardized, np.ones(self.metadata_slots.shape)])
            * _DENSE_WEIGHT
        )

        n_words = np.diff(self.words.bounds)
        n_dense = dense_slots.shape[1]
        offsets = counts_to_offsets(n_words + n_dense)
        slots = np.empty(offsets[-1], dtype=np.int32)
        values = np.empty(offsets[-1], dtype=np.float32)
        word_indices = concat_ranges(offsets[:-1], n_words)
        dense_indices = offsets[1:, None] + np.arange(-n_dense, 0)
        slots[word_indices], values[word_indices] = self.words.slots, self.words.values
        slots[dense_indices], values[dense_indices] = dense_slots, dense_values
        return SparseRows(offsets, slots, values)


def compute_fm_logits(
    features: SparseRows, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit (linear plus pairwise terms, without the bias) and its weighted factor sums.

    Each row of ``parameters`` holds a feature's weight followed by its latent factors. The pairwise term is computed
    in linear time as (square of the sum - sum of the squares) / 2.
    """
    logits = np.zeros(len(features))
    factor_sums = np.zeros((len(features), parameters.shape[1] - 1), dtype=np.float32)
    for row in range(len(features)):
        entries = slice(features.bounds[row], features.bounds[row + 1])
        values = features.values[entries]
        row_params = parameters.take(features.slots[entries], axis=0)
        sums = values @ row_params
        squares = (values * values) @ (row_params * row_params)
        logits[row] = sums[0] + (sums[1:] @ sums[1:] - squares[1:].sum()) / 2
        factor_sums[row] = sums[1:]
    return logits, factor_sums


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine, with its standardization parameters and metadata column names."""

    bias: float
    parameters: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def scores(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Predict the probability that each document is high quality."""
        features = _Measures.of(chunk).features(self.center, self.spread)
        return sigmoid(self.bias + compute_fm_logits(features, self.parameters)[0])


def _compute_gradient(
    features: SparseRows,
    parameters: np.ndarray,
    factor_sums: np.ndarray,
    errors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature slots in a minibatch and the loss gradient with respect to their parameters."""
    rows = offsets_to_run_ids(features.bounds)
    is_active = np.zeros(_N_FEATURES, dtype=bool)
    is_active[features.slots] = True
    active_slots = np.flatnonzero(is_active)
    columns = (np.cumsum(is_active) - 1)[features.slots]
    weighted_errors = errors[rows] * features.values
    gradient = np.column_stack(
        [
            np.bincount(columns, weighted_errors),
            *(
                np.bincount(columns, weighted_errors * sums[rows])
                for sums in factor_sums.T
            ),
        ]
    )
    gradient[:, 1:] -= (
        np.bincount(columns, weighted_errors * features.values)[:, None]
        * parameters[active_slots, 1:]
    )
    return active_slots, gradient.astype(np.float32)


def fit_factorization_machine(
    sample: pa.Table,
    metadata: Sequence[str],
    rank: int = RANK,
    steps: int = 400,
    weight_decay: float = 0.01,
) -> QualityModel:
    """Fit the model by minimizing logistic loss over minibatches.

    Hashed features get stronger weight decay than the text statistics because words overfit sooner.
    """
    rng = np.random.default_rng(0)
    parameters = np.zeros((_N_FEATURES, 1 + rank), dtype=np.float32)
    chunks = list(iter_chunks(sample.to_batches(), _MINIBATCH_BYTES))
    if not chunks:
        return QualityModel(
            0.0,
            parameters,
            np.zeros(_N_STATISTICS),
            np.ones(_N_STATISTICS),
            tuple(metadata),
        )
    raw_features = [_Measures.of(chunk) for chunk in chunks]
    statistics = np.concatenate([raw.statistics for raw in raw_features])
    mean = statistics.mean(axis=0)
    scale = statistics.std(axis=0) + 0.02
    batches = [
        (raw.features(mean, scale), chunk["label"].to_numpy())
        for raw, chunk in zip(raw_features, chunks)
    ]

    parameters[:, 1:] = rng.normal(0, 0.01, (_N_FEATURES, rank))
    decay = np.where(
        np.arange(_N_FEATURES) < 1 << FEATURE_BITS, weight_decay, weight_decay / 100
    ).astype(np.float32)
    bias = np.zeros(1)
    parameter_optimizer = Adam(parameters, rate=0.02)
    bias_optimizer = Adam(bias, rate=0.05)
    for step in range(max(steps, len(batches))):
        features, labels = batches[step % len(batches)]
        logits, factor_sums = compute_fm_logits(features, parameters)
        errors = (sigmoid(bias + logits) - labels) * len(batches) / sample.num_rows
        active_slots, gradient = _compute_gradient(
            features, parameters, factor_sums, errors
        )
        parameter_optimizer.step(
            gradient + decay[active_slots, None] * parameters[active_slots],
            active_slots,
        )
        bias_optimizer.step(errors.sum())
    return QualityModel(float(bias[0]), parameters, mean, scale, tuple(metadata))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = RANK,
    sample_size: SampleSize = TRAINING_SAMPLE,
) -> QualityModel:
    """Fit a quality model on at most ``sample_size`` of the documents whose ``label`` is 1 (high quality) or 0.

    ``metadata`` lists additional feature columns, where null is treated as a regular value. Null labels and labels
    for unknown documents are ignored, and conflicting labels resolve to 1. With no labels, every score is 0.5.
    """
    return fit_factorization_machine(
        collect_labelled_sample(
            docs, labels, sample_size, _metadata_hashes(docs, metadata)
        ),
        metadata,
        rank,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability that the document is high quality.

    Null texts are scored as empty, and long texts are not truncated. Every row is scored, including duplicates and
    rows with a null id. Empty input returns an empty DataFrame.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return {"doc_id": chunk["doc_id"], "score": model_bc.value.scores(chunk)}

    return map_chunks(
        select_text_bytes(docs, _metadata_hashes(docs, model.metadata)),
        score_chunk,
        "doc_id long, score double",
    )
