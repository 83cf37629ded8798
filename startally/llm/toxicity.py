"""Detect toxic sentences from document-level labels using multiple-instance learning.

Each document is a bag of sentences. A logistic model predicts the probability that each sentence is toxic, and
noisy-or pooling gives the probability that at least one is. Training attributes a document's label to the
sentences that best explain it, and a single toxic sentence is not diluted by a long, non-toxic text.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from startally.llm.arrays import (
    SparseRows,
    counts_to_offsets,
    offsets_to_run_ids,
    run_sums,
    hashes_to_slots,
    hash_spans,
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
from startally.llm.words import NOT_ALPHANUMERIC, Words, normalize_text

TRAINING_SAMPLE = SampleSize(rows=12_000, text_bytes=32 << 20)
FEATURE_BITS = 22
STEM_BYTES = (5, 7)

SCORES_SCHEMA = "doc_id long, score double, offending array<struct<start: long, end: long, score: double, sentence: string>>"

_TERMINATORS = b".!?\n"
_SENTENCE_PATTERN = re.compile(rb"[^.!?\n]*[.!?\n]")
_MAX_BIAS = -3.0

# Log-likelihood ratio (LLR) thresholds for selecting a feature and for treating it as high-confidence.
_MIN_LLR = 4.0
_CONFIDENT_LLR = 12.0

# Probability that a non-toxic document is labelled toxic, so that word weights need not fit label errors.
_LABEL_NOISE = 0.01


@dataclass(frozen=True)
class _Bags:
    """Texts as bags of sentences. ``features`` has one column per word, holding the hashed word and its stems."""

    features: np.ndarray
    word_bounds: np.ndarray
    sentence_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "_Bags":
        normalized_texts = [normalize_text(text) for text in texts]
        words = Words.of(normalized_texts, NOT_ALPHANUMERIC)
        is_terminator = np.frombuffer(
            words.data.translate(bytes(byte in _TERMINATORS for byte in range(256))),
            dtype=bool,
        )
        sentence_ends = np.flatnonzero(is_terminator)
        stem_hashes = [
            ~hash_spans(words.data, words.starts, np.minimum(words.lengths, size))
            for size in STEM_BYTES
        ]
        return cls(
            hashes_to_slots(
                np.stack([words.hashes(), *stem_hashes]), FEATURE_BITS
            ).astype(np.int32),
            np.searchsorted(words.starts, np.append(0, sentence_ends)),
            np.searchsorted(
                sentence_ends,
                counts_to_offsets([len(text) + 1 for text in normalized_texts]),
            ),
        )

    def features_by_text(self) -> SparseRows:
        return SparseRows.counting(
            self.features.T.ravel(),
            self.word_bounds[self.sentence_bounds] * len(self.features),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model in which a sentence's logit is the bias plus the weights of its hashed word features."""

    weights: np.ndarray
    bias: float

    def hazards(self, bags: _Bags) -> np.ndarray:
        """Return each sentence's hazard, ``-log P(non-toxic)``. Noisy-or pooling reduces to a sum of hazards."""
        return _compute_hazards(
            self.bias,
            run_sums(self.weights[bags.features].sum(axis=0), bags.word_bounds),
        )


def _compute_hazards(bias: float, weight_sums: np.ndarray) -> np.ndarray:
    """Compute hazards relative to the bias-only baseline, so that length alone cannot make a text toxic."""
    return np.logaddexp(0, bias + weight_sums) - np.logaddexp(0, bias)


def _select_toxic_features(
    bags: Sequence[_Bags], is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly associated with toxic documents and their log-likelihood ratios."""
    doc_freq, toxic_doc_freq = np.zeros((2, 1 << FEATURE_BITS), dtype=np.int32)
    doc_offset = 0
    for batch in bags:
        doc_features = batch.features_by_text()
        np.add.at(doc_freq, doc_features.slots, np.int32(1))
        np.add.at(
            toxic_doc_freq,
            doc_features.slots[
                is_toxic[doc_offset + offsets_to_run_ids(doc_features.bounds)]
            ],
            np.int32(1),
        )
        doc_offset += len(doc_features)
    features = np.flatnonzero((toxic_doc_freq >= 2) & (2 * toxic_doc_freq > doc_freq))
    n_pos = toxic_doc_freq[features]
    n_neg = doc_freq[features] - toxic_doc_freq[features]
    pos_rate = (n_pos + 0.1) / (n_pos + n_neg + 0.2)
    prior = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    llr = np.sign(pos_rate - prior) * (
        n_pos * np.log(pos_rate / prior) + n_neg * np.log((1 - pos_rate) / (1 - prior))
    )
    is_selected = llr > min(_MIN_LLR, llr.max(initial=0) / 2)
    return features[is_selected], llr[is_selected]


def _find_feature_occurrences(
    bags: Sequence[_Bags], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each occurrence's feature and sentence indices, and each matched sentence's document index."""
    slot_to_index = np.full(1 << FEATURE_BITS, -1, dtype=np.int32)
    slot_to_index[features] = np.arange(len(features))
    feature_idx, sentence_idx, n_sentences = [], [], 0
    for batch in bags:
        batch_feature_idx = slot_to_index[batch.features]
        feature_type_idx, word_idx = np.nonzero(batch_feature_idx >= 0)
        feature_idx.append(batch_feature_idx[feature_type_idx, word_idx])
        sentence_idx.append(
            n_sentences + np.searchsorted(batch.word_bounds, word_idx, "right") - 1
        )
        n_sentences += batch.sentence_bounds[-1]
    sentence_to_doc = offsets_to_run_ids(
        counts_to_offsets(
            np.concatenate([np.diff(batch.sentence_bounds) for batch in bags])
        )
    )
    matched_sentences, inverse_idx = np.unique(
        np.concatenate(sentence_idx), return_inverse=True
    )
    return np.concatenate(feature_idx), inverse_idx, sentence_to_doc[matched_sentences]


def fit_noisy_or(
    sample: pa.Table, penalty: float = 0.3, dropout: float = 0.3, steps: int = 300
) -> ToxicityModel:
    """Maximize the likelihood of the document labels under noisy-or pooling.

    Weights are non-negative, so one word cannot cancel out another. Features with a lower log-likelihood ratio
    are regularized more strongly, so words that merely co-occur with toxic terms get zero weight. Feature dropout
    is applied at every step, so toxic terms that co-occur in the sample are also detected individually.
    """
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    is_toxic = sample["label"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(weights, _MAX_BIAS)
    bags = [
        _Bags.of(get_text_bytes(chunk)) for chunk in iter_chunks(sample.to_batches())
    ]
    features, llr = _select_toxic_features(bags, is_toxic)
    feature_idx, sentence_idx, sentence_to_doc = _find_feature_occurrences(
        bags, features
    )

    l1_penalty = np.maximum(1 - llr / min(_CONFIDENT_LLR, llr.max(initial=1)), 0)
    params = np.append(np.minimum(llr / 4, 4.0), _MAX_BIAS)
    optimizer = Adam(params, rate=0.05)
    rng = np.random.default_rng(0)
    for _ in range(steps):
        bias = params[-1]
        keep_mask = rng.random(len(feature_idx)) >= dropout
        weight_sums = np.bincount(
            sentence_idx, params[feature_idx] * keep_mask, len(sentence_to_doc)
        )
        doc_hazards = _LABEL_NOISE + np.bincount(
            sentence_to_doc, _compute_hazards(bias, weight_sums), len(is_toxic)
        )
        hazard_grad = np.where(
            is_toxic, -1 / np.expm1(np.minimum(doc_hazards, 50)), 1.0
        )[sentence_to_doc]
        logit_grad = hazard_grad * sigmoid(bias + weight_sums)
        weight_grad = np.bincount(
            feature_idx, logit_grad[sentence_idx] * keep_mask, len(features)
        )
        weight_grad = weight_grad + penalty * params[:-1] / llr + l1_penalty
        optimizer.step(
            np.append(weight_grad, logit_grad.sum() - hazard_grad.sum() * sigmoid(bias))
        )
        params[:-1], params[-1] = np.maximum(params[:-1], 0), min(params[-1], _MAX_BIAS)
    weights[features] = params[:-1]
    return ToxicityModel(weights, float(params[-1]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: SampleSize = TRAINING_SAMPLE
) -> ToxicityModel:
    """Fit the sentence model on documents with a ``label`` of 1 (toxic) or 0, limited to ``sample_size``.

    Null labels and labels of unknown documents are ignored; conflicting labels resolve to toxic.
    If either class is missing from the sample, the model scores everything as non-toxic.
    """
    return fit_noisy_or(collect_labelled_sample(docs, labels, sample_size))


def _locate(text: bytes, scores: np.ndarray, threshold: float) -> list[dict]:
    if not (scores >= threshold).any():
        return []
    toxic_spans = []
    for match, score in zip(_SENTENCE_PATTERN.finditer(text + b"\n"), scores.tolist()):
        if score >= threshold:
            start = match.end() - len(match[0].lstrip())
            end = start + len(match[0].strip())
            sentence = text[start:end].decode(errors="replace")
            toxic_spans.append(
                {"start": start, "end": end, "score": score, "sentence": sentence}
            )
    return toxic_spans


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return each document's toxicity ``score`` and its ``offending`` sentences in text order.

    Sentences end at a period, exclamation mark, question mark or line feed. Those with a probability of at least
    ``sentence_threshold`` are listed with their ``score`` and UTF-8 byte offsets (``start``, exclusive ``end``).

    Null or empty text scores 0, and long text is not truncated. Every input row produces one output row, including
    duplicates and rows with a null id. Empty input returns an empty DataFrame.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = get_text_bytes(chunk)
        bags = _Bags.of(texts)
        hazards = model_broadcast.value.hazards(bags)
        scores_by_doc = np.split(-np.expm1(-hazards), bags.sentence_bounds[1:-1])
        return {
            "doc_id": chunk["doc_id"],
            "score": np.abs(np.expm1(-run_sums(hazards, bags.sentence_bounds))),
            "offending": [
                _locate(text, scores, sentence_threshold)
                for text, scores in zip(texts, scores_by_doc)
            ],
        }

    return map_chunks(select_text_bytes(docs), score_chunk, SCORES_SCHEMA)
