"""Nearest-centroid language identification using the cosine similarity of TF-IDF n-gram vectors.

Each language has several centroids, since prose, lists and short snippets form separate clusters. Each language also
has a rejection radius; texts beyond it are flagged as belonging to none of the trained languages.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, percentile

from startally.llm.arrays import SparseRows, counts_to_offsets, offsets_to_run_ids
from startally.llm.corpus import (
    Columns,
    broadcast_model,
    iter_chunks,
    count_slots,
    map_chunks,
    select_text_bytes,
    get_text_bytes,
)
from startally.llm.training import SampleSize, collect_bounded_sample
from startally.llm.words import normalize_text

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleSize(rows=6_000, text_bytes=16 << 20)
CENTROIDS_PER_LANGUAGE = 4
RADIUS_QUANTILE = 0.999
FEATURE_BITS = 17
NGRAM_BYTES = 4

PREDICTIONS_SCHEMA = "doc_id long, lang_pred string, score double, rejected boolean"

_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_KMEANS_ITERATIONS = 6


def _ngram_slots(data: bytes) -> np.ndarray:
    ngrams = np.ndarray(
        len(data), dtype="<u4", buffer=data + b"    ", strides=(1,)
    ) << np.uint32(32 - 8 * NGRAM_BYTES)
    return ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)


_BLANK_SLOT = int(_ngram_slots(b" ")[0])


def _count_ngrams(texts: Sequence[bytes]) -> SparseRows:
    """Count hashed byte n-grams in each lowercased, space-padded text, replacing non-letters with spaces."""
    padding = b" " * (NGRAM_BYTES - 1)
    padded = [padding + normalize_text(text) for text in texts]
    slots = _ngram_slots(b"".join(padded).translate(_LETTERS_ONLY_TABLE))
    return SparseRows.counting(slots, counts_to_offsets(list(map(len, padded))))


def _compute_tfidf_vectors(texts: Sequence[bytes], idf: np.ndarray) -> SparseRows:
    counts = _count_ngrams(texts)
    return counts.with_values(
        (1 + np.log(counts.values)) * idf.take(counts.slots)
    ).normalized()


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm centroids, one per column, with their language labels and per-language rejection radii."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: dict[str, float]

    def predict(self, texts: Sequence[bytes]) -> Columns:
        """Return each text's nearest language, its cosine similarity, and whether it is outside the radius."""
        similarities = _compute_tfidf_vectors(texts, self.idf).times(self.centroids)
        languages, scores = [], []
        for text, row in zip(texts, similarities):
            is_classifiable = self.languages and any(
                map(str.isalpha, text.decode(errors="replace"))
            )
            languages.append(
                self.languages[row.argmax()] if is_classifiable else UNDETERMINED
            )
            scores.append(min(float(row.max()), 1.0) if is_classifiable else 0.0)
        rejected = [
            1 - score > self.radii.get(language, -1)
            for language, score in zip(languages, scores)
        ]
        return {"lang_pred": languages, "score": scores, "rejected": rejected}


def _fit_spherical_kmeans(
    batches: Sequence[SparseRows], n_centroids: int
) -> np.ndarray:
    """Fit spherical k-means, initialized by text length. Return the centroids of non-empty clusters as columns."""
    sizes = np.concatenate([np.diff(batch.bounds) for batch in batches])
    bin_edges = np.quantile(sizes, np.arange(1, n_centroids) / n_centroids)
    assignments = [
        np.searchsorted(bin_edges, np.diff(batch.bounds)) for batch in batches
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((1 << FEATURE_BITS) * n_centroids, dtype=np.float32)
        for batch, cluster_ids in zip(batches, assignments):
            np.add.at(
                sums,
                batch.slots * n_centroids
                + cluster_ids[offsets_to_run_ids(batch.bounds)],
                batch.values,
            )
        sums = sums.reshape(-1, n_centroids)
        norms = np.linalg.norm(sums, axis=0)
        centroids = sums / np.maximum(norms, 1e-12)
        assignments = [batch.times(centroids).argmax(axis=1) for batch in batches]
    return centroids[:, norms > 0]


def _compute_idf(training_df: DataFrame) -> np.ndarray:
    def extract_slots(chunk: pa.RecordBatch) -> np.ndarray:
        # Use an extra slot after the features to count documents.
        return np.append(
            _count_ngrams(get_text_bytes(chunk)).slots,
            np.full(len(chunk), 1 << FEATURE_BITS),
        )

    counts = count_slots(training_df, extract_slots, (1 << FEATURE_BITS) + 1)
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    idf[_BLANK_SLOT] = 0
    return idf.astype(np.float32)


def _compute_radii(
    training_df: DataFrame, model: LanguageModel, quantile: float
) -> dict[str, float]:
    """Compute each language's cosine distance quantile over its correctly classified texts, at 0.001 resolution."""
    model_broadcast = broadcast_model(training_df.sparkSession, model)
    predictions = map_chunks(
        training_df,
        lambda chunk: {
            "lang": chunk["lang"],
            **model_broadcast.value.predict(get_text_bytes(chunk)),
        },
        "lang string, lang_pred string, score double",
    )
    distance = (floor((1 - col("score")) * 1000) + 1) / 1000
    correct_predictions = predictions.where(col("lang") == col("lang_pred"))
    return dict(
        correct_predictions.groupBy("lang")
        .agg(percentile(distance, quantile))
        .collect()
    )


def fit_languages(
    docs: DataFrame,
    n_centroids: int = CENTROIDS_PER_LANGUAGE,
    radius_quantile: float = RADIUS_QUANTILE,
    sample: SampleSize = TRAINING_SAMPLE,
) -> LanguageModel:
    """Fit a language identification model on the documents whose ``lang`` is not null.

    Document frequencies and radii use all labeled documents. Centroids are fit on a stratified sample capped at
    ``sample``, with an equal share for each language, however rare. Without labeled documents, no language is learned.
    """
    training_df = select_text_bytes(
        docs.where(col("lang").isNotNull()), col("lang").cast("string")
    )
    idf = _compute_idf(training_df)
    examples = collect_bounded_sample(training_df, sample, stratum="lang")
    centroids = [np.zeros((1 << FEATURE_BITS, 0), dtype=np.float32)]
    languages = []
    for language in sorted(pc.unique(examples["lang"]).to_pylist()):
        chunks = iter_chunks(
            examples.filter(pc.equal(examples["lang"], language)).to_batches()
        )
        centroids.append(
            _fit_spherical_kmeans(
                [
                    _compute_tfidf_vectors(get_text_bytes(chunk), idf)
                    for chunk in chunks
                ],
                n_centroids,
            )
        )
        languages += [language] * centroids[-1].shape[1]
    model = LanguageModel(
        idf, np.ascontiguousarray(np.hstack(centroids)), tuple(languages), {}
    )
    return replace(model, radii=_compute_radii(training_df, model, radius_quantile))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language (``lang_pred``) by nearest centroid, with the cosine similarity (``score``).

    A document is ``rejected`` if it is outside that language's radius. Ties go to the language that sorts first.

    Null texts, texts without letters, and all texts if the model has no languages are labeled ``und``, score 0 and
    are rejected. Long texts are not truncated. Every row gets a prediction, including duplicates and null ids.
    Empty input produces no rows.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return map_chunks(
        select_text_bytes(docs),
        lambda chunk: {
            "doc_id": chunk["doc_id"],
            **model_broadcast.value.predict(get_text_bytes(chunk)),
        },
        PREDICTIONS_SCHEMA,
    )
