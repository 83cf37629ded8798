"""Classifier training utilities: cross-validation folds, bounded sampling and the Adam optimizer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    length,
    lit,
    pmod,
    xxhash64,
)

from startally.llm.corpus import select_text_bytes
from startally.operators.joins import Lookup
from startally.sources.scratch import materialize

# Limits the size of models with separate parameters per stratum, e.g. per language.
MAX_STRATA = 500

_RANDOM_KEY_RANGE = 1 << 52


@dataclass(frozen=True)
class SampleSize:
    """Maximum row count and total text bytes of a sample, regardless of corpus size."""

    rows: int
    text_bytes: int


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, using the CRC-32 of its decimal id. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _with_pool_size(df: DataFrame, stratum: str | None) -> DataFrame:
    """Add ``_pool``: the row's stratum size times the number of strata, or the total row count if unstratified."""
    if stratum is None:
        return df.withColumn("_pool", lit(df.count()))
    strata = Lookup.of(df.groupBy(stratum).agg(count("*").alias("_pool")))
    if strata.n_rows > MAX_STRATA:
        raise ValueError(
            f"{stratum} has {strata.n_rows} different values, but a model takes at most {MAX_STRATA}"
        )
    return df.join(broadcast(strata.table), stratum).withColumn(
        "_pool", col("_pool") * strata.n_rows
    )


def collect_bounded_sample(
    df: DataFrame, size: SampleSize, stratum: str | None = None
) -> pa.Table:
    """Collect a deterministic pseudo-random sample of complete rows in random order, or all rows if they fit.

    Each value of the ``stratum`` column gets an equal share. Sampling is keyed on ``doc_id``, so texts are read
    once and never shuffled. Texts larger than a quarter of the byte limit are skipped.
    """
    # Expected position of the row in a random permutation of its sampling pool.
    position = (
        pmod(xxhash64("doc_id", lit("sample")), lit(_RANDOM_KEY_RANGE))
        / _RANDOM_KEY_RANGE
        * col("_pool")
    )
    sampled = materialize(
        _with_pool_size(df, stratum)
        .withColumn("_place", position)
        .where((col("_place") < size.rows) & (length("text") <= size.text_bytes // 4))
        .drop("_pool")
    )
    text_sizes = (
        sampled.select("_place", length("text").alias("bytes"))
        .orderBy("_place")
        .limit(size.rows + 1)
        .toArrow()
    )
    row_limit = min(
        int(
            np.searchsorted(
                np.cumsum(text_sizes["bytes"].to_numpy()), size.text_bytes, "right"
            )
        ),
        size.rows,
    )
    if row_limit < text_sizes.num_rows:
        sampled = sampled.where(col("_place") < text_sizes["_place"][row_limit].as_py())
    return (
        sampled.toArrow()
        .sort_by([("_place", "ascending"), ("text", "ascending")])
        .drop_columns("_place")
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, size: SampleSize, *extra_cols: Column
) -> pa.Table:
    """Collect a bounded sample of documents with a ``label`` of 0 or 1, using the maximum label per document."""
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("label").cast("int"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(size.rows)
    )
    return collect_bounded_sample(
        select_text_bytes(docs, *extra_cols).join(
            broadcast(materialize(sampled_labels)), "doc_id"
        ),
        size,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates one array in place with per-parameter step sizes."""

    def __init__(self, parameters: np.ndarray, rate: float):
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one gradient update to the given parameter rows (all rows by default)."""
        self._steps += 1
        self._mean[rows] = first_moment = 0.9 * self._mean[rows] + 0.1 * gradient
        self._square[rows] = second_moment = (
            0.99 * self._square[rows] + 0.01 * gradient**2
        )
        denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
        self._parameters[rows] -= (
            self._rate * first_moment / (1 - 0.9**self._steps) / denominator
        )
