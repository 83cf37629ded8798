"""Predict the rating that a user would give a business."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from startally.functions.ratings import (
    MIDPOINT_STARS,
    clip_to_scale,
    is_in_rating_range,
)
from startally.operators.bipartite import BipartiteGraph
from startally.operators.joins import Lookup
from startally.plans.network import (
    BUSINESS_COL,
    USER_COL,
    fit_biases,
    global_mean_rating,
)
from startally.plans.reviews import get_rated_edges

ITERATIONS = 3
SHRINKAGE = 3


@dataclass(frozen=True)
class StarsModel:
    """Baseline rating predictor: global mean plus business bias plus user bias."""

    mean: float
    business_offsets: Lookup
    user_offsets: Lookup

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        iterations: int = ITERATIONS,
        shrinkage: float = SHRINKAGE,
    ) -> "StarsModel":
        """Fit the model on reviews that have a user, a business and a rating from 1 to 5."""
        with BipartiteGraph(
            get_rated_edges(reviews.where(is_in_rating_range("stars"))),
            USER_COL,
            BUSINESS_COL,
        ) as graph:
            mean = global_mean_rating(graph) or MIDPOINT_STARS
            business_biases, user_biases = fit_biases(
                graph, mean, iterations, shrinkage
            )
            return cls(
                mean,
                Lookup.of(
                    business_biases.select(
                        BUSINESS_COL, col("offset").alias("business_offset")
                    )
                ),
                Lookup.of(
                    user_biases.select(USER_COL, col("offset").alias("user_offset"))
                ),
            )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars`` to user-business pairs. Unseen users and businesses get zero bias."""
        with_biases = self.business_offsets.join_to(
            pairs, [BUSINESS_COL], "left", costly=True
        )
        with_biases = self.user_offsets.join_to(
            with_biases, [USER_COL], "left", costly=True
        )
        total_bias = zeroifnull("business_offset") + zeroifnull("user_offset")
        return with_biases.select(
            *pairs.columns,
            clip_to_scale(self.mean + total_bias).alias("predicted_stars")
        )
