"""Ranking operators: global top k, top k per group and greatest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, struct

from startally.operators.scans import Order, with_row_number

# Largest k for which a global top-k result may pass through a single task and be broadcast.
SMALL_K_THRESHOLD = 10_000


def validate_k(k: int) -> None:
    """Raise ``ValueError`` if k is less than 1."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first k rows in a total order. For small k, each task keeps only k rows, avoiding a full sort."""
    validate_k(k)
    return (
        df.orderBy(*order).limit(k)
        if k <= SMALL_K_THRESHOLD
        else ranked_top_k(df, order, k).drop("rank")
    )


def ranked_top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first k rows in a total order, with a 1-based ``rank``."""
    if k <= SMALL_K_THRESHOLD:
        return top_k(df, order, k).withColumn(
            "rank", row_number().over(Window.orderBy(*order))
        )
    ranked = with_row_number(df, [], order, "rank").where(col("rank") <= k)
    return ranked.withColumn("rank", col("rank").cast("int")).orderBy(*order)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first k rows of each group, with a 1-based ``rank``.

    Each input partition is pruned to k rows per group before the final shuffle, so even a large group sends
    few rows to its task. Spark does this automatically up to ``windowGroupLimitThreshold``; above it, it is done here.
    """
    validate_k(k)

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("rank", rank).where(col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_origin", spark_partition_id()), "_origin", *keys
        ).drop("_origin", "rank")
    return rank_and_limit(df, *keys)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the greatest row per key, comparing ``columns`` in order with nulls lowest, plus any extra aggregates.

    All ``columns`` values come from the same row. The selection is unaffected by duplicates or input order.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*columns)).alias("_greatest"), *extra_aggs
    )
    return grouped.select(*keys, "_greatest.*", *grouped.columns[len(keys) + 1 :])
