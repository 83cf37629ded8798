"""Union and merge records with different schemas, each tagged with its source."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct, when

SOURCE_COL = "source"


def union_tagged(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources by name, storing each row's tag in ``source``. Missing columns are filled with null."""
    tagged = (df.withColumn(SOURCE_COL, lit(tag)) for tag, df in sources.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def merge_tagged(
    records: DataFrame,
    key: str,
    columns_by_source: Mapping[str, Sequence[str]],
    required: str,
) -> DataFrame:
    """Merge tagged records into one row per key, keeping only keys present in the ``required`` source.

    ``columns_by_source`` lists the columns each source supplies. Values come from that source's greatest
    record for the key, or are null if it has none. Tags are matched case-insensitively.
    """
    source_aggregates = (
        F.max(when(lower(SOURCE_COL) == tag.lower(), struct(*cols))).alias(f"_{tag}")
        for tag, cols in columns_by_source.items()
    )
    merged = (
        records.groupBy(key)
        .agg(*source_aggregates)
        .where(col(f"_{required}").isNotNull())
    )
    return merged.select(key, *(f"_{tag}.*" for tag in columns_by_source))
