"""Multi-pattern substring matching without a cross join of patterns and texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    sequence,
    startswith,
    substring,
    when,
    xxhash64,
)

from startally.operators.joins import Lookup

# Patterns are indexed by their first 8 bytes; shorter ones use the largest of these widths that fits.
_ANCHOR_WIDTHS = (8, 4, 2, 1, 0)


def _anchor(text: Column, width: Column) -> Column:
    return xxhash64(width, substring(text, 1, width))


class SubstringIndex:
    """A single-column table of literal patterns, indexed by byte prefix.

    Matching is an equi-join of that index with every position of a text, followed by an exact
    comparison, so its cost scales with text length rather than the number of patterns.
    """

    def __init__(self, patterns: DataFrame):
        (self._name,) = patterns.columns
        encoded = col(self._name).cast("binary")
        width = coalesce(
            *(when(length(encoded) >= width, width) for width in _ANCHOR_WIDTHS)
        )
        self._widths, self._longest = patterns.agg(
            collect_set(width), F.max(length(encoded))
        ).first()
        self._index = Lookup.of(
            patterns.select(self._name, _anchor(encoded, width).alias("_anchor"))
        )

    def occurrences(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per case-sensitive match, replacing ``text_col`` with the pattern column."""
        widths = self._widths or [0]
        other_cols = [column for column in df.columns if column != text_col]
        last_start = greatest(length("_text") - min(widths) + 1, lit(1))
        probes = (
            df.select(*other_cols, col(text_col).cast("binary").alias("_text"))
            .where(col("_text").isNotNull())
            .withColumn("_start", explode(sequence(lit(1), last_start)))
            .select(
                *other_cols,
                substring("_text", col("_start"), self._longest or 0).alias("_ahead")
            )
            .withColumn(
                "_anchor",
                explode(
                    array(*(_anchor(col("_ahead"), lit(width)) for width in widths))
                ),
            )
        )
        candidates = self._index.join_to(probes, ["_anchor"])
        is_match = startswith(col("_ahead"), col(self._name).cast("binary"))
        return candidates.where(is_match).select(*other_cols, self._name)
