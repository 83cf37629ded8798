"""Find each key's first unused positions in a shared ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
)

from startally.operators.ranking import validate_k
from startally.session import shuffle_partitions

_MASK_BITS = 64


def _build_position_bitmasks(
    groups: DataFrame, used_positions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Encode used positions as ``mask`` bits, offset from ``start``. Every group gets a mask that starts at 1."""
    position = col("position").cast("long")
    offset = pmod(position - 1, lit(_MASK_BITS)).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), offset)
    bits = used_positions.select(
        *keys, (position - offset).alias("start"), bit.alias("bit")
    )
    empty_masks = groups.select(*keys, lit(1).alias("start"), lit(0).alias("bit"))
    return (
        bits.union(empty_masks).groupBy(*keys, "start").agg(bit_or("bit").alias("mask"))
    )


def first_free_positions(
    groups: DataFrame, used_positions: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Return each group's k smallest 1-based ``position`` values not in ``used_positions``, with their ``rank``.

    A free position's rank is the position minus the number of used positions before it. So only used positions are
    grouped and sorted, packed 64 per row, and free positions are generated last without being materialized. The cost
    is independent of the length of the ranking. Both inputs may contain duplicates.
    """
    validate_k(k)
    window = Window.partitionBy(*keys).orderBy("start")
    n_used = F.sum(bit_count("mask")).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = least(lead("start").over(window) - 1, n_used + k)
    # Fix the partition count, or Spark would coalesce these small rows into a few partitions that then grow k-fold.
    ranges = (
        _build_position_bitmasks(groups, used_positions, keys)
        .repartition(shuffle_partitions(groups.sparkSession), *keys)
        .withColumns({"n_before": n_used - bit_count("mask"), "end": end})
        .where(col("start") - col("n_before") <= k)
    )
    # Shifting out the higher bits moves the current position's bit into the sign bit.
    n_higher_bits = col("start") + _MASK_BITS - 1 - col("position")
    shifted_mask = call_function(
        "shiftleft", col("mask"), greatest(n_higher_bits, lit(0)).cast("int")
    )
    rank = col("position") - col("n_before") - bit_count(shifted_mask)
    return (
        ranges.withColumn("position", explode(sequence("start", "end")))
        .where(((n_higher_bits < 0) | (shifted_mask >= 0)) & (rank <= k))
        .select(*keys, "position", rank.cast("int").alias("rank"))
    )
