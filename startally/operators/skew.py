"""Handle data skew by detecting hot keys and salting them across tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from startally.session import hot_key_rows, shuffle_partitions
from startally.sources.scratch import materialize_with_metrics

SALT_COL = "_salt"
TASK_COL = "_task"
_SALT_COUNT_COL = "_salts"

_SHARES_PER_PARTITION = 4


def find_hot_keys(
    facts: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame | None:
    """Return the keys with too many rows for one task, each with its salt count, or None if there are none.

    If ``weight`` is given, that column is summed instead of counting rows. The target rows per task is at least a
    quarter of the large keys' average rows per partition, so the result, which is broadcast, has at most four keys
    per shuffle partition.
    """
    spark = facts.sparkSession
    key_counts = facts.groupBy(*keys).agg(
        (F.sum(weight) if weight else count("*")).alias("_rows")
    )
    large_keys, metrics = materialize_with_metrics(
        key_counts.where(col("_rows") > hot_key_rows(spark)),
        n_rows=F.sum("_rows"),
        most=F.max("_rows"),
    )
    rows_per_share = (metrics["n_rows"] or 0) / (
        _SHARES_PER_PARTITION * shuffle_partitions(spark)
    )
    rows_per_task = max(hot_key_rows(spark), rows_per_share)
    if (metrics["most"] or 0) <= rows_per_task:
        return None
    salt_count = ceil(col("_rows") / rows_per_task).cast("int")
    return large_keys.where(col("_rows") > rows_per_task).select(
        *keys, salt_count.alias(_SALT_COUNT_COL)
    )


def _with_hot_column(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    lookup = hot_keys.select(struct(*keys).alias("_hot"), column)
    join_condition = [col(key).eqNullSafe(col("_hot")[key]) for key in keys]
    return df.join(broadcast(lookup), join_condition, "left").drop("_hot")


def _with_salt_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return _with_hot_column(df, hot_keys, keys, _SALT_COUNT_COL).fillna(
        {_SALT_COUNT_COL: 1}
    )


def salt_facts(facts: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each row one of its key's salt values.

    The hash includes the input partition id so that duplicate rows are distributed too. Unlike a random
    number or a row position, it is stable across task retries.
    """
    row_hash = F.hash(*facts.columns, "_origin")
    with_counts = _with_salt_count(
        facts.withColumn("_origin", spark_partition_id()), hot_keys, keys
    )
    return with_counts.select(
        *facts.columns, pmod(row_hash, col(_SALT_COUNT_COL)).alias(SALT_COL)
    )


def salt_lookup(
    lookup: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    salt_values = explode(sequence(lit(0), col(_SALT_COUNT_COL) - 1))
    return _with_salt_count(lookup, hot_keys, keys).select(
        *lookup.columns, salt_values.alias(SALT_COL)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, salting ``hot_keys`` to spread them across tasks."""
    if hot_keys is None:
        return facts.join(lookup, list(keys), how)
    return (
        salt_facts(facts, hot_keys, keys)
        .join(salt_lookup(lookup, hot_keys, keys), [*keys, SALT_COL], how)
        .drop(SALT_COL)
    )


def with_group_aggregates(
    facts: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    aggregates: Mapping[str, Column],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add named per-key aggregates to each row in one shuffle. Null is treated as a regular key.

    ``hot_keys`` are salted across tasks and aggregated in a separate pass. If ``facts`` is expensive to compute,
    supply a materialized copy of the same rows as ``stored`` for that pass to read.
    """

    def apply_window(df: DataFrame, *partition_cols: str) -> DataFrame:
        return df.withColumns(
            {
                name: agg.over(Window.partitionBy(*partition_cols))
                for name, agg in aggregates.items()
            }
        )

    if hot_keys is None:
        return apply_window(facts, *keys)
    hot_aggregates = (
        _with_salt_count(facts if stored is None else stored, hot_keys, keys)
        .where(col(_SALT_COUNT_COL) > 1)
        .groupBy(*keys)
        .agg(
            struct(*(agg.alias(name) for name, agg in aggregates.items())).alias(
                "_whole"
            )
        )
    )
    joined = _with_hot_column(
        apply_window(salt_facts(facts, hot_keys, keys), *keys, SALT_COL),
        hot_aggregates,
        keys,
        "_whole",
    )
    return joined.select(
        *facts.columns,
        *(coalesce(col("_whole")[name], name).alias(name) for name in aggregates)
    )


def repartition_with_salt(
    facts: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Repartition by key, salting ``hot_keys`` across as many partitions as they need.

    Adds ``TASK_COL``; a window partitioned by this column needs no further shuffle.
    """
    n_partitions = shuffle_partitions(facts.sparkSession)
    salted = (
        facts.withColumn(SALT_COL, lit(0))
        if hot_keys is None
        else salt_facts(facts, hot_keys, keys)
    )
    partition_id = pmod(
        F.hash(*keys).cast("long") + col(SALT_COL), lit(n_partitions)
    ).cast("int")
    return (
        salted.withColumn(TASK_COL, partition_id)
        .drop(SALT_COL)
        .repartitionById(n_partitions, TASK_COL)
    )
