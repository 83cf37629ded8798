"""Upsert a few keys into a large table without shuffling the unchanged rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from startally.operators.joins import Lookup
from startally.session import broadcast_limit


def _estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job. For Parquet it uses compressed size, so it tends to be low."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def merge_into(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    n_updates: int = 1,
) -> DataFrame:
    """Upsert stored changes into a table with one row per non-null key; ``merge_fn`` reduces rows to one per key.

    If the changed keys can be broadcast, only their rows are merged and all others pass through. The key lookup is
    not built if its size estimated from the files, averaged over ``n_updates``, already exceeds the broadcast limit.
    """

    def apply_changes(df: DataFrame) -> DataFrame:
        return merge_fn(df.unionByName(changes, allowMissingColumns=True)).select(
            *target.columns
        )

    if _estimated_bytes(changes.select(*keys)) / n_updates > broadcast_limit(
        target.sparkSession
    ):
        return apply_changes(target)
    changed_keys = Lookup.of(changes.select(*keys).distinct())
    if not changed_keys.fits_broadcast:
        return apply_changes(target)
    return apply_changes(changed_keys.join_to(target, keys, "left_semi")).unionByName(
        changed_keys.join_to(target, keys, "left_anti")
    )
