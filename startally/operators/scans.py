"""Cumulative and group-level aggregates for groups that are too large for one task.

A regular window function sends an entire group to one task. Here the rows are first range-partitioned
by the sort order into slices of roughly equal size. Windows run within each slice, and partial
aggregates from the other slices are merged in from a table with at most two rows per slice, since only
a slice's first and last group can cross its boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
)

from startally.sources.scratch import materialize_with_metrics

Order = Sequence[Column | str]

_SLICE_COL = "_slice"
_LOCAL_POSITION_COL = "_place"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over two sets of rows can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column) -> MergeableAggregate:
    """Return a sum aggregate, which is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right, lit(0))
    )


def row_count() -> MergeableAggregate:
    """Return a row count aggregate."""
    return sum_of(lit(1))


def max_of(value: Column) -> MergeableAggregate:
    """Return a max aggregate, which ignores nulls and is null for empty input."""
    return MergeableAggregate(value, F.max, greatest)


def min_of(value: Column) -> MergeableAggregate:
    """Return a min aggregate, which ignores nulls and is null for empty input."""
    return MergeableAggregate(value, F.min, least)


def partial_mean_aggregates(
    count: Column, total: Column, min_value: Column, max_value: Column
) -> dict[str, MergeableAggregate]:
    """Return the aggregates that ``mean_from_partials`` needs, for rows that each summarize ``count`` values."""
    return {
        "_n": sum_of(count),
        "_total": sum_of(total),
        "_low": min_of(min_value),
        "_high": max_of(max_value),
    }


def mean_from_partials() -> Column:
    """Compute the mean from scanned ``partial_mean_aggregates``, or null for empty input.

    The result is clamped to the min and max, so the mean of identical values is exact.
    """
    return least(greatest(try_divide("_total", "_n"), "_low"), "_high")


def _preceding_rows_window(window: WindowSpec, order: Order) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SortedGroups:
    """Rows grouped by non-null ``keys``, sorted by an ``order`` without ties and range-partitioned into slices."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Order
    has_several_slices: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Order) -> "SortedGroups":
        """Range-partition the rows and materialize them, so every later step sees the same slices."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COL, spark_partition_id()
        )
        sliced, metrics = materialize_with_metrics(
            partitioned, several=F.min(_SLICE_COL) < F.max(_SLICE_COL)
        )
        return cls(sliced, keys, order, bool(metrics["several"]))

    @property
    def rows(self) -> DataFrame:
        """The rows, including all columns added by scans."""
        return self.sliced.drop(_SLICE_COL)

    def where(self, condition: Column) -> "SortedGroups":
        """Filter the rows for subsequent scans."""
        return replace(self, sliced=self.sliced.where(condition))

    def subgroups(self, key: str) -> "SortedGroups":
        """Add ``key``, which must be the first sort column, to the grouping keys without changing the slices."""
        return replace(self, keys=[*self.keys, key], order=self.order[1:])

    def scan(
        self,
        before: Mapping[str, MergeableAggregate] | None = None,
        overall: Mapping[str, MergeableAggregate] | None = None,
        others: Mapping[str, MergeableAggregate] | None = None,
    ) -> "SortedGroups":
        """Add per-group aggregates over preceding rows (``before``), all rows (``overall``) and other rows (``others``).

        ``others`` merges the preceding and following rows. Subtracting the current row from a total instead would
        leave its rounding error behind, which for a large value can be as large as the remaining sum.
        """
        before, overall, others = before or {}, overall or {}, others or {}
        aggregates = {**before, **overall, **others}

        def apply_windows(
            df: DataFrame,
            window: WindowSpec,
            order: Order,
            values: Mapping[str, Column],
        ) -> DataFrame:
            preceding = _preceding_rows_window(window, order)
            following = _preceding_rows_window(window, [desc(_LOCAL_POSITION_COL)])
            exprs = {
                name: agg.aggregate(values[name]) for name, agg in aggregates.items()
            }
            results = {
                **{name: exprs[name].over(preceding) for name in before},
                **{name: exprs[name].over(window) for name in overall},
                **{
                    name: others[name].combine(
                        exprs[name].over(preceding), exprs[name].over(following)
                    )
                    for name in others
                },
            }
            return (
                df.withColumn(
                    _LOCAL_POSITION_COL, row_number().over(window.orderBy(*order))
                )
                .withColumns(results)
                .drop(_LOCAL_POSITION_COL)
            )

        values = {name: agg.value for name, agg in aggregates.items()}
        per_slice = apply_windows(
            self.sliced, Window.partitionBy(_SLICE_COL, *self.keys), self.order, values
        )
        if not self.has_several_slices:
            filled_cols = {
                name: agg.combine(lit(None), col(name)) for name, agg in before.items()
            }
            return replace(self, sliced=per_slice.withColumns(filled_cols))

        group_window = Window.partitionBy(*self.keys)
        partials = (
            self.sliced.groupBy(_SLICE_COL, *self.keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .withColumn("_n_slices", F.count("*").over(group_window))
            .where(col("_n_slices") > 1)
        )
        cross_slice = apply_windows(
            partials,
            group_window,
            [_SLICE_COL],
            {name: col(name) for name in aggregates},
        ).select(_SLICE_COL, *self.keys, struct(*aggregates).alias("_carried"))
        merged_cols = {
            name: (coalesce if name in overall else agg.combine)(
                col("_carried")[name], col(name)
            )
            for name, agg in aggregates.items()
        }
        joined = per_slice.join(
            broadcast(cross_slice), [_SLICE_COL, *self.keys], "left"
        )
        return replace(
            self, sliced=joined.withColumns(merged_cols).select(*per_slice.columns)
        )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if ``keys`` is empty."""
    return (
        SortedGroups.of(df, keys, order)
        .scan({output_col: row_count()})
        .rows.withColumn(output_col, col(output_col) + 1)
    )


def with_rank_stats(
    df: DataFrame, keys: Sequence[str], score_col: str, tiebreak_col: str
) -> DataFrame:
    """Rank each row within its group by descending score.

    Adds its 1-based ``position``, the counts of rows with a strictly higher and lower score
    (``n_higher``, ``n_lower``), the ``group_size`` and the mean score of the other rows, ``others_mean``.
    """
    score = col(score_col)
    scanned = (
        SortedGroups.of(df, keys, [desc(score_col), tiebreak_col])
        .scan(
            {"_ahead": row_count()},
            {"group_size": row_count()},
            partial_mean_aggregates(lit(1), score, score, score),
        )
        .subgroups(score_col)
        .scan(before={"_tied_ahead": row_count()}, overall={"_tied": row_count()})
    )
    n_higher = col("_ahead") - col("_tied_ahead")
    return scanned.rows.select(
        *df.columns,
        (col("_ahead") + 1).alias("position"),
        n_higher.alias("n_higher"),
        (col("group_size") - n_higher - col("_tied")).alias("n_lower"),
        "group_size",
        mean_from_partials().alias("others_mean"),
    )
