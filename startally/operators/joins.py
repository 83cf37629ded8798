"""Equi-joins of a large, skewed table with a lookup table of any size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from startally.operators.skew import find_hot_keys, salted_join
from startally.session import broadcast_limit
from startally.sources.scratch import materialize, materialize_with_metrics

_WORD_BYTES = 8
_ROW_OVERHEAD_BYTES = 16


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    else:
        return lit(_WORD_BYTES)
    return coalesce(payload_bytes, lit(0)) + _WORD_BYTES


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics, reusable across joins."""

    table: DataFrame
    n_rows: int
    fits_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize a table and check its size against ``spark.sql.autoBroadcastJoinThreshold``."""
        row_bytes = sum(
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in table.schema
        )
        materialized, metrics = materialize_with_metrics(
            table, n_rows=count("*"), n_bytes=F.sum(row_bytes + _ROW_OVERHEAD_BYTES)
        )
        return cls(
            materialized,
            metrics["n_rows"],
            (metrics["n_bytes"] or 0) <= broadcast_limit(table.sparkSession),
        )

    def renamed(self, *columns: str) -> "Lookup":
        """Return a copy of this lookup with its columns renamed."""
        return replace(self, table=self.table.toDF(*columns))

    def join_to(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        costly: bool = False,
        skewed_like: DataFrame | None = None,
        unique: bool = False,
    ) -> DataFrame:
        """Join ``facts`` with this table; ``how`` is inner, left, left_semi or left_anti.

        A small lookup table is broadcast to avoid shuffling the facts. Otherwise both sides are
        shuffled, with the hot keys of the facts salted.

        Detecting hot keys takes an extra pass. Set ``costly`` to materialize the facts first, or ``unique`` to skip it
        when their join keys are unique. A stream cannot be counted, so pass similarly skewed rows as ``skewed_like``.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be joined as {how!r}")
        if self.fits_broadcast:
            return facts.join(broadcast(self.table), list(keys), how)
        if unique:
            return facts.join(self.table, list(keys), how)
        facts = materialize(facts) if costly else facts
        hot_keys = find_hot_keys(facts if skewed_like is None else skewed_like, keys)
        return salted_join(facts, self.table, keys, hot_keys, how)


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table with a lookup table that has few rows per join key."""
    return Lookup.of(table).join_to(facts, keys, how, costly)
