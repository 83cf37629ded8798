"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

What is kept here outlives any executor. Files go to a subfolder that each application makes for itself
and that goes away when it ends. Checkpoints are Spark's to clean, which ``build_session`` switches on.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from startally.sources.filesystem import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_app_scratch_dirs: dict[tuple[str, str | None], str] = {}


def _get_fallback_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
    )


def _get_app_scratch_dir(spark: SparkSession) -> str:
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _app_scratch_dirs:
        scratch_dir = (
            f"{shared_dir or _get_fallback_dir(spark)}/startally-{uuid.uuid4().hex}"
        )
        FileSystem(spark).make_temporary_folder(scratch_dir)
        _app_scratch_dirs[cache_key] = scratch_dir
    return _app_scratch_dirs[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_app_scratch_dir(rows.sparkSession))
    # A checkpoint retains constraints from upstream filters, which can break planning in Spark 4.1 when a union
    # uses the same checkpoint twice. Passing the rows through a generator drops those constraints.
    return rows.selectExpr("inline(array(struct(*)))").checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute named aggregates over all its rows in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df), observation.get


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so Spark uses its actual size instead of an estimate.

    A checkpoint inherits the size estimate of its plan. In iterative self-joins,
    these estimates multiply until planning takes longer than execution.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
