"""SparkSession setup and accessors for the settings used by the operators."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.startally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Spark's 10 MB default allows for inaccurate estimates. The operators check measured sizes, so the limit can be higher.
BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
DEFAULT_BROADCAST_LIMIT = "64m"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when neither the caller nor spark-submit sets a value.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # When the filtered side of a join is too large to broadcast, Spark prunes the other side with a Bloom filter.
    # By default, the filtered side is limited to 10 MB and the filter is sized for a million keys.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "50g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(4_000_000),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 25),
}


def build_session(
    app_name: str = "startally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a join key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    size = (
        spark.conf.get(BROADCAST_LIMIT, DEFAULT_BROADCAST_LIMIT)
        .strip()
        .lower()
        .removesuffix("b")
    )
    if size[-1].isdigit():
        return int(size)
    return int(size[:-1]) * 1024 ** ("kmgtp".index(size[-1]) + 1)
