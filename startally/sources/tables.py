"""Readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from startally import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several stored tables in the given order."""
    return [load_table(spark, data_dir, name) for name in names]


def read_parquet_recursive(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read all Parquet files at a path, such as a landing directory, with the given schema."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
