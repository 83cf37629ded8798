"""Ingest raw ``::``-delimited text into typed tables and detect malformed lines that would fail a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from startally.operators.tagging import union_tagged
from startally.sources.delimited import (
    BUSINESS,
    REVIEW,
    RecordLayout,
    OnMalformed,
    classify_lines,
    read_lines_with_metadata,
    read_records,
)
from startally.sources.sinks import Output


def _ingest(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    layout: RecordLayout,
    on_malformed: OnMalformed,
) -> DataFrame:
    output = Output(spark, output_path, [input_path])
    return output.write_table(read_records(spark, input_path, layout, on_malformed))


def ingest_business_job(
    spark: SparkSession,
    business_path: str,
    output_path: str,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Load business text into a Parquet table, preserving the raw values."""
    return _ingest(spark, business_path, output_path, BUSINESS, on_malformed)


def ingest_reviews_job(
    spark: SparkSession,
    review_path: str,
    output_path: str,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Load review text into a Parquet table with both parsed and raw ratings."""
    return _ingest(spark, review_path, output_path, REVIEW, on_malformed)


def find_malformed_lines(
    review_lines: DataFrame, business_lines: DataFrame
) -> DataFrame:
    """Return the distinct malformed lines per file, with their ``source``, ``reason`` and count ``n``."""
    classified = union_tagged(
        {
            REVIEW.name: classify_lines(review_lines, REVIEW),
            BUSINESS.name: classify_lines(business_lines, BUSINESS),
        }
    )
    malformed = classified.where(col("reason").isNotNull())
    return malformed.groupBy("source", *review_lines.columns, "reason").agg(
        count("*").alias("n")
    )


def quarantine_job(
    spark: SparkSession, review_path: str, business_path: str, output_path: str
) -> DataFrame:
    """Validate all input lines and write the malformed ones, with file and reason, to a quarantine table."""
    output = Output(spark, output_path, [review_path, business_path])
    return output.write_table(
        find_malformed_lines(
            read_lines_with_metadata(spark, review_path),
            read_lines_with_metadata(spark, business_path),
        )
    )
