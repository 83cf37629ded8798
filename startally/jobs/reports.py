"""The four standard reports, which read raw ``::``-delimited text and write tab-separated text.

Every job validates its output path before writing, fails on malformed lines unless configured to skip them,
and overwrites previous output only after its input has been validated.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from startally import defaults
from startally.functions.ratings import format_rating
from startally.functions.text import join_fields
from startally.operators.joins import Lookup
from startally.operators.ranking import SMALL_K_THRESHOLD, top_k
from startally.plans.audience import reviews_in_place
from startally.plans.categories import unique_categories
from startally.plans.directory import LISTING_COLUMNS, business_ids_in
from startally.plans.rankings import rating_sort_order, top_rated, with_business_details
from startally.sources.delimited import (
    BUSINESS,
    REVIEW,
    OnMalformed,
    list_files,
    read_records,
    validate,
)
from startally.sources.filesystem import FileSystem
from startally.sources.scratch import materialize, materialize_with_metrics
from startally.sources.sinks import COLUMN_SEPARATOR, Output, check_no_path_overlap

REPORTS = ("unique_categories", "top_rated", "top_rated_details", "location_reviewers")


def build_category_lines(businesses: DataFrame, place: str) -> DataFrame:
    """Return a place's sorted distinct categories, each with its report ``line``."""
    return unique_categories(businesses, place).withColumn("line", col("category"))


def build_top_rated_lines(top_businesses: DataFrame) -> DataFrame:
    """Add a report ``line`` with each business's id and mean rating."""
    return top_businesses.withColumn(
        "line",
        join_fields(COLUMN_SEPARATOR, "business_id", format_rating("avg_rating")),
    )


def build_detail_lines(
    top_businesses: DataFrame, businesses: DataFrame, k: int
) -> DataFrame:
    """Join the top k to their listings, sort by id and add a report ``line``: id, address, categories, mean rating."""
    line = join_fields(
        COLUMN_SEPARATOR, "business_id", *LISTING_COLUMNS, format_rating("avg_rating")
    )
    return with_business_details(top_businesses, businesses, k).withColumn("line", line)


def _format_reviewer_line() -> Column:
    """Format a review as a report line: user id and raw rating string."""
    return join_fields(COLUMN_SEPARATOR, "user_id", "stars_raw")


def _materialize_top_k(df: DataFrame, k: int) -> DataFrame:
    """Materialize a top-k result, preserving order: in memory for small k, otherwise in the shared scratch space."""
    if k > SMALL_K_THRESHOLD:
        return materialize(df)
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema).coalesce(1)


def unique_categories_job(
    spark: SparkSession,
    business_path: str,
    output_path: str,
    place: str = defaults.CATEGORY_PLACE,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Write the distinct categories offered in a place, one per line, globally sorted across the output files."""
    output = Output(spark, output_path, [business_path])
    output.write_lines(
        build_category_lines(
            read_records(spark, business_path, BUSINESS, on_malformed), place
        )
    )
    return output.read_lines()


def top_rated_job(
    spark: SparkSession,
    review_path: str,
    output_path: str,
    k: int = defaults.TOP_K,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Write the k businesses with the highest mean rating, in descending order."""
    output = Output(spark, output_path, [review_path])
    report = build_top_rated_lines(
        _materialize_top_k(
            top_rated(read_records(spark, review_path, REVIEW, on_malformed), k), k
        )
    )
    output.write_lines(report)
    return report


def top_rated_details_job(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_path: str,
    k: int = defaults.TOP_K,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Write the k top-rated businesses with their address and categories, sorted by id."""
    output = Output(spark, output_path, [review_path, business_path])
    businesses = read_records(spark, business_path, BUSINESS, on_malformed)
    top_businesses = _materialize_top_k(
        top_rated(read_records(spark, review_path, REVIEW, on_malformed), k), k
    )
    # Spark skips the businesses scan when the other side of the join is empty, so validate explicitly.
    if on_malformed == "fail" and top_businesses.isEmpty():
        validate(businesses)
    report = _materialize_top_k(build_detail_lines(top_businesses, businesses, k), k)
    output.write_lines(report)
    return report


def location_reviewers_job(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_path: str,
    place: str = defaults.REVIEWER_PLACE,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Write the user and rating of every review of a business in a place, in no particular order.

    Reviews are parsed once. Returns the written rows without re-parsing the output, as both fields may contain tabs.
    """
    output = Output(spark, output_path, [review_path, business_path])
    reviews = read_records(spark, review_path, REVIEW, on_malformed)
    place_reviews = reviews_in_place(
        reviews, read_records(spark, business_path, BUSINESS, on_malformed), place
    )
    lines = place_reviews.select(
        "user_id", "stars", _format_reviewer_line().alias("line")
    )
    report, metrics = materialize_with_metrics(lines, n=count("*"))
    # Spark skips the reviews scan when the place has no businesses, so validate explicitly.
    if on_malformed == "fail" and not metrics["n"]:
        validate(reviews)
    output.write_lines(report)
    return report


def _build_all_report_lines(
    reviews: DataFrame,
    businesses: DataFrame,
    category_place: str,
    reviewer_place: str,
    k: int,
) -> dict[str, DataFrame]:
    """Build the lines of each report, eagerly reading and validating each input once.

    A single scan aggregates ratings by business while keeping a separate row for each review in ``reviewer_place``.
    """
    businesses = materialize(businesses)
    place_lookup = Lookup.of(
        business_ids_in(businesses, reviewer_place).withColumn("is_local", lit(True))
    )
    # Row ids are assigned in read order, so they are deterministic across task retries.
    indexed_reviews = reviews.drop("review_id").withColumn(
        "number", monotonically_increasing_id()
    )
    review_key = struct("number", _format_reviewer_line().alias("line"))
    totals = materialize(
        place_lookup.join_to(indexed_reviews, ["business_id"], "left", costly=True)
        .withColumn("review", when(col("is_local"), review_key))
        .groupBy("business_id", "review")
        .agg(count("*").alias("n"), F.sum("stars").alias("total"))
    )
    avg_ratings = totals.groupBy("business_id").agg(
        (F.sum("total") / F.sum("n")).alias("avg_rating")
    )
    top_businesses = _materialize_top_k(top_k(avg_ratings, rating_sort_order(), k), k)
    return {
        "unique_categories": build_category_lines(businesses, category_place),
        "top_rated": build_top_rated_lines(top_businesses),
        "top_rated_details": build_detail_lines(top_businesses, businesses, k),
        "location_reviewers": totals.where(col("review").isNotNull()).select(
            "review.line"
        ),
    }


def _run_marker_name(spark: SparkSession, inputs: list[str], parameters: tuple) -> str:
    """Build a completion marker file name from a hash of the current input file metadata and the parameters."""
    fingerprint_aggs = [
        count("*"),
        bit_xor(xxhash64("path", "length", "modificationTime")),
    ]
    input_fingerprints = [
        tuple(list_files(spark, path).agg(*fingerprint_aggs).first()) for path in inputs
    ]
    return (
        "_DONE-"
        + hashlib.sha256(repr((input_fingerprints, parameters)).encode()).hexdigest()[
            :32
        ]
    )


def all_reports_job(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_root: str,
    category_place: str = defaults.CATEGORY_PLACE,
    reviewer_place: str = defaults.REVIEWER_PLACE,
    k: int = defaults.TOP_K,
    on_malformed: OnMalformed = "fail",
) -> dict[str, DataFrame]:
    """Write all four reports from the same input, each to a directory named after it, resuming an interrupted run.

    Each completed report gets a marker file named with a hash of the input files and parameters. A restart skips
    reports with a matching marker, so new input or a changed parameter recomputes all of them.
    Returns the written lines keyed by report name.
    """
    inputs = [review_path, business_path]
    check_no_path_overlap(spark, output_root, inputs)
    outputs = {name: Output(spark, f"{output_root}/{name}", inputs) for name in REPORTS}
    marker = _run_marker_name(
        spark, inputs, (category_place, reviewer_place, k, on_malformed)
    )
    pending_reports = [
        name for name, output in outputs.items() if marker not in output.earlier_files
    ]
    if pending_reports:
        reviews = read_records(spark, review_path, REVIEW, on_malformed)
        businesses = read_records(spark, business_path, BUSINESS, on_malformed)
        lines_by_report = _build_all_report_lines(
            reviews, businesses, category_place, reviewer_place, k
        )
        for name in pending_reports:
            outputs[name].write_lines(lines_by_report[name])
            FileSystem(spark).create_marker(f"{outputs[name].path}/{marker}")
    return {name: output.read_lines() for name, output in outputs.items()}
