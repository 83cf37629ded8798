"""Queries that run the batch jobs on a data directory's archived raw input, skipping malformed lines.

Each query writes to a new directory in the shared scratch space and returns its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from startally import defaults
from startally.jobs import (
    directory_table,
    exports,
    ingest,
    reach_table,
    reports,
    review_table,
    totals_table,
)
from startally.operators.ranking import ranked_top_k
from startally.operators.scans import with_row_number
from startally.operators.tagging import SOURCE_COL, union_tagged
from startally.plans.rankings import rating_sort_order, top_rated
from startally.replay import Replay, split_into_batches, restore_text_files
from startally.sources.scratch import scratch_path
from startally.sources.sinks import Output
from startally.sources.tables import load_table, load_tables, table_path
from startally.store import TableStore

_CHANGE_LOG_BATCHES = 2


def _restore_review_text(spark: SparkSession, data_dir: str) -> str:
    return restore_text_files(load_table(spark, data_dir, "review_lines"))


def _restore_business_text(spark: SparkSession, data_dir: str) -> str:
    return restore_text_files(load_table(spark, data_dir, "business_lines"))


def _new_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "output")


def _write_and_read_lines(lines: DataFrame) -> DataFrame:
    output = Output(lines.sparkSession, _new_output_path(lines.sparkSession), inputs=[])
    output.write_lines(lines)
    return output.read_lines()


def unique_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the category report for the default place and add line numbers."""
    lines = reports.unique_categories_job(
        spark,
        _restore_business_text(spark, data_dir),
        _new_output_path(spark),
        on_malformed="skip",
    )
    return with_row_number(lines.toDF("category"), [], ["category"], "line_no")


def top_rated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten top-rated businesses, with each row's rank and the total row count."""
    report = reports.top_rated_job(
        spark,
        _restore_review_text(spark, data_dir),
        _new_output_path(spark),
        on_malformed="skip",
    )
    list_size = lit(report.count()).alias("list_size")
    ranked = ranked_top_k(report, rating_sort_order(), defaults.TOP_K)
    return ranked.select("business_id", "avg_rating", "rank", list_size, "line")


def top_rated_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten top-rated businesses with their address and categories."""
    input_paths = _restore_review_text(spark, data_dir), _restore_business_text(
        spark, data_dir
    )
    return reports.top_rated_details_job(
        spark, *input_paths, _new_output_path(spark), on_malformed="skip"
    )


def location_reviewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reviewers and ratings of businesses in the default place."""
    input_paths = _restore_review_text(spark, data_dir), _restore_business_text(
        spark, data_dir
    )
    return reports.location_reviewers_job(
        spark, *input_paths, _new_output_path(spark), on_malformed="skip"
    )


def all_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four text reports in one run and return their lines."""
    input_paths = _restore_review_text(spark, data_dir), _restore_business_text(
        spark, data_dir
    )
    lines_by_report = reports.all_reports_job(
        spark, *input_paths, _new_output_path(spark), on_malformed="skip"
    )
    return union_tagged(lines_by_report).select(col(SOURCE_COL).alias("report"), "line")


def sink_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category report from the businesses table instead of raw text, and return its lines."""
    return _write_and_read_lines(
        reports.build_category_lines(
            load_table(spark, data_dir, "businesses"), defaults.CATEGORY_PLACE
        )
    )


def sink_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detailed top-ten report from the stored tables instead of raw text, and return its lines."""
    reviews, businesses = load_tables(spark, data_dir, "reviews", "businesses")
    return _write_and_read_lines(
        reports.build_detail_lines(top_rated(reviews), businesses, defaults.TOP_K)
    )


def ingest_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw business files into a typed table."""
    return ingest.ingest_business_job(
        spark, _restore_business_text(spark, data_dir), _new_output_path(spark), "skip"
    )


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw review files into a typed table."""
    return ingest.ingest_reviews_job(
        spark, _restore_review_text(spark, data_dir), _new_output_path(spark), "skip"
    )


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every malformed review and business line with its file and reason."""
    malformed = ingest.find_malformed_lines(
        *load_tables(spark, data_dir, "review_lines", "business_lines")
    )
    return Output(spark, _new_output_path(spark), inputs=[]).write_table(malformed)


def ratings_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each business's mean rating as text and read it back."""
    return exports.save_ratings_job(
        spark, _restore_review_text(spark, data_dir), _new_output_path(spark), "skip"
    )


def reviews_by_place_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export users and ratings as text partitioned by place, and read them back."""
    return exports.export_by_place_job(spark, data_dir, _new_output_path(spark))


def text_dump_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored businesses and reviews as raw text and read them back."""
    table_paths = table_path(data_dir, "businesses"), table_path(data_dir, "reviews")
    return exports.dump_text_job(spark, *table_paths, _new_output_path(spark))


def reviews_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw reviews into the review table and return the result."""
    store = TableStore(spark, _new_output_path(spark))
    review_table.create(store, load_table(spark, data_dir, "reviews"))
    review_table.merge_delivery(store, load_table(spark, data_dir, "review_lines"))
    return review_table.read_reviews(store)


def rating_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw review files incrementally over several runs and return the rating totals.

    Each run receives the whole landing directory, including files that earlier runs have already loaded.
    """
    store = TableStore(spark, _new_output_path(spark))
    totals_table.create(store, load_table(spark, data_dir, "reviews"))
    replay = Replay.of_delivery(
        load_table(spark, data_dir, "review_lines"), _CHANGE_LOG_BATCHES
    )
    for _ in replay:
        totals_table.add_new_files(store, replay.folder, "skip")
    return totals_table.read_totals(store)


def business_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log in batches and return the current business directory."""
    businesses, changes = load_tables(spark, data_dir, "businesses", "business_changes")
    store = TableStore(spark, _new_output_path(spark))
    directory_table.create(store, businesses)
    batch_col, _ = split_into_batches(changes, col("change_id"), _CHANGE_LOG_BATCHES)
    for batch_id in range(_CHANGE_LOG_BATCHES):
        directory_table.merge_changes(store, changes.where(batch_col == batch_id))
    return directory_table.read_directory(store)


def business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table of listing versions and their validity periods."""
    return directory_table.history_job(spark, data_dir, _new_output_path(spark))


def approx_monthly_place_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct users per place from stored sketches of the review feed."""
    return reach_table.update_reach_job(
        spark, data_dir, table_path(data_dir, "review_feed"), _new_output_path(spark)
    )
