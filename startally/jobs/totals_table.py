"""Incrementally update each business's rating totals without rereading older reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from startally.plans.ratings import rating_totals
from startally.sources.delimited import (
    REVIEW,
    OnMalformed,
    list_files,
    parse_lines,
    read_named_files,
)
from startally.sources.sinks import check_no_path_overlap
from startally.sources.tables import load_table, table_path
from startally.store import TableStore, Table

FILES_PER_UPDATE = 10_000


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("business_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


TOTALS = Table(
    "totals",
    "business_id string, n bigint, total double",
    ("business_id",),
    _aggregate_totals,
)
LOADED_FILES = Table(
    "loaded_files", "path string", ("path",), lambda paths: paths.distinct()
)


def create(store: TableStore, reviews_df: DataFrame) -> None:
    """Initialize the totals table from the stored reviews if it does not exist."""
    if not store.n_updates:
        store.commit(
            {TOTALS: rating_totals(reviews_df), LOADED_FILES: store.read(LOADED_FILES)}
        )


def add_new_files(
    store: TableStore,
    review_path: str,
    on_malformed: OnMalformed = "fail",
    files_per_update: int = FILES_PER_UPDATE,
) -> int:
    """Ingest the files at ``review_path`` that have not been loaded yet, and return how many were added.

    Files are identified by path. A file's totals and its ``LOADED_FILES`` entry are committed atomically,
    so an interrupted run neither skips nor double-counts a file.
    """
    source_files = list_files(store.spark, review_path).select("path")
    n_added = 0
    while True:
        new_files = (
            source_files.join(store.unmerged(LOADED_FILES), "path", "left_anti")
            .orderBy("path")
            .limit(files_per_update)
        )
        paths = [row.path for row in new_files.collect()]
        if paths:
            reviews_df = parse_lines(
                read_named_files(store.spark, paths), REVIEW, on_malformed
            )
            store.commit({TOTALS: rating_totals(reviews_df), LOADED_FILES: new_files})
        n_added += len(paths)
        if len(paths) < files_per_update:
            return n_added


def read_totals(store: TableStore) -> DataFrame:
    """Return the current count, sum and mean of each business's ratings."""
    return store.read(TOTALS).withColumn("avg_rating", col("total") / col("n"))


def update_totals_job(
    spark: SparkSession,
    data_dir: str,
    review_path: str,
    store_path: str,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Add new review files to the totals, initializing the totals from the stored reviews on the first run."""
    check_no_path_overlap(
        spark, store_path, [table_path(data_dir, "reviews"), review_path]
    )
    store = TableStore(spark, store_path)
    create(store, load_table(spark, data_dir, "reviews"))
    add_new_files(store, review_path, on_malformed)
    return read_totals(store)
