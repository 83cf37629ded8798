"""Maintain distinct-user sketches per place and month, so that cumulative reach never rescans old reviews."""

from pyspark.sql import DataFrame, SparkSession

from startally import schemas
from startally.plans.estimates import merge_reach_sketches, place_reach, reach_sketches
from startally.sources.sinks import check_no_path_overlap
from startally.sources.tables import load_tables, read_parquet_recursive, table_path
from startally.store import TableStore, Table

SKETCHES = Table(
    "sketches",
    "place string, month date, sketch binary",
    ("place", "month"),
    merge_reach_sketches,
)


def update_reach_job(
    spark: SparkSession, data_dir: str, feed_path: str, store_path: str
) -> DataFrame:
    """Merge feed records into the stored sketches and estimate monthly and cumulative distinct users per place.

    Records may belong to any month, and the merge is idempotent.
    """
    table_names = ("businesses", "places")
    check_no_path_overlap(
        spark,
        store_path,
        [feed_path, *(table_path(data_dir, name) for name in table_names)],
    )
    store = TableStore(spark, store_path)
    feed = read_parquet_recursive(spark, feed_path, schemas.REVIEW_FEED)
    store.commit(
        {SKETCHES: reach_sketches(feed, *load_tables(spark, data_dir, *table_names))}
    )
    return place_reach(store.read(SKETCHES))
