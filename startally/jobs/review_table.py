"""Maintain a deduplicated review table by upserting deliveries of new and corrected reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from startally import schemas
from startally.functions.ratings import is_null_or_non_finite
from startally.functions.text import is_non_empty
from startally.operators.ranking import greatest_per_key
from startally.sources.delimited import REVIEW, classify_lines, read_lines_with_metadata
from startally.sources.sinks import check_no_path_overlap
from startally.sources.tables import load_table, table_path
from startally.store import TableStore, Table

_COLUMNS = ["review_id", "user_id", "business_id", "stars"]


def _deduplicate_reviews(
    candidates: DataFrame, more_keys: Sequence[str] = (), *extras: Column
) -> DataFrame:
    """Keep the latest row per review id by delivery, then file, breaking ties by the greatest column values."""
    order_cols = ["delivery", "file_id", "stars", "business_id", "user_id"]
    first_delivery = F.min("first_delivery").alias("first_delivery")
    return greatest_per_key(
        candidates, ["review_id", *more_keys], order_cols, first_delivery, *extras
    )


QUARANTINE = Table(
    "quarantine", f"{schemas.REVIEWS}, {schemas.DELIVERED_LINES}, reason string"
)

# Delivery numbers match the store's update numbers, so the initial load is delivery 0.
REVIEWS = Table(
    "reviews",
    f"{schemas.REVIEWS}, file_id bigint, delivery int, first_delivery int",
    ("review_id",),
    _deduplicate_reviews,
    quarantine=QUARANTINE,
)


def _quarantine_reason() -> Column:
    return when(~is_non_empty("review_id"), "no_review_id").when(
        is_null_or_non_finite("stars"), "bad_rating"
    )


def _commit_delivery(store: TableStore, classified_df: DataFrame) -> None:
    delivery_id = lit(store.n_updates)
    store.commit(
        {
            REVIEWS: classified_df.withColumns(
                {"delivery": delivery_id, "first_delivery": delivery_id}
            )
        }
    )


def create(store: TableStore, reviews_df: DataFrame) -> None:
    """Initialize the table from the stored reviews if it does not exist. Quarantine rows without an id or rating."""
    if not store.n_updates:
        _commit_delivery(
            store,
            reviews_df.withColumns(
                {"file_id": lit(None).cast("long"), "reason": _quarantine_reason()}
            ),
        )


def merge_delivery(store: TableStore, lines: DataFrame) -> None:
    """Upsert raw lines with their ``file_id`` into the table, and quarantine invalid ones.

    Only the incoming reviews are written; existing rows are not read.
    """
    classified_df = classify_lines(lines, REVIEW).withColumn(
        "reason", coalesce("reason", _quarantine_reason())
    )
    _commit_delivery(
        store, classified_df.select(*_COLUMNS, "file_id", "line", "reason")
    )


def read_reviews(store: TableStore) -> DataFrame:
    """Return one row per review, with its ``outcome`` in the latest delivery: inserted, replaced or kept."""
    latest_delivery = max(store.n_updates - 1, 1)
    outcome = when(col("first_delivery") == latest_delivery, "inserted").when(
        col("delivery") == latest_delivery, "replaced"
    )
    return store.read(REVIEWS).select(
        *_COLUMNS, outcome.otherwise("kept").alias("outcome")
    )


def upsert_reviews_job(
    spark: SparkSession, data_dir: str, review_path: str, store_path: str
) -> DataFrame:
    """Upsert a raw delivery into the review table, initializing it from the stored reviews on the first run."""
    check_no_path_overlap(
        spark, store_path, [table_path(data_dir, "reviews"), review_path]
    )
    store = TableStore(spark, store_path)
    create(store, load_table(spark, data_dir, "reviews"))
    merge_delivery(store, read_lines_with_metadata(spark, review_path))
    return read_reviews(store)
