"""Maintain the current business directory and its history from the listing change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from startally import schemas
from startally.plans.directory import LISTING_COLUMNS
from startally.plans.timeline import (
    change_events,
    invalid_change_reason,
    latest_events,
    listing_history,
    snapshot_events,
)
from startally.sources.sinks import Output, check_no_path_overlap
from startally.sources.tables import (
    load_table,
    load_tables,
    read_parquet_recursive,
    table_path,
)
from startally.store import TableStore, Table

LISTINGS = Table(
    "listings",
    f"{schemas.BUSINESSES}, changed_at timestamp, change_id bigint, is_open boolean",
    ("business_id",),
    latest_events,
)
QUARANTINE = Table("quarantine", f"{schemas.BUSINESS_CHANGES}, reason string")


def create(store: TableStore, businesses: DataFrame) -> None:
    """Initialize the business directory from a snapshot, unless it already exists."""
    if not store.n_updates:
        store.commit(
            {LISTINGS: snapshot_events(businesses), QUARANTINE: store.read(QUARANTINE)}
        )


def merge_changes(store: TableStore, changes: DataFrame) -> None:
    """Merge a change log batch and quarantine invalid changes. Batches may be replayed or arrive out of order."""
    invalid = changes.withColumn("reason", invalid_change_reason()).where(
        col("reason").isNotNull()
    )
    store.commit({LISTINGS: change_events(changes), QUARANTINE: invalid})


def read_directory(store: TableStore) -> DataFrame:
    """Return the open listings, each with the timestamp of its latest change, if any."""
    return (
        store.read(LISTINGS)
        .where("is_open")
        .select("business_id", *LISTING_COLUMNS, "changed_at")
    )


def merge_changes_job(
    spark: SparkSession, data_dir: str, changes_path: str, store_path: str
) -> DataFrame:
    """Merge listing changes into the directory, initializing it from the businesses table on the first run."""
    check_no_path_overlap(
        spark, store_path, [table_path(data_dir, "businesses"), changes_path]
    )
    store = TableStore(spark, store_path)
    create(store, load_table(spark, data_dir, "businesses"))
    merge_changes(
        store, read_parquet_recursive(spark, changes_path, schemas.BUSINESS_CHANGES)
    )
    return read_directory(store)


def history_job(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write a history table (SCD Type 2) with every listing version and its validity period."""
    table_names = ("businesses", "business_changes")
    output = Output(
        spark, output_path, [table_path(data_dir, name) for name in table_names]
    )
    return output.write_table(
        listing_history(*load_tables(spark, data_dir, *table_names))
    )
