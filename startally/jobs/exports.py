"""Text exports for downstream consumers, and readers to load them back."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    lit,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from startally import schemas
from startally.functions.ratings import format_rating, is_null_or_non_finite
from startally.functions.text import is_non_empty, join_fields, sanitize_tsv_field
from startally.operators.joins import Lookup, lookup_join
from startally.operators.skew import find_hot_keys
from startally.operators.tagging import SOURCE_COL, union_tagged
from startally.plans.directory import business_places
from startally.plans.ratings import mean_ratings, rating_totals
from startally.plans.reviews import is_valid_rating
from startally.sources.delimited import (
    BUSINESS,
    FIELD_SEPARATOR,
    RATING,
    REVIEW,
    OnMalformed,
    parse_lines,
    read_lines,
    read_records,
)
from startally.sources.filesystem import escape_glob
from startally.sources.sinks import (
    COLUMN_SEPARATOR,
    Output,
    check_no_path_overlap,
    partitioned_line_writer,
)
from startally.sources.tables import load_tables, read_parquet_recursive, table_path

_SLUG_LENGTH = 60
_DIGEST_LENGTH = 16


def save_ratings_job(
    spark: SparkSession,
    review_path: str,
    output_path: str,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Save each business's mean rating as ``id::mean`` lines for downstream jobs."""
    output = Output(spark, output_path, [review_path])
    avg_ratings = mean_ratings(read_records(spark, review_path, REVIEW, on_malformed))
    line = join_fields(FIELD_SEPARATOR, "business_id", format_rating("avg_rating"))
    output.write_lines(avg_ratings.withColumn("line", line))
    return load_ratings(spark, escape_glob(output_path))


def load_ratings(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read saved ``id::mean`` lines into a typed DataFrame, validating each line."""
    return parse_lines(read_lines(spark, path), RATING, on_malformed).select(
        "business_id", "avg_rating", "line"
    )


def _place_partition_name() -> Column:
    """Build a partition name for a place that is readable, unique and valid on any file system."""
    slug = substring(regexp_replace("place", "[^A-Za-z0-9]+", "_"), 1, _SLUG_LENGTH)
    return concat_ws("-", slug, substring(sha2("place", 256), 1, _DIGEST_LENGTH))


def export_by_place(
    reviews: DataFrame,
    businesses: DataFrame,
    places: DataFrame,
    output_path: str,
    input_paths: Iterable[str],
) -> None:
    """Write the user and rating of every review with a valid rating under each place its business belongs to.

    Each place gets a text partition such as ``place=Palo_Alto-<digest>``; the adjacent Parquet table ``_places``
    maps partitions to exact place names. ``input_paths`` are the source paths of the DataFrames.
    """
    output = Output(reviews.sparkSession, output_path, input_paths)
    place_lookup = Lookup.of(
        business_places(businesses, places).withColumn("place", _place_partition_name())
    )
    review_counts = place_lookup.join_to(
        rating_totals(reviews), ["business_id"], unique=True
    )
    line = join_fields(
        COLUMN_SEPARATOR,
        sanitize_tsv_field(col("user_id")),
        col("stars").cast("string"),
    )
    lines = place_lookup.join_to(
        reviews.where(is_valid_rating()).select("business_id", line.alias("line")),
        ["business_id"],
    )
    output.replace_with(
        partitioned_line_writer(
            lines.drop("business_id"),
            ["place"],
            find_hot_keys(review_counts, ["place"], "n"),
        )
    )
    places.select(_place_partition_name().alias("folder"), "place").write.parquet(
        f"{output_path}/_places/names"
    )


def load_place_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back as ``place``, ``user_id`` and ``stars``."""
    place_names = spark.read.schema("folder string, place string").parquet(
        escape_glob(f"{path}/_places/names")
    )
    lines = spark.read.text(escape_glob(path))
    partition_name = col("place") if "place" in lines.columns else lit(None)
    ratings = lines.select(
        partition_name.cast("string").alias("folder"),
        substring_index("value", COLUMN_SEPARATOR, 1).alias("user_id"),
        substring_index("value", COLUMN_SEPARATOR, -1).cast("double").alias("stars"),
    )
    return lookup_join(ratings, place_names, ["folder"]).select(
        "place", "user_id", "stars"
    )


def export_by_place_job(
    spark: SparkSession, data_dir: str, output_path: str
) -> DataFrame:
    """Export users and ratings from the stored tables as text, partitioned by place."""
    table_names = ("reviews", "businesses", "places")
    export_by_place(
        *load_tables(spark, data_dir, *table_names),
        output_path,
        [table_path(data_dir, name) for name in table_names],
    )
    return load_place_export(spark, output_path)


def _unwritable_reason(text_fields: list[str], last_field: str) -> Column:
    """Return the reason a row cannot round-trip through the text format, which has no escaping, or null if it can."""

    def any_field_matches(
        predicate: Callable[[Column], Column], fields: list[str]
    ) -> Column:
        return greatest(*(predicate(col(field)) for field in fields))

    leading_fields = [field for field in text_fields if field != last_field]
    return (
        when(
            any_field_matches(lambda text: text.contains(FIELD_SEPARATOR), text_fields),
            "holds_separator",
        )
        .when(
            any_field_matches(
                lambda text: text.contains("\r") | text.contains("\n"), text_fields
            ),
            "holds_line_break",
        )
        .when(
            any_field_matches(
                lambda text: text.endswith(FIELD_SEPARATOR[0]), leading_fields
            ),
            "runs_into_separator",
        )
    )


def dump_text_job(
    spark: SparkSession, business_table: str, review_table: str, output_root: str
) -> DataFrame:
    """Export the stored businesses and reviews as the ``::``-delimited text that the report jobs read.

    Lines are written to the ``business`` and ``review`` directories, with nulls as empty strings. Rows that cannot be
    serialized are quarantined unchanged, with a ``reason``, in ``business_set_aside`` and ``review_set_aside``.
    Returns the records parsed back from the output, tagged with their ``source``.
    """
    input_paths = [business_table, review_table]
    check_no_path_overlap(spark, output_root, input_paths)
    businesses = read_parquet_recursive(spark, business_table, schemas.BUSINESSES)
    reviews = read_parquet_recursive(spark, review_table, schemas.REVIEWS)
    business_reason = _unwritable_reason(businesses.columns, "categories")
    business_reason = business_reason.when(~is_non_empty("categories"), "no_categories")
    review_reason = _unwritable_reason(reviews.columns[:-1], "stars").when(
        is_null_or_non_finite("stars"), "bad_rating"
    )
    outputs = {
        layout: [
            Output(spark, f"{output_root}/{layout.name}{suffix}", input_paths)
            for suffix in ("", "_set_aside")
        ]
        for layout in (BUSINESS, REVIEW)
    }
    exported = {}
    for layout, df, reason in [
        (BUSINESS, businesses, business_reason),
        (REVIEW, reviews, review_reason),
    ]:
        text_output, quarantine_output = outputs[layout]
        line = join_fields(
            FIELD_SEPARATOR, *(col(name).cast("string") for name in df.columns)
        )
        text_output.write_lines(df.where(reason.isNull()).select(line.alias("line")))
        quarantine_output.write_table(
            df.withColumn("reason", reason).where(reason.isNotNull())
        )
        exported[layout.name] = parse_lines(text_output.read_lines(), layout)
    return union_tagged(exported).select(
        SOURCE_COL, *businesses.columns, "review_id", "user_id", "stars"
    )
