"""Parse ``::``-delimited text into typed, validated rows.

The format has no header, quoting or escaping. Lines are split from the left, fields beyond the
layout are ignored, and every value is preserved verbatim.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    inline,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    replace,
    struct,
    substr,
    substring_index,
    when,
)

from startally.functions.ratings import is_null_or_non_finite, parse_rating
from startally.functions.text import trim_blanks
from startally.sources.filesystem import FileSystem, escape_glob, is_hidden

FIELD_SEPARATOR = "::"

# Read subdirectories without partition discovery, and skip names that start with "_" or ".".
VISIBLE_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "[!_.]*"}

# Captures the first number before any dot in a file name. Spark reports names URL-encoded, e.g. with "%20".
_FILE_NUMBER_PATTERN = r"^(?:%..|[^%.0-9])*+([0-9]+)"

OnMalformed = Literal["fail", "skip"]


@dataclass(frozen=True)
class RecordLayout:
    """The fields of one record type. ``rating`` names the numeric column parsed from the last field."""

    name: str
    fields: tuple[str, ...]
    rating: str | None = None

    @property
    def columns(self) -> list[str]:
        """Column names of a parsed row. The numeric rating, if any, precedes its raw value."""
        if self.rating is None:
            return list(self.fields)
        return [*self.fields[:-1], self.rating, self.fields[-1]]


BUSINESS = RecordLayout("business", ("business_id", "full_address", "categories"))
REVIEW = RecordLayout(
    "review", ("review_id", "user_id", "business_id", "stars_raw"), rating="stars"
)
RATING = RecordLayout("rating", ("business_id", "avg_rating_raw"), rating="avg_rating")


def _resolve_input_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths to load, excluding hidden matches. Spark would read a hidden directory matched by a glob."""
    matches = FileSystem(spark).glob(path)
    visible_paths = [escape_glob(match) for match in matches if not is_hidden(match)]
    if not visible_paths:
        raise FileNotFoundError(f"no input at {path}")
    return [path] if len(visible_paths) == len(matches) else visible_paths


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of each file that ``read_lines`` reads."""
    files = (
        spark.read.format("binaryFile")
        .options(**VISIBLE_FILE_OPTIONS)
        .load(_resolve_input_paths(spark, path))
    )
    return files.drop("content")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text from a file, directory or glob into a single ``line`` column."""
    return (
        spark.read.options(**VISIBLE_FILE_OPTIONS)
        .text(_resolve_input_paths(spark, path))
        .toDF("line")
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a batch or streaming text scan with its source ``file`` and ``file_id``.

    The ID comes from a partition directory such as ``file_id=7``, or otherwise from the first
    number in the file name, as in ``reviews-7.txt``. It is null if neither is present.
    """
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    dir_id = substring_index(substring_index(path, "/file_id=", -1), "/", 1)
    file_id = when(path.contains("/file_id="), dir_id).otherwise(
        regexp_extract(name, _FILE_NUMBER_PATTERN, 1)
    )
    return text_df.select(
        path.alias("file"),
        file_id.try_cast("long").alias("file_id"),
        col("value").alias("line"),
    )


def read_lines_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read text like ``read_lines``, adding the ``file`` and ``file_id`` of each line."""
    return with_file_metadata(
        spark.read.options(**VISIBLE_FILE_OPTIONS).text(
            _resolve_input_paths(spark, path)
        )
    )


def read_named_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the given files into a single ``line`` column, without glob expansion."""
    return spark.read.text([escape_glob(path) for path in paths]).select(
        col("value").alias("line")
    )


def classify_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each ``line`` into the layout's columns and add a ``reason`` that is null for valid lines.

    The reason is ``blank`` for a blank line, ``missing_field`` if too few fields remain after dropping
    trailing empty ones, or ``bad_rating`` if the rating is not a finite number.
    """
    # Extracting one field at a time is cheaper than split(), which compiles a regex per row.
    *leading_fields, last_field = layout.fields
    head = substring_index("_rest", FIELD_SEPARATOR, 1)
    split_df = lines.withColumn("_rest", col("line"))
    for field in leading_fields:
        start = octet_length(field) + len(FIELD_SEPARATOR) + 1
        remainder = substr(col("_rest").cast("binary"), start).cast("string")
        split_df = split_df.withColumn(field, head).withColumn("_rest", remainder)
    split_df = split_df.withColumn(last_field, head)

    values = [col(field) for field in layout.fields]
    has_too_few_fields = (col(last_field) == "") & (
        replace("_rest", lit(FIELD_SEPARATOR)) == ""
    )
    values.append(has_too_few_fields.alias("_short"))
    reason = when(
        col("_short"),
        when(trim_blanks(col("line")) == "", "blank").otherwise("missing_field"),
    )
    if layout.rating:
        values.append(parse_rating(col(last_field)).alias(layout.rating))
        reason = reason.when(is_null_or_non_finite(layout.rating), "bad_rating")

    # The generator blocks predicate pushdown, so each line is parsed once and none bypasses validation.
    parsed_df = split_df.select(*lines.columns, inline(array(struct(*values))))
    return parsed_df.select(*lines.columns, *layout.columns, reason.alias("reason"))


def parse_lines(
    lines: DataFrame, layout: RecordLayout, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Parse each ``line`` into the layout's columns, failing on or skipping malformed lines per ``on_malformed``."""
    if on_malformed not in ("fail", "skip"):
        raise ValueError(f"on_malformed must be 'fail' or 'skip', not {on_malformed!r}")
    classified_df = classify_lines(lines, layout)
    is_valid = col("reason").isNull()
    if on_malformed == "skip":
        return classified_df.where(is_valid).drop("reason")
    error = raise_error(
        format_string(f"malformed {layout.name} line (%s): %s", "reason", "line")
    )
    validated_row = when(is_valid, struct(*lines.columns, *layout.columns)).otherwise(
        error
    )
    return classified_df.select(inline(array(validated_row)))


def read_records(
    spark: SparkSession,
    path: str,
    layout: RecordLayout,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Read delimited text as typed rows with the given layout."""
    return parse_lines(read_lines(spark, path), layout, on_malformed).drop("line")


def validate(records: DataFrame) -> None:
    """Force evaluation of all input lines to fail fast on malformed records."""
    records.count()
