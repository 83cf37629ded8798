"""Tests for column expressions using hand-written cases."""

import math
from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql.functions import col, lit

from startally.functions.ratings import format_rating, is_finite
from startally.functions.text import (
    normalize_address,
    extract_first_item,
    fold_spelling,
    join_fields,
    extract_postal_code,
)
from startally.functions.times import utc_day, utc_month
from startally.plans.categories import explode_categories
from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import make_df


def assert_expression_results(spark, data_type: str, expression, cases: dict) -> None:
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert [result for (result,) in collect_rows(input_df.select(expression))] == list(
        cases.values()
    )


def test_category_lists_are_sliced_by_position_and_split_on_every_comma(spark):
    cases = {
        "List(A,,B,)": ["A", "B"],
        "List(A, , B (C),) ": ["A", "B (C)"],
        "\t List(\x00A\t, A)  ": ["A", "A"],
        "List(Beer, Wine & Spirits)": ["Beer", "Wine & Spirits"],
        "List(\xa0A)": ["\xa0A"],
        "Cafes, Bars": ["Bar"],
        "List()": [],
        "abc": [],
        "": [],
        None: [],
    }
    input_df = make_df(
        spark,
        "packed string, categories string",
        [(serialized, serialized) for serialized in cases],
    )
    assert_rows_equal(
        explode_categories(input_df),
        [(serialized, item) for serialized, items in cases.items() for item in items],
    )
    assert_expression_results(
        spark,
        "string",
        extract_first_item(col("value")),
        {serialized: next(iter(items), None) for serialized, items in cases.items()},
    )


def test_postal_code_is_extracted_only_from_end_of_address(spark):
    cases = {
        "1 Elm St, CA 94301": "94301",
        "12345 Elm St, CA 94301-1234  ": "94301",
        "CA 94301\n": None,
        "CA 94301\t": None,
        "CA94301": None,
        "CA 943011": None,
        "CA 94301-12": None,
        "CA ９４３０１": None,
        None: None,
    }
    assert_expression_results(spark, "string", extract_postal_code(col("value")), cases)


def test_fold_spelling_normalizes_case_and_whitespace_but_preserves_accents(spark):
    cases = {
        "Wine \t\xa0Bars": "wine bars",
        "\xa0CRÊPES ": "crêpes",
        "E\N{COMBINING TILDE}": "e\N{COMBINING TILDE}",
    }
    assert_expression_results(spark, "string", fold_spelling(col("value")), cases)


def test_normalize_address_keeps_only_ascii_letters_and_digits(spark):
    assert_expression_results(
        spark,
        "string",
        normalize_address(col("value")),
        {"12-B Peñón St.": "12bpenst", "\N{KELVIN SIGN}²": ""},
    )


def test_join_fields_preserves_null_field_positions(spark):
    assert_expression_results(
        spark,
        "string",
        join_fields("\t", lit("a"), "value", lit("c")),
        {"b": "a\tb\tc", None: "a\t\tc"},
    )


def test_is_finite_rejects_nan_and_infinity(spark):
    cases = {
        -1.0: True,
        1e308: True,
        math.nan: False,
        math.inf: False,
        -math.inf: False,
        None: None,
    }
    assert_expression_results(spark, "double", is_finite("value"), cases)


def format_shortest_float(value: float) -> str:
    float32_value = np.float32(value)
    if float32_value == 0 or 0.001 <= abs(float(float32_value)) < 1e7:
        return np.format_float_positional(float32_value, trim="0")
    return (
        np.format_float_scientific(float32_value, exp_digits=1, trim="0")
        .upper()
        .replace("+", "")
    )


def test_format_rating_uses_shortest_float32_representation(spark):
    means = {
        half_stars / 2 / n
        for n in [*range(1, 120), 2_048]
        for half_stars in range(-2 * n, 20 * n + 1)
    }
    assert_expression_results(
        spark,
        "double",
        format_rating("value"),
        {mean: format_shortest_float(mean) for mean in means},
    )


def test_format_rating_uses_shortest_representation_across_float32_range(spark):
    random_values = (
        np.random.default_rng(0)
        .integers(1, 0x7F800000, 20_000, dtype=np.int32)
        .view(np.float32)
        .tolist()
    )
    boundary_values = [
        *(2.0**power for power in range(-149, 128)),
        *(-(10.0**power) for power in range(-45, 39)),
    ]
    cases = {
        mean: format_shortest_float(mean) for mean in random_values + boundary_values
    } | {1e11: "1.0E11", 123_456_789.0: "1.2345679E8"}
    assert_expression_results(spark, "double", format_rating("value"), cases)


def test_format_rating_does_not_overflow_beyond_float32_range(spark):
    cases = {1e300: "1.0E300", 1e39: "1.0E39", -2e100 / 3: "-6.666666666666666E99"}
    assert_expression_results(spark, "double", format_rating("value"), cases)


def test_utc_day_and_month_ignore_session_time_zone(strained_spark):
    cases = {
        datetime(2025, 1, 31, 23, 59, 59, 999_999, UTC): date(2025, 1, 31),
        datetime(2025, 2, 1, tzinfo=UTC): date(2025, 2, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC): date(1969, 12, 31),
    }
    assert_expression_results(strained_spark, "timestamp", utc_day("value"), cases)
    assert_expression_results(
        strained_spark,
        "timestamp",
        utc_month("value"),
        {timestamp: day.replace(day=1) for timestamp, day in cases.items()},
    )
