"""Column expressions for parsing, validating and formatting star ratings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    get,
    greatest,
    least,
    lit,
    printf,
    regexp_replace,
    transform,
    when,
)

MIN_STARS = 1.0
MIDPOINT_STARS = 3.0
MAX_STARS = 5.0


def is_finite(value: Column | str) -> Column:
    """True for a finite number; false for NaN and +/-infinity; null for null."""
    return F.abs(value) < math.inf


def is_null_or_non_finite(col_name: str) -> Column:
    """True for null, NaN and +/-infinity."""
    return col(col_name).isNull() | ~is_finite(col_name)


def is_in_rating_range(col_name: str) -> Column:
    """True for a rating between 1 and 5, inclusive."""
    return col(col_name).between(MIN_STARS, MAX_STARS)


def clip_to_scale(value: Column) -> Column:
    """Clip a value to the rating range [1, 5]."""
    return least(greatest(value, lit(MIN_STARS)), lit(MAX_STARS))


def parse_rating(text: Column) -> Column:
    """Parse a string such as ``4``, `` 4.5 ``, ``4e0`` or ``4.0f`` as a double, or return null if invalid."""
    return text.try_cast("double")


def _format_shortest_scientific(
    value: Column, float_type: str, precision_bits: int
) -> Column:
    """Format a value in scientific notation with the fewest digits that round-trip as ``float_type``.

    The JVM's string cast sometimes emits extra digits. Its formatter rounds half up, so a slightly smaller magnitude
    is tried first to emulate round-half-even. A slightly larger one is tried last, because the spacing between
    floats doubles above a power of two.
    """
    exact = value.cast(float_type).cast("double")

    def format_candidates(fmt: Column) -> Column:
        from_below = printf(fmt, exact * (1 - 2 ** -(2 * precision_bits)))
        from_above = printf(fmt, exact * (1 + 2 ** -(precision_bits + 2)))
        return array(
            when(from_below.rlike("[02468]E"), from_below),
            printf(fmt, exact),
            from_above,
        )

    formats = lit(
        [
            f"%.{decimals}E"
            for decimals in range(math.ceil(precision_bits * math.log10(2)) + 1)
        ]
    )
    candidates = flatten(transform(formats, format_candidates))
    shortest = get(
        F.filter(
            candidates, lambda text: text.try_cast(float_type) == value.cast(float_type)
        ),
        0,
    )
    with_decimal_point = regexp_replace(shortest, r"^(-?\d)E", "$1.0E")
    return regexp_replace(with_decimal_point, r"E\+?(-?)0?", "E$1")


def format_rating(col_name: str) -> Column:
    """Format a rating with the fewest digits that round-trip as a 32-bit float, e.g. ``5.0`` or ``4.3333335``.

    Non-zero magnitudes below 1e-3 or of at least 1e7 use scientific notation. Values that overflow a 32-bit
    float keep double precision so that they can be parsed back.
    """
    value = col(col_name)
    as_float = value.cast("float")
    use_plain_notation = (as_float == 0) | (F.abs(as_float) >= 1e-3) & (
        F.abs(as_float) < 1e7
    )
    return (
        when(use_plain_notation, as_float.cast("string"))
        .when(is_finite(as_float), _format_shortest_scientific(value, "float", 24))
        .otherwise(_format_shortest_scientific(value, "double", 53))
    )
