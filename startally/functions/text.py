"""Column expressions for ids, addresses and packed category lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    transform,
    trim,
)

# Trim every character up to U+0020, which covers tabs and control characters as well as spaces.
TRIM_CHARS = "".join(map(chr, range(0x21)))

# A category list is serialized as "List(a, b)".
LIST_PREFIX = "List("
LIST_SUFFIX = ")"
LIST_SEPARATOR = ","

# Matches a space and five digits at the end of the string, allowing a "-1234" suffix and trailing spaces.
POSTAL_CODE_PATTERN = r" ([0-9]{5})(?:-[0-9]{4})? *\z"


def is_non_empty(name: str) -> Column:
    """True where the column is neither null nor empty."""
    return col(name).isNotNull() & (col(name) != "")


def trim_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and control characters."""
    return btrim(text, lit(TRIM_CHARS))


def split_packed_list(packed_list: Column) -> Column:
    """Split a packed list into an array of untrimmed, possibly blank items.

    The prefix and suffix are stripped by position without validation. Every comma is a delimiter, even inside a name.
    """
    trimmed = trim_blanks(packed_list)
    body_length = length(trimmed) - len(LIST_PREFIX) - len(LIST_SUFFIX)
    return split(substring(trimmed, len(LIST_PREFIX) + 1, body_length), LIST_SEPARATOR)


def extract_first_item(packed_list: Column) -> Column:
    """Return the first non-blank item of a packed list, or null if there is none."""
    items = transform(split_packed_list(packed_list), trim_blanks)
    return get(array_remove(items, ""), 0)


def extract_postal_code(address: Column) -> Column:
    """Return the five-digit postal code at the end of an address, or null if there is none."""
    return nullif(regexp_extract(address, POSTAL_CODE_PATTERN, 1), lit(""))


def fold_spelling(name: Column) -> Column:
    """Lowercase and trim a name, collapsing runs of spaces, control characters and no-break spaces to one space."""
    return trim(regexp_replace(lower(name), r"[\x00-\x20\xa0]+", " "))


def normalize_address(address: Column) -> Column:
    """Lowercase an address, keeping only ASCII letters and digits."""
    return lower(regexp_replace(address, "[^A-Za-z0-9]+", ""))


def sanitize_tsv_field(text: Column) -> Column:
    """Replace tabs and line breaks with spaces so that the text is safe as a TSV field."""
    return regexp_replace(text, r"[\t\r\n]", " ")


def join_fields(separator: str, *fields: Column | str) -> Column:
    """Concatenate fields without quoting. Nulls become empty strings to preserve field positions."""
    return concat_ws(separator, *(coalesce(field, lit("")) for field in fields))
