"""Detect businesses that are listed under multiple ids at near-duplicate addresses.

Two normalized addresses match if they have the same digits and an edit distance of at most two. Addresses
are compared only within buckets that share a blocking key. Oversized buckets are split using finer keys,
chosen so that matching addresses still share at least one bucket, which keeps the search exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    left,
    levenshtein,
    lit,
    min_by,
    regexp_replace,
    sequence,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
)

from startally.functions.text import normalize_address
from startally.operators.components import connected_components
from startally.operators.joins import Lookup, lookup_join
from startally.operators.pairs import find_bucket_pairs
from startally.plans.directory import drop_null_business_ids
from startally.plans.ratings import rating_totals
from startally.session import shuffle_partitions
from startally.sources.scratch import materialize

MAX_EDITS = 2

# Bucket sizes above which the next, more expensive blocking strategy is cheaper than pairwise comparison.
BUCKET_SIZE_LIMITS = (50, 1_000)

# Letters in descending frequency, assigned round-robin to classes. One edit affects at most two classes.
_LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
_LETTER_CLASSES = [
    _LETTERS[start :: 2 * MAX_EDITS + 1] for start in range(2 * MAX_EDITS + 1)
]

# Addresses with more letters than this generate too many two-letter deletion variants.
_MAX_DELETION_KEY_LENGTH = 64


def _extract_digits(address: Column | str) -> Column:
    return regexp_replace(address, "[a-z]+", "")


def _letter_class_blocking_keys() -> Column:
    """Build one blocking key per letter class; matching addresses agree on a class unaffected by their edits."""
    projections = (
        regexp_replace("form", f"[^{letters}]+", "") for letters in _LETTER_CLASSES
    )
    return array(
        *(
            xxhash64("digits", lit(index), projection)
            for index, projection in enumerate(projections)
        )
    )


def _deletion_blocking_keys() -> Column:
    """Build one blocking key per deletion of up to two letters; matching addresses share a deletion variant.

    Long addresses keep their letter-class keys, and addresses near the length limit get both kinds of key.
    """
    letters = col("letters")
    length = F.length("letters")

    def deletion_key(low: Column, high: Column) -> Column:
        parts = (
            left(letters, low - 1),
            substr(letters, low + 1, high - low - 1),
            substr(letters, high + 1),
        )
        return xxhash64("digits", concat(*parts))

    # The two positions past the end of the string represent no deletion.
    deletion_keys = transform(
        sequence(lit(1), length + 1),
        lambda low: transform(
            sequence(low + 1, length + 2), lambda high: deletion_key(low, high)
        ),
    )
    short_address_keys = when(
        length <= _MAX_DELETION_KEY_LENGTH, array_distinct(flatten(deletion_keys))
    )
    long_address_keys = when(
        length > _MAX_DELETION_KEY_LENGTH - MAX_EDITS, _letter_class_blocking_keys()
    )
    return concat(
        short_address_keys.otherwise(array()), long_address_keys.otherwise(array())
    )


def _split_oversized_buckets(
    buckets: DataFrame, limit: int, finer_keys: Column
) -> DataFrame | None:
    """Split oversized buckets using finer blocking keys; return ``None`` if no bucket exceeds the limit."""
    oversized = Lookup.of(
        buckets.groupBy("bucket").count().where(col("count") > limit).select("bucket")
    )
    if not oversized.n_rows:
        return None
    rebucketed = (
        oversized.join_to(buckets, ["bucket"], "left_semi")
        .select("form")
        # Set the partition count explicitly, since the explode below turns these few rows into many.
        .repartition(shuffle_partitions(buckets.sparkSession), "form")
        .distinct()
        .withColumns(
            {
                "digits": _extract_digits("form"),
                "letters": regexp_replace("form", "[0-9]+", ""),
            }
        )
        .select(explode(finer_keys).alias("bucket"), "form")
    )
    return materialize(
        oversized.join_to(buckets, ["bucket"], "left_anti").union(rebucketed)
    )


def match_normalized_addresses(
    addresses: DataFrame, size_limits: tuple[int, int] = BUCKET_SIZE_LIMITS
) -> DataFrame:
    """Return the matching pairs ``first`` < ``second`` among the distinct normalized addresses in ``form``."""
    buckets = materialize(
        addresses.select(xxhash64(_extract_digits("form")).alias("bucket"), "form")
    )
    for limit, finer_keys in zip(
        size_limits,
        (_letter_class_blocking_keys(), _deletion_blocking_keys()),
        strict=True,
    ):
        split = _split_oversized_buckets(buckets, limit, finer_keys)
        if split is None:
            break
        buckets = split
    is_fuzzy_match = levenshtein("first", "second", MAX_EDITS) > 0
    return find_bucket_pairs(buckets).where(
        is_fuzzy_match & (_extract_digits("first") == _extract_digits("second"))
    )


def duplicate_listing_clusters(businesses: DataFrame) -> DataFrame:
    """Cluster businesses by connected components of matching addresses, omitting those without a match."""
    addresses = (
        drop_null_business_ids(businesses)
        .groupBy("business_id")
        .agg(normalize_address(F.max("full_address")).alias("form"))
        .where(col("form").rlike("[0-9]"))
        .transform(materialize)
    )
    components = connected_components(
        match_normalized_addresses(addresses.select("form").distinct())
    )
    clustered = lookup_join(
        addresses, components.toDF("form", "component"), ["form"], "left"
    ).select("business_id", coalesce("component", "form").alias("component"))
    clusters = (
        clustered.groupBy("component")
        .agg(F.min("business_id").alias("cluster_id"), count("*").alias("cluster_size"))
        .where(col("cluster_size") > 1)
    )
    return lookup_join(clustered, clusters, ["component"], costly=True).drop(
        "component"
    )


def pooled_cluster_ratings(clusters: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the pooled rating and canonical id of each cluster of duplicate listings.

    The id with the most valid ratings is canonical, so the fewest need reassigning. Ties go to the smaller id.
    """
    members = clusters.join(rating_totals(reviews), "business_id", "left").fillna(
        {"n": 0}
    )
    return members.groupBy("cluster_id", "cluster_size").agg(
        min_by("business_id", struct(-col("n"), "business_id")).alias("keep_id"),
        F.sum("n").alias("n_reviews"),
        try_divide(F.sum("total"), F.sum("n")).alias("avg_rating"),
    )
