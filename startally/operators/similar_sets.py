"""All-pairs Jaccard similarity join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Each set is sorted by ascending element frequency. Two similar sets must share an element in their prefixes,
so only the prefixes are joined, and very frequent elements rarely generate candidate pairs.
A bitmap filter prunes most false positives within that join (Sandes, Teodoro and Melo, 2020).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from startally.operators.joins import Lookup, lookup_join
from startally.operators.scans import MergeableAggregate, SortedGroups, row_count
from startally.operators.skew import find_hot_keys, with_group_aggregates
from startally.session import hot_key_rows
from startally.sources.scratch import materialize

CHUNK_ELEMENTS = 1_000

# Rounding must never make a filter drop a pair that lies exactly on the threshold.
_TOLERANCE_FACTOR = 1 - 1e-12


def _filter_by_set_size(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return the distinct (``owner``, ``element``, ``size``) rows of sets with at least ``min_size`` elements."""
    members = memberships.toDF("owner", "element").where(col("owner").isNotNull())
    hot_keys = find_hot_keys(members, ["owner"])
    # Without hot keys, deduplication and counting can share one shuffle.
    deduplicated = (
        members.repartition("owner").distinct()
        if hot_keys is None
        else materialize(members.distinct())
    )
    return with_group_aggregates(
        deduplicated, ["owner"], hot_keys, {"size": count("*")}
    ).where(col("size") >= min_size)


def _assign_canonical_sets(members: DataFrame) -> DataFrame:
    """Return each ``owner`` with its ``size`` and canonical ``set`` id, the smallest owner among identical sets."""
    digest = struct(
        count("*"), *(bit_xor(xxhash64(lit(seed), "element")) for seed in (1, 2))
    )
    owners = materialize(
        members.groupBy("owner").agg(count("*").alias("size"), digest.alias("digest"))
    )
    return with_group_aggregates(
        owners, ["digest"], find_hot_keys(owners, ["digest"]), {"set": F.min("owner")}
    ).drop("digest")


def _rank_shared_elements(sets: DataFrame) -> DataFrame:
    """Return the hashes of elements in multiple sets, each with its frequency rank ``left`` and its set's ``bitmap``.

    Every element flips one bit, so the Hamming distance of two bitmaps is a lower bound on the number of differing
    elements. Hash collisions can only overestimate similarity, so they cause no false negatives.
    """
    hashed = sets.withColumn("element", xxhash64("element"))
    with_frequency = with_group_aggregates(
        hashed,
        ["element"],
        find_hot_keys(hashed, ["element"]),
        {"n_holders": count("*")},
    )
    shared = with_frequency.where(col("n_holders") > 1)
    frequency_order = [desc("n_holders"), "element"]
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("element", lit(64)).cast("int")
    )
    if sets.where(col("size") > hot_key_rows(sets.sparkSession)).isEmpty():
        set_window = Window.partitionBy("set")
        frequency_rank = row_number().over(set_window.orderBy(*frequency_order))
        return shared.withColumns(
            {"left": frequency_rank, "bitmap": bit_xor(bit_mask).over(set_window)}
        )
    groups = SortedGroups.of(shared, ["set"], frequency_order)
    scanned = groups.scan(
        {"left": row_count()},
        {"bitmap": MergeableAggregate(bit_mask, bit_xor, lambda a, b: a.bitwiseXOR(b))},
    )
    return scanned.rows.withColumn("left", col("left") + 1)


def candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs from (``set``, ``size``, ``element``) rows, one row per qualifying prefix match.

    ``left`` counts a set's elements from this one onward, rarest first, which bounds the remaining overlap.
    """
    threshold *= _TOLERANCE_FACTOR
    ranked = _rank_shared_elements(sets).select(
        "element", "set", "size", "left", "bitmap"
    )
    prefixes = materialize(ranked.where(col("left") >= threshold * col("size")))
    # A shorter prefix is enough when a set is only compared with sets at least as large.
    index_prefixes = prefixes.where(
        col("left") >= 2 * threshold / (1 + threshold) * col("size")
    )
    min_overlap = threshold / (1 + threshold) * (col("size") + col("other_size"))
    is_larger = struct("size", "set") > struct(
        col("other_size").alias("size"), col("other").alias("set")
    )
    hamming_distance = bit_count(col("bitmap").bitwiseXOR(col("other_bitmap")))
    max_overlap = least(
        "left", "other_left", (col("size") + col("other_size") - hamming_distance) / 2
    )
    return (
        lookup_join(
            prefixes,
            index_prefixes.toDF(
                "element", "other", "other_size", "other_left", "other_bitmap"
            ),
            ["element"],
        )
        .where(is_larger & (max_overlap >= min_overlap))
        .select("set", "size", "other", "other_size")
    )


def _n_chunks() -> Column:
    return F.pow(2, ceil(log2(ceil(col("size") / CHUNK_ELEMENTS)))).cast("long")


def _compute_intersections(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Intersect the full sets of each pair as arrays, hash-partitioning large pairs into matching chunks."""
    pairs = materialize(candidates.distinct().withColumn("n_chunks", _n_chunks()))
    chunk_counts = pairs.select(
        explode(array("set", "other")).alias("set"), "n_chunks"
    ).distinct()
    chunks = materialize(
        lookup_join(sets, chunk_counts, ["set"])
        .groupBy(
            "set", "n_chunks", pmod(xxhash64("element"), "n_chunks").alias("chunk")
        )
        .agg(collect_list("element").alias("elements"))
    )
    return (
        pairs.withColumn("chunk", explode(sequence(lit(0), col("n_chunks") - 1)))
        .join(chunks, ["set", "n_chunks", "chunk"])
        .join(
            chunks.toDF("other", "n_chunks", "chunk", "other_elements"),
            ["other", "n_chunks", "chunk"],
        )
        .groupBy("set", "other", (col("size") + col("other_size")).alias("sizes"))
        .agg(
            F.sum(size(array_intersect("elements", "other_elements"))).alias("n_shared")
        )
        .select(
            "set",
            "other",
            "n_shared",
            (col("n_shared") / (col("sizes") - col("n_shared"))).alias("jaccard"),
        )
    )


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Find all owner pairs ``first`` < ``second`` in (owner, element) rows whose sets meet the Jaccard threshold.

    ``n_shared`` and ``jaccard`` are exact. Identical sets are searched once, and no large set is collected into one row.
    The input may contain duplicates. It is read twice, so materialize it if it is expensive to compute.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    members = materialize(_filter_by_set_size(memberships, min_size))
    owners = Lookup.of(_assign_canonical_sets(members).select("set", "owner", "size"))
    is_canonical = col("owner") == col("set")
    duplicate_owners = Lookup.of(owners.table.where(~is_canonical).select("owner"))
    sets = duplicate_owners.join_to(members, ["owner"], "left_anti").withColumnRenamed(
        "owner", "set"
    )
    sets = sets if duplicate_owners.fits_broadcast else materialize(sets)

    self_pairs = owners.table.where(~is_canonical).select(
        "set", col("set").alias("other"), "size", lit(1.0)
    )
    similar_pairs = _compute_intersections(
        candidate_pairs(sets, threshold), sets
    ).where(col("jaccard") >= threshold)
    pairs = owners.join_to(
        similar_pairs.union(self_pairs.distinct()), ["set"], costly=True
    ).drop("size")
    return (
        owners.renamed("other", "other_owner", "size")
        .join_to(pairs, ["other"], costly=True)
        .where((col("set") != col("other")) | (col("owner") < col("other_owner")))
        .select(
            least("owner", "other_owner").alias("first"),
            greatest("owner", "other_owner").alias("second"),
            "n_shared",
            "jaccard",
        )
    )
