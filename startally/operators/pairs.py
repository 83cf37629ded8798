"""Exact co-occurrence counts: how many groups two items share.

The counts are a sparse matrix product. It is computed in blocks of bounded size, so no task holds a
whole large group or all of its pairs, and the largest groups are not expanded into pairs at all.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from startally.operators.joins import Lookup, lookup_join
from startally.operators.ranking import top_k
from startally.session import shuffle_partitions
from startally.sources.scratch import materialize

BLOCK_SIZE = 1_000

# One group per bit of a 64-bit mask, excluding the sign bit.
MAX_BITMASK_GROUPS = 63


def find_large_groups(members: DataFrame, size_threshold: int) -> Lookup:
    """Return each ``group`` with more than ``size_threshold`` members, and its ``size``."""
    return Lookup.of(
        members.groupBy("group")
        .agg(count("*").alias("size"))
        .where(col("size") > size_threshold)
    )


def _count_pairs_per_block(
    members: DataFrame, large_groups: Lookup, tile_side: int
) -> DataFrame:
    """Return each block's partial pair counts as (``first``, ``second``, ``copies``) rows.

    A large group is hashed into chunks of about ``tile_side`` items; a block pairs a chunk with itself or
    with another chunk of the same group. Identical chunks, common among small groups, are expanded only once.
    """
    if large_groups.n_rows:
        n_chunks = ceil(col("size") / tile_side)
        chunked = large_groups.join_to(members, ["group"], "left").withColumn(
            "chunk", pmod(F.hash("item"), n_chunks)
        )
    else:
        chunked = members.withColumn("chunk", lit(None).cast("long"))
    chunks = chunked.groupBy("group", "chunk").agg(
        sort_array(collect_list("item")).alias("items")
    )

    # Repartition with a fixed partition count, because these rows are few but expensive to explode.
    n_partitions = shuffle_partitions(members.sparkSession)
    pairs = (
        chunks.where(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("copies"))
        .repartition(n_partitions, "items", "copies")
        .select("items", "copies", posexplode("items").alias("index", "first"))
        .select(
            "first",
            explode(F.slice("items", col("index") + 2, size("items"))).alias("second"),
            "copies",
        )
    )
    if large_groups.n_rows:
        large_group_chunks = chunks.where(col("chunk").isNotNull())
        cross_chunk_pairs = (
            large_group_chunks.where(col("chunk") > 0)
            .withColumn("other_chunk", explode(sequence(lit(0), col("chunk") - 1)))
            .repartition(n_partitions, "group", "other_chunk")
            .join(
                large_group_chunks.toDF("group", "other_chunk", "other_items"),
                ["group", "other_chunk"],
            )
            .select(explode("items").alias("item"), "other_items")
            .select("item", explode("other_items").alias("other"))
            .select(least("item", "other"), greatest("item", "other"), lit(1))
        )
        pairs = pairs.union(cross_chunk_pairs)
    return pairs


def _sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("first", "second").agg(
        F.sum("copies").alias("n_shared")
    )


def pair_counts(memberships: DataFrame, tile_side: int = BLOCK_SIZE) -> DataFrame:
    """Given distinct (group, item) rows, count the groups shared (``n_shared``) by each pair ``first`` < ``second``.

    The input is read twice; materialize it if it is expensive to compute.
    """
    members = memberships.toDF("group", "item")
    return _sum_partial_counts(
        _count_pairs_per_block(
            members, find_large_groups(members, tile_side), tile_side
        )
    )


def find_bucket_pairs(buckets: DataFrame) -> DataFrame:
    """Given distinct (bucket, item) rows, return the pairs ``first`` < ``second`` that share at least one bucket.

    In a similarity search nearly every bucket is a singleton, so those are dropped before items are collected.
    """
    members = buckets.toDF("group", "item")
    colliding_members = find_large_groups(members, 1).join_to(
        members, ["group"], "left_semi"
    )
    return pair_counts(materialize(colliding_members)).drop("n_shared")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as (``item``, ``partner``), keeping its other columns."""
    directions = array(
        struct(col("first").alias("item"), col("second").alias("partner")),
        struct(col("second").alias("item"), col("first").alias("partner")),
    )
    return pairs.select(inline(directions), "*").drop("first", "second")


def encode_largest_groups_as_bitmasks(
    members: DataFrame, large_groups: Lookup
) -> tuple[DataFrame, Lookup]:
    """Encode membership in the largest groups as a ``mask`` per item; return the remaining members and the masks.

    A mask has one bit set for each encoded group that contains the item; larger groups get higher bits.
    """
    largest_first = [desc("size"), "group"]
    bit_index = MAX_BITMASK_GROUPS - row_number().over(Window.orderBy(*largest_first))
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
    group_bits = broadcast(
        top_k(large_groups.table, largest_first, MAX_BITMASK_GROUPS).select(
            "group", bit.alias("bit")
        )
    )
    masks = Lookup.of(
        members.join(group_bits, "group")
        .groupBy("item")
        .agg(bit_or("bit").alias("mask"))
    )
    return members.join(group_bits, "group", "left_anti"), masks


def mask_bits(mask_col: str) -> Column:
    """Return an array of the values of a mask's set bits, lowest first."""
    return F.filter(
        lit([1 << bit for bit in range(MAX_BITMASK_GROUPS)]),
        lambda bit: bit.bitwiseAND(col(mask_col)) != 0,
    )


def _find_bitmask_pairs(masks: DataFrame) -> DataFrame:
    """Return the pairs that share two or more bitmask groups. Matching runs once per distinct mask, not per item."""
    items = masks.where(bit_count("mask") >= 2)
    by_bit = materialize(
        items.select("mask").distinct().withColumn("bit", explode(mask_bits("mask")))
    )
    common_bits = col("mask").bitwiseAND(col("partner_mask"))
    is_lowest_common_bit = common_bits.bitwiseAND(-common_bits) == col("bit")
    repartitioned = by_bit.repartition(shuffle_partitions(masks.sparkSession), "mask")
    matched = lookup_join(
        repartitioned, by_bit.toDF("partner_mask", "bit"), ["bit"]
    ).where(is_lowest_common_bit & (bit_count(common_bits) >= 2))
    partners = lookup_join(
        matched, items.toDF("second", "partner_mask"), ["partner_mask"], costly=True
    )
    pairs = lookup_join(
        items.toDF("first", "mask"), partners.select("mask", "second"), ["mask"]
    )
    return pairs.where(col("first") < col("second")).select("first", "second")


def repeated_pairs(memberships: DataFrame, tile_side: int = BLOCK_SIZE) -> DataFrame:
    """Return the rows of ``pair_counts`` with at least two shared groups.

    Sharing a single bitmask group is not enough to qualify, so those groups are never fully expanded into pairs.
    """
    members = memberships.toDF("group", "item")
    large_groups = find_large_groups(members, tile_side)
    if not large_groups.n_rows:
        return _sum_partial_counts(
            _count_pairs_per_block(members, large_groups, tile_side)
        ).where(col("n_shared") >= 2)

    regular_members, masks = encode_largest_groups_as_bitmasks(members, large_groups)
    bitmask_pairs = _find_bitmask_pairs(masks.table).withColumn("copies", lit(0))
    candidates = _sum_partial_counts(
        _count_pairs_per_block(regular_members, large_groups, tile_side).union(
            bitmask_pairs
        )
    )
    for side in ("first", "second"):
        candidates = masks.renamed(side, f"{side}_mask").join_to(
            candidates, [side], "left", costly=True
        )
    n_shared_bits = coalesce(
        bit_count(col("first_mask").bitwiseAND(col("second_mask"))), lit(0)
    )
    counts = candidates.select(
        "first", "second", (col("n_shared") + n_shared_bits).alias("n_shared")
    )
    return counts.where(col("n_shared") >= 2)
