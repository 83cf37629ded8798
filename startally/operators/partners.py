"""Top-k co-occurrence: for each item, the partner items that it shares the most groups with.

The full set of pairs is never shuffled. Each item is assigned to one partition, and a group's member list is sent to
every partition that holds one of its members. Pairs are then counted and pruned to the top k in the same stage. The
largest groups are not expanded into pairs: membership is encoded as a bitmask, and shared groups are a bit count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from startally.operators.joins import lookup_join
from startally.operators.pairs import (
    BLOCK_SIZE,
    encode_largest_groups_as_bitmasks,
    find_large_groups,
    mask_bits,
)
from startally.operators.ranking import top_k, top_k_per_group
from startally.operators.skew import SALT_COL, find_hot_keys, salt_facts
from startally.session import shuffle_partitions
from startally.sources.scratch import materialize

# Number of candidates with the most set bits that are probed to compute each mask's pruning threshold.
_MAX_PROBE_MASKS = 1_000

_PARTNER_ALIASES = {"item": "partner", "mask": "partner_mask"}


def _build_whole_group_blocks(members: DataFrame) -> DataFrame:
    """Build one block per ``group`` and ``task``: its queries (``askers``) and all the group's candidates (``offers``).

    Singleton groups are dropped. No shuffle is needed if the input is already partitioned by group.
    """
    return (
        members.groupBy("group", "task")
        .agg(
            collect_list("asker").alias("askers"), collect_list("offer").alias("offers")
        )
        .withColumn(
            "offers", flatten(collect_list("offers").over(Window.partitionBy("group")))
        )
        .where(size("offers") > 1)
    )


def _build_chunked_blocks(
    queries: DataFrame, candidates: DataFrame, tile_side: int
) -> DataFrame:
    """Build blocks that pair (``group``, ``task``, ``asker``) queries with their (``group``, ``offer``) candidates.

    Groups can be any size: the ``askers`` and ``offers`` arrays are limited to about ``tile_side`` entries.
    """
    n_partitions = shuffle_partitions(queries.sparkSession)
    group_sizes = find_large_groups(
        queries.select("group").union(candidates.select("group")), 2 * tile_side
    )
    n_chunks = coalesce(ceil(col("size") / (2 * tile_side)), lit(1))
    candidate_chunks = (
        group_sizes.join_to(candidates, ["group"], "left")
        .groupBy("group", pmod(xxhash64("offer"), n_chunks).alias("chunk"))
        .agg(collect_list("offer").alias("offers"))
    )
    query_chunks = (
        group_sizes.join_to(queries, ["group"], "left")
        .groupBy(
            "group",
            "size",
            "task",
            pmod(xxhash64("asker"), ceil(n_chunks / n_partitions)),
        )
        .agg(collect_list("asker").alias("askers"))
        .select(
            "group",
            "task",
            "askers",
            explode(sequence(lit(0), n_chunks - 1)).alias("chunk"),
        )
    )
    return query_chunks.join(candidate_chunks, ["group", "chunk"]).drop("chunk")


def _explode_block_pairs(blocks: DataFrame) -> DataFrame:
    """Explode each block into the cross product of its ``askers`` and ``offers``, within its ``task`` partition.

    The lists are shuffled as one flat array per field, which takes about half the bytes of an array of structs.
    """
    query_fields, candidate_fields = (
        blocks.schema[side].dataType.elementType.names for side in ("askers", "offers")
    )
    return (
        blocks.select(
            "task",
            "group",
            *(f"askers.{name}" for name in query_fields),
            *(f"offers.{name}" for name in candidate_fields),
        )
        .repartitionById(shuffle_partitions(blocks.sparkSession), "task")
        .select("task", "group", inline(arrays_zip(*query_fields)), *candidate_fields)
        .select("task", "group", *query_fields, inline(arrays_zip(*candidate_fields)))
    )


def _task_id(df: DataFrame, *keys: str) -> Column:
    return pmod(F.hash(*keys), lit(shuffle_partitions(df.sparkSession))).alias("task")


def _count_shared_bits() -> Column:
    return bit_count(col("mask").bitwiseAND(col("partner_mask")))


def _build_queries_and_candidates(
    members: DataFrame, hot_keys: DataFrame | None
) -> DataFrame:
    """Assign each member a ``task`` and build its query (``asker``) and candidate (``offer``), with its mask if any."""
    salted = (
        members.withColumn(SALT_COL, lit(0))
        if hot_keys is None
        else salt_facts(members, hot_keys, ["item"])
    )
    fields = [name for name in _PARTNER_ALIASES if name in members.columns]
    candidate = struct(*(col(name).alias(_PARTNER_ALIASES[name]) for name in fields))
    return salted.select(
        "group",
        _task_id(members, "item", SALT_COL),
        struct(*fields).alias("asker"),
        candidate.alias("offer"),
    )


def _top_partners_by_regular_groups(
    small_df: DataFrame, large_df: DataFrame | None, k: int, tile_side: int
) -> DataFrame:
    """Return each item's top k partners among those that it shares a regular (non-bitmask) group with.

    A single shuffle deduplicates and collects the members of small groups (``small_df``). The members of large groups
    (``large_df``) must already be distinct. A hot item is salted across several partitions, so its partial counts are
    all returned without pruning.
    """
    hot_keys = find_hot_keys(
        small_df if large_df is None else small_df.unionByName(large_df), ["item"]
    )
    deduplicated = small_df.repartition(
        shuffle_partitions(small_df.sparkSession), "group"
    ).distinct()
    blocks = _build_whole_group_blocks(
        _build_queries_and_candidates(deduplicated, hot_keys)
    )
    if large_df is not None:
        members = _build_queries_and_candidates(large_df, hot_keys)
        blocks = blocks.unionByName(_build_chunked_blocks(members, members, tile_side))
    pairs = _explode_block_pairs(blocks).where(col("item") != col("partner"))
    if "mask" not in pairs.columns:
        pairs = pairs.withColumns({"mask": lit(0), "partner_mask": lit(0)})
    counts = pairs.groupBy(
        "task", "item", "partner", _count_shared_bits().alias("n_giant")
    ).count()
    if hot_keys is None:
        counts = counts.withColumn("is_split", lit(False))
    else:
        counts = counts.join(
            broadcast(hot_keys.select("item", lit(True).alias("is_split"))),
            "item",
            "left",
        )
    rank_window = Window.partitionBy("task", "item").orderBy(
        desc(col("n_ordinary") + col("n_giant")), "partner"
    )
    return (
        counts.withColumnRenamed("count", "n_ordinary")
        .where(col("is_split") | (col("n_ordinary") + col("n_giant") >= 2))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("is_split") | (col("rank") <= k))
        .select("item", "partner", "n_giant", "n_ordinary")
    )


def _with_pruning_threshold(
    masks: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Add ``bar`` to each mask: a lower bound, at least 2, on the shared group count of its top k partners."""
    probes = top_k(
        candidates, [desc(bit_count("partner_mask")), "partner"], _MAX_PROBE_MASKS
    )
    probe_masks = probes.select(collect_list("partner_mask")).scalar()
    counts = sort_array(
        transform("pace", lambda probe: bit_count(col("mask").bitwiseAND(probe))),
        asc=False,
    )
    return masks.withColumn("pace", probe_masks).select(
        "mask", greatest(get(counts, k), lit(2)).alias("bar")
    )


def _top_partners_by_bitmask_groups(
    masks: DataFrame, k: int, tile_side: int
) -> DataFrame:
    """Return each item's top k partners, counting only bitmask groups.

    Items with the same mask are interchangeable, so the search runs per distinct mask, and only a mask's k + 1 smallest
    items are candidates: one may be the query item itself. A partner that meets the pruning threshold must share a bit
    outside the mask's highest ``bar - 1`` set bits, so its largest groups can be skipped (prefix filtering).
    """
    items = masks.where(bit_count("mask") >= 2)
    partners = items.toDF("partner", "partner_mask")
    candidates = materialize(
        top_k_per_group(partners, ["partner_mask"], ["partner"], k + 1)
    )
    prefix_bits = F.slice(mask_bits("mask"), 1, bit_count("mask") - col("bar") + 1)
    queries = materialize(
        _with_pruning_threshold(items.select("mask").distinct(), candidates, k)
    ).select(
        explode(prefix_bits).alias("group"),
        _task_id(masks, "mask"),
        struct("mask", "bar").alias("asker"),
    )
    candidates_by_bit = candidates.select(
        explode(mask_bits("partner_mask")).alias("group"),
        struct("partner", "partner_mask").alias("offer"),
    )
    is_lowest_common_bit = (
        col("mask").bitwiseAND(col("partner_mask")).bitwiseAND(col("group") - 1) == 0
    )
    rank_window = Window.partitionBy("task", "mask").orderBy(desc("n_giant"), "partner")
    top_partners = (
        _explode_block_pairs(
            _build_chunked_blocks(queries, candidates_by_bit, tile_side)
        )
        .where(is_lowest_common_bit & (_count_shared_bits() >= col("bar")))
        .select("task", "mask", "partner", _count_shared_bits().alias("n_giant"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= k + 1)
    )
    return (
        lookup_join(items, top_partners.select("mask", "partner", "n_giant"), ["mask"])
        .where(col("item") != col("partner"))
        .select("item", "partner", "n_giant", lit(0).alias("n_ordinary"))
    )


def top_k_partners(
    memberships: DataFrame, k: int, tile_side: int = BLOCK_SIZE
) -> DataFrame:
    """Given (group, item) rows, return the k ``partner`` items that each ``item`` shares the most groups with.

    Partners need an ``n_shared`` of at least 2, and ties go to the smaller ``partner``. Counts are exact for any group
    size. The input may contain duplicates and is read several times; materialize it if it is expensive to compute.
    """
    members = memberships.toDF("group", "item").where(col("group").isNotNull())
    large_groups = find_large_groups(members, tile_side)
    if large_groups.n_rows:
        small_df = large_groups.join_to(members, ["group"], "left_anti")
        deduplicated = materialize(
            large_groups.join_to(members, ["group"], "left_semi").distinct()
        )
        # Recompute group sizes so that a group inflated by duplicates does not use up one of the limited mask bits.
        large_df, masks = encode_largest_groups_as_bitmasks(
            deduplicated, find_large_groups(deduplicated, tile_side)
        )
        small_df, large_df = (
            materialize(masks.join_to(df, ["item"], "left").fillna({"mask": 0}))
            for df in (small_df, large_df)
        )
        bitmask_partners = _top_partners_by_bitmask_groups(masks.table, k, tile_side)
        candidates = _top_partners_by_regular_groups(
            small_df, large_df, k, tile_side
        ).union(bitmask_partners)
    else:
        candidates = _top_partners_by_regular_groups(members, None, k, tile_side)
    counts = candidates.groupBy("item", "partner").agg(
        (F.sum("n_ordinary") + F.max("n_giant")).alias("n_shared")
    )
    return top_k_per_group(
        counts.where(col("n_shared") >= 2), ["item"], [desc("n_shared"), "partner"], k
    )
