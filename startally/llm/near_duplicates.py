"""Groups near-duplicate documents using MinHash LSH, an odd sketch prefilter, and exact Jaccard verification.

Pairs within a bucket are never enumerated. Groups are built in three steps, each on far fewer rows than the last:

1. Deduplicate documents with identical shingle sets.
2. Compare each document with one centre from its buckets (``home``) and, on a match, assign it to that centre's
   cluster (``clan``). For any number of copies of one original, this takes one comparison per document.
3. In buckets that still span several clusters, documents outside the top-ranked cluster probe the other ``home``
   groups one bounded block at a time, stopping at the first match per cluster. This finds the remaining edges needed.

One duplicate group may be a third of the corpus, so joins on set, bucket, centre, cluster or group salt their hot keys.
Spark's built-in skew handling does not split a join when one side is already grouped or partitioned by the join key.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from startally.llm.corpus import (
    map_chunks,
    deduplicate_by_id,
    select_text_bytes,
    exclude_doc_ids,
)
from startally.llm.minhash import (
    SHINGLE_SETS_SCHEMA,
    SKETCHES_SCHEMA,
    SimilarityConfig,
    sketch_distance,
)
from startally.operators.components import connected_components
from startally.operators.skew import find_hot_keys, salted_join
from startally.session import shuffle_partitions
from startally.sources.scratch import materialize, materialize_as_table

BLOCK_SHINGLES = 20_000
LARGE_BUCKET_THRESHOLD = 16

_OVERHEAD_SHINGLES = 100
_PROBES_PER_TASK = 100


def _skew_aware_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Detect hot keys in materialized ``rows``, then run a salted join against a lookup table with one row per key."""
    return salted_join(rows, lookup, keys, find_hot_keys(rows, keys))


def _find_shared_buckets(
    distinct_sketches: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return (``bucket``, ``doc_id``, ``n_members``) for multi-document buckets, along with the hot bucket keys."""
    members = distinct_sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .where(col("n_members") > 1)
    )
    hot_buckets = find_hot_keys(shared_buckets, ["bucket"], weight="n_members")
    return (
        materialize_as_table(
            salted_join(members, shared_buckets, ["bucket"], hot_buckets)
        ),
        hot_buckets,
    )


def _build_candidates(
    texts: DataFrame,
    distinct_sketches: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the documents that share a bucket, with their ``sketch``, full ``shingles`` and ``centrality``.

    Centrality is the number of other members summed over a document's buckets. It is highest for an original.
    """
    centrality = members.groupBy("doc_id").agg(
        F.sum(col("n_members") - 1).alias("centrality")
    )
    candidate_texts = texts.join(
        centrality.join(distinct_sketches.select("doc_id", "sketch"), "doc_id"),
        "doc_id",
    )
    return map_chunks(
        candidate_texts,
        lambda chunk: {
            **similarity.sets(chunk),
            "sketch": chunk["sketch"],
            "centrality": chunk["centrality"],
        },
        f"{SHINGLE_SETS_SCHEMA}, sketch array<long>, centrality long",
    )


def _assign_clusters(
    members: DataFrame,
    hot_buckets: DataFrame | None,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Assign each candidate its best centre (``home``), which is also its cluster id (``clan``) if the two match.

    An unmatched document forms its own cluster. If no centre passes the sketch filter, it is also its own ``home``.
    """
    centre_struct = struct(
        "centrality", bitwise_not("doc_id").alias("tie_break"), "doc_id", "sketch"
    )
    member_sketches = members.join(
        candidates.select("doc_id", "centrality", "sketch"), "doc_id"
    )
    centres = member_sketches.groupBy("bucket").agg(
        F.max(centre_struct).alias("centre")
    )
    distance = sketch_distance(col("sketch"), col("centre.sketch"))
    centre_priority = struct(
        -greatest(distance, lit(similarity.likely_distance)),
        "centre.centrality",
        "centre.doc_id",
    )
    best_centres = materialize(
        salted_join(member_sketches, centres, ["bucket"], hot_buckets)
        .where(
            (col("doc_id") != col("centre.doc_id"))
            & (distance <= similarity.max_distance)
        )
        .groupBy("doc_id")
        .agg(F.max(centre_priority)["doc_id"].alias("centre"))
    )
    centre_sets = candidates.select(
        col("doc_id").alias("centre"), col("shingles").alias("centre_shingles")
    )
    matches_centre = col("centre").isNotNull() & similarity.holds(
        col("shingles"), col("centre_shingles")
    )
    return candidates.join(
        _skew_aware_join(best_centres, centre_sets, "centre"), "doc_id", "left"
    ).select(
        "doc_id",
        "sketch",
        size("shingles").alias("n_shingles"),
        coalesce("centre", "doc_id").alias("home"),
        when(matches_centre, col("centre")).otherwise(col("doc_id")).alias("clan"),
    )


def _assign_blocks(
    clusters: DataFrame, hot_clusters: DataFrame | None, block_shingles: int
) -> DataFrame:
    """Split each ``home`` group into blocks of about ``block_shingles`` shingles and ``rank`` clusters by size.

    Documents only probe clusters ranked higher than their own.
    """
    total_weight = F.sum(col("n_shingles") + _OVERHEAD_SHINGLES)
    block_counts = clusters.groupBy("home").agg(
        ceil(total_weight / block_shingles).alias("n_blocks")
    )
    ranks = clusters.groupBy("clan").agg(
        struct(count("*").alias("size"), "clan").alias("rank")
    )
    ranked = salted_join(
        _skew_aware_join(clusters, block_counts, "home"), ranks, ["clan"], hot_clusters
    )
    return ranked.withColumn("block", pmod(xxhash64("doc_id"), "n_blocks"))


def _select_multi_cluster_members(
    members: DataFrame, hot_buckets: DataFrame | None
) -> DataFrame:
    """Return the members of buckets that span multiple clusters, with per-bucket statistics.

    Adds the top-ranked cluster (``leader``), the number of members outside it (``n_outsiders``) and the minimum
    shingle count (``least_shingles``).
    """
    cluster_stats = members.groupBy("bucket", "rank").agg(
        count("*").alias("n"), F.min("n_shingles").alias("least")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.max("rank")["clan"].alias("leader"),
        (F.sum("n") - max_by("n", "rank")).alias("n_outsiders"),
        F.min("least").alias("least_shingles"),
    )
    return salted_join(
        members, bucket_stats.where(col("n_outsiders") > 0), ["bucket"], hot_buckets
    )


def _extract_residual_shingles(
    large_bucket_members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return (``doc_id``, ``shingle``) for each document's shingles that are absent from its reference document.

    The reference is the ``leader`` of the document's bucket with the highest ``n_outsiders``. Its shingles are
    emitted with a null ``doc_id``, so shared content appears once per reference instead of once per document.
    """
    reference_id = F.max(struct("n_outsiders", "leader"))["leader"]
    doc_references = materialize(
        large_bucket_members.groupBy("doc_id").agg(reference_id.alias("model"))
    )
    shingle_sets = candidates.select("doc_id", "shingles")
    reference_sets = shingle_sets.toDF("model", "common").join(
        doc_references.select("model").distinct(), "model"
    )
    residuals = shingle_sets.join(
        _skew_aware_join(doc_references, reference_sets, "model"), "doc_id"
    ).select("doc_id", array_except("shingles", "common").alias("shingles"))
    combined = residuals.unionByName(
        reference_sets.select(col("common").alias("shingles")), allowMissingColumns=True
    )
    return combined.select("doc_id", explode("shingles").alias("shingle"))


def _prune_large_buckets(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove documents from large buckets when they cannot match any other member.

    Boilerplate fills buckets with otherwise unrelated documents. Shingles found in no reference document and no
    other large-bucket member cannot be shared, which gives an upper bound on similarity without pairwise comparisons.
    """
    is_large_bucket = col("n_outsiders") > LARGE_BUCKET_THRESHOLD
    unique_counts = (
        _extract_residual_shingles(members.where(is_large_bucket), candidates)
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_holders"))
        .where((col("n_holders") == 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )
    max_overlap = col("n_shingles") - coalesce("n_private", lit(0))
    can_match = similarity.is_reached(
        max_overlap, col("n_shingles"), greatest(max_overlap, "least_shingles")
    )
    return (
        members.join(unique_counts, "doc_id", "left")
        .where(~is_large_bucket | can_match)
        .drop("n_private")
    )


def _probe_salt_columns(probe_count_col: str) -> tuple[Column, Column]:
    """Return a probe-side salt that limits probes per join key, and an exploded salt that replicates the target side."""
    n_salts = ceil(col(probe_count_col) / _PROBES_PER_TASK)
    return pmod(F.hash("doc_id"), n_salts), explode(sequence(lit(0), n_salts - 1))


def plan_visits(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the blocks each document should probe, as (``doc_id``, ``rank``, ``home``, ``block``).

    A block is probed if its members in a shared bucket include a close sketch and a higher-ranked cluster. A ``home``
    group with most of its blocks in the bucket is probed in full, to avoid listing it block by block in every band.
    """
    group_keys = ["bucket", "n_outsiders", "home", "n_blocks"]
    block_aggs = F.max("rank").alias("top"), collect_list("sketch").alias("hosts")
    blocks = members.groupBy(*group_keys, "block").agg(*block_aggs)
    full_scans = (
        blocks.groupBy(*group_keys)
        .agg(F.max("top").alias("top"), count("*").alias("n_present"))
        .where(2 * col("n_present") > col("n_blocks") + 1)
    )
    probe_salt, target_salts = _probe_salt_columns("n_outsiders")
    targets = blocks.join(full_scans, ["bucket", "home"], "left_anti").unionByName(
        full_scans, allowMissingColumns=True
    )
    probe_docs = members.where(col("clan") != col("leader"))
    is_full_scan = col("block").isNull()
    is_close = exists(
        "hosts", lambda sketch: similarity.is_plausible(col("sketch"), sketch)
    )
    block_ids = when(is_full_scan, sequence(lit(0), col("n_blocks") - 1)).otherwise(
        array("block")
    )
    return (
        probe_docs.select(
            "bucket", "doc_id", "sketch", "rank", probe_salt.alias("party")
        )
        .join(targets.withColumn("party", target_salts), ["bucket", "party"])
        .where((col("rank") < col("top")) & (is_full_scan | is_close))
        .select("doc_id", "rank", "home", "n_blocks", "block")
        .repartition("doc_id")
        .distinct()
        .select("doc_id", "rank", "home", explode(block_ids).alias("block"))
        .distinct()
    )


def _find_cluster_edges(
    visits: DataFrame,
    blocks: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Run the probes in ``visits`` and return the edges between clusters, verified on full shingle sets."""
    block_keys = ["home", "block"]
    shingle_sets = candidates.select("doc_id", "sketch", "shingles")
    probe_counts = visits.groupBy(*block_keys).agg(count("*").alias("n_visitors"))
    probe_salt, target_salts = _probe_salt_columns("n_visitors")
    targets = (
        blocks.select("doc_id", "rank", *block_keys)
        .join(probe_counts, block_keys)
        .join(shingle_sets, "doc_id")
        .repartition(*block_keys)
        .groupBy(*block_keys, "n_visitors", "rank")
        .agg(collect_list(struct("sketch", "shingles")).alias("members"))
        .groupBy(*block_keys, "n_visitors")
        .agg(collect_list(struct("rank", "members")).alias("clans"))
        .select(*block_keys, "clans", target_salts.alias("party"))
    )

    def is_near_duplicate(target: Column) -> Column:
        is_close = similarity.is_plausible(col("sketch"), target["sketch"])
        return is_close & similarity.holds(col("shingles"), target["shingles"])

    matched_clusters = F.filter(
        "clans",
        lambda cluster: (col("rank") < cluster["rank"])
        & exists(cluster["members"], is_near_duplicate),
    )
    return (
        _skew_aware_join(visits, probe_counts, *block_keys)
        .join(shingle_sets, "doc_id")
        .withColumn("party", probe_salt)
        .join(targets, [*block_keys, "party"])
        .select("rank.clan", explode(matched_clusters["rank"]["clan"]))
    )


def _assign_duplicate_groups(
    members: DataFrame,
    hot_buckets: DataFrame | None,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return (``doc_id``, ``group``) for all candidates, where ``group`` is the id of an arbitrary member."""
    clusters = materialize_as_table(
        _assign_clusters(members, hot_buckets, candidates, similarity)
    )
    hot_clusters = find_hot_keys(clusters, ["clan"])
    blocks = materialize_as_table(
        _assign_blocks(clusters, hot_clusters, block_shingles)
    )
    multi_cluster_members = materialize_as_table(
        _select_multi_cluster_members(
            members.drop("n_members").join(blocks, "doc_id"), hot_buckets
        )
    )
    remaining_members = materialize_as_table(
        _prune_large_buckets(multi_cluster_members, candidates, similarity)
    )
    probes = materialize_as_table(plan_visits(remaining_members, similarity))

    # If a centre was itself assigned to another cluster, add an edge between that cluster and the centre's own.
    centres = blocks.select(col("clan").alias("doc_id")).distinct()
    centre_edges = (
        blocks.where(col("doc_id") != col("clan"))
        .join(centres, "doc_id")
        .select("doc_id", "clan")
    )
    edges = (
        _find_cluster_edges(probes, blocks, candidates, similarity)
        .union(centre_edges)
        .toDF("first", "second")
        .distinct()
    )
    components = connected_components(edges).toDF("clan", "component")
    doc_components = salted_join(
        blocks.select("doc_id", "clan"), components, ["clan"], hot_clusters, "left"
    )
    return doc_components.select("doc_id", coalesce("component", "clan").alias("group"))


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicate documents into connected components, each identified by its minimum document id.

    Words are split on ASCII whitespace, with A-Z lowercased. Every edge is verified on full shingle sets. The false
    negative rate is about 1 in 100,000 at the threshold and far lower for more similar pairs. Returns one row per
    document: ``doc_id``, ``n_shingles``, ``component_id``, and ``kept``, which is true for each group's minimum id.

    Null, empty or blank texts have no shingles and never match, and long texts are not truncated. Rows are
    deduplicated by id, keeping the maximum text, and rows with a null id are dropped. Empty input returns an empty
    DataFrame.
    """
    texts = select_text_bytes(deduplicate_by_id(docs.select("doc_id", "text")))
    sketches = materialize(map_chunks(texts, similarity.sketches, SKETCHES_SCHEMA))
    digest_keys = ["set_high", "set_low"]
    # The empty set gets a null representative, so documents without shingles are not grouped together.
    representative_id = F.min(when(col("n_shingles") > 0, col("doc_id")))
    representatives = materialize_as_table(
        sketches.groupBy(*digest_keys).agg(
            representative_id.alias("first"), count("*").alias("n_copies")
        )
    )
    distinct_sketches = sketches.join(
        representatives.select(col("first").alias("doc_id")), "doc_id"
    )

    members, hot_buckets = _find_shared_buckets(distinct_sketches)
    candidates = materialize(
        _build_candidates(texts, distinct_sketches, members, similarity)
    )
    # Full shingle sets dominate the joins on doc_id, so partition them once. The checkpoint backs the cache.
    cached_candidates = candidates.repartition(
        shuffle_partitions(docs.sparkSession), "doc_id"
    ).persist(StorageLevel.DISK_ONLY)
    try:
        groups = materialize_as_table(
            _assign_duplicate_groups(
                members, hot_buckets, cached_candidates, similarity, block_shingles
            )
        )
    finally:
        cached_candidates.unpersist()

    group_min_ids = groups.groupBy("group").agg(F.min("doc_id").alias("smallest"))
    labelled_groups = _skew_aware_join(
        groups.toDF("first", "group"), group_min_ids, "group"
    )
    groups_by_digest = representatives.join(labelled_groups, "first", "left")
    hot_digests = find_hot_keys(representatives, digest_keys, weight="n_copies")
    component_id = coalesce("smallest", "first", "doc_id")
    return salted_join(
        sketches.select("doc_id", "n_shingles", *digest_keys),
        groups_by_digest,
        digest_keys,
        hot_digests,
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``group_near_duplicates``, one row per id, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_doc_ids(
        docs, group_near_duplicates(docs, similarity).where(~col("kept"))
    )
