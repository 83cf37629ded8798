"""A content-addressed archive of WARC records.

The ``payloads`` directory stores deduplicated payloads keyed by SHA-256. The ``headers`` directory stores each
record's exact header and payload digest; joining the two reconstructs the records. Payloads are bucketed by
digest, so the join shuffles only the headers. The ``layout`` directory is written last and marks the archive
as complete.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    first,
    length,
    lit,
    lower,
    raise_error,
    sha2,
    when,
    xxhash64,
)

from startally.llm.warc import extract_header_field
from startally.operators.joins import Lookup, lookup_join
from startally.operators.skew import find_hot_keys
from startally.session import shuffle_partitions
from startally.sources.filesystem import FileSystem
from startally.sources.scratch import materialize

_HEADERS_SCHEMA = "header binary, digest string, holds_payload boolean"
_PAYLOADS_SCHEMA = "digest string, content binary"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark only buckets tables. The files remain after it is dropped."""
    table_name = f"archive_payloads_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write headers and payloads to a new directory, treating null payloads as empty.

    Each row of ``headers`` has the ``header``, its payload ``digest``, and ``holds_payload``, which is false if the
    record only references the payload. Payloads are keyed by a digest computed here, never one declared in a header.
    Payloads with the same digest must also match on a second, independent checksum, or the job fails.
    """
    spark = headers.sparkSession
    if FileSystem(spark).names_in(path):
        raise FileExistsError(
            f"{path} is not empty, and an archive is never overwritten"
        )
    n_buckets = shuffle_partitions(spark)
    content = coalesce("payload", lit(b""))
    checksums_match = F.min(xxhash64(content)) == F.max(xxhash64(content))
    verified_content = when(checksums_match, first(content)).otherwise(
        raise_error("different payloads have the same digest")
    )
    unique_payloads = payloads.groupBy(sha2(content, 256).alias("digest")).agg(
        verified_content.alias("content")
    )
    with _temp_table_name(spark) as table_name:
        unique_payloads.write.bucketBy(n_buckets, "digest").saveAsTable(
            table_name, format="parquet", path=f"{path}/payloads", compression="zstd"
        )
    headers.select("header", "digest", "holds_payload").write.parquet(
        f"{path}/headers", compression="zstd"
    )
    spark.range(1, numPartitions=1).select(
        lit(n_buckets).alias("n_buckets")
    ).write.json(f"{path}/layout")


def archive_records(records: DataFrame, path: str) -> None:
    """Archive (``header``, ``payload``) records, such as those from WARC files. Duplicate records are preserved.

    A revisit record without a payload resolves to the referenced record's digest, or the smallest digest if several
    records share that id. Its content is empty if the referenced record is not in the input or is also a revisit.
    """
    header = col("header")
    payload = coalesce("payload", lit(b""))
    is_revisit = (lower(extract_header_field(header, "WARC-Type")) == "revisit") & (
        length(payload) == 0
    )
    original_id = when(is_revisit, extract_header_field(header, "WARC-Refers-To"))
    record_index = materialize(
        records.select(
            "header", sha2(payload, 256).alias("digest"), original_id.alias("original")
        )
    )
    originals = record_index.where(col("original").isNull())
    revisits = record_index.where(col("original").isNotNull())
    originals_by_id = originals.groupBy(
        extract_header_field(header, "WARC-Record-ID").alias("original")
    )
    resolved_revisits = lookup_join(
        revisits,
        originals_by_id.agg(F.min("digest").alias("referred")),
        ["original"],
        "left",
    )
    headers = originals.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "header",
        coalesce("referred", "digest").alias("digest"),
        col("referred").isNull().alias("holds_payload"),
    )
    write_archive(headers, records, path)


def _read_payloads(spark: SparkSession, path: str) -> DataFrame:
    n_buckets = (
        spark.read.schema("n_buckets int").json(f"{path}/layout").first()["n_buckets"]
    )
    location = f"{path}/payloads".replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({_PAYLOADS_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct the records of an archive, restoring ``header`` and ``payload`` byte for byte.

    ``content`` is the full payload, even for records that only reference it. A missing payload or a digest mismatch
    fails the job. To avoid skew, headers with hot digests are joined separately across many tasks.
    """
    payloads = _read_payloads(spark, path)
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")
    hot_keys = find_hot_keys(headers, ["digest"])
    if hot_keys is None:
        joined_df = payloads.join(headers.hint("merge"), "digest", "right")
    else:
        hot_keys = broadcast(hot_keys.select("digest"))
        hot_payloads = Lookup.of(payloads.join(hot_keys, "digest", "left_semi"))
        joined_df = payloads.join(
            headers.join(hot_keys, "digest", "left_anti").hint("merge"),
            "digest",
            "right",
        ).unionByName(
            hot_payloads.join_to(
                headers.join(hot_keys, "digest", "left_semi"), ["digest"], "left"
            )
        )
    error_message = concat(
        lit("the archive lacks an intact payload for the digest "), "digest"
    )
    integrity_check = when(sha2("content", 256) == col("digest"), True).otherwise(
        raise_error(error_message)
    )
    payload = when(col("holds_payload"), col("content")).otherwise(lit(b""))
    return joined_df.where(integrity_check).select(
        "header", payload.alias("payload"), "content"
    )
