"""Queries that run each corpus operator on the full tables of a data directory, using production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from startally.llm.archive import read_archive, write_archive
from startally.llm.decontamination import find_contamination
from startally.llm.language import fit_languages, identify_languages
from startally.llm.licenses import find_licenses
from startally.llm.minhash import SimilarityConfig
from startally.llm.near_duplicates import group_near_duplicates
from startally.llm.packing import pack_documents
from startally.llm.quality_model import fit_quality, score_quality
from startally.llm.quality_rules import evaluate_quality_rules, plan_cascade
from startally.llm.repeats import remove_repeats
from startally.llm.toxicity import fit_toxicity, score_toxicity
from startally.llm.training import in_fold
from startally.llm.warc import (
    extract_header_field,
    build_page_captures,
    extract_page_id,
)
from startally.sources.scratch import scratch_path
from startally.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

# DuckDB reference query that computes the result of ``archived_pages`` without writing an archive.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS earliest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN payload_bytes >= 100 AND earliest < page_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN payload_bytes >= 100 AND earliest < page_id THEN earliest END AS refers_to
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    ]


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces_df = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs_df = read_table(spark, data_dir, "documents")
    return evaluate_quality_rules(docs_df, plan_cascade(docs_df)).drop("rejected_by")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. A third of the labels are held out."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_toxicity(
        docs_df, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    offending_json = to_json("offending").alias("offending")
    return score_toxicity(docs_df, model).select(
        *_prediction_columns(held_out, TOXICITY_THRESHOLD), offending_json
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, scored by the coverage of its best match."""
    matches_df = find_licenses(read_table(spark, data_dir, "documents"))

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    return matches_df.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("spans.label").alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag outliers as rejected. A third of the documents are held out."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    predictions_df = identify_languages(
        docs_df, fit_languages(docs_df.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, with a digest of the remaining bytes."""
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality. A fifth of the labels are held out."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality(
        docs_df,
        _read_training_labels(spark, data_dir, "quality", held_out),
        metadata=["n_chars"],
    )
    return score_quality(docs_df, model).select(
        *_prediction_columns(held_out, QUALITY_THRESHOLD)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a WARC record, then read the archive back and return each record's metadata."""
    path = scratch_path(spark, "archive")
    write_archive(*build_page_captures(read_table(spark, data_dir, "pages")), path)
    header = col("header")
    return read_archive(spark, path).select(
        extract_page_id(header, "WARC-Record-ID").alias("page_id"),
        length("content").cast("long").alias("payload_bytes"),
        sha2("content", 256).alias("payload_digest"),
        extract_header_field(header, "WARC-Type").alias("record_type"),
        extract_page_id(header, "WARC-Refers-To").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and the match's similarity and position."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% word bigram similarity and flag the one to keep in each group."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, percent=80),
    )
