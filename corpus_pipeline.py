"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage consumes the output of the previous one. Stage outputs are materialized as Parquet, so losing an executor
only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from startally.llm.decontamination import drop_contaminated
from startally.llm.near_duplicates import drop_near_duplicates
from startally.llm.packing import pack_documents
from startally.llm.quality_rules import drop_rejected, plan_cascade
from startally.llm.queries import read_table
from startally.llm.repeats import remove_repeats
from startally.sources.scratch import materialize_as_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null, empty and short texts. Rules are evaluated per row."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_rejected(docs, plan_cascade(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts with no words are always kept. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document, and recompute ``n_chars``.

    A document is dropped only if all of its text is removed; a null text becomes an empty string. Rows are
    deduplicated by id, and rows with a null id are dropped.
    """
    deduplicated = remove_repeats(docs.select("doc_id", "text", "lang", "source"))
    return deduplicated.where((col("kept_text") != "") | (size("spans") == 0)).select(
        "doc_id",
        col("kept_text").alias("text"),
        "others.lang",
        "others.source",
        length("kept_text").cast("long").alias("n_chars"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the data directory's ``benchmark`` table.

    Null and empty texts are kept. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences, as chunks with token ids; a null text yields only the end token."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data directory's ``documents`` table. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
