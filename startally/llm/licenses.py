"""Detects license text in documents by diagonal voting, using only built-in Spark functions.

Each word n-gram shared by a document and a template votes for a *diagonal*: its position in the document minus its
position in the template. An exact copy puts all its matches on one diagonal, and each inserted or deleted word
shifts later matches to an adjacent one. Texts are scanned once and never shuffled; only the matches are.
"""

import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lag,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from startally.llm.corpus import deduplicate_by_id
from startally.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate

NGRAM_WORDS = 3
MAX_DRIFT = 4

# Caps the size of the broadcast template index, which takes about 100 bytes per word.
MAX_TEMPLATE_WORDS = 1_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenize_template(template: LicenseTemplate) -> list[str]:
    return re.findall(_WORD_PATTERN, template.text.encode().lower().decode())


def _hash_ngram(words_col: str, start: Column, size: Column, max_size: int) -> Column:
    """Hash ``size`` consecutive words of an array column, beginning at index ``start``."""
    return xxhash64(
        size,
        *(
            when(size > offset, get(words_col, start + offset))
            for offset in range(max_size)
        ),
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_words: int
) -> DataFrame:
    """Return each template n-gram with its position (``place``). Templates under n words yield one shorter n-gram."""
    rows = []
    for template_id, template in enumerate(templates):
        words = _tokenize_template(template)
        size = min(ngram_words, len(words))
        metadata = {
            "number": template_id,
            "label": template.label,
            "length": len(words),
            "min_coverage": template.min_coverage,
            "base": template in BASE_PHRASES,
        }
        rows += [
            {
                "template": metadata,
                "place": position,
                "gram": words[position : position + size],
            }
            for position in range(len(words) - size + 1)
        ]
    ngrams = spark.createDataFrame(pa.Table.from_pylist(rows))
    return ngrams.withColumn(
        "hash", _hash_ngram("gram", lit(0), F.size("gram"), ngram_words)
    )


def _match_ngrams(
    docs: DataFrame, templates: Sequence[LicenseTemplate], ngram_words: int
) -> DataFrame:
    """Return one row per exact n-gram match, plus a sentinel row per document to retain unmatched documents."""
    sizes = sorted(
        {min(ngram_words, len(_tokenize_template(template))) for template in templates}
    )
    lowercase_text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    ngrams = (
        docs.select(
            "doc_id",
            regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("size", explode(lit(sizes)))
        .withColumn("start", explode(sequence(lit(0), F.size("words"))))
        .withColumn(
            "hash", _hash_ngram("words", col("start"), col("size"), ngram_words)
        )
    )
    template_index = _build_template_index(docs.sparkSession, templates, ngram_words)
    is_match = col("gram").isNotNull() & (
        F.slice("words", col("start") + 1, "size") == col("gram")
    )
    is_sentinel = (col("start") == F.size("words")) & (col("size") == sizes[0])
    return (
        ngrams.join(broadcast(template_index), "hash", "left")
        .where(is_sentinel | is_match)
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "template",
            "start",
            "place",
            "size",
        )
    )


def _merge_matches_into_spans(matches: DataFrame, max_drift: int) -> DataFrame:
    """Group matches by diagonal, merge nearby diagonals into bands, and count the template words each band covers."""
    keys = ["doc_id", "n_words", "template"]
    diagonals = matches.groupBy(
        *keys, (col("start") - col("place")).alias("diagonal")
    ).agg(
        flatten(collect_list(sequence("place", col("place") + col("size") - 1))).alias(
            "covered"
        ),
        F.min("start").alias("first_word"),
        F.max(col("start") + col("size")).alias("end_word"),
    )
    diagonal_window = Window.partitionBy(*keys).orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(diagonal_window)
    band_start_flag = when(
        (drift <= max_drift) & (col("template.min_coverage") < 1), 0
    ).otherwise(1)
    return (
        diagonals.withColumn("opens_band", band_start_flag)
        .withColumn("band", F.sum("opens_band").over(diagonal_window))
        .groupBy(*keys, "band")
        .agg(
            F.size(array_distinct(flatten(collect_list("covered")))).alias("n_covered"),
            F.min("first_word").cast("long").alias("first_word"),
            F.max("end_word").cast("long").alias("end_word"),
        )
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_words: int = NGRAM_WORDS,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Find all spans in each document that match a license template.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A single edit may insert or
    delete up to ``max_drift`` words. Returns one row per document: ``doc_id``, ``n_words`` and sorted ``spans``.
    Each span has a zero-based ``first_word`` and exclusive ``end_word``, a ``label``, its ``coverage`` and a
    ``base`` flag marking base phrases.

    Null or empty texts have no words or spans, and long texts are not truncated. Rows are deduplicated by id,
    keeping the maximum text, and rows with a null id are dropped. Empty input returns an empty DataFrame.
    """
    lengths = [len(_tokenize_template(template)) for template in templates]
    if not lengths or not min(lengths) or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"give templates of at least one word each and at most {MAX_TEMPLATE_WORDS} words in all"
        )
    matches = _match_ngrams(
        deduplicate_by_id(docs.select("doc_id", "text")), templates, ngram_words
    ).repartition("doc_id")
    coverage = col("n_covered") / col("template.length")
    span = struct(
        "first_word",
        "end_word",
        "template.label",
        coverage.alias("coverage"),
        "template.base",
    )
    valid_span = when(coverage >= col("template.min_coverage"), span)
    return (
        _merge_matches_into_spans(matches, max_drift)
        .groupBy("doc_id", "n_words")
        .agg(sort_array(collect_list(valid_span)).alias("spans"))
    )
