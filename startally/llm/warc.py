"""Build WARC records from pages, and read and write standard WARC files.

A record is a row with binary ``header`` and ``payload`` columns. The header holds every byte before the payload,
including the HTTP header, so concatenating the two reproduces the original record exactly.
"""

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    when,
)

from startally.llm.corpus import CHUNK_BYTES, Columns, map_partitions, deduplicate_by_id
from startally.operators.joins import lookup_join

MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORD_END = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:page:"


def extract_header_field(header: Column, name: str) -> Column:
    """Return the value of the named WARC header field, or null if it is missing or empty."""
    fields = substring_index(header.cast("string"), RECORD_END, 1)
    return nullif(regexp_extract(fields, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def extract_page_id(header: Column, name: str) -> Column:
    """Extract the page id from a record id field generated by ``build_page_captures``."""
    return regexp_extract(
        extract_header_field(header, name), rf"^<{_PAGE_URN}(-?\d+)>$", 1
    ).try_cast("long")


def _format_header_line(name: str, *value_parts: Column | str) -> Column:
    """Format a header line, or return null if any part of its value is null."""
    return concat(
        lit(f"{name}: "),
        *(lit(part).cast("string") for part in value_parts),
        lit("\r\n"),
    )


def _build_page_header(date: str) -> Column:
    is_revisit = col("original").isNotNull()
    http_header = concat(
        lit("HTTP/1.1 200 OK\r\n"),
        _format_header_line("Content-Type", "text/html; charset=utf-8"),
        _format_header_line("Content-Length", col("n_bytes")),
        lit("\r\n"),
    )
    uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    for line_break, escaped in (("\r", "%0D"), ("\n", "%0A")):
        uri = replace(uri, lit(line_break), lit(escaped))
    return concat_ws(
        "",
        lit("WARC/1.1\r\n"),
        _format_header_line(
            "WARC-Type", when(is_revisit, "revisit").otherwise("response")
        ),
        _format_header_line("WARC-Record-ID", f"<{_PAGE_URN}", col("page_id"), ">"),
        _format_header_line("WARC-Date", date),
        _format_header_line("WARC-Target-URI", uri),
        _format_header_line("WARC-Payload-Digest", "sha256:", col("digest")),
        _format_header_line("WARC-Refers-To", f"<{_PAGE_URN}", col("original"), ">"),
        _format_header_line("WARC-Profile", when(is_revisit, _REVISIT_PROFILE)),
        _format_header_line("Content-Type", "application/http; msgtype=response"),
        _format_header_line(
            "Content-Length",
            octet_length(http_header) + when(is_revisit, 0).otherwise(col("n_bytes")),
        ),
        lit("\r\n"),
        http_header,
    ).cast("binary")


def build_page_captures(
    pages: DataFrame,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str = UNKNOWN_DATE,
) -> tuple[DataFrame, DataFrame]:
    """Build one WARC record per page (``page_id``, ``url``, ``html``) and return header and payload DataFrames.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes a
    response record and the rest become revisit records referring to it. Only digests are shuffled to find duplicates.

    Null html becomes an empty payload, and long html is not truncated. A null or empty url becomes ``about:blank``,
    and line breaks in urls are escaped. Rows are deduplicated by id, keeping the maximum html value; rows with a
    null id are dropped. Empty input produces no records.
    """
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    payload = coalesce("html", lit("")).cast("binary")
    page_digests = pages.select(
        "page_id",
        "url",
        sha2(payload, 256).alias("digest"),
        length(payload).alias("n_bytes"),
    )
    duplicate_digests = (
        page_digests.where(col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("earliest"), count("*").alias("n_pages"))
        .where(col("n_pages") > 1)
        .select("digest", "earliest")
    )
    headers = (
        lookup_join(page_digests, duplicate_digests, ["digest"], "left", costly=True)
        .withColumn("original", nullif("earliest", "page_id"))
        .select(
            _build_page_header(date).alias("header"),
            "digest",
            col("original").isNull().alias("holds_payload"),
        )
    )
    return headers, pages.select(payload.alias("payload"))


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write records to a new directory as WARC files, gzipped per file rather than per record."""
    (
        records.select(concat("header", "payload").cast("string"))
        .write.option("maxRecordsPerFile", records_per_file)
        .text(path, compression="gzip", lineSep=RECORD_END)
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in an uncompressed WARC stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:20]!r}")
        lines = [version]
        while lines[-1].rstrip(b"\r\n"):
            lines.append(stream.readline())
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(b":") for line in lines)
        }
        if not fields.get(b"content-length", b"").isdigit():
            raise ValueError("a record has no length")
        block = stream.read(int(fields[b"content-length"]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError("a record does not end where its length says")
        http_header = b""
        if fields.get(b"content-type", b"").lower().startswith(b"application/http"):
            http_header = b"".join(block.partition(RECORD_END.encode())[:2])
        yield b"".join([*lines, http_header]), block[len(http_header) :]


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            data = content.as_py()
            stream = (
                gzip.open(io.BytesIO(data))
                if data.startswith(b"\x1f\x8b")
                else io.BytesIO(data)
            )
            headers, payloads, n_bytes = [], [], 0
            try:
                for header, payload in parse_records(stream):
                    headers.append(header)
                    payloads.append(payload)
                    n_bytes += len(header) + len(payload)
                    if n_bytes >= CHUNK_BYTES:
                        yield {"header": headers, "payload": payloads}
                        headers, payloads, n_bytes = [], [], 0
            except (ValueError, EOFError, gzip.BadGzipFile) as error:
                raise ValueError(f"{path} is no valid WARC file: {error}") from error
            yield {"header": headers, "payload": payloads}


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped WARC files at a path. A task holds one file in memory; corrupt files fail the job."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_partitions(files, _parse_warc_files, "header binary, payload binary")
