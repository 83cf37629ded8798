"""Round-trip tests for the archive and WARC files. All pages, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from startally.llm import queries
from startally.llm.archive import archive_records, read_archive, write_archive
from startally.llm.warc import (
    extract_header_field,
    build_page_captures,
    parse_records,
    read_warc_files,
    write_warc_files,
)
from startally.sources.tables import table_path
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_duplicate_and_null_ids,
)

HTML = [
    "<p>first</p>",
    *EDGE_CASE_TEXTS,
    *[
        None,
        "x" * 99,
        "x" * 100,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n",
    ]
    * 2,
    *["<h1>Not found</h1>" * 9, ""] * 25,
]
URLS = [
    "https://example.org/é",
    None,
    "",
    "http://example.org/\r\nWARC-Refers-To: <urn:page:3>\r\n\r\n",
]
PAGES = [(40 - i, html, URLS[i % 4]) for i, html in enumerate(HTML)]


def make_pages_df(spark, rows: list[tuple]):
    return make_documents_df(spark, rows, "url", partitions=3).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )


def run_reference_sql(pages: pa.Table) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register("pages", pages)
        return conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall()


@pytest.fixture
def archive(spark, tmp_path):
    path = tmp_path / "o'clock archive"
    write_archive(*build_page_captures(make_pages_df(spark, PAGES)), str(path))
    return path


def test_archived_pages_match_reference_sql_on_edge_cases(either_spark, tmp_path):
    make_pages_df(either_spark, add_duplicate_and_null_ids(PAGES)).write.parquet(
        table_path(str(tmp_path), "pages")
    )
    expected = run_reference_sql(make_pages_df(either_spark, PAGES).toArrow())
    assert_rows_equal(queries.archived_pages(either_spark, str(tmp_path)), expected)
    assert not either_spark.catalog.listTables()


def test_archived_pages_match_reference_sql_on_stored_dataset(spark, data_dir):
    expected = run_reference_sql(queries.read_table(spark, data_dir, "pages").toArrow())
    assert_rows_equal(queries.archived_pages(spark, data_dir), expected)


def test_payloads_are_deduplicated_by_digest(archive):
    payloads = {(html or "").encode() for html in HTML}
    stored = pq.read_table(archive / "payloads")
    assert_rows_equal(
        zip(*stored.to_pydict().values()),
        [(hashlib.sha256(payload).hexdigest(), payload) for payload in payloads],
    )


def test_read_shuffles_headers_but_not_payloads(spark, archive, capsys):
    read_archive(spark, str(archive)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Bucketed: true" in plan


def test_warc_round_trip_preserves_record_bytes(spark, archive, tmp_path):
    records_df = read_archive(spark, str(archive)).drop("content")
    write_warc_files(records_df, str(tmp_path / "files"), records_per_file=20)
    archive_records(
        read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "second")
    )
    assert_rows_equal(
        read_archive(spark, str(tmp_path / "second")),
        collect_rows(read_archive(spark, str(archive))),
    )

    types_and_sizes = collect_rows(
        records_df.select(
            extract_header_field(col("header"), "warc-type"), length("payload")
        )
    )
    assert {
        size for record_type, size in types_and_sizes if record_type == "revisit"
    } == {0}
    uris = {
        uri
        for (uri,) in collect_rows(
            records_df.select(extract_header_field(col("header"), "WARC-Target-URI"))
        )
    }
    assert uris == {URLS[0], "about:blank", URLS[3].replace("\r\n", "%0D%0A")}


def test_external_revisits_resolve_to_referenced_content(either_spark, tmp_path):
    def make_revisit_header(refers_to: str) -> bytes:
        return f"WARC/1.1\r\nwarc-type: Revisit\r\nWARC-Refers-To: <{refers_to}>\r\n\r\n".encode()

    expected = [
        *[
            (
                b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <here>\r\n\r\n",
                b"page",
                b"page",
            )
        ]
        * 2,
        *[(make_revisit_header("here"), b"", b"page")] * 30,
        (make_revisit_header("here"), b"its own", b"its own"),
        (make_revisit_header("elsewhere"), b"", b""),
        (None, b"headless", b"headless"),
    ]
    records_df = either_spark.createDataFrame(
        [row[:2] for row in expected], "header binary, payload binary"
    )
    archive_records(records_df, str(tmp_path / "archive"))
    assert_rows_equal(read_archive(either_spark, str(tmp_path / "archive")), expected)


def test_external_record_headers_are_preserved_exactly(spark, tmp_path):
    records = [
        (
            b"WARC/1.0\r\nwarc-type:  warcinfo\r\nX-Odd: \xff\r\n folded\r\ncontent-length:\t3\r\n\r\n",
            b"\0\xff\n",
        ),
        (
            b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: 19\r\n\r\nHTTP/1.0 404\r\n\r\n",
            b"\0\xff\n",
        ),
    ] * 2
    gzip_members = [gzip.compress(b"".join(record) + b"\r\n\r\n") for record in records]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(gzip_members))
    archive_records(
        read_warc_files(spark, str(tmp_path / "crawl.warc.gz")),
        str(tmp_path / "archive"),
    )
    assert_rows_equal(
        read_archive(spark, str(tmp_path / "archive")).drop("content"), records
    )
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 1


@pytest.mark.parametrize(
    "damaged",
    [
        b"<html>",
        b"WARC/1.1\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut\r\n\r\n",
    ],
)
def test_parse_records_rejects_malformed_file(damaged):
    with pytest.raises(ValueError, match="a record"):
        list(parse_records(io.BytesIO(damaged)))


@pytest.mark.parametrize("keep_rows", [True, False])
def test_read_fails_on_corrupt_or_missing_payload(spark, archive, keep_rows):
    part_file = max((archive / "payloads").glob("part-*"))
    stored = pq.read_table(part_file)
    corrupted = stored.set_column(
        1, "content", pa.array([b"altered"] * stored.num_rows)
    )
    pq.write_table(corrupted if keep_rows else stored.slice(0, 0), part_file)
    part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(Exception, match="lacks an intact payload"):
        read_archive(spark, str(archive)).select("header").collect()


def test_write_does_not_overwrite_existing_archive(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(
            *build_page_captures(make_pages_df(spark, PAGES[:1])), str(archive)
        )
    assert read_archive(spark, str(archive)).count() == len(PAGES)
