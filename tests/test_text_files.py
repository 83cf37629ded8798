"""Tests for reading ``::``-delimited text and validating output paths. The malformed lines are synthetic."""

import bz2
import gzip

import pytest
from pyspark.sql.functions import col

from startally.sources.delimited import (
    BUSINESS,
    RATING,
    REVIEW,
    classify_lines,
    list_files,
    parse_lines,
    read_lines_with_metadata,
    read_lines,
)
from startally.sources.sinks import (
    BACKUP_DIR,
    Output,
    UnsafeOutputError,
    check_no_path_overlap,
)
from tests.comparison import assert_rows_equal, collect_rows, written_lines
from tests.made_up import make_df, write_text


def make_lines_df(spark, lines):
    return make_df(spark, "line string", [(line,) for line in lines])


def test_business_fields_are_split_left_to_right_and_preserved_verbatim(spark):
    cases = {
        'b:: "The Barn"\t\\n ::List(Crêpes)::extra': (
            "b",
            ' "The Barn"\t\\n ',
            "List(Crêpes)",
        ),
        "b:::x:::y": ("b", ":x", ":y"),
        "b::::c": ("b", "", "c"),
        "b::x::::y": ("b", "x", ""),
        "b::x:::::": ("b", "x", ""),
        "::😀::東京": ("", "😀", "東京"),
    }
    assert_rows_equal(
        parse_lines(make_lines_df(spark, cases), BUSINESS),
        [(line, *fields) for line, fields in cases.items()],
    )


def test_ratings_keep_both_parsed_and_raw_values(spark):
    expected_stars = {
        "4": 4.0,
        " 4.5 ": 4.5,
        "4.": 4.0,
        ".5": 0.5,
        "4e0": 4.0,
        "4.0f": 4.0,
        "-1D": -1.0,
        "\t+10": 10.0,
    }
    parsed_df = parse_lines(
        make_lines_df(spark, [f"r::u::b::{text}::more" for text in expected_stars]),
        REVIEW,
    )
    assert dict(collect_rows(parsed_df.select("stars_raw", "stars"))) == expected_stars


@pytest.mark.parametrize(
    ("layout", "reasons"),
    [
        (
            BUSINESS,
            {
                "": "blank",
                " \t": "blank",
                "b::x": "missing_field",
                "b::x::": "missing_field",
                "b::x::::": "missing_field",
            },
        ),
        (
            REVIEW,
            {
                "r::u::b::": "missing_field",
                "r,u,b,4": "missing_field",
                "r::u::b::::4": "bad_rating",
                "::::::4": None,
            },
        ),
        (
            REVIEW,
            {
                f"r::u::b::{text}": "bad_rating"
                for text in [
                    "five",
                    "4,5",
                    "NaN",
                    "inf",
                    "-Infinity",
                    "1e999",
                    " ",
                    "٤",
                    ".",
                ]
            },
        ),
        (
            RATING,
            {
                "b::4.5": None,
                "::4.5": None,
                "b": "missing_field",
                "b::good": "bad_rating",
            },
        ),
    ],
)
def test_malformed_lines_are_classified_by_first_failed_check(spark, layout, reasons):
    assert (
        dict(
            collect_rows(
                classify_lines(make_lines_df(spark, reasons), layout).select(
                    "line", "reason"
                )
            )
        )
        == reasons
    )


def test_malformed_line_raises_even_when_filtered_out(spark, tmp_path):
    path = write_text(
        tmp_path / "business.txt", ["b1::Stanford::List()", "b2::Menlo Park"]
    )
    businesses = parse_lines(read_lines(spark, path), BUSINESS)
    with pytest.raises(
        Exception, match=r"malformed business line \(missing_field\): b2::Menlo Park"
    ):
        businesses.where(col("business_id") == "b1").count()


def test_rejects_unknown_on_malformed_policy(spark):
    with pytest.raises(ValueError, match="on_malformed"):
        parse_lines(make_lines_df(spark, []), BUSINESS, "ignore")


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "in box"
    write_text(input_dir / "plain-1.txt", ["plain"])
    write_text(input_dir / "odd [2] {name}%20.txt", ["odd"])
    write_text(input_dir / "file_id=3" / "part-00007.txt", ["nested"])
    (input_dir / "zipped-4.txt.gz").write_bytes(gzip.compress(b"gzip\r\ncrlf\r\n"))
    (input_dir / "zipped.bz2").write_bytes(bz2.compress(b"bzip2"))
    for hidden_path in [
        "_SUCCESS",
        ".partial.txt",
        "_day=1.txt",
        "_metadata",
        "_temporary/left.txt",
        ".cache/left.txt",
    ]:
        write_text(input_dir / hidden_path, ["hidden"])
    return input_dir


@pytest.mark.parametrize(
    ("pattern", "lines"),
    [
        ("", ["plain", "odd", "nested", "gzip", "crlf", "bzip2"]),
        ("*", ["plain", "odd", "nested", "gzip", "crlf", "bzip2"]),
        ("*.txt", ["plain", "odd"]),
        ("{plain-1.txt,zipped.bz2}", ["plain", "bzip2"]),
        ("plain-1.txt", ["plain"]),
    ],
)
def test_reads_files_directories_and_globs_skipping_hidden_paths(
    spark, delivery, pattern, lines
):
    assert_rows_equal(
        read_lines(spark, str(delivery / pattern)), [(line,) for line in lines]
    )
    assert list_files(spark, str(delivery / pattern)).count() == len(
        set(lines) - {"crlf"}
    )


def test_file_ids_are_parsed_from_file_or_directory_names(spark, delivery):
    file_ids = dict(
        collect_rows(
            read_lines_with_metadata(spark, str(delivery)).select("line", "file_id")
        )
    )
    assert file_ids == {
        "plain": 1,
        "odd": 2,
        "nested": 3,
        "gzip": 4,
        "crlf": 4,
        "bzip2": None,
    }


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "nothing*"))


@pytest.mark.parametrize(
    ("source", "output"),
    [
        ("data/in", "data/in"),
        ("data/in", "data/in/"),
        ("data/in", "data"),
        ("data/in", "data/in/out"),
        ("data/in", "data/other/../in"),
        ("data/in", "link"),
        ("link/a.txt", "data/in"),
        ("l*k", "data/in/out"),
        ("data/in/*.txt", "data/in"),
        ("data/*", "data/out"),
        ("{data/in,elsewhere}", "data"),
    ],
)
def test_rejects_output_path_overlapping_input(spark, tmp_path, source, output):
    write_text(tmp_path / "data/in/a.txt", ["a"])
    (tmp_path / "link").symlink_to(tmp_path / "data/in")
    with pytest.raises(UnsafeOutputError, match="overlaps"):
        check_no_path_overlap(
            spark, f"file://{tmp_path}/{output}", [f"{tmp_path}/{source}"]
        )


@pytest.mark.parametrize(
    ("source", "output"),
    [("in", "in-reports"), ("*.txt", "out"), ("in/a.txt", "in/out")],
)
def test_sibling_paths_do_not_overlap(spark, tmp_path, source, output):
    write_text(tmp_path / "in/a.txt", ["a"])
    check_no_path_overlap(spark, str(tmp_path / output), [str(tmp_path / source)])


@pytest.mark.parametrize("output", ["home", "home/notes.txt"])
def test_refuses_to_overwrite_files_that_are_not_job_output(spark, tmp_path, output):
    write_text(tmp_path / "home/notes.txt", ["keep me"])
    with pytest.raises(UnsafeOutputError, match="notes.txt"):
        Output(spark, str(tmp_path / output), [])


def test_write_lines_overwrites_previous_output(spark, tmp_path):
    for lines in (["old", "older"], [' "new"\t ']):
        Output(spark, str(tmp_path / "out"), []).write_lines(
            make_lines_df(spark, lines)
        )
    assert written_lines(tmp_path / "out") == [' "new"\t ']


def test_overwritten_output_is_backed_up_and_hidden_from_readers(spark, tmp_path):
    path = str(tmp_path / "out")
    for line in ("first", "second", "third"):
        Output(spark, path, []).write_lines(make_lines_df(spark, [line]))
    assert sorted(map(written_lines, (tmp_path / "out" / BACKUP_DIR).iterdir())) == [
        ["first"],
        ["second"],
    ]
    for lines_df in (
        spark.read.text(path),
        read_lines(spark, path),
        read_lines(spark, f"{path}/*"),
    ):
        assert_rows_equal(lines_df, [("third",)])
