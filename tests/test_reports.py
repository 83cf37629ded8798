"""End-to-end tests for the text reports. All listings and malformed lines are synthetic."""

from pathlib import Path

import pytest

from startally.cli import main
from startally.jobs import reports
from startally.sources.sinks import Output, UnsafeOutputError
from tests.comparison import written_lines
from tests.made_up import write_text

# b2 is duplicated, b3 matches both places, b12 has no listing, b13 has no reviews, and b9, b10 and b11 tie for tenth.
BUSINESS_LINES = [
    "b1::100 University Ave Palo Alto, CA 94301::List(Restaurants, American (New))",
    "b2::459 Lagunita Dr Stanford, CA 94305::List(Cafes, Restaurants)",
    "b2::459 Lagunita Dr Stanford, CA 94305::List(Cafes, Restaurants)",
    "b3::180 Stanford Shopping Center Palo Alto, CA 94304::List(Food, Beer, Wine & Spirits)",
    "b4::20 Bay Rd East Palo Alto, CA 94303::List(restaurants, Food)",
    "b5::7 Alma St palo alto, CA 94301::List(Hidden)",
    "b6::9 Emerson St Palo Alto, CA 94301::List()",
    'b7::"The Barn" 3 Oak Ave Menlo Park, CA 94025::List(Bars)::extra',
    "b8::::List(Pop-up)",
    "b9::5 Main St Los Altos, CA 94022::List(Books)",
    "b10::6 Castro St Mountain View, CA 94041::List(Crêperies)",
    "b11::8 Castro St Mountain View, CA 94041::List(Gyms)",
    "b13::1 Campus Dr Stanford, CA 94305::List(Museums)",
]
REVIEW_LINES = """
    r1::u1::b1::5.0 r2::u2::b1::5.0 r3::u3::b1::4.0 r4::u1::b2::5.0 r5::u1::b3::5.0 r6::u2::b3::4.0 r7::u3::b3::4
    r8::u4::b4::4.5 r9::u4::b5::4.0 r10::u5::b6::4.0 r11::u5::b7::3.5 r12::u6::b8::3.5 r13::u6::b9::3.0
    r14::u7::b11::3.0 r15::u7::b10::3.0 r16::u8::b12::5.0
""".split()

EXPECTED = {
    "unique_categories": [
        "American (New)",
        "Beer",
        "Food",
        "Restaurants",
        "Wine & Spirits",
        "restaurants",
    ],
    "top_rated": [
        "b12\t5.0",
        "b2\t5.0",
        "b1\t4.6666665",
        "b4\t4.5",
        "b3\t4.3333335",
        "b5\t4.0",
        "b6\t4.0",
        "b7\t3.5",
        "b8\t3.5",
        "b10\t3.0",
    ],
    "top_rated_details": [
        "b1\t100 University Ave Palo Alto, CA 94301\tList(Restaurants, American (New))\t4.6666665",
        "b10\t6 Castro St Mountain View, CA 94041\tList(Crêperies)\t3.0",
        "b12\t\t\t5.0",
        "b2\t459 Lagunita Dr Stanford, CA 94305\tList(Cafes, Restaurants)\t5.0",
        "b3\t180 Stanford Shopping Center Palo Alto, CA 94304\tList(Food, Beer, Wine & Spirits)\t4.3333335",
        "b4\t20 Bay Rd East Palo Alto, CA 94303\tList(restaurants, Food)\t4.5",
        "b5\t7 Alma St palo alto, CA 94301\tList(Hidden)\t4.0",
        "b6\t9 Emerson St Palo Alto, CA 94301\tList()\t4.0",
        'b7\t"The Barn" 3 Oak Ave Menlo Park, CA 94025\tList(Bars)\t3.5',
        "b8\t\tList(Pop-up)\t3.5",
    ],
    "location_reviewers": ["u1\t5.0", "u1\t5.0", "u2\t4.0", "u3\t4"],
}
INPUTS = {
    "unique_categories": ["business"],
    "top_rated": ["review"],
    "top_rated_details": ["review", "business"],
    "location_reviewers": ["review", "business"],
    "all_reports": ["review", "business"],
}


@pytest.fixture
def folder(tmp_path) -> Path:
    write_text(tmp_path / "review/1.txt", REVIEW_LINES)
    write_text(tmp_path / "business/1.txt", BUSINESS_LINES)
    return tmp_path


def run(spark, report: str, folder: Path, output: str = "out", **options) -> Path:
    job = getattr(reports, f"{report}_job")
    job(
        spark,
        *(str(folder / name) for name in INPUTS[report]),
        str(folder / output),
        **options,
    )
    return folder / output


def list_part_files(root: Path) -> dict[str, set[Path]]:
    return {name: set((root / name).glob("part-*")) for name in reports.REPORTS}


def assert_report(name: str, output: Path) -> None:
    lines = written_lines(output)
    assert (sorted(lines) if name == "location_reviewers" else lines) == EXPECTED[name]


@pytest.mark.parametrize("report", reports.REPORTS)
def test_report_writes_expected_lines_in_order(either_spark, folder, report):
    assert_report(report, run(either_spark, report, folder))


@pytest.mark.parametrize(
    ("report", "source"),
    [(report, source) for report in reports.REPORTS for source in INPUTS[report]],
)
def test_malformed_line_fails_job_and_preserves_existing_output(
    spark, folder, report, source
):
    write_text(folder / "out/part-00000", ["earlier"])
    write_text(folder / source / "2.txt", ["cut::off"])
    with pytest.raises(Exception, match=f"malformed {source} line"):
        run(spark, report, folder)
    assert written_lines(folder / "out") == ["earlier"]
    assert_report(report, run(spark, report, folder, on_malformed="skip"))


def test_reviews_are_validated_when_no_business_matches_place(spark, folder):
    write_text(folder / "review/2.txt", ["cut::off"])
    with pytest.raises(Exception, match="malformed review line"):
        run(spark, "location_reviewers", folder, place="Atlantis")


def test_businesses_are_validated_when_review_input_is_empty(spark, folder):
    write_text(folder / "review/1.txt", [])
    write_text(folder / "business/2.txt", ["cut::off"])
    with pytest.raises(Exception, match="malformed business line"):
        run(spark, "top_rated_details", folder)


@pytest.mark.parametrize(
    ("report", "source"),
    [(report, source) for report, sources in INPUTS.items() for source in sources],
)
def test_job_rejects_output_inside_input_directory(spark, folder, report, source):
    with pytest.raises(UnsafeOutputError):
        run(spark, report, folder, output=f"{source}/out")
    assert [path.name for path in (folder / source).iterdir()] == ["1.txt"]


def test_top_rated_details_cleans_up_temporary_data(spark, folder):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    run(spark, "top_rated_details", folder)
    assert set(checkpoint_dir.glob("*/*")) <= existing_paths
    assert sorted(path.name for path in folder.iterdir()) == [
        "business",
        "out",
        "review",
    ]


def test_resumed_run_recomputes_only_incomplete_reports(spark, folder, stop_at_marker):
    stop_at_marker(3)
    with pytest.raises(InterruptedError):
        run(spark, "all_reports", folder)
    files_before = list_part_files(folder / "out")
    files_after = list_part_files(run(spark, "all_reports", folder))
    assert [
        name for name in reports.REPORTS if files_after[name] == files_before[name]
    ] == ["unique_categories", "top_rated"]
    for name in reports.REPORTS:
        assert_report(name, folder / "out" / name)


def test_reports_are_recomputed_on_new_input_or_parameters_but_not_on_malformed_input(
    spark, folder
):
    assert written_lines(run(spark, "all_reports", folder, k=2) / "top_rated") == [
        "b12\t5.0",
        "b2\t5.0",
    ]
    assert written_lines(run(spark, "all_reports", folder, k=1) / "top_rated") == [
        "b12\t5.0"
    ]
    write_text(folder / "review/2.txt", ["r17::u9::b12::1"])
    assert written_lines(run(spark, "all_reports", folder, k=1) / "top_rated") == [
        "b2\t5.0"
    ]

    committed_files = list_part_files(folder / "out")
    for source in ("review", "business"):
        write_text(folder / source / "3.txt", ["cut::off"])
        with pytest.raises(Exception, match=f"malformed {source} line"):
            run(spark, "all_reports", folder, k=1)
    assert list_part_files(folder / "out") == committed_files


def test_cli_forwards_paths_and_options(spark, folder):
    write_text(folder / "business/2.txt", ["cut::off"])
    main(
        [
            "unique-categories",
            f"{folder}/business",
            f"{folder}/out",
            "--place",
            "Mountain View",
            "--on-malformed",
            "skip",
        ]
    )
    assert written_lines(folder / "out") == ["Crêperies", "Gyms"]
    main(["top-rated", f"{folder}/review", f"{folder}/out", "--k", "1"])
    assert written_lines(folder / "out") == ["b12\t5.0"]


def test_large_top_k_is_written_in_order_without_collecting_to_driver(
    spark, folder, monkeypatch
):
    write_text(folder / "review/1.txt", [f"r::u::b{i}::{i}" for i in range(25_000)])
    monkeypatch.setattr(type(spark.range(0)), "toArrow", pytest.fail)
    lines = written_lines(run(spark, "top_rated", folder, k=20_000))
    assert lines == [f"b{i}\t{i}.0" for i in range(24_999, 4_999, -1)]
    details = written_lines(run(spark, "top_rated_details", folder, k=20_000))
    assert details == sorted(line.replace("\t", "\t\t\t") for line in lines)


def test_inputs_are_not_reread_after_reports_are_computed(spark, folder, monkeypatch):
    def corrupt_inputs_and_write(output, df, write_lines=Output.write_lines):
        for source in ("review", "business"):
            write_text(folder / source / "1.txt", ["cut::off"])
        write_lines(output, df)

    monkeypatch.setattr(Output, "write_lines", corrupt_inputs_and_write)
    paths = [str(folder / name) for name in ("review", "business", "out")]
    report_df = reports.location_reviewers_job(spark, *paths)
    assert (
        sorted(row.line for row in report_df.collect())
        == EXPECTED["location_reviewers"]
    )

    write_text(folder / "review/1.txt", REVIEW_LINES)
    write_text(folder / "business/1.txt", BUSINESS_LINES)
    run(spark, "all_reports", folder, output="all")
    for name in reports.REPORTS:
        assert_report(name, folder / "all" / name)
