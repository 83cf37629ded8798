"""Test license detection against a brute-force phrase search and on edited notices."""

import re

import pytest

from startally.llm import queries
from startally.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from startally.llm.licenses import find_licenses
from startally.sources.tables import table_path
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.brute_force import ascii_lower
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_duplicate_and_null_ids,
)

[MIT] = [notice.text for notice in LICENSE_NOTICES if notice.label == "mit"]


def expected_baseline_report(doc_id: int, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = {phrase.label: phrase.text.lower().split() for phrase in BASE_PHRASES}
    matches = [
        (start, label)
        for label, phrase in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def collect_license_spans(spark, text: str, **options) -> list[tuple]:
    [(_, _, spans)] = collect_rows(
        find_licenses(make_documents_df(spark, [(1, text)]), **options)
    )
    return [
        (
            span["label"],
            span["first_word"],
            span["end_word"],
            round(span["coverage"], 2),
        )
        for span in spans
    ]


def test_base_phrase_positions_match_brute_force(spark, tmp_path):
    texts = [
        "CC BY cc-by cc_by CC\n\nBY",
        "cc cc by by cc",
        "All rights reserved all rights reserved. General Public License",
        "all rights are reserved; general public; public license; all rights",
        "general public x public license écc by ccby cc byé cc\xa0by",
        f"{generate_text('far', 50_000)} ALL-RIGHTS-RESERVED",
        *EDGE_CASE_TEXTS,
    ]
    make_documents_df(
        spark, add_duplicate_and_null_ids(list(enumerate(texts)))
    ).write.parquet(table_path(str(tmp_path), "documents"))
    result_df = queries.license_labels(spark, str(tmp_path))
    assert_rows_equal(
        result_df.drop("labels", "score"),
        [expected_baseline_report(*row) for row in enumerate(texts)],
    )
    assert result_df.where(
        "labels != base_labels OR score != least(n_base, 1)"
    ).isEmpty()


def test_assigns_base_and_fine_grained_labels_on_stored_dataset(spark, data_dir):
    docs = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    actual = collect_rows(queries.license_labels(spark, data_dir))
    assert_rows_equal(
        [row[:6] for row in actual], [expected_baseline_report(*row) for row in docs]
    )
    assert all(
        set(filter(None, row[5].split(","))) <= set(row[6].split(",")) for row in actual
    )
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {row[6] for row in actual}


def test_adjacent_diagonals_are_merged_across_insertions_and_deletions(spark):
    edited_notice = MIT.replace("any person", "any natural or legal person").replace(
        "documentation ", ""
    )
    assert collect_license_spans(spark, f"one two {edited_notice} three") == [
        ("mit", 2, 33, 0.97)
    ]
    assert collect_license_spans(spark, edited_notice, max_drift=0) == []


def test_split_notice_does_not_match_and_repeated_notice_matches_twice(spark):
    words = MIT.split()
    assert (
        collect_license_spans(
            spark, " ".join([*words[:14], generate_text("between", 30), *words[14:]])
        )
        == []
    )
    assert collect_license_spans(spark, f"{MIT} {MIT}") == [
        ("mit", 0, 29, 1.0),
        ("mit", 29, 58, 1.0),
    ]


def test_templates_may_be_single_words_but_not_empty(spark):
    assert collect_license_spans(
        spark, "a Copyleft b", templates=[LicenseTemplate("left", "copyleft")]
    ) == [("left", 1, 2, 1.0)]
    with pytest.raises(ValueError, match="at least one word"):
        collect_license_spans(spark, "", templates=[LicenseTemplate("none", "...")])


def test_plan_has_single_shuffle_and_no_python_udfs_or_nested_loop_joins(
    spark, data_dir, capsys
):
    queries.license_labels(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"[- ]Exchange (\w+\(\w+)", plan) == ["hashpartitioning(doc_id"]
    assert not re.search("Python|Arrow|Pandas|NestedLoop", plan)
