"""Test alignment against a brute-force reference, and contamination detection on synthetic benchmark items."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from startally.llm import queries
from startally.llm.alignment import GAP_SCORE, MATCH_SCORE, MISMATCH_SCORE, align
from startally.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    perturb_text,
    generate_text,
    add_duplicate_and_null_ids,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=25)
ITEMS = {
    item_id: generate_text(f"item {item_id}", 20 + 4 * item_id) for item_id in range(10)
}


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_alignment_scores_and_spans_match_smith_waterman(pairs):
    items, passages = (
        [np.array(pair[side], dtype=np.int64) for pair in pairs] for side in (0, 1)
    )
    for (item, passage), score, start, end in zip(pairs, *align(items, passages)):
        assert 0 <= start <= end <= len(passage)
        for segment in (passage, passage[start:end]):
            assert score == brute_force.smith_waterman(
                item, segment, MATCH_SCORE, MISMATCH_SCORE, GAP_SCORE
            )


def test_finds_copy_regardless_of_offset_case_and_punctuation(either_spark):
    reformatted = "“" + ITEMS[9].upper().replace(".", " —").replace(" ", ",\xa0")
    offsets = [0, 1, 100, 127, 128, 200, 255, 256, 70_000]
    docs_df = make_documents_df(
        either_spark,
        [
            (n, f"{generate_text(n, n)} {reformatted} {generate_text(-n, n % 300)}")
            for n in offsets
        ],
    )
    matches_df = find_contamination(
        docs_df, make_benchmark_df(either_spark, ITEMS.items())
    )
    assert_rows_equal(
        matches_df, [(offset, 9, 1.0, offset, offset + 56) for offset in offsets]
    )


def test_finds_edited_copies_but_not_reordered_words_or_short_quotes(spark):
    copies = {
        n: f"{generate_text(n, 90)} {perturb_text(ITEMS[n % 10], 0.2, n)} {generate_text(-n, 90)}"
        for n in range(60)
    }
    clean = {
        100 + n: " ".join(sorted(item.split()) + item.split()[:6])
        for n, item in ITEMS.items()
    }
    clean |= {200 + n: generate_text(n, 400) for n in range(100)}
    matches = collect_rows(
        find_contamination(
            make_documents_df(spark, (copies | clean).items()),
            make_benchmark_df(spark, ITEMS.items()),
        )
    )
    assert sorted(row[:2] for row in matches) == [(n, n % 10) for n in copies]
    assert 0.6 < np.mean([row[2] for row in matches]) < 0.9


def test_seeds_of_high_frequency_item_are_not_pruned(strained_spark):
    docs_df = make_documents_df(
        strained_spark,
        [(n, ITEMS[0] if n % 4 else generate_text(n, 9)) for n in range(4_000)],
        partitions=3,
    )
    matches_df = find_contamination(
        docs_df, make_benchmark_df(strained_spark, ITEMS.items())
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id"), [(n, 0) for n in range(4_000) if n % 4]
    )


def test_handles_edge_case_items_and_documents(spark):
    long_item = generate_text("long item", 2_000)
    items = [
        (1, None),
        (2, ""),
        (3, "x"),
        (4, long_item),
        *[(5, ITEMS[0])] * 2,
        (6, ITEMS[0]),
        (None, ITEMS[1]),
    ]
    leaks = [
        (-1, f"{ITEMS[0]} {ITEMS[0]}"),
        (-2, " ".join(long_item.split()[1_000:1_100])),
        (-3, ITEMS[1]),
    ]
    docs_df = make_documents_df(
        spark, add_duplicate_and_null_ids([*leaks, *enumerate(EDGE_CASE_TEXTS)])
    )
    assert_rows_equal(
        find_contamination(docs_df, make_benchmark_df(spark, items)),
        [
            (-1, 5, 1.0, 0, 20),
            (-1, 6, 1.0, 0, 20),
            (-2, 4, 1.0, 24, 88),
            (-3, None, 1.0, 0, 24),
        ],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, make_benchmark_df(spark, items)),
        collect_rows(docs_df.where("doc_id >= 0")),
    )
    assert find_contamination(docs_df, make_benchmark_df(spark, [])).isEmpty()


def test_benchmark_leaks_match_substring_search_on_stored_dataset(spark, data_dir):
    def read_normalized_texts(table_name: str) -> list[tuple]:
        rows = collect_rows(queries.read_table(spark, data_dir, table_name))
        return [(row[0], re.sub(r"[\W_]+", " ", f" {row[1].lower()} ")) for row in rows]

    items = read_normalized_texts("benchmark")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents")
        for item_id, item in items
        if item in text
    }
    matches = collect_rows(queries.benchmark_leaks(spark, data_dir))
    assert {row[:2] for row in matches if row[2] == 1} == exact_matches
    assert 0 < len(matches) <= 1.2 * len(exact_matches)
