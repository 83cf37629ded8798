"""Tests for suffix sorting and duplicate span removal against a brute-force reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from startally.llm import queries
from startally.llm.corpus import select_text_bytes
from startally.llm.repeats import remove_repeats
from startally.llm.segments import (
    ROUTE_SLOT_BITS,
    TextSlice,
    split_into_segments,
    compute_routes,
)
from startally.llm.shards import ShardLayout, find_hot_slots
from startally.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    perturb_text,
    generate_text,
    add_duplicate_and_null_ids,
)

RUNS = [b"\0", b"a", b"b", b"\xff", b"ab" * 20, b"a" * 70, b"\0" * 40]
REPETITIVE_BYTES = st.lists(st.sampled_from(RUNS), max_size=30).map(b"".join)


def generate_mixed_corpus() -> dict[int, str | None]:
    rng = random.Random(6)
    shared_text = generate_text("common", 25)
    texts = [
        generate_text("first", 40),
        *EDGE_CASE_TEXTS,
        "a" * 2_000,
        "b" + "a" * 60,
        "ab " * 17,
        EDGE_CASE_TEXTS[-1][262_000:263_000],
    ]
    texts += [
        f"{generate_text(n, n)} {shared_text} {generate_text(-n, 9)}"
        for n in range(120)
    ]
    texts += [perturb_text(generate_text("original", 300), 0.05, n) for n in range(10)]
    texts += ["".join(rng.choices("ab", [30, 1], k=400)) for _ in range(10)]
    texts += [
        f"{delimiter}{generate_text('exact', 30).replace('é', 'e')[:n]}{delimiter}"
        for delimiter, n in zip("#$%&", (51, 49, 50, 51))
    ]
    return dict(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))


def assert_equals_brute_force(deduplicated_df, texts: dict, length: int) -> None:
    actual = {
        doc_id: ([(span["start"], span["end"]) for span in spans], kept_bytes)
        for doc_id, spans, kept_bytes in collect_rows(
            deduplicated_df.select("doc_id", "spans", "kept_bytes")
        )
    }
    assert actual == brute_force.remove_duplicate_spans(texts, length)


def test_difference_cover_generates_all_residues():
    assert {
        (first - second) % PERIOD
        for first in DIFFERENCE_COVER
        for second in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    REPETITIVE_BYTES | st.binary(max_size=200),
    st.integers(1, 3),
    st.sampled_from([5, 200, 10**6]),
)
def test_concatenated_buckets_equal_suffix_array(text, stride, bucket_size):
    positions = np.arange(0, len(text), stride)
    actual = [
        suffix
        for bucket in SuffixSorter(text).buckets(positions, bucket_size)
        for suffix in bucket.tolist()
    ]
    assert actual == sorted(positions.tolist(), key=lambda start: text[start:])


def test_max_bucket_size_stays_near_target():
    text = generate_text("buckets", 10_000).encode()
    assert (
        max(map(len, SuffixSorter(text).buckets(np.arange(len(text)), 2_000))) < 3_500
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        REPETITIVE_BYTES | st.binary(min_size=50, max_size=200), min_size=1, max_size=4
    ),
    st.booleans(),
)
def test_segments_cover_each_window_once_and_equal_windows_share_a_route(
    texts, has_hot_slots
):
    slices = [
        TextSlice(doc_id, 7, text + texts[0].ljust(50))
        for doc_id, text in enumerate(texts)
    ]
    is_hot = (
        np.tile([True, True, True, False], 1 << (ROUTE_SLOT_BITS - 2))
        if has_hot_slots
        else None
    )
    segments = split_into_segments(slices, 50, is_hot)
    routes = compute_routes(segments, is_hot)
    windows = [
        (
            header["doc_id"],
            header["start"] + offset,
            row[offset : offset + 50].tobytes(),
            route,
            may_repeat,
        )
        for header, row, route, may_repeat in zip(
            segments.headers, segments.content, routes, segments.may_repeat()
        )
        for offset in range(header["length"] - 49)
    ]
    assert [window[:3] for window in windows] == [
        (text_slice.doc_id, 7 + start, text_slice.text[start : start + 50])
        for text_slice in slices
        for start in range(len(text_slice.text) - 49)
    ]
    assert len({window[2:4] for window in windows}) == len(
        {window[2] for window in windows}
    )
    doc_frequency = Counter(
        content for _, content in {(window[0], window[2]) for window in windows}
    )
    assert all(
        may_repeat
        for _, _, content, _, may_repeat in windows
        if doc_frequency[content] > 1
    )


@pytest.mark.parametrize(
    ("length", "layout"),
    [
        (50, ShardLayout()),
        (50, ShardLayout(9_000, 300, fan_out=4)),
        (16, ShardLayout(30_000, 1_000, 5)),
        (131, ShardLayout(50_000, 99)),
    ],
)
def test_remove_repeats_matches_brute_force_across_shard_layouts(spark, length, layout):
    texts = generate_mixed_corpus()
    docs = make_documents_df(
        spark, add_duplicate_and_null_ids(list(texts.items())), partitions=4
    )
    assert_equals_brute_force(remove_repeats(docs, length, layout), texts, length)


def test_duplicates_from_many_partitions_do_not_overflow_a_shard(spark):
    texts = {doc_id: f"{'-' * 300} {generate_text(doc_id, 5)}" for doc_id in range(24)}
    deduplicated_df = remove_repeats(
        make_documents_df(spark, texts.items(), partitions=12),
        layout=ShardLayout(shard_suffixes=600),
    )
    assert_equals_brute_force(deduplicated_df, texts, 50)


def test_hot_slot_routing_reduces_skew_from_a_short_common_phrase(spark):
    texts = {
        n: f"{generate_text(n, 9)} click here to read on {generate_text(-n - 1, 9)}"
        for n in range(3_000)
    }
    slices = [TextSlice(doc_id, 0, text.encode()) for doc_id, text in texts.items()]
    is_hot = np.zeros(1 << ROUTE_SLOT_BITS, dtype=bool)
    is_hot[
        find_hot_slots(
            select_text_bytes(make_documents_df(spark, texts.items())), 50, 4_000
        ).value
    ] = True

    def get_max_windows_per_route(hot_slot_mask) -> int:
        segments = split_into_segments(slices, 50, hot_slot_mask)
        return np.bincount(
            np.unique(compute_routes(segments, hot_slot_mask), return_inverse=True)[1],
            segments.n_windows,
        ).max()

    assert get_max_windows_per_route(None) > 30_000
    assert get_max_windows_per_route(is_hot) <= 2_000


def test_kept_text_drops_partial_utf8_characters(spark):
    passage = generate_text("shared", 20)
    docs = make_documents_df(
        spark, [(1, f"ä{passage}ä", "x"), (2, f"<Ĥ{passage}ö>", None)], "lang"
    )
    deduplicated_df = remove_repeats(docs).where("doc_id = 2")
    [actual] = collect_rows(
        deduplicated_df.select("kept_bytes", "kept_text", "others.lang", "others.spans")
    )
    assert actual == (b"<\xc4\xb6>", "<>", None, "clash")


def test_removed_repeats_match_brute_force_on_stored_documents(spark, data_dir):
    texts = dict(
        collect_rows(
            queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_duplicate_spans(
            texts, 50
        ).items()
    ]
    assert_rows_equal(queries.removed_repeats(spark, data_dir), expected)
