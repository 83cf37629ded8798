"""Test that sequence packing assigns every token to exactly one piece and adds little padding."""

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from startally.llm import queries
from startally.llm.differencing import partition
from startally.llm.packing import pack_documents, pack_lengths
from startally.llm.tokens import Tokenizer, default_tokenizer_path
from tests.comparison import collect_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = tokenizers.Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_gapless(spans: list[tuple], total: int | None = None) -> int:
    end = 0
    for start, length in sorted(spans):
        assert start == end and length > 0
        end += length
    assert total in (None, end)
    return end


@pytest.mark.parametrize("n_subsets", [1, 2, 3, 7, 40, 90])
def test_partition_matches_reference_karmarkar_karp(n_subsets):
    sizes = random.Random(n_subsets).sample(range(1, 10**12), 60)
    subsets = partition(sizes, n_subsets)
    assert sorted(item for _, items in subsets for item in items) == list(range(60))
    assert all(total == sum(sizes[item] for item in items) for total, items in subsets)
    assert sorted(total for total, _ in subsets) == list(
        filter(None, brute_force.karmarkar_karp(sizes, n_subsets))
    )


def test_window_count_increases_when_capacity_is_exceeded():
    windows = pack_lengths([6, 6, 6], capacity=10, max_padding=0.9)
    assert sorted([piece.length for piece in window] for window in windows) == [
        [6],
        [6],
        [6],
    ]


@pytest.mark.parametrize("length", [1_025, 1_400, 700])
def test_equal_length_documents_are_split_to_reduce_padding(length):
    assert (
        len(pack_lengths([length] * 2_000, 2_048, 0.01))
        <= 1.03 * length * 2_000 / 2_048
    )


@given(
    st.lists(st.integers(1, 70)), st.integers(1, 20), st.sampled_from([0, 0.01, 0.3])
)
def test_pack_lengths_covers_all_tokens_within_capacity(lengths, capacity, max_padding):
    windows = pack_lengths(lengths, capacity, max_padding)
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )
    for doc_index, length in enumerate(lengths):
        assert_gapless(
            [
                piece[1:]
                for window in windows
                for piece in window
                if piece.document == doc_index
            ],
            length,
        )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    tokenizer = Tokenizer(path)
    reference = tokenizers.Tokenizer.from_file(path)
    reference.no_truncation()
    unicode_text = "".join(
        f"a{chr(code)}'s  {chr(code)}1"
        for code in [*range(0x300), *range(0x300, 0xD800, 37)]
    )
    for text in [
        *filter(None, EDGE_CASE_TEXTS[:-1]),
        "",
        unicode_text,
        "a <|endoftext|>  b",
        " " * 1_100_000 + "a",
    ]:
        assert (
            tokenizer.encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_pieces_reconstruct_every_document(spark, ids_of):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(i, 7 * i) for i in range(60))], start=-3
        )
    )
    pieces = collect_rows(
        pack_documents(
            make_documents_df(spark, texts.items(), partitions=3),
            capacity=128,
            block_tokens=5_000,
        )
    )
    tokens = defaultdict(list)
    sequences = defaultdict(list)
    for doc_id, start, length, doc_tokens, sequence_id, offset, ids in sorted(pieces):
        assert start == len(tokens[doc_id, doc_tokens]) and len(ids) == 4 * length
        tokens[doc_id, doc_tokens] += np.frombuffer(ids, "<u4").tolist()
        sequences[sequence_id].append((offset, length))
    assert tokens == {
        (doc_id, len(ids_of(text))): ids_of(text) for doc_id, text in texts.items()
    }
    assert max(map(assert_gapless, sequences.values())) == 128


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, None), (1, None), (None, "")])
    )
    assert sorted(collect_rows(pieces_df.select("doc_id", "length")), key=repr) == [
        (1, 1),
        (1, 1),
        (None, 1),
    ]


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 7)) for doc_id in range(40)]
    forward_df, reversed_df = (
        pack_documents(make_documents_df(spark, input_rows, partitions=1), capacity=32)
        for input_rows in (rows, rows[::-1])
    )
    assert collect_rows(forward_df) == collect_rows(reversed_df)


def test_stored_dataset_is_packed_with_little_padding(spark, data_dir, ids_of):
    docs = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    tokens = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in docs}
    pieces = collect_rows(queries.packed_pieces(spark, data_dir))
    assert all(
        crc == zlib.crc32(tokens[doc_id][start : start + n])
        for doc_id, start, n, crc, *_ in pieces
    )
    n_tokens = sum(map(len, tokens.values()))
    assert sum(piece[2] for piece in pieces) == n_tokens
    assert len({piece[5] for piece in pieces}) <= 1.015 * math.ceil(n_tokens / 2_048)
