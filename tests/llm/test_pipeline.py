"""Test the pipeline stages end to end on synthetic documents, and every query on empty input."""

import numpy as np
import pytest
import tokenizers
from pyspark.sql.functions import length

import corpus_pipeline
from startally.llm import queries
from startally.llm.tokens import default_tokenizer_path
from startally.sources.scratch import materialize_as_table
from startally.sources.tables import table_path
from tests.comparison import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    perturb_text,
    generate_text,
    add_duplicate_and_null_ids,
)

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 40)
TEXTS = {
    1: generate_text(1, 200),
    2: " | ".join(generate_text(2, 100).split()),
    3: generate_text(1, 200),
    4: f"{generate_text(1, 200)} and so on",
    5: f"{generate_text(5, 100)}<{PASSAGE}>",
    6: f"({PASSAGE}){generate_text(6, 100)}",
    7: f"{generate_text(7, 100)} {perturb_text(ITEM, 0.1, 7)}",
    8: None,
    9: generate_text(9, 3_000),
}


def make_corpus_df(spark, rows):
    docs_df = make_documents_df(
        spark, [(*row, None, "web") for row in rows], "lang source"
    )
    return docs_df.withColumn("n_chars", length("text").cast("long"))


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    directory = str(tmp_path_factory.mktemp("planted"))
    make_corpus_df(
        spark, add_duplicate_and_null_ids(list(TEXTS.items()))
    ).write.parquet(table_path(directory, "documents"))
    make_documents_df(spark, [(0, ITEM)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(table_path(directory, "benchmark"))
    return directory


@pytest.fixture(scope="module")
def no_rows_dir(spark, data_dir, tmp_path_factory) -> str:
    directory = str(tmp_path_factory.mktemp("no_rows"))
    for name in ("documents", "labels", "benchmark", "pages"):
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            table_path(directory, name)
        )
    return directory


def test_pipeline_filters_at_each_stage_and_packs_remaining_documents(
    spark, planted_dir, monkeypatch
):
    stage_dfs = []

    def materialize_spy(df):
        stage_dfs.append(materialize_as_table(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_as_table", materialize_spy)
    pieces = sorted(
        collect_rows(
            corpus_pipeline.run(spark, planted_dir).select("doc_id", "start", "ids")
        )
    )
    doc_ids_by_stage = [
        {doc_id for (doc_id,) in collect_rows(stage_df.select("doc_id"))}
        for stage_df in stage_dfs
    ]
    assert doc_ids_by_stage == [
        {None, 1, 3, 4, 5, 6, 7, 9},
        {1, 5, 6, 7, 9},
        {1, 5, 6, 7, 9},
        {1, 5, 6, 9},
        {1, 5, 6, 9},
    ]
    assert stage_dfs[-2].where("n_chars != length(text) OR source != 'web'").isEmpty()

    decode = tokenizers.Tokenizer.from_file(default_tokenizer_path()).decode
    token_buffers = {
        doc_id: b"".join(piece[2] for piece in pieces if piece[0] == doc_id)
        for doc_id in doc_ids_by_stage[-1]
    }
    decoded_texts = {
        doc_id: decode(np.frombuffer(buffer, "<u4")[:-1].tolist())
        for doc_id, buffer in token_buffers.items()
    }
    assert decoded_texts == {
        1: TEXTS[1],
        5: TEXTS[5],
        6: f"(){generate_text(6, 100)}",
        9: TEXTS[9],
    }


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.apply_quality_rules, set(range(10))),
        (corpus_pipeline.keep_one_of_each_group, {11}),
        (corpus_pipeline.cut_repeated_passages, {11}),
        (corpus_pipeline.drop_benchmark_leaks, set()),
    ],
)
def test_stage_handles_edge_cases_and_preserves_documents_schema(
    spark, data_dir, planted_dir, stage, dropped
):
    result_df = stage(
        spark,
        make_corpus_df(spark, [*enumerate(EDGE_CASE_TEXTS), (0, None)]),
        planted_dir,
    )
    assert result_df.dtypes == queries.read_table(spark, data_dir, "documents").dtypes
    assert {doc_id for (doc_id,) in collect_rows(result_df.select("doc_id"))} == set(
        range(len(EDGE_CASE_TEXTS))
    ) - dropped


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.rule_verdicts,
        queries.toxicity_scores,
        queries.license_labels,
        queries.predicted_languages,
        queries.removed_repeats,
        queries.quality_scores,
        queries.archived_pages,
        queries.benchmark_leaks,
        queries.near_duplicate_groups,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []
