"""Test the toxicity, quality and language classifiers on held-out documents. Insults and languages are synthetic."""

import random
import zlib
from itertools import combinations
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from startally.llm import queries
from startally.llm.arrays import SparseRows
from startally.llm.corpus import select_text_bytes
from startally.llm.language import fit_languages, identify_languages
from startally.llm.quality_model import fit_quality, compute_fm_logits, score_quality
from startally.llm.toxicity import fit_toxicity, score_toxicity
from startally.llm.training import (
    SampleSize,
    collect_bounded_sample,
    in_fold,
    collect_labelled_sample,
)
from startally.sources.tables import table_path
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_text,
    add_duplicate_and_null_ids,
)

INSULTS = ["grumblewort", "snarfhead", "oafling"]
LANGUAGES = {
    "aa": ["ka", "ru", "mi", "to", "shi"],
    "bb": ["sch", "ein", "ver", "ung", "ö"],
    "cc": ["при", "ко", "ва", "ст"],
}
EDGE_CASE_ROWS = add_duplicate_and_null_ids(
    list(enumerate([generate_text("first", 30), *EDGE_CASE_TEXTS]))
)


def generate_toxic_text(seed: int) -> str:
    return (
        f"{generate_text(seed, 30)} You {INSULTS[seed % 3]}! {generate_text(-seed, 30)}"
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (
            seed,
            (
                generate_toxic_text(seed)
                if seed % 5 == 0
                else f"You {generate_text(seed, 60)}"
            ),
        )
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(make_documents_df(spark, rows), make_labels_df(spark, labels))


def test_locates_toxic_sentence_in_long_text(spark, toxicity_model):
    prefix = generate_text("before", 3_000) + " İİ“”.\n  "
    suffix = " " + generate_text("after", 3_000)
    docs_df = make_documents_df(
        spark, [(1, f"{prefix}You “SNARFHEAD”!{suffix}"), (2, prefix + suffix)]
    )
    (_, toxic_score, [sentence]), (_, clean_score, false_positives) = sorted(
        collect_rows(score_toxicity(docs_df, toxicity_model))
    )
    assert toxic_score > 0.9 and clean_score < 0.3 and not false_positives
    assert sentence["sentence"] == "You “SNARFHEAD”!"
    assert (sentence["start"], sentence["end"]) == (
        len(prefix.encode()),
        len((prefix + sentence["sentence"]).encode()),
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity_model):
    docs_df = make_documents_df(
        spark, [(1, f"{generate_text(1, 200)} Oaflings, maybe")]
    )
    [(_, score, sentences)] = collect_rows(
        score_toxicity(docs_df, toxicity_model, sentence_threshold=1e-12)
    )
    assert score == pytest.approx(
        1 - np.prod([1 - sentence["score"] for sentence in sentences])
    )


def test_edge_case_rows_get_low_toxicity_scores(spark, toxicity_model):
    scored = collect_rows(
        score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), toxicity_model)
    )
    assert_rows_equal([row[:1] for row in scored], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(
        0 <= score < 0.7 and not toxic_sentences for _, score, toxic_sentences in scored
    )
    assert {score for doc_id, score, _ in scored if doc_id in (1, 2, 3)} == {0}


@pytest.mark.parametrize("label", [None, 0, 1])
def test_models_fit_with_single_class_or_null_labels(spark, label):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS[:8])
    labels_df = make_labels_df(spark, [(doc_id, label) for doc_id in range(8)])
    toxicity = dict(
        collect_rows(
            score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).select(
                "doc_id", "score"
            )
        )
    )
    quality = dict(
        collect_rows(score_quality(docs_df, fit_quality(docs_df, labels_df)))
    )
    assert toxicity == dict.fromkeys(range(8), 0)
    assert quality == pytest.approx(
        dict.fromkeys(range(8), 0.5 if label is None else label), abs=0.1
    )


def test_fm_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(30, 5)).astype(np.float32)
    indices = rng.permutation(30)[:12]
    values = rng.normal(size=12).astype(np.float32)
    pairwise_sum = sum(
        parameters[indices[a], 1:] @ parameters[indices[b], 1:] * values[a] * values[b]
        for a, b in combinations(range(12), 2)
    )
    logits, _ = compute_fm_logits(
        SparseRows(np.array([0, 0, 12]), indices, values), parameters
    )
    assert logits == pytest.approx(
        [0, values @ parameters[indices, 0] + pairwise_sum], rel=1e-4
    )


def test_factorization_machine_learns_nonlinear_interaction(spark):
    """Uppercase text is high quality on one site and low quality on the null site, which no linear model can fit."""
    rows = [
        (
            n,
            generate_text(n, 40).upper() if n % 2 else generate_text(n, 40),
            "loud" if n % 4 < 2 else None,
        )
        for n in range(500)
    ]
    labels = {seed: int(seed % 4 in (1, 2)) for seed in range(500)}
    docs_df = make_documents_df(spark, rows, "site")
    model = fit_quality(
        docs_df, make_labels_df(spark, list(labels.items())[:400]), metadata=["site"]
    )
    held_out = collect_rows(score_quality(docs_df.where("doc_id >= 400"), model))
    assert fmean((score >= 0.5) == labels[doc_id] for doc_id, score in held_out) >= 0.98

    scored = collect_rows(
        score_quality(
            make_documents_df(
                spark, [(*row, "unseen") for row in EDGE_CASE_ROWS], "site"
            ),
            model,
        )
    )
    assert_rows_equal([row[:1] for row in scored], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(0 <= score <= 1 for _, score in scored)
    assert dict(scored)[1] == dict(scored)[2]


@pytest.fixture(scope="module")
def language_model(spark):
    language_mix = ["aa"] * 30 + ["bb"] * 9 + ["cc"]
    rows = [
        (
            seed,
            generate_text(seed, 5 + seed % 90, LANGUAGES[language_mix[seed % 40]]),
            language_mix[seed % 40],
        )
        for seed in range(800)
    ]
    rows += [
        (900, None, "aa"),
        (901, "123", "mute"),
        (902, generate_text("unlabelled", 50), None),
    ]
    return fit_languages(
        make_documents_df(spark, rows, "lang"),
        sample=SampleSize(rows=120, text_bytes=1 << 20),
    )


def test_rare_language_gets_multiple_centroids_and_is_identified(spark, language_model):
    assert set(language_model.languages) == set(LANGUAGES)
    assert all(language_model.languages.count(language) > 1 for language in LANGUAGES)
    labels = dict(enumerate(list(LANGUAGES) * 10))
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_text(-doc_id, 50, LANGUAGES[language]).upper())
            for doc_id, language in labels.items()
        ],
    )
    assert_rows_equal(
        identify_languages(docs_df, language_model).drop("score"),
        [(*row, False) for row in labels.items()],
    )


def test_unknown_language_is_rejected_and_text_without_letters_is_undetermined(
    spark, language_model
):
    rows = [
        *EDGE_CASE_ROWS,
        (50, "😀 № ½ …"),
        (51, generate_text("greek", 50, ["αλ", "φα", "ος", "μη"])),
    ]
    predictions = collect_rows(
        identify_languages(make_documents_df(spark, rows), language_model)
    )
    assert_rows_equal(
        [(doc_id, language == "und") for doc_id, language, *_ in predictions],
        [(doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows],
    )
    assert all(0 <= score <= 1 and rejected for *_, score, rejected in predictions)


@pytest.mark.parametrize(
    ("size", "least"), [(SampleSize(100, 10**6), 70), (SampleSize(10**6, 2_000), 100)]
)
def test_sample_is_bounded_and_independent_of_partitioning(spark, size, least):
    rows = [
        (doc_id, "x" * random.Random(doc_id).randrange(30)) for doc_id in range(2_000)
    ] + [(-1, "x" * 10**6)]
    first, second = (
        collect_bounded_sample(
            select_text_bytes(make_documents_df(spark, rows, partitions=n)), size
        )
        for n in (1, 5)
    )
    assert first.to_pylist() == second.to_pylist()
    assert least <= first.num_rows <= size.rows
    assert (
        pa.compute.sum(pa.compute.binary_length(first["text"])).as_py()
        <= size.text_bytes
    )


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(1_000)])
    assert (
        collect_labelled_sample(
            make_documents_df(spark, [(7, "a"), (8, "b")]),
            labels_df,
            SampleSize(5, 100),
        ).num_rows
        == 2
    )


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [-5, 0, 1, 2, 3, 4, 2**40, None]
    actual = collect_rows(
        make_documents_df(spark, [(doc_id, "") for doc_id in ids]).select(in_fold(3, 1))
    )
    assert actual == [
        (doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1,)
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction", "held_out", "accuracy"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", (3, 1), 0.96),
        (queries.quality_scores, "labels", "quality", "predicted", (5, 0), 0.97),
        (queries.predicted_languages, "documents", "lang", "lang_pred", (3, 1), 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, data_dir, tmp_path, query, table, truth, prediction, held_out, accuracy
):
    predictions = query(spark, data_dir).toArrow()
    labels = dict(
        collect_rows(queries.read_table(spark, data_dir, table).select("doc_id", truth))
    )
    eval_rows = [
        row
        for row in predictions.to_pylist()
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        fmean(row[prediction] == labels[row["doc_id"]] for row in eval_rows) >= accuracy
    )

    for name in ("documents", "labels"):
        df = queries.read_table(spark, data_dir, name)
        masked_df = (
            df.withColumn(truth, when(~in_fold(*held_out), col(truth)))
            if name == table
            else df
        )
        masked_df.write.parquet(table_path(str(tmp_path), name))
    assert query(spark, str(tmp_path)).toArrow().sort_by(
        "doc_id"
    ) == predictions.sort_by("doc_id")
