"""The rule cascade. The junk texts are made up for the tests."""

import time

import pytest

from startally.llm import quality_rules, queries
from startally.llm.quality_rules import (
    RULES,
    Cascade,
    Document,
    Step,
    drop_rejected,
    evaluate_quality_rules,
    plan_cascade,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_duplicate_and_null_ids,
)

WORDS = generate_text("junk", 120).replace(".", "").split()
LOW_QUALITY_TEXTS = {
    "symbol_heavy": " | ".join(WORDS),
    "odd_word_length": " ".join(word * 9 for word in WORDS),
    "duplicate_lines": "\n".join(f"{word}\nlog in here\nsign up now" for word in WORDS),
    "shouting": " ".join(WORDS).upper(),
    "few_real_words": " ".join(
        f"{word} {number}.5" for number, word in enumerate(WORDS)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in WORDS),
    "keyword_stuffing": " cheap ".join(WORDS),
    "bullet_list": "\n".join(f"•{word} now" for word in WORDS),
    "teasers": "\n".join(f"{word} and..." for word in WORDS),
    "leftover_markup": " ".join(
        f"<b>{word}" if number % 12 == 0 else word for number, word in enumerate(WORDS)
    ),
    "broken_encoding": " ".join(WORDS).replace("o", "\N{REPLACEMENT CHARACTER}"),
}
DEFAULT_ORDER_CASCADE = Cascade(tuple(Step(rule, 1.0, 0.0) for rule in RULES))


def document(text: str) -> Document:
    return Document(text.encode(), len(text.split()), 0)


@pytest.mark.parametrize("rule", RULES)
def test_each_rule_rejects_its_junk_and_no_prose(rule):
    assert rule(document(LOW_QUALITY_TEXTS[rule.__name__]))
    assert not any(
        rule(document(generate_text(seed, 20 + 9 * seed))) for seed in range(30)
    )
    assert not rule(
        document(
            generate_text("cyrillic", 80, ["ба", "до", "ке", "ли", "му"]) + " NASA"
        )
    )


def test_base_measures_equal_brute_force_for_every_row(spark):
    passage = generate_text("passage", 15)
    edges = [generate_text(n, n) for n in (19, 20)] + [
        f"{passage} {generate_text(n, n)} {passage}" for n in (69, 70, 71)
    ]
    lines = [
        "a b\n\n \na b\r\na b\n \n\n<c>\n<c>",
        " ".join("abcdefgh" * 2),
        " ".join("a" * 9),
        " ".join("a" * 8),
    ]
    rows = add_duplicate_and_null_ids(
        list(enumerate([*edges, *lines, *EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()]))
    )
    judged = evaluate_quality_rules(
        make_documents_df(spark, rows), DEFAULT_ORDER_CASCADE
    )
    assert_rows_equal(
        judged.drop("kept", "rejected_by"),
        [(id_, *brute_force.compute_baseline_metrics(text)) for id_, text in rows],
    )
    assert judged.where("base_failed AND (kept OR rejected_by != 'base')").isEmpty()


def test_rules_are_ordered_by_what_they_still_reject_per_cost(spark):
    def spin(seconds: float) -> None:
        end = time.thread_time() + seconds
        while time.thread_time() < end:
            pass

    def rule(name: str, seconds: float, rejects):
        def test(given: Document) -> bool:
            spin(seconds)
            return rejects(given.n_words)

        test.__name__ = name
        return test

    rules = [
        rule("idle", 0.0001, lambda n: False),
        rule("slow", 0.002, lambda n: n % 4 == 1),
        rule("overlapping", 0.0004, lambda n: n % 2 == 0),
        rule("cheap", 0.0001, lambda n: n % 2 == 0),
    ]
    cascade = plan_cascade(
        make_documents_df(spark, [(n, generate_text(n, n)) for n in range(20, 60)]),
        rules,
    )
    assert [(step.rule.__name__, step.selectivity) for step in cascade.steps] == [
        ("cheap", 0.5),
        ("slow", 0.5),
        ("idle", 0.0),
        ("overlapping", 0.0),
    ]


def test_a_rejected_document_meets_no_later_rule():
    cascade = Cascade(
        (Step(quality_rules.shouting, 1.0, 1.0), Step(pytest.fail, 1.0, 0.0))
    )
    assert cascade.rejection(document(LOW_QUALITY_TEXTS["shouting"])) == "shouting"
    assert cascade.rejection(document("too short")) == "base"


def test_the_order_does_not_change_which_rows_stay(spark):
    docs = make_documents_df(
        spark,
        [
            (0, generate_text("clean", 50)),
            (1, None),
            *enumerate(LOW_QUALITY_TEXTS.values(), 2),
        ],
    )
    for cascade in (
        DEFAULT_ORDER_CASCADE,
        Cascade(DEFAULT_ORDER_CASCADE.steps[::-1]),
        plan_cascade(docs),
    ):
        assert_rows_equal(
            drop_rejected(docs, cascade), collect_rows(docs.where("doc_id = 0"))
        )


def test_beyond_the_base_the_rules_agree_with_the_stored_labels(spark, data_dir):
    judged = queries.rule_verdicts(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    verdicts = collect_rows(judged.where("NOT base_failed").select("kept", "quality"))
    assert sum(kept != bool(good) for kept, good in verdicts) <= 0.01 * len(verdicts)
