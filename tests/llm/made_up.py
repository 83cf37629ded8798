"""Small test corpora. All words, including the corrupted ones, are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import make_df

SYLLABLES = ["ba", "do", "ke", "li", "mu", "no", "pra", "sti", "tu", "ve", "wo", "zé"]

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = [
    "start",
    "length",
    "score",
    "kept",
    "label",
    "hash",
    "words",
    "spans",
    "count",
    "others",
    "digest",
]


def generate_text(seed: object, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def perturb_text(text: str, edit_rate: float, seed: object) -> str:
    """Apply a random substitution, deletion or insertion at each word with probability ``edit_rate``."""
    rng = random.Random(repr(seed))
    words = []
    for word in text.split():
        new_word = f"edit{rng.randrange(10**6)}"
        words += (
            rng.choice([[new_word], [], [word, new_word]])
            if rng.random() < edit_rate
            else [word]
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 34 -- !!",
    "\x00\x00 nul\x00 \x7f",
    "A\xa0B\N{LINE SEPARATOR}C\x85D\x1cE İstanbul \N{KELVIN SIGN}",
    "東京 😀😀 e\N{COMBINING ACUTE ACCENT} " * 30,
    "a" * 3_000,
    "ab " * 1_000,
    generate_text("twin", 60),
    generate_text("twin", 60),
    generate_text("long", 60_000),
]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    extra_columns: str = "",
    partitions: int | None = None,
) -> DataFrame:
    """Build a corpus from (id, text, ...) rows, with the string columns in ``extra_columns`` and ``CLASHING_COLUMNS``."""
    docs = make_df(
        spark,
        ", ".join(
            [
                "doc_id bigint",
                *(f"{name} string" for name in ["text", *extra_columns.split()]),
            ]
        ),
        rows,
    )
    docs = docs.withColumns({name: lit("clash") for name in CLASHING_COLUMNS})
    return docs.repartition(partitions, "doc_id") if partitions else docs


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a labels DataFrame from (id, label) rows."""
    return make_df(spark, "doc_id bigint, label bigint", rows)


def add_duplicate_and_null_ids(rows: list[tuple]) -> list[tuple]:
    """Return the rows plus three copies of the first: one exact, one with empty text and one with a null id."""
    doc_id, text, *extra_values = rows[0]
    return [*rows, rows[0], (doc_id, "", *extra_values), (None, text, *extra_values)]
