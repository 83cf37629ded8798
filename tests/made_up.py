"""Helpers for building small test tables. All rows, including the corrupted ones, are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from startally import schemas
from startally.sources.tables import table_path

START = datetime(2025, 1, 30, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

PLACES = [
    "Palo Alto",
    "East Palo Alto",
    "Stanford",
    "stanford",
    "St. Ives",
    "A/B",
    "100%",
    "Peñón",
    "東京",
    "Oz",
    "7",
    "",
    "Nowhere",
]
_TOWNS = [
    *PLACES[:-1],
    "Stanford",
    "Palo Alto",
    "Stanford Mall Palo Alto",
    "palo alto",
    "Palo\xa0Alto",
    "Stx Ives",
    '"Oz"\t',
]
_POSTAL_CODES = [
    " 94301",
    " 94301",
    " 94301-1234  ",
    " 94305",
    "94301",
    " 9430",
    " 94301 USA",
    "",
]
_CATEGORIES = [
    "Food",
    "Food",
    "food",
    " Food\t",
    "Bars",
    "Bars",
    "Wine  Bars",
    "wine\xa0bars",
    "Thai (New)",
    "Ｋａｒａｏｋｅ",
    "🍜",
    "É",
    "é",
    "",
    " ",
]
_STARS = [1.0, 1.0, 2.0, 2.5, 3.0, 4.0, 4.0, 4.5, 5.0, 5.0, 5.0] * 3
_STARS += [0.0, -1.0, 0.5, 5.25, 10.0, None, math.nan, math.inf, -math.inf]
_STAR_STRINGS = [
    "5.0",
    "5",
    "4.",
    " 4.5 ",
    "3.0f",
    "2e0",
    "+1",
    "\t.5",
    "-1D",
    "10",
] * 3
_STAR_STRINGS += ["five", "4,5", "NaN", "1e999", "", ":4", "٤"]
_MALFORMED_LINES = [
    "",
    " \t",
    "::",
    "::::::",
    ":::::::",
    "b1",
    "b1::x::",
    "b1::x::::",
    "b1::x::::y",
    "b1|x|y",
    "a::b::c::::5",
]
_DELAYS = [timedelta(0), timedelta(seconds=5)] * 6 + [
    timedelta(hours=40),
    timedelta(hours=72),
    timedelta(hours=72, microseconds=1),
    timedelta(days=20),
    timedelta(microseconds=-1),
]


def timestamp_at(**offset: float) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def _make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(_make_arrow_table(schema, rows))


def make_reviews_df(spark: SparkSession, ratings: Iterable[tuple]) -> DataFrame:
    """Create a reviews DataFrame from (user_id, business_id, stars) tuples."""
    return make_df(
        spark, schemas.REVIEWS, [(f"r{i}", *rating) for i, rating in enumerate(ratings)]
    )


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write lines as one UTF-8 file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_parquet(path: Path | str, schema: str, rows: Iterable[tuple]) -> str:
    """Write rows as one Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(schema, rows), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to a data directory and return its path. Omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        write_parquet(table_path(str(data_dir), name), schema, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties and boundary timestamps, skewed toward one business and one user."""
    rng = random.Random(seed)
    choice = rng.choice
    business_ids = [f"b{i}" for i in range(40)] + [
        "",
        " b1",
        "B1",
        "é",
        "～",
        "😀",
        "u1",
        None,
    ]
    user_ids = [f"u{i}" for i in range(60)] + ["", "u\t1", "b1", None]

    def sample_business_id() -> str | None:
        return "hot" if rng.random() < 1 / 3 else choice(business_ids + ["unlisted"])

    def sample_user_id() -> str | None:
        return "busy" if rng.random() < 1 / 3 else choice(user_ids)

    def generate_listing() -> tuple[str | None, str | None]:
        address = (
            f"{rng.randrange(1, 9)} Elm St {choice(_TOWNS)},{choice(_POSTAL_CODES)}"
        )
        categories = ",".join(rng.sample(_CATEGORIES, rng.randrange(5)))
        serialized_variants = [f"List({categories})"] * 8 + [
            f"\t List({categories})  ",
            categories,
            "abc",
            None,
        ]
        return choice([address] * 10 + ["", None]), choice(serialized_variants)

    def generate_review() -> tuple:
        return (
            choice([f"r{rng.randrange(500)}"] * 20 + ["", None]),
            sample_user_id(),
            sample_business_id(),
            choice(_STARS),
        )

    def generate_timestamp() -> datetime:
        return timestamp_at(
            days=choice([0, 1, 1, 2, 30, 31, 95]),
            minutes=30 * rng.randrange(48),
            microseconds=choice([0, 0, 0, 1]),
        )

    def generate_raw_line(*fields: str | None) -> tuple[int, str]:
        line = "::".join(field or "" for field in fields)
        return rng.randrange(1, 5), choice(
            [line] * 12 + [f"{line}::extra", f"{line}::::", choice(_MALFORMED_LINES)]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(all_rows, len(all_rows))

    burst = [
        (f"low{i}", f"u{i}", "b3", 1.0, timestamp_at(days=96, hours=3 * i))
        for i in range(9)
    ]
    review_events = add_duplicates(
        [
            (*generate_review(), choice([generate_timestamp()] * 20 + [None]))
            for _ in range(500)
        ]
    )
    feed_rows = [
        (*row, (row[-1] or START) + choice(_DELAYS)) for row in review_events
    ] + [(*row, row[-1]) for row in burst]
    tied_orphans = [
        (f"t{business_id}", f"v{business_id}", business_id, 5.0)
        for business_id in ["x1", "x10", "x9", " HOT", "hot\t", "b1 ", " "]
    ]
    change_types = ["upsert"] * 8 + ["delete"] * 3 + ["DELETE", "rename", None]
    listing_pool = [generate_listing() for _ in range(3)] + [
        ("1 Elm St Nowhere", "List(Food, Novelties)")
    ]
    return {
        "places": [(place,) for place in PLACES],
        "businesses": add_duplicates(
            [
                (
                    choice(business_ids * 2 + ["hot"] * 30 + ["unreviewed"] * 4),
                    *generate_listing(),
                )
                for _ in range(110)
            ]
        ),
        "reviews": add_duplicates(
            [generate_review() for _ in range(600)] + tied_orphans
        ),
        "business_lines": add_duplicates(
            [
                generate_raw_line(sample_business_id(), *generate_listing())
                for _ in range(120)
            ]
            + [(9, text) for text in _MALFORMED_LINES]
        ),
        "review_lines": add_duplicates(
            [
                generate_raw_line(*generate_review()[:3], choice(_STAR_STRINGS))
                for _ in range(400)
            ]
            + [(9, text) for text in _MALFORMED_LINES]
        ),
        "review_feed": [(i, *row) for i, row in enumerate(feed_rows)],
        "business_changes": add_duplicates(
            [
                (
                    i,
                    sample_business_id(),
                    choice(change_types),
                    *choice([*listing_pool, generate_listing()]),
                    generate_timestamp(),
                )
                for i in range(150)
            ]
        ),
    }
