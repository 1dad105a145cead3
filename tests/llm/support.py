"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daytally.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
SYLLABLES = {
    "en": "th er an ing he re on st ed ly".split(),
    "de": "sch ein ung ü keit ver ch tz ö ß".split(),
    "ru": "ко ст ни я ов пр ль ж е ть".split(),
}
# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    *(
        "id",
        "label",
        "digest",
        "length",
        "key",
        "fingerprint",
        "member",
        "member_0",
        "copy_0",
    ),
    *(
        "draw_0",
        "QUOTA_0",
        "signals",
        "votes",
        "kept",
        "message",
        "lines",
        "lot",
        "col",
        "a.b",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "1234 !?",
    "One",
    "ÀÉ İ ß x y\x1cz\x85 🛒🛒 \x00 中文。\r\nSame line\nSame line\n\nSame line",
]


def prose(seed: object, words: int = 120, lang: str = "en") -> str:
    """Generate deterministic sentences and lines of synthetic words."""
    rng = random.Random(f"{seed} {lang}")
    syllables = SYLLABLES[lang]
    sentences = []
    while words > 0:
        length = min(rng.randint(4, 14), words)
        tokens = (
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(
            " ".join(tokens).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words -= length
    return "".join(sentences).strip()


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of four ways."""
    text = prose(f"junk {seed}", words)
    return [
        re.sub(r"(\S+)", r"\1###", text),
        re.sub(r"(\S+)", r"\1!!", text.upper()),
        text.replace(" ", " | "),
        re.sub(r"\S+", text.split()[1], text),
    ][seed % 4]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows with optional lang and source."""
    return create_literal_df(
        spark, ((*row, None, None)[:4] for row in rows), DOCUMENT_SCHEMA
    )


def make_edge_case_rows(long_text_words: int = 40_000) -> list[tuple]:
    """Return rows with edge-case and very long texts, duplicate rows and IDs, and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, prose("long", long_text_words)], start=1000)
    )
    return [
        *rows,
        *[(2000, prose("a"))] * 2,
        (2000, prose("b")),
        (None, prose("c")),
        (None, None),
    ]


def with_colliding_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add sentinel columns whose names collide with internal columns and `output_cols`."""
    return df.withColumns(
        dict.fromkeys((*INTERNAL_COLUMN_NAMES, *output_cols), lit("mine"))
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}
    assert len(set(map(str.lower, rows[0].__fields__))) == len(rows[0])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
