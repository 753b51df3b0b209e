"""Synthetic documents for testing the text operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.session import small_frame

SYLLABLES = ("ka", "lo", "mi", "ten", "ru", "sha", "vo", "ni", "dar", "pe", "qua", "zé")
# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "row",
        "carried",
        "words",
        "lines",
        "kept",
        "score",
        "n_words",
        "good",
        "draw",
        "spans",
        "item_ids",
        "ids",
    ),
    *(
        "digest",
        "component_id",
        "repeat_no",
        "lane",
        "held_out",
        "length",
        "offset",
        "level",
        "license",
        "a.b",
    ),
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(
    seed: int, word_count: int, syllables: Iterable[str] = SYLLABLES
) -> list[str]:
    rng, syllables = random.Random(seed), list(syllables)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(word_count)
    ]


def generate_text(
    seed: int, word_count: int = 60, syllables: Iterable[str] = SYLLABLES
) -> str:
    """Generate random text with eight words per sentence and three sentences per line."""
    sampled_words = words(seed, word_count, syllables)
    sentences = [
        " ".join(sampled_words[start : start + 8]).capitalize() + "."
        for start in range(0, word_count, 8)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "### 123 !!!",
    "ÉCOLE école ﬁ İß é  no break \x00\x01 \x1c\x85 日本語 😀 ΟΔΟΣ",
    "<s> </s> <unk> <|endoftext|> <|ENDOFTEXT|>it's ▁marked   spaces ",
    "again and again " * 30,
    "same line\nsame line\n \n \nsame line\r\n",
    "x" * 3000 + " " * 700 + "the" * 900,
    generate_text(1, 30_000),
)
# All edge-case texts, three copies of a normal row, the same text under another id, and two rows with a null id.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, generate_text(2))] * 3,
    (-5, generate_text(2)),
    (None, generate_text(3)),
    (None, None),
)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return small_frame(spark, rows, "doc_id long, text string").coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def lower_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def to_sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in {"documents", "benchmark"} - tables.keys():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
