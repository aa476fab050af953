"""Synthetic test data, including edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally or in their output.
_CONFLICTING_COLUMNS = (
    "block component count doc_key domain hits ids kept label leaf measures membership n n_tokens "
    "place posterior rank rate result row score set_id shard shingles spans start targets word"
).split()

_STOP_WORDS = "the of and to a in is that it for".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences that mix English stop words with random words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS)
        letters = rng.choices("abdeghilmnorstu", k=rng.randint(4, 9))
        return "".join(letters) + rng.choice([""] * 9 + ["."])

    return " ".join(generate_word() for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "  One  two\tthree\nfour  ",
    "a\u00a0b\u2028c\u0085d\x1ce\x00f",
    "Été ÉTÉ İi ΟΔΟΣ e\u0301 \U0001f600\U00020000 日本語のテキスト",
    "<|endoftext|> and <|startoftext|>x<|endoftext|",
    "don't we'll 1234 '' ... \\ \ufffd",
    "x" * 20_000,
    "line one\n\nline one\n \n \nline two\nline one",
    "again and again " * 40,
    generate_text(1, 30),
    generate_text(1, 30),
    generate_text(2, 20_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add map columns, which cannot be compared or hashed, with names likely to collide."""
    return df.withColumns(
        dict.fromkeys([*_CONFLICTING_COLUMNS, "a.b"], F.create_map(F.lit(1), F.lit(2)))
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], lang: str | None = "en"
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs and add conflicting columns."""
    docs = create_df(spark, rows, "doc_id bigint, text string").withColumns(
        {
            "lang": F.lit(lang).cast("string"),
            "source": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("bigint"),
        }
    )
    return with_conflicting_columns(docs)


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with ids, plus a duplicate row and a row with a null id."""
    return [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
