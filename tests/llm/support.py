"""Helpers for generating synthetic text and small document DataFrames."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from costloom.operators.frames import create_literal_df

Row = tuple[int | None, str | None]

_SYLLABLES = "ba be bo da di du fa fe ka ko la li lu ma me mi na no ra re ri sa so ta te tu va vi zé ñu".split()
_STOP_WORDS = "the of and to a in is that it for".split()

# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = "doc version row salt start end data part node tile rank counts slots task place ids length".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, about a quarter of which are English stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"changed{tag}at{position}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Build rows covering null and empty text, null ids, duplicate rows and ids, special characters and long text."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t "),
        (None, None),
        (None, prose(9001, 60)),
        (first_id + 3, prose(9002, 70)),
        (first_id + 3, prose(9002, 70)),
        (first_id + 4, prose(9003, 55)),
        (first_id + 4, prose(9004, 65)),
        (
            first_id + 5,
            "İstanbul ΟΔΟΣ 語句 \U0001f600 é x\x00y <|endoftext|>\r\n\n  it's",
        ),
        (-(2**63), "one"),
        (2**63 - 1, prose(9005, 30_000)),
    ]


def make_documents(
    spark: SparkSession, rows: Sequence[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus the columns in ``CONFLICTING_COLUMN_NAMES``."""
    df = create_literal_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("other")))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
