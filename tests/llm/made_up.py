"""Builders for corpus test data. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletgrade.session import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row count fingerprint start end lines runs leader root high part digest term spans score"
).split()


def prose(seed: object, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllables = "ba ce di fo gu ha ki lo mu ne pa ré si to vü".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with conflicting columns and up to three partitions."""
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    )


def make_edge_case_rows(long_text_words: int = 70_000) -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate/null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n"),
        (9004, prose("long", long_text_words)),
        (9005, prose("twice", 40)),
        (9005, prose("twice", 40)),
        (9006, prose("one", 40)),
        (9006, "\x00 \U0001f381 İß " + prose("other", 40)),
        (None, prose("nameless", 40)),
    ]


def sort_rows(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
