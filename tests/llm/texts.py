"""Helpers for building synthetic text and edge-case input for corpus operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

# Column names the operators use themselves, added to test input to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id row size count label score words item width start fingerprint shard slot host path rule "
    "verdict template purity shape segment cluster pool total vector query rank kept group part "
    "draw n_tokens bin_id component_id similarity"
).split()


def words(
    rng: random.Random, num_words: int, stem: str = "w", kinds: int = 5000
) -> list[str]:
    return [f"{stem}{rng.randrange(kinds)}" for _ in range(num_words)]


def make_random_text(
    rng: random.Random, num_words: int, stem: str = "w", kinds: int = 5000
) -> str:
    return " ".join(words(rng, num_words, stem, kinds))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("x")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with all conflicting columns, in at most two partitions."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string")
    ).coalesce(2)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
