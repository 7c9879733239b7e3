"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.literals import create_literal_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = """
    bands before block cell component component_id contaminated copy count digest draw hash id item_id kept mix_cell
    mix_plan n_items pattern place rank rank_cell score sketch start stretches tokens total toxic weight words a.b Size
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words. Different seeds produce different words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfgklnpqrtvwz", k=7)) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, returning an empty string for null input."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows`` with an extra column for each name in ``CLASHING_NAMES``."""
    return create_literal_df(spark, rows, schema).select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES)
    )


def apply_to_texts(
    spark: SparkSession, texts: Iterable[str | None], expr: Column
) -> list:
    """Evaluate an expression over the ``text`` column and return one result per input text."""
    return [
        value
        for _, value in documents(spark, enumerate(texts))
        .select("doc_id", expr)
        .collect()
    ]


def read_input_columns(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
