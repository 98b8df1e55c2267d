"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.sources.tables import inline_table

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "archive bundle cell component content copy count cumulative document fingerprint found group hash "
    "held_out identity item_id kept key label least lot rank rate rows score shuffle_key weight winner"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha",
    "fr": "eau ou é oi ai ment que le ç è",
    "ru": "ов ст но ра ен ли ко",
}


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, adding columns to test name collisions."""
    df = inline_table(spark, ((*row, None, None)[:4] for row in rows), SCHEMA)
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "odd name.")}
    ).repartition(3)


def make_labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return inline_table(spark, rows, "doc_id long, label int")


def random_words(rng: random.Random, num_words: int, language: str = "en") -> list[str]:
    syllables = SYLLABLES[language].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_prose(rng: random.Random, num_sentences: int, language: str = "en") -> str:
    sentences = (
        " ".join(random_words(rng, rng.randint(4, 12), language))
        for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
