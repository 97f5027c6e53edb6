"""Helpers for building small test corpora. All languages, words and insults are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka to mi ru sha ne po".split(),
    "bb": "schla berg und tz keit ö ru".split(),
    "cc": "ло ви на ст ра ко".split(),
}


class Writer:
    """Generates synthetic text that is deterministic for a given seed."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def words(self, count: int, language: str = "aa") -> list[str]:
        syllables, rng = SYLLABLES[language], self.random
        return [
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
        ]

    def sentence(self, num_words: int = 10, language: str = "aa") -> str:
        return " ".join(self.words(num_words, language)).capitalize() + "."

    def prose(self, num_sentences: int, language: str = "aa") -> str:
        return " ".join(self.sentence(10, language) for _ in range(num_sentences))


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from tuples or strings. Strings use their index as ``doc_id``."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows_with_ids)


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def has_native_plan(df: DataFrame) -> bool:
    """Return whether the physical plan has no Python, pandas or Arrow operators."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
