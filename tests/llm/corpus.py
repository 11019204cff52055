"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ke ri so mu tan vel dor ish ün ré pa lo gi".split()
_STOP_WORDS = "the of and to in a".split()
BLANK_TEXTS = [None, "", " \t\n\x0b\x0c\r "]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(chance: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        if chance.random() < 0.25:
            return chance.choice(_STOP_WORDS)
        return "".join(chance.choices(_SYLLABLES, k=chance.randint(2, 4)))

    return [generate_word() for _ in range(count)]


def prose(chance: random.Random, count: int) -> str:
    return " ".join(random_words(chance, count))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one that needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "a.b")})


def assert_columns_preserved(row, *names: str) -> None:
    assert {row[name] for name in (*names, "a.b")} == {"mine"}


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
