"""Small made-up tables for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Ids and texts, then columns whose names the operators use for their own results.
DOCUMENT = (
    "doc_id long, text string, lang string, n_chars long, score string, row_key string, set_id string, n_tokens string, "
    "n_words string, key string, shard string, component string"
)


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame(
        [(i, t, "en", None if t is None else len(t), *["x"] * 8) for i, t in rows], DOCUMENT
    )


def words(seed: int, count: int, kinds: int = 400) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("aeioubcdlmnrst", k=2 + pick.randrange(kinds) % 7)) for _ in range(count)]


def odd_texts() -> list[tuple[int | None, str | None]]:
    """NULLs, empty and blank texts, repeated ids and rows, other scripts, one very long text."""
    return [
        (1, None), (2, ""), (3, "   "), (4, "one"), (5, "one two"), (6, "Ein Wort\nund  zwei"), (6, "another text for six"),
        (7, "same row twice"), (7, "same row twice"), (None, "no id here"), (None, None), (8, "日本語のテキスト 漢字 é ü \U0001f600"),
        (9, "\t leading and trailing \n"), (10, " ".join(words(1, 30_000))), (11, "x" * 50_000), (12, "a▁b \\ <turn> \x00"),
    ]
