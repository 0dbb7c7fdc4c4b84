"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_prose(seed: int, n_words: int, line_words: int = 20) -> str:
    """Generate lines of random words, each line ending in a period."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdklmnprst", k=rng.randint(2, 7)))
        for _ in range(n_words)
    ]
    lines = [
        words[start : start + line_words] for start in range(0, n_words, line_words)
    ]
    return "\n".join(" ".join(line) + "." for line in lines)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in full_rows], DOCUMENT_SCHEMA
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, random_prose(1, 80), "en", "web"),
        (1, random_prose(1, 80), "en", "web"),
        (2, random_prose(2, 80), None, None),
        (2, random_prose(3, 80), "en", "books"),
        (None, random_prose(4, 80), "en", "web"),
        (None, None, None, None),
        (5, "", "en", "web"),
        (6, " \t\n", "en", ""),
        (7, random_prose(7, 60_000), "en", "books"),
        (8, "x" * 70_000, "en", "web"),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, plus a column with a dot in its name and a non-orderable map column."""
    extra_columns = {name: lit("extra") for name in (*names, "odd.name")}
    return df.withColumns({**extra_columns, "labels": create_map(lit("a"), lit(1))})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
