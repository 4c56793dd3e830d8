"""Synthetic texts and the edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.sources.tables import create_literal_df

# Column names that collide with those used by the operators.
CONFLICTING_COLUMNS = """row row_key node host hash chunk removed remaining spans start length kept group copies found
matches value features probability tokens score counts n_words a.b""".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate random words. Texts from different seeds do not share word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[pos : pos + words_per_line])
        for pos in range(0, n_words, words_per_line)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    return [
        (9_000, None),
        (9_001, ""),
        (9_002, " \n\t\n"),
        (9_003, "one"),
        (9_004, "Größe\u00a0naïve 日本語のテキスト 🙂 \x00 a\x0bb\x0cc\r\nd"),
        (9_005, generate_text(905, long_text_words)),
        (9_006, generate_text(906, 120)),
        (9_006, generate_text(906, 120)),
        (9_007, generate_text(907, 120)),
        (9_007, generate_text(908, 120)),
        (None, generate_text(909, 120)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame from the rows and append the `CONFLICTING_COLUMNS`."""
    df = create_literal_df(spark, rows, schema).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
