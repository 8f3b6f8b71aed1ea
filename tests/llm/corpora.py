"""Small test corpora. All texts, names and addresses in this folder are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forgelens.operators.frames import create_literal_df

# Names that the operators use for temporary or output columns.
CLASHING_NAMES = (
    "key found value row version size node start end score kept removed kinds names slot shard "
    "offset lot rule terms toxic _place _entry_key blocked action host site votes rank query wave "
    "vector crowd cell path count range phrase"
).split()


def documents(spark: SparkSession, rows: list, num_partitions: int = 3) -> DataFrame:
    """Create a repartitioned DataFrame from (ID, text) tuples, or from texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CLASHING_NAMES, "odd name"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(30)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows that cover edge cases.

    Includes null, empty, blank, very long and periodic texts, duplicate rows, and null and
    duplicate IDs.
    """
    duplicate_text = generate_text(1, 40)
    return [
        (0, None),
        (1, ""),
        (2, " \t\n"),
        (3, "Één"),
        (4, generate_text(2, 40_000)),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, generate_text(3, 30)),
        (6, generate_text(4, 30)),
        (7, duplicate_text.upper()),
        (8, "ab " * 400 + "\x00😀"),
        (9, generate_text(4, 30)),
        (-9, "ab " * 30),
        (None, duplicate_text),
        (None, generate_text(5, 20)),
    ]
