"""Synthetic documents for the corpus tests. None of the text comes from real sources."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmart.runtime.frames import create_local_df

SYLLABLES = {
    "xa": "ka ti mo ru sa ne li po".split(),
    "xb": "schö ber ung äch zei gla".split(),
    "xc": "ду ма ли ст во".split(),
}

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = "id variant label row start end count size number queue score rank words seed item vector a.b".split()


def generate_text(seed: int, num_words: int, lang: str = "xa") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, edits: int = 1) -> str:
    rng, words = Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, empty, periodic and very long texts, duplicate rows and ids, and a passage in a third of all rows."""
    shared_passage = generate_text(1, 120)
    original = generate_text(2, 300, "xb")
    return [
        (0, None),
        (1, ""),
        (2, " \t\n\x0b\x0c\r"),
        (3, "?! 123"),
        (4, "a" * 3000),
        (5, "la " * 500),
        (6, "la " * 20 + "ka ti " * 200),
        (7, "no\xa0break here \x1c \x00 🎬 İstanbul " * 30),
        (8, f"{generate_text(3, 60_000)} {shared_passage} {generate_text(3, 100)}"),
        (-9, original),
        (10, original),
        (11, apply_random_edits(original, 1, edits=3)),
        (12, original.upper().replace(" ", "\n")),
        *[(13, generate_text(4, 100))] * 2,
        (14, generate_text(5, 100)),
        (14, f"{generate_text(5, 100)} and more"),
        (None, generate_text(6, 100)),
        (None, f"{generate_text(6, 100)} {shared_passage}"),
        (2**62, generate_text(7, 90, "xc")),
        *(
            (
                100 + n,
                f"{generate_text(100 + n, n)} {shared_passage} {generate_text(200 + n, 12 - n)}",
            )
            for n in range(12)
        ),
    ]


def add_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES})


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to test for name collisions."""
    return add_colliding_columns(create_local_df(spark, rows, schema).repartition(3))


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    actual = (
        df.select([col(f"`{name}`") for name in COLLIDING_COLUMN_NAMES])
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        tuple(f"own {name}" for name in COLLIDING_COLUMN_NAMES)
    ]
