"""Small synthetic corpora for tests."""

import string
from random import Random

from pyspark.sql.functions import lit

from staypower.sources.tables import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "bytes",
    "count",
    "counts",
    "score",
    "label",
    "shard",
    "size",
    "spans",
    "task",
    "a.b",
)

_WORDS = [
    "".join(Random(seed).choices(string.ascii_lowercase, k=2 + seed % 8))
    for seed in range(3_000)
]


def prose(seed, words=120):
    """Generate sentences of synthetic words. Each seed produces a different text."""
    tokens = Random(str(seed)).choices(_WORDS, k=words)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    )


def junk(seed, words=120):
    """Generate low-quality text by corrupting prose in one of four ways."""
    tokens = prose(seed, words).split()
    return [
        " | ".join(tokens),
        " ".join(f"{word}###" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(f"{word} {word} {word}" for word in tokens),
    ][seed % 4]


def make_near_duplicate(text, *positions):
    """Return `text` with the words at the given positions replaced."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}of{len(positions)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with nulls, empty and very long texts, a duplicate row, and two texts sharing an ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "word"),
        (5, prose(-5, 40_000)),
        (6, prose(-6)),
        (6, prose(-6)),
        (7, prose(-7)),
        (7, prose(-8)),
        (None, prose(-9)),
        (None, None),
        (
            -(2**62),
            "Naïve İstanbul ΟΔΟΣ 漢字 🎁 é ▁mark\x00 <|endoftext|> it's 3.5,\x0b  twice.\n\n"
            * 2,
        ),
    ]


def create_documents_df(spark, rows):
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to test for name collisions."""
    extra_columns = {
        name: lit(None if i % 2 else "extra").cast("string")
        for i, name in enumerate(CONFLICTING_COLUMNS)
    }
    return (
        create_local_df(spark, rows, "doc_id bigint, text string")
        .withColumns(extra_columns)
        .repartition(3)
    )


def sort_rows(rows):
    """Return rows as sorted tuples for comparison. Handles nulls and preserves duplicates."""
    return sorted((tuple(row) for row in rows), key=repr)
