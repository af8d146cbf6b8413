"""Synthetic documents for tests. None of the text is real."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "trailing spaces   ",
    "  leading and  double   spaces\n\n\nand blank lines \n x",
    "It's, they'll; I'D 'RE 12345 6.5e-3",
    "no break   space em 　wide \u0085next \x1fline end",
    "ÀÉÎ İstanbul ΟΔΟΣ ΟΔΟΣ. straße é ́accent",
    "日本語のテキスト 🙂🙂 👩‍👩‍👧 \U0010ffff \x00 nul",
    "special <|endoftext|> strings<|startoftext|> <s> </s>",
    "again " * 80,
    "x" * 5000,
]

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row identity n node root size copies target key line position length text_2 stratum level "
    "measures kept score ids tokens n_tokens n_words fingerprint component_id content result"
).split()


def prose(rng: random.Random, words: int, per_line: int = 12) -> str:
    syllables = [
        "ba",
        "ker",
        "lo",
        "min",
        "su",
        "tre",
        "va",
        "né",
        "or",
        "pi",
        "dal",
        "en",
    ]
    random_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(random_words[i : i + per_line]) + "."
        for i in range(0, words, per_line)
    )


def documents(spark: SparkSession, rows, lang="en", source="web") -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    rows_with_defaults = [(*row, *(lang, source)[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return spark.createDataFrame(rows_with_length, DOCUMENTS_SCHEMA).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, nulls in each column and duplicate rows and ids."""
    rng = random.Random(5)
    duplicate_row = (50, prose(rng, 70), "en", "web")
    return [
        *[(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
        (40, prose(rng, 70_000), "en", "books"),
        (41, prose(rng, 60), None, None),
        (None, prose(rng, 65), "en", "web"),
        (None, None, None, None),
        duplicate_row,
        duplicate_row,
        (51, prose(rng, 75), "de", "web"),
        (51, prose(rng, 80), "de", "books"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
