import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from renewcast.llm import line_dedup, queries
from renewcast.llm.edit_distance import (
    banded_levenshtein,
    bigram_parity,
    passes_parity_filter,
)
from renewcast.llm.line_dedup import (
    LineMatchConfig,
    dedup_lines,
    find_matching_line_pairs,
)
from tests.llm.made_up import WORD_PATTERN, documents, edge_case_rows, get_executed_plan


def _apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str
) -> str:
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        n_deleted, n_inserted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * n_inserted
            + text[position + n_deleted :]
        )
    return text


def _brute_force_dedup(texts: dict[int, str], config: LineMatchConfig) -> list[tuple]:
    """Deduplicate lines by comparing each one with all earlier lines.

    Characters are mapped to ASCII first because DuckDB measures edit distance in bytes.
    """
    ascii_map = {
        ord(char): 1 + n for n, char in enumerate(set("".join(texts.values())))
    }
    lines = [
        {"doc_id": doc_id, "position": position, "line": line.translate(ascii_map)}
        for doc_id, text in texts.items()
        for position, line in enumerate(text.split("\n"))
        if WORD_PATTERN.search(line)
    ]
    conn = duckdb.connect()
    conn.register("lines", pa.Table.from_pylist(lines))
    duplicates = conn.sql(f"""
        SELECT b.doc_id, b.position, bool_and(a.line <> b.line)
        FROM lines a JOIN lines b
          ON length(a.line) BETWEEN length(b.line) - {config.max_edits}
                                AND length(b.line) + {config.max_edits}
        WHERE (a.doc_id, a.position) < (b.doc_id, b.position)
          AND levenshtein(a.line, b.line) <= least(
            {config.max_edits},
            least(length(a.line), length(b.line)) // {config.letters_per_edit})
        GROUP BY ALL ORDER BY ALL""").fetchall()
    expected = []
    for doc_id, text in sorted(texts.items()):
        removed = {
            position: is_fuzzy
            for dup_doc_id, position, is_fuzzy in duplicates
            if dup_doc_id == doc_id
        }
        deduped_text = "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed
        )
        n_lines = sum(line["doc_id"] == doc_id for line in lines)
        expected.append(
            (doc_id, deduped_text, n_lines, list(removed), sum(removed.values()))
        )
    return expected


@pytest.mark.parametrize("bound", [0, 1, 2, 5, 20])
def test_banded_levenshtein_matches_exact_distance_up_to_bound(spark, bound):
    rng, alphabet = random.Random(bound), "abé🙂 "
    originals = [
        "".join(rng.choices(alphabet, k=length)) for length in [0, 1, 2, 5, 9, 90] * 500
    ]
    max_edits = 2 * bound + 4
    pairs = [
        (text, _apply_random_edits(rng, text, rng.randint(0, max_edits), alphabet))
        for text in originals
    ]
    left, right = F.col("one"), F.col("other")
    exact_distance = F.levenshtein(left, right)
    result_df = spark.createDataFrame(pairs, "one string, other string").select(
        banded_levenshtein(left, right, bound),
        F.least(exact_distance, F.lit(bound + 1)),
        passes_parity_filter(bigram_parity(left), bigram_parity(right), exact_distance),
    )
    assert set(result_df.collect()) == {
        (distance, distance, True) for distance in range(bound + 2)
    }


def test_keeps_first_occurrences_and_blank_lines(spark):
    docs_df = documents(
        spark,
        [
            (
                2,
                "Accept all cookies to continue\nYes.\n\nPage 17 of the archive\nSomething new",
            ),
            (1, "Accept all cookies to continue\n\nNo.\nPage 9 of the archive\nNo.\n"),
            (3, "Accept al cookies to continue!"),
        ],
    )
    deduped_df = dedup_lines(docs_df.select("doc_id", "text"))
    assert sorted(deduped_df.collect()) == [
        (
            1,
            "Accept all cookies to continue\n\nNo.\nPage 9 of the archive\n",
            4,
            [4],
            0,
        ),
        (2, "Yes.\n\nSomething new", 4, [0, 3], 1),
        (3, "", 1, [0], 1),
    ]
    assert "Python" not in get_executed_plan(deduped_df)


@pytest.mark.parametrize(
    "matching",
    [
        LineMatchConfig(block_lines=8),
        LineMatchConfig(crowd_lines=0),
        LineMatchConfig(3, 4, crowd_lines=3, block_lines=8),
        LineMatchConfig(0, 1),
    ],
    ids=str,
)
def test_hot_buckets_of_similar_lines_match_brute_force(spark, as_if_large, matching):
    rng, alphabet = random.Random(4), "abcé🙂 "
    lines = ["".join(rng.choices(alphabet, k=rng.randint(3, 45))) for _ in range(60)]
    lines += [
        f"Posted by the usual author, number {rng.randrange(10**6)}" for _ in range(200)
    ]
    for _ in range(700):
        lines.append(
            _apply_random_edits(rng, rng.choice(lines), rng.randint(0, 4), alphabet)
        )
    rng.shuffle(lines)
    texts = {n: "\n".join(lines[n::120]) for n in range(120)}

    deduped_df = dedup_lines(
        documents(spark, texts.items()).select("doc_id", "text"), matching
    )

    assert sorted(deduped_df.collect()) == _brute_force_dedup(texts, matching)


@pytest.mark.parametrize(
    "template", ["{}{} " + "-" * 90, "{} " + "-" * 90 + " {}"], ids=["1", "2"]
)
def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch, template):
    rng = random.Random(5)
    max_bucket_sizes = []
    original_near_copies = line_dedup._near_copies

    def spy_near_copies(entries_df, config):
        max_bucket_sizes.append(entries_df.agg(F.max("crowd")).first()[0])
        return original_near_copies(entries_df, config)

    monkeypatch.setattr(line_dedup, "_near_copies", spy_near_copies)
    lines = [
        template.format(rng.randbytes(8).hex(), rng.randbytes(8).hex())
        for _ in range(5_000)
    ]
    lines += [_apply_random_edits(rng, line, 2, "xyz") for line in lines[:100]]

    deduped_df = dedup_lines(documents(spark, enumerate(lines)))

    assert sorted(row.doc_id for row in deduped_df.collect() if row.text) == list(
        range(5_000)
    )
    # Only edited lines whose length changed still share a bucket, as there are too few to re-split.
    assert max_bucket_sizes[0] <= 100


def test_finds_all_matching_pairs_of_distinct_lines(spark, no_docs):
    rng = random.Random(6)
    lines = ["the same old line, once again"]
    for _ in range(200):
        lines.append(_apply_random_edits(rng, rng.choice(lines), 1, "ab"))
    first_occurrences = [{"id": lines.index(line), "line": line} for line in set(lines)]
    conn = duckdb.connect()
    conn.register("lines", pa.Table.from_pylist(first_occurrences))
    expected = conn.sql(
        "SELECT b.id, 0, a.id, 0, levenshtein(a.line, b.line) AS distance FROM lines a, lines b"
        " WHERE a.id < b.id AND distance <= 2 ORDER BY ALL"
    ).fetchall()

    pairs_df = find_matching_line_pairs(
        documents(spark, enumerate(lines)), LineMatchConfig(crowd_lines=8)
    )

    assert sorted(pairs_df.collect()) == expected and len(expected) > len(lines)
    assert find_matching_line_pairs(no_docs).collect() == []


def test_smallest_sample_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        duckdb.sql(
            f"SELECT doc_id, text FROM '{data_dir}/documents.parquet'"
        ).fetchall()
    )
    actual = queries.line_dedup(spark, data_dir).collect()
    assert sorted(actual) == _brute_force_dedup(texts, LineMatchConfig())


def test_edge_case_rows_without_duplicates_are_unchanged(odd_docs, no_docs):
    deduped_df = dedup_lines(odd_docs)
    assert deduped_df.columns == [
        *odd_docs.columns,
        "n_lines",
        "removed_lines",
        "n_near_lines",
    ]
    actual = deduped_df.select("doc_id", "text", "lang", "source").collect()
    assert Counter(actual) == Counter(edge_case_rows())
    assert dedup_lines(no_docs).collect() == []


def test_null_doc_id_sorts_last(spark):
    docs_df = documents(
        spark, [(None, "the very same line"), (7, "the very same line")]
    )
    assert dict(dedup_lines(docs_df).select("doc_id", "text").collect()) == {
        7: "the very same line",
        None: "",
    }
