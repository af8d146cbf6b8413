import math
import random
from collections import Counter, defaultdict

import pytest

from renewcast.llm import queries
from renewcast.llm.mixing import (
    MixConfig,
    mix_documents,
    build_mix_plan,
    compute_source_targets,
)
from tests.llm.made_up import WORD_PATTERN, documents, edge_case_rows


def _expected_targets(sizes: dict) -> dict:
    """Allocate the total size across sources, assigning weights 5, 2, 1 round-robin.

    Each source is capped at three epochs, and the excess is redistributed to the rest.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def _assert_meets_targets(rows) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in _expected_targets(sizes).items():
        source_rows, rate = by_source[source], target / max(1, sizes[source])
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def _skewed_rows() -> list[tuple]:
    rng = random.Random(7)
    counts = {
        "hot": 900,
        "Zebra": 5,
        "apple": 200,
        "éclair": 30,
        "～": 60,
        "🙂": 2,
        None: 90,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randint(0, 40), "en", source) for n, source in enumerate(sources)
    ]
    return [*rows, (-1, "", "en", "wordless")]


def test_sample_mix_meets_source_targets(spark, sample_folder, sample_texts):
    rows = queries.source_mix(spark, sample_folder).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(WORD_PATTERN.findall(text)) for doc_id, text in sample_texts.items()
    }
    assert all(row.taken == row.copies * row.size for row in rows)
    _assert_meets_targets(rows)


def test_splitting_skewed_source_does_not_change_sampling(spark, large_session):
    unsplit_plan, split_plan = (
        sorted(
            build_mix_plan(
                documents(session, _skewed_rows()), queries.TRAINING_MIX
            ).collect()
        )
        for session in (spark, large_session)
    )
    _assert_meets_targets(split_plan)
    assert unsplit_plan == split_plan
    reseeded_df = build_mix_plan(
        documents(spark, _skewed_rows()), MixConfig((5, 2, 1), seed=1)
    )
    assert sorted(reseeded_df.collect()) != unsplit_plan


@pytest.mark.parametrize(
    ("share", "expected"),
    [
        (0.5, {"a": 20, "b": 360, "c": 0, None: 120}),
        (9, {"a": 20, "b": 800, "c": 0, None: 180}),
    ],
)
def test_targets_respect_named_weights_and_epoch_cap(spark, share, expected):
    sizes = [("a", 10), ("b", 400), ("c", 500), (None, 90)]
    config = MixConfig(
        {"a": 6, "b": 3, None: 1, "absent": 5}, share=share, max_epochs=2
    )
    targets_df = compute_source_targets(
        spark.createDataFrame(sizes, "source string, source_size long"), config
    )
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        expected
    )


def test_edge_case_rows_are_replicated_according_to_plan(odd_docs, no_docs):
    plan = build_mix_plan(odd_docs, queries.TRAINING_MIX).collect()
    assert len(plan) == len(edge_case_rows())
    _assert_meets_targets(plan)

    mixed_df = mix_documents(odd_docs, queries.TRAINING_MIX)

    assert mixed_df.columns == odd_docs.columns
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert Counter(mixed_df.select("doc_id", "source").collect()) == Counter(expected)
    assert mix_documents(no_docs, queries.TRAINING_MIX).collect() == []
