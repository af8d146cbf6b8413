import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from renewcast.llm import quality_rules, queries
from renewcast.llm.quality_rules import (
    RiskControlConfig,
    binomial_cdf,
    calibrate_cutoffs,
    apply_quality_rules,
)
from tests.llm.made_up import (
    WORD_PATTERN,
    documents,
    edge_case_rows,
    get_executed_plan,
    prose,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _reference_base_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def _exact_cdf(max_successes: int, trials: int, probability: Fraction) -> float:
    terms = (
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(max_successes + 1)
    )
    return float(sum(terms))


def _labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 228), (3, 400), (40, 3000), (3, 3), (150, 10_000)]
    cases_df = spark.createDataFrame(cases, "k long, n long")
    actual = [
        row[0]
        for row in cases_df.select(binomial_cdf(F.col("k"), F.col("n"), 0.02)).collect()
    ]
    assert actual == pytest.approx(
        [_exact_cdf(*case, Fraction(1, 50)) for case in cases], rel=1e-9
    )


def test_rejects_low_quality_and_keeps_high_quality_sample_documents(
    spark, sample_folder, sample_texts, sample_quality
):
    rows = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_folder).collect()
    }
    assert {
        doc_id: tuple(row[name] for name in BASE_COLUMNS)
        for doc_id, row in rows.items()
    } == {
        doc_id: _reference_base_metrics(text) for doc_id, text in sample_texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows.values())
    confusion_matrix = Counter(
        (quality, rows[doc_id].kept)
        for doc_id, quality in sample_quality.items()
        if not rows[doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


@pytest.mark.parametrize("broadcast_ids", [0, 10_000])
def test_calibration_selects_strictest_certified_level_per_stratum(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(quality_rules, "_MAX_BROADCAST_IDS", broadcast_ids)
    rng = random.Random(6)

    def make_text(n_symbols: int = 0) -> str:
        return prose(rng, 100) + "#" * n_symbols

    # High-quality code is symbol-heavy. One outlier in 120 is tolerated; two in 130 would
    # also pass without the Bonferroni correction.
    good_texts_by_lang = {
        "prose": [make_text() for _ in range(119)] + [make_text(155)],
        "noisy": [make_text() for _ in range(128)] + [make_text(155), make_text(125)],
        "code": [make_text(55) for _ in range(120)],
        "rare": [make_text() for _ in range(20)],
        None: [make_text() for _ in range(20)],
    }
    rows = [
        (text, lang) for lang, texts in good_texts_by_lang.items() for text in texts
    ]
    docs_df = documents(spark, [(n, *row) for n, row in enumerate(rows)])
    labels_df = _labels_df(
        spark, [(n, 1) for n in range(len(rows))] * 2 + [(0, None), (None, 1)]
    )
    config = RiskControlConfig(
        max_false_rejection=0.05, confidence=0.92, min_holdout=100
    )

    cutoffs_df = calibrate_cutoffs(docs_df.union(docs_df), labels_df, config)

    by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert {
        name: (row.n_holdout, row.level, row.n_rejected)
        for name, row in by_stratum.items()
    } == {
        '{"lang":"prose"}': (120, 20, 1),
        '{"lang":"noisy"}': (130, 8, 1),
        '{"lang":"code"}': (120, 15, 0),
        None: (40, 0, 0),
    }
    assert 0.08 / 4 < _exact_cdf(2, 130, Fraction(1, 20)) < 0.08
    assert by_stratum['{"lang":"prose"}'].p_value == pytest.approx(
        _exact_cdf(1, 120, Fraction(1, 20))
    )
    assert by_stratum['{"lang":"code"}'].symbols == pytest.approx(0.6)
    new_docs_df = documents(
        spark,
        [(0, make_text(55), lang) for lang in ("prose", "code", "rare", "unseen")],
    )
    violations_df = apply_quality_rules(new_docs_df, cutoffs_df, config).select(
        "lang", "broken_rules"
    )
    assert dict(violations_df.collect()) == {
        "prose": ["symbols"],
        "code": [],
        "rare": [],
        "unseen": [],
    }


def test_edge_case_rows_without_labels_fall_back_to_base_rules(
    spark, as_if_large, odd_docs, no_docs
):
    cutoffs_df = calibrate_cutoffs(odd_docs, _labels_df(spark, []))
    actual = (
        apply_quality_rules(odd_docs, cutoffs_df)
        .select("doc_id", *BASE_COLUMNS, "kept", "row")
        .collect()
    )
    expected = [
        (doc_id, *_reference_base_metrics(text))
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert Counter(actual) == Counter((*row, not row[-1], "mine") for row in expected)
    assert (
        apply_quality_rules(
            no_docs, calibrate_cutoffs(no_docs, _labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(spark, odd_docs):
    cutoffs_df = calibrate_cutoffs(odd_docs, _labels_df(spark, [(40, 1), (50, 1)]))
    plan = get_executed_plan(apply_quality_rules(odd_docs, cutoffs_df).filter("kept"))
    assert plan.count("array_distinct(flatten(") == 1
    assert "Python" not in plan and "Exchange hashpartitioning" not in plan
