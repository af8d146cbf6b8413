"""Test sampling, fitting and scoring invariants against NumPy or pandas on the same rows."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from renewcast.features.scoring import scoring_features
from renewcast.features.training import training_features_with_dates
from renewcast.model import baselines, examples, explanation, risk, segments, validation
from renewcast.model.classifier import ChurnModel, MissingLabelError
from renewcast.model.examples import COUNT_INPUTS, MODEL_INPUTS
from renewcast.model.metrics import label_metrics
from renewcast.settings import QUERY_DATES, ModelSettings
from renewcast.sources.tables import PERIOD_ID, Tables

SETTINGS = ModelSettings(trees=4, max_depth=4)
SPLIT_DATE = datetime(2024, 3, 1)


def to_sorted_pandas(df, by=PERIOD_ID) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns).sort_values(
        by, ignore_index=True
    )


def auc(scored_pdf: pd.DataFrame) -> float:
    is_cancel = scored_pdf.actual_Y == "cancel"
    pos_scores = scored_pdf.cancel_prob[is_cancel].to_numpy()
    neg_scores = scored_pdf.cancel_prob[~is_cancel].to_numpy()
    return (np.sign(pos_scores[:, None] - neg_scores[None, :]).mean() + 1) / 2


def standardize_columns(pdf: pd.DataFrame, columns) -> np.ndarray:
    numeric_pdf = pdf.assign(subscription_type=pdf.subscription_type == "renew")[
        list(columns)
    ]
    numeric_pdf = numeric_pdf.astype(float).assign(
        **{name: np.log1p(pdf[name]) for name in COUNT_INPUTS}
    )
    return (
        ((numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std(ddof=0))
        .fillna(0)
        .to_numpy()
    )


@pytest.fixture(scope="module")
def features(spark, sample_folder):
    return training_features_with_dates(
        Tables.from_parquet(spark, sample_folder), QUERY_DATES
    )


@pytest.fixture(scope="module")
def active(spark, sample_folder):
    tables = Tables.from_parquet(spark, sample_folder)
    return scoring_features(tables, QUERY_DATES.as_of, QUERY_DATES.today)


@pytest.fixture(scope="module")
def merged(features):
    return examples.model_examples(features).checkpoint()


@pytest.fixture(scope="module")
def split(merged):
    return examples.train_test_split(merged, seed=7).checkpoint()


@pytest.fixture(scope="module")
def model(split):
    return ChurnModel.fit(split.where("split = 'train'"), SETTINGS)


@pytest.fixture(scope="module")
def later(features):
    return validation.out_of_time_scores(features, SPLIT_DATE, SETTINGS).checkpoint()


@pytest.mark.usefixtures("as_if_large")
def test_balanced_sample_and_split_sizes_are_exact_for_any_partitioning(merged, split):
    balanced_pdf = to_sorted_pandas(
        examples.balanced_sample(merged.repartition(5), seed=7)
    )
    label_counts = balanced_pdf.actual_Y.value_counts()
    assert list(balanced_pdf.groupby("actual_Y").kept.sum()) == [label_counts.min()] * 2
    assert (balanced_pdf.label_rows == balanced_pdf.actual_Y.map(label_counts)).all()
    assert (balanced_pdf.sample_rows == label_counts.min()).all()

    split_pdf = to_sorted_pandas(
        examples.train_test_split(merged.orderBy(F.desc(PERIOD_ID)), seed=7)
    )
    assert split_pdf.equals(to_sorted_pandas(split))
    assert ((split_pdf.split != "unused") == balanced_pdf.kept).all()
    assert (
        (split_pdf.split == "test").sum()
        == math.ceil(2 * label_counts.min() / 5)
        == split_pdf.test_rows[0]
    )
    assert (split_pdf.split == "train").sum() == split_pdf.train_rows[0]


def test_approx_balanced_split_is_within_tolerance(spark):
    label = F.when(F.col("id") < 4_000, "cancel").otherwise("renew")
    imbalanced_df = spark.range(20_000).select(
        F.col("id").alias(PERIOD_ID), label.alias("actual_Y")
    )
    split_pdf = to_sorted_pandas(examples.approx_balanced_split(imbalanced_df, seed=7))
    sampled_pdf = split_pdf[split_pdf.split != "unused"]
    assert set(split_pdf.keep_chance) == {1.0, 0.25}
    assert (sampled_pdf.actual_Y == "cancel").sum() == 4_000
    assert abs((sampled_pdf.actual_Y == "renew").sum() - 4_000) < 4 * math.sqrt(4_000)
    for _, label_pdf in sampled_pdf.groupby("actual_Y"):
        assert abs((label_pdf.split == "test").mean() - 0.2) < 0.025


def test_sampling_and_fitting_require_both_labels(merged):
    renewals_df = merged.where("actual_Y = 'renew'")
    assert examples.balanced_sample(renewals_df, seed=7).where("kept").isEmpty()
    assert (
        examples.approx_balanced_split(renewals_df, seed=7)
        .where("split != 'unused'")
        .isEmpty()
    )
    assert baselines.logistic_baseline(renewals_df).isEmpty()
    with pytest.raises(MissingLabelError):
        ChurnModel.fit(renewals_df, SETTINGS)


def test_model_beats_chance_on_test_split(model, split):
    scored_df = model.score(split.where("split = 'test'"))
    cancel, renew = label_metrics(scored_df).orderBy("positive_label").collect()
    scored_pdf = to_sorted_pandas(scored_df)
    assert cancel.accuracy == pytest.approx(
        100 * (scored_pdf.actual_Y == scored_pdf.predicted_Y).mean()
    )
    assert cancel.accuracy > 60
    assert (cancel.tp, cancel.fp, cancel.fn, cancel.tn) == (
        renew.tn,
        renew.fn,
        renew.fp,
        renew.tp,
    )
    assert np.allclose(scored_pdf.cancel_prob + scored_pdf.renew_prob, 1)
    assert (
        (scored_pdf.cancel_prob >= 0.5) == (scored_pdf.predicted_Y == "cancel")
    ).all()


def test_reloading_or_refitting_gives_the_same_scores(model, split, active, tmp_path):
    expected = to_sorted_pandas(model.score(active))
    model.save(str(tmp_path / "model"))
    assert to_sorted_pandas(
        ChurnModel.load(str(tmp_path / "model")).score(active)
    ).equals(expected)
    refitted_model = ChurnModel.fit(
        split.where("split = 'train'").repartition(7), SETTINGS
    )
    assert to_sorted_pandas(refitted_model.score(active)).equals(expected)


def test_scores_are_independent_of_other_rows(model, active):
    renewal_filter = "subscription_type = 'renew'"
    subset_pdf = to_sorted_pandas(
        model.score(active.where(renewal_filter).checkpoint())
    )
    assert subset_pdf.equals(
        to_sorted_pandas(model.score(active).where(renewal_filter))
    )


def test_fitting_and_scoring_handle_all_null_ratings(split, active):
    null_ratings = {"avg_rating": F.lit(None).cast("double")}
    model = ChurnModel.fit(
        split.withColumns(null_ratings), ModelSettings(trees=1, max_depth=2)
    )
    assert (
        to_sorted_pandas(model.score(active.withColumns(null_ratings)))
        .cancel_prob.between(0, 1)
        .all()
    )


def test_ranking_and_fees_at_risk(model, active):
    scored_df = model.score(active)
    ranked_pdf = to_sorted_pandas(risk.rank_by_risk(scored_df), by="risk_rank")
    assert list(ranked_pdf.risk_rank) == list(range(1, len(ranked_pdf) + 1))
    assert ranked_pdf.sort_values(
        ["cancel_prob", PERIOD_ID], ascending=[False, True]
    ).equals(ranked_pdf)

    is_open = ranked_pdf.cancelled_at.isna()
    expected = ranked_pdf.assign(
        subscription_count=1,
        fees_due=ranked_pdf.fee.astype(float),
        fees_cancelled=ranked_pdf.fee.astype(float) * ~is_open,
        flagged=is_open & (ranked_pdf.predicted_Y == "cancel"),
        fees_at_risk=ranked_pdf.fee.astype(float) * ranked_pdf.cancel_prob * is_open,
    )
    at_risk_pdf = to_sorted_pandas(
        risk.revenue_at_risk(scored_df), "remaining_days_sub"
    )
    expected_totals = (
        expected[at_risk_pdf.columns]
        .groupby("remaining_days_sub", as_index=False)
        .sum()
    )
    assert np.allclose(at_risk_pdf.astype(float), expected_totals.astype(float))


def test_future_labels_do_not_leak_into_training(features, later):
    scored_pdf = to_sorted_pandas(later)
    assert scored_pdf.start_date.min() >= SPLIT_DATE and auc(scored_pdf) > 0.65
    masked_label = F.when(
        validation.is_label_mature(SPLIT_DATE), F.col("actual_Y")
    ).otherwise("renew")
    rescored_df = validation.out_of_time_scores(
        features.withColumn("actual_Y", masked_label), SPLIT_DATE, SETTINGS
    )
    assert to_sorted_pandas(rescored_df).cancel_prob.equals(scored_pdf.cancel_prob)


def test_risk_decile_lift(later):
    scored_pdf = to_sorted_pandas(later).sort_values(
        ["cancel_prob", PERIOD_ID], ascending=[False, True]
    )
    by_decile = scored_pdf.assign(cancels=scored_pdf.actual_Y == "cancel").groupby(
        1 + 10 * np.arange(len(scored_pdf)) // len(scored_pdf)
    )
    deciles_pdf = to_sorted_pandas(validation.risk_decile_lift(later), "decile")
    cancel_counts = by_decile.cancels.sum()
    assert list(deciles_pdf.subscription_count) == list(by_decile.size())
    assert list(deciles_pdf.cancelled) == list(cancel_counts)
    assert np.allclose(deciles_pdf.mean_prob, by_decile.cancel_prob.mean())
    assert np.allclose(
        deciles_pdf.lift,
        by_decile.cancels.mean() / (cancel_counts.sum() / len(scored_pdf)),
    )
    assert np.allclose(
        deciles_pdf.captured, cancel_counts.cumsum() / cancel_counts.sum()
    )
    assert validation.risk_decile_lift(later.limit(0)).isEmpty()


def test_threshold_sweep(later):
    scored_pdf = to_sorted_pandas(later)
    sweep_pdf = to_sorted_pandas(validation.threshold_sweep(later), "threshold_percent")
    is_cancel = scored_pdf.actual_Y == "cancel"
    for row in sweep_pdf.itertuples():
        is_flagged = scored_pdf.cancel_prob >= row.threshold_percent / 100
        assert (row.tp, row.fp) == (
            (is_flagged & is_cancel).sum(),
            (is_flagged & ~is_cancel).sum(),
        )
        assert row.f1 == pytest.approx(
            200 * row.tp / (is_flagged.sum() + is_cancel.sum())
        )
    assert list(sweep_pdf.index[sweep_pdf.is_best]) == [sweep_pdf.f1.idxmax()]
    assert validation.threshold_sweep(later.limit(0)).count() == len(sweep_pdf) == 21


def test_calibration_is_monotonic_and_matches_base_rate(later):
    pdf = to_sorted_pandas(
        validation.calibrated_risk(later, datetime(2024, 4, 1)), "cancel_prob"
    )
    base_rate = (pdf.actual_Y == "cancel").mean()
    assert (
        pdf.calibrated_prob.is_monotonic_increasing
        and pdf.calibrated_prob.between(0, 1).all()
    )
    assert (
        abs(pdf.calibrated_prob.mean() - base_rate)
        < 0.05
        < abs(pdf.cancel_prob.mean() - base_rate)
    )
    uncalibrated_pdf = to_sorted_pandas(validation.calibrated_risk(later, SPLIT_DATE))
    assert uncalibrated_pdf.calibrated_prob.equals(uncalibrated_pdf.cancel_prob)


def test_backtest_falls_back_to_renewal_without_history(features):
    months = [date(2023, 1, 1), date(2024, 4, 1)]
    first, last = to_sorted_pandas(
        validation.rolling_backtest(features, months, SETTINGS), "test_month"
    ).iloc
    assert (first.history_rows, first.tp, first.fp) == (0, 0, 0) and first.n > 0
    assert last.history_rows == features.where("end_date <= '2024-03-22'").count()
    assert (
        last.n
        == features.where("year(start_date) = 2024 and month(start_date) = 4").count()
    )
    assert last.precision > 100 * last.positives / last.n


def test_tuning_uses_same_even_folds_and_flags_one_best_setting(split):
    train_df = split.where("split = 'train'")
    tuning_df = validation.model_tuning(
        train_df, ModelSettings(trees=2), grid=[(1, 0.1), (3, 0.3)]
    )
    pdf = to_sorted_pandas(tuning_df, ["setting_no", "fold"])
    assert (
        list(pdf.fold_rows)
        == [len(range(fold, train_df.count(), 3)) for fold in range(3)] * 2
    )
    assert (pdf.fit_rows + pdf.fold_rows == train_df.count()).all()
    mean_accuracy = pdf.groupby("setting_no").accuracy.mean()
    assert np.allclose(pdf.mean_accuracy, pdf.setting_no.map(mean_accuracy))
    assert (
        pdf.is_best == (pdf.setting_no == mean_accuracy.idxmax())
    ).all() and mean_accuracy.max() > 60


def test_default_grid_combines_two_depths_and_two_learning_rates(split):
    tuning_df = validation.model_tuning(
        split.where("split = 'train'"), ModelSettings(trees=1)
    )
    expected_grid = [(1, 3, 0.1), (2, 3, 0.3), (3, 6, 0.1), (4, 6, 0.3)]
    actual = tuning_df.select(
        "setting_no", "max_depth", "learning_rate", "fold"
    ).collect()
    assert sorted(actual) == [
        (*setting, fold) for setting in expected_grid for fold in (1, 2, 3)
    ]


def test_importance_is_zero_for_constant_feature(model, split):
    test_df = split.where("split = 'test'").withColumn("avg_rating", F.lit(4.0))
    pdf = to_sorted_pandas(
        explanation.feature_importance(model, test_df, seed=7), "position"
    )
    importance = dict(zip(pdf.feature, pdf.importance))
    assert (
        set(importance) == set(MODEL_INPUTS) and pdf.importance.is_monotonic_decreasing
    )
    assert np.allclose(pdf.base_auc, auc(to_sorted_pandas(model.score(test_df))))
    assert importance["avg_rating"] == 0 < importance["no_order_days"]
    single_label_df = explanation.feature_importance(
        model, test_df.where("actual_Y = 'renew'"), seed=7
    )
    assert [row.importance for row in single_label_df.collect()] == [None] * 11


def test_risk_reasons_match_rescoring_with_one_feature_replaced(model, active):
    outreach_df = active.where(risk.in_outreach_window())
    reasons_pdf = to_sorted_pandas(
        explanation.risk_reasons(model, active), [PERIOD_ID, "reason_no"]
    )
    scores = to_sorted_pandas(model.score(outreach_df)).set_index(PERIOD_ID).cancel_prob
    assert (
        set(reasons_pdf[PERIOD_ID]) == set(scores.index)
        and reasons_pdf.reason_no.max() <= 3
    )
    assert (reasons_pdf.feature.isna() == (reasons_pdf.risk_added == 0)).all()
    assert reasons_pdf.groupby(PERIOD_ID).risk_added.is_monotonic_decreasing.all()

    inactivity_pdf = reasons_pdf[reasons_pdf.feature == "no_order_days"].set_index(
        PERIOD_ID
    )
    counterfactual_df = outreach_df.withColumn(
        "no_order_days", F.lit(int(inactivity_pdf.typical_value.iloc[0]))
    )
    score_deltas = (
        scores
        - to_sorted_pandas(model.score(counterfactual_df))
        .set_index(PERIOD_ID)
        .cancel_prob
    )
    assert np.allclose(inactivity_pdf.risk_added, score_deltas[inactivity_pdf.index])


def test_odds_ratios_match_newtons_method(merged):
    pdf = to_sorted_pandas(merged)
    inputs = np.column_stack(
        [standardize_columns(pdf, MODEL_INPUTS), np.ones(len(pdf))]
    )
    is_cancel = (pdf.actual_Y == "cancel").to_numpy()
    l2_penalty = np.array([0.01] * 11 + [0])
    weights = np.zeros(12)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        gradient = inputs.T @ (probs - is_cancel) / len(pdf) + l2_penalty * weights
        hessian = (inputs.T * probs * (1 - probs)) @ inputs / len(pdf) + np.diag(
            l2_penalty
        )
        weights -= np.linalg.solve(hessian, gradient)
    expected = dict(zip([*MODEL_INPUTS, "intercept"], np.exp(weights)))
    assert dict(baselines.logistic_baseline(merged).collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_segments_are_compact_and_numbered_by_size(active):
    pdf = to_sorted_pandas(segments.subscriber_segments(active, seed=7))
    points = standardize_columns(to_sorted_pandas(active), segments.SEGMENT_INPUTS)
    assignments = pdf.segment.to_numpy() - 1
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assert np.allclose(
        pdf.squared_distance, distances[np.arange(len(pdf)), assignments]
    )
    assert (
        distances.argmin(axis=1) == assignments
    ).mean() >= 0.95 and pdf.squared_distance.mean() < 5
    assert pdf.groupby("segment").size().is_monotonic_decreasing


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_rows_than_segments(active, size):
    small_df = active.orderBy(PERIOD_ID).limit(size)
    pdf = to_sorted_pandas(segments.subscriber_segments(small_df, seed=7))
    assert (
        list(pdf.segment) == list(range(1, size + 1))
        and (pdf.squared_distance == 0).all()
    )
