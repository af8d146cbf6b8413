from datetime import datetime

import pytest

from renewcast.features.training import training_features_with_dates
from renewcast.model.classifier import ChurnModel
from renewcast.model.examples import discretize_features
from renewcast.plans.promotion import ModelRegistry, NoServingModelError
from renewcast.settings import QUERY_DATES, ModelSettings
from renewcast.sources.tables import Tables
from tests.test_model import auc, to_sorted_pandas

CUT = datetime(2024, 3, 1)
TOO_EARLY = datetime(2020, 1, 1)
TOO_LATE = datetime(2030, 1, 1)
WEAK = ModelSettings(trees=1, max_depth=1)
STRONG = ModelSettings(trees=4, max_depth=3)


@pytest.fixture(scope="module")
def features(spark, sample_folder):
    return training_features_with_dates(
        Tables.from_parquet(spark, sample_folder), QUERY_DATES
    )


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path))


def standing(registry) -> dict:
    return {row.model: row for row in registry.standing().collect()}


def serving(registry) -> list[str]:
    return [name for name, row in standing(registry).items() if row.serving]


def test_challenger_is_promoted_only_if_no_worse_than_champion(registry, features):
    for name, settings, expected in [
        ("first", WEAK, "first"),
        ("better", STRONG, "better"),
        ("worse", WEAK, "better"),
        ("equal", STRONG, "equal"),
    ]:
        registry.challenge(name, features, CUT, CUT, settings)
        assert serving(registry) == [expected]
    test_df = discretize_features(features.where("start_date >= '2024-03-01'"))
    scored_pdf = to_sorted_pandas(
        ChurnModel.load(registry.serving_path()).score(test_df)
    )
    assert standing(registry)["equal"].auc == pytest.approx(auc(scored_pdf))
    assert registry.comparisons().count() == 7


def test_promotion_handles_unfitted_and_unevaluated_models(registry, features):
    registry.challenge("unfitted", features, TOO_EARLY, CUT, WEAK)
    assert serving(registry) == [] and standing(registry)["unfitted"].history_rows == 0
    with pytest.raises(NoServingModelError):
        registry.serving_path()

    registry.challenge("untested", features, CUT, TOO_LATE, WEAK)
    single_class_df = features.where("actual_Y = 'renew' OR start_date < '2024-03-01'")
    registry.challenge("one label", single_class_df, CUT, CUT, STRONG)
    assert {row.auc for row in standing(registry).values()} == {None}

    registry.challenge("unfitted again", features, TOO_EARLY, CUT, WEAK)
    assert (
        serving(registry) == ["untested"] and standing(registry)["untested"].auc > 0.5
    )


def test_failed_promotion_keeps_previous_model_serving(registry, features):
    class FailAfterSaveRegistry(ModelRegistry):
        def _areas(self, versions, test_df):
            raise OSError

    registry.challenge("first", features, CUT, CUT, WEAK)
    previous_path = registry.serving_path()
    failing_registry = FailAfterSaveRegistry(registry.spark, registry.path)
    with pytest.raises(OSError):
        failing_registry.challenge("next", features, CUT, CUT, STRONG)
    assert (registry.serving_path(), list(standing(registry))) == (
        previous_path,
        ["first"],
    )
    registry.challenge("next", features, CUT, CUT, STRONG)
    assert serving(registry) == ["next"]
