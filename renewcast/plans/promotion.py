"""Model versioning and champion/challenger promotion."""

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from renewcast import files
from renewcast.features.cohorts import CANCEL, has_label
from renewcast.functions.times import timestamp_ntz_literal
from renewcast.model.classifier import ChurnModel, MissingLabelError
from renewcast.model.examples import discretize_features
from renewcast.model.validation import fit_on_history, is_label_mature
from renewcast.operators.reshape import constant_rows, union_all
from renewcast.operators.statistics import area_under_curve
from renewcast.settings import ModelSettings
from renewcast.sources.versioned import VersionedTable


class NoServingModelError(LookupError):
    """No model has been fitted and promoted yet."""


class ModelRegistry:
    """Versioned models saved under ``path``, with a log of every comparison between them.

    A comparison's metrics and promotion decision are committed atomically after the new model is
    saved. If the job fails before that commit, the previous model keeps serving.
    """

    _SCHEMA = {
        "comparison": "bigint",
        "version": "bigint",
        "model": "string",
        "history_rows": "bigint",
        "n": "bigint",
        "positives": "bigint",
        "auc": "double",
        "serving": "boolean",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._record = VersionedTable(
            spark,
            files.join(path, "comparisons"),
            self._SCHEMA,
            key=["comparison", "version"],
        )

    def comparisons(self) -> DataFrame:
        """Return every comparison, with one row for the challenger and one for the champion."""
        return self._record.read()

    def standing(self) -> DataFrame:
        """Return the latest result for each model name and whether it is currently serving."""
        columns = ("history_rows", "n", "positives", "auc", "serving")
        latest = F.max_by(F.struct(*columns), F.struct("comparison", "serving")).alias(
            "latest"
        )
        return (
            self.comparisons().groupBy("model").agg(latest).select("model", "latest.*")
        )

    def serving_path(self) -> str:
        """Return the path of the serving model."""
        serving = self._serving()
        if serving is None:
            raise NoServingModelError(f"No model is serving in {self.path}.")
        return self._version_path(serving.version)

    def challenge(
        self,
        name: str,
        features: DataFrame,
        cutoff: datetime,
        holdout_start: datetime,
        settings: ModelSettings,
    ) -> None:
        """Fit a challenger on dated ``features`` with mature labels at ``cutoff`` and evaluate it.

        The challenger is promoted if no model is serving, or if its holdout ROC AUC is defined and
        at least the champion's. The holdout set is the subscriptions that start on or after
        ``holdout_start``. If the training data is missing a class, the challenger is recorded
        without being fitted.
        """
        is_holdout = F.col("start_date") >= timestamp_ntz_literal(holdout_start)
        history_rows, n, positives = features.agg(
            F.count_if(is_label_mature(cutoff)),
            F.count_if(is_holdout),
            F.count_if(is_holdout & has_label(CANCEL)),
        ).first()
        new_version = self._record.version() + 1
        champion = self._serving()
        models = [Row(version=new_version, model=name, history_rows=history_rows)]
        models += [champion] if champion else []
        fitted_versions = [model.version for model in models]
        try:
            fit_on_history(features, cutoff, settings).save(
                self._version_path(new_version)
            )
        except MissingLabelError:
            fitted_versions.remove(new_version)

        auc = self._areas(
            fitted_versions, discretize_features(features.filter(is_holdout))
        )
        best_version = (
            champion.version if champion else next(iter(fitted_versions), None)
        )
        if auc.get(new_version) is not None and auc[new_version] >= auc[best_version]:
            best_version = new_version
        results = [
            {
                **model.asDict(),
                "comparison": new_version,
                "n": n,
                "positives": positives,
                "auc": auc.get(model.version),
                "serving": model.version == best_version,
            }
            for model in models
        ]
        self._record.upsert(constant_rows(self.spark, results), new_version)

    def _serving(self) -> Row | None:
        serving = self.comparisons().filter("serving").orderBy(F.desc("comparison"))
        return serving.select("version", "model", "history_rows").first()

    def _areas(
        self, versions: list[int], holdout: DataFrame
    ) -> dict[int, float | None]:
        if not versions:
            return {}
        counts = union_all(
            ChurnModel.load(self._version_path(version))
            .score(holdout)
            .groupBy(F.col("cancel_prob").alias("value"))
            .agg(
                F.lit(version).alias("version"),
                F.count_if(has_label(CANCEL)).alias("positives"),
                F.count_if(~has_label(CANCEL)).alias("negatives"),
            )
            for version in versions
        )
        return dict(area_under_curve(counts, "version").collect())

    def _version_path(self, version: int) -> str:
        return files.join(self.path, "versions", f"{version:06d}")
