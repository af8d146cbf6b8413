"""Feature diagnostics: label separation, pairwise correlation, drift and training-serving skew.

All features are cast to numbers, with true and ``renew`` encoded as 1. Every report returns its
full set of rows even when the input is empty.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.features.assembly import FEATURES
from renewcast.features.cohorts import CANCEL, LABEL, has_label
from renewcast.functions.numbers import floor_div, null_as_zero, safe_divide
from renewcast.model.examples import MODEL_INPUTS, as_numeric, discretize_features
from renewcast.operators.reshape import explode_records, constant_rows
from renewcast.operators.sequences import RunningSum, Sequences, GroupSum
from renewcast.operators.statistics import area_under_curve
from renewcast.sources.tables import PERIOD_ID

_DRIFT_BINS = 10
_TOLERANCE = 1e-6


def feature_separation(features: DataFrame) -> DataFrame:
    """Compute each feature's univariate ROC AUC, along with its count and mean per label.

    An AUC of 0.5 means no separation; above 0.5, cancelling subscriptions have higher values. Nulls
    are excluded, and values that are equal to six decimal places are treated as ties.
    """
    is_cancel = F.col("cancels")
    value = F.col("value")
    counts = (
        _unpivot_features(features, FEATURES, has_label(CANCEL).alias("cancels"))
        .filter(value.isNotNull())
        .groupBy("feature", F.rint(value * 1e6).alias("millionths"))
        .agg(
            F.count_if(is_cancel).alias("positives"),
            F.count_if(~is_cancel).alias("negatives"),
            F.sum(F.when(is_cancel, value)).alias("cancel_sum"),
            F.sum(F.when(~is_cancel, value)).alias("renew_sum"),
        )
        .withColumnRenamed("millionths", "value")
    )
    totals = [F.sum(name).alias(name) for name in counts.columns[2:]]
    return _include_all_features(
        FEATURES, area_under_curve(counts, "feature", *totals)
    ).select(
        "feature",
        null_as_zero("positives").alias("cancel_rows"),
        null_as_zero("negatives").alias("renew_rows"),
        safe_divide("cancel_sum", "positives").alias("cancel_mean"),
        safe_divide("renew_sum", "negatives").alias("renew_mean"),
        "auc",
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, over rows where both are non-null.

    The correlation is null if either feature is constant. Moments are aggregated map-side, so each
    task shuffles only one row per column pair.
    """
    names = sorted(FEATURES)
    index_pairs = ", ".join(
        f"struct({a}, {b})" for a, b in combinations(range(len(names)), 2)
    )
    column_pairs = F.inline(F.expr(f"array({index_pairs})")).alias("a", "b")
    x = F.col("values")[F.col("a")]
    y = F.col("values")[F.col("b")]
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = safe_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    pair_stats = (
        features.select(F.array(*[as_numeric(name) for name in names]).alias("values"))
        .select("values", column_pairs)
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("pair_rows"),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )
    all_pairs = features.sparkSession.range(1, numPartitions=1).select(column_pairs)
    return all_pairs.join(pair_stats, ["a", "b"], "left").select(
        F.lit(names)[F.col("a")].alias("feature_a"),
        F.lit(names)[F.col("b")].alias("feature_b"),
        null_as_zero("pair_rows").alias("pair_rows"),
        "correlation",
    )


def feature_drift(examples: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Compute each input's population stability index (PSI) between training and scoring data.

    Bin edges are the exact deciles of the training values, with a separate bin for nulls. Each bin
    in use is smoothed by adding 0.5 to both counts, so the PSI stays finite when one count is zero.
    """
    is_training = F.col("trained")
    value = F.col("value")
    counts = (
        _unpivot_features(examples, MODEL_INPUTS, F.lit(True).alias("trained"))
        .union(
            _unpivot_features(scoring_df, MODEL_INPUTS, F.lit(False).alias("trained"))
        )
        .groupBy("feature", "value")
        .agg(
            F.count_if(is_training).alias("train"),
            F.count_if(~is_training).alias("score"),
        )
    )
    # Derive each value's decile bin from the number of training values below it.
    non_null_count = F.when(value.isNotNull(), F.col("train"))
    count_below = F.col("through") - F.col("train")
    deciles_below = floor_div(count_below * _DRIFT_BINS, F.greatest("known", F.lit(1)))
    bins = (
        Sequences.few(counts, "feature")
        .scan(
            ["value"],
            through=RunningSum(non_null_count),
            known=GroupSum(non_null_count),
        )
        .rows()
        .groupBy(
            "feature",
            F.when(value.isNotNull(), F.least(deciles_below, F.lit(_DRIFT_BINS - 1))),
        )
        .agg(F.sum("train").alias("train"), F.sum("score").alias("score"))
    )
    feature_window = Window.partitionBy("feature")  # At most 11 bins per partition.
    train_share, score_share = (
        (F.col(count_col) + 0.5) / F.sum(F.col(count_col) + 0.5).over(feature_window)
        for count_col in ("train", "score")
    )
    drift = (
        bins.withColumn(
            "psi", (score_share - train_share) * F.log(score_share / train_share)
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("bins"),
            F.sum("train").alias("train_rows"),
            F.sum("score").alias("score_rows"),
            F.when((F.sum("train") > 0) & (F.sum("score") > 0), F.sum("psi")).alias(
                "psi"
            ),
        )
    )
    return _include_all_features(MODEL_INPUTS, drift).fillna(
        0, ["bins", "train_rows", "score_rows"]
    )


def train_score_skew(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Report mismatch counts and means of each input and label for subscriptions in both sets."""
    names = (*MODEL_INPUTS, LABEL)
    numeric_struct = F.struct(*[as_numeric(name).alias(name) for name in names])
    pairs = (
        discretize_features(training_df)
        .select(PERIOD_ID, numeric_struct.alias("train"))
        .join(scoring_df.select(PERIOD_ID, numeric_struct.alias("score")), PERIOD_ID)
    )
    train, score = F.col("train"), F.col("score")
    is_mismatch = F.coalesce(
        F.abs(train - score) > _TOLERANCE, train.isNull() != score.isNull()
    )
    skew_stats = (
        pairs.select(
            explode_records(
                {"feature": name, "train": train[name], "score": score[name]}
                for name in names
            )
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("pair_rows"),
            F.count_if(is_mismatch).alias("differing_rows"),
            F.avg(train).alias("train_mean"),
            F.avg(score).alias("score_mean"),
        )
    )
    return _include_all_features(names, skew_stats).fillna(
        0, ["pair_rows", "differing_rows"]
    )


def _unpivot_features(df: DataFrame, names: Sequence[str], id_col: Column) -> DataFrame:
    return df.unpivot(
        [id_col], [as_numeric(name).alias(name) for name in names], "feature", "value"
    )


def _include_all_features(names: Sequence[str], stats_df: DataFrame) -> DataFrame:
    all_features = constant_rows(
        stats_df.sparkSession, [{"feature": name} for name in names]
    )
    return all_features.join(stats_df, "feature", "left")
