"""Confusion matrix counts and classification metrics, as percentages (0 when undefined)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.features.cohorts import CANCEL, RENEW, has_label
from renewcast.functions.numbers import percent
from renewcast.model.classifier import PREDICTION
from renewcast.operators.reshape import explode_records


def predicts_cancel() -> Column:
    return F.col(PREDICTION) == CANCEL


def confusion_counts(is_flagged: Column) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, with cancel as the positive class."""
    is_cancel = has_label(CANCEL)
    return [
        F.count_if(is_flagged & is_cancel).alias("tp"),
        F.count_if(is_flagged & ~is_cancel).alias("fp"),
        F.count_if(~is_flagged & is_cancel).alias("fn"),
        F.count_if(~is_flagged & ~is_cancel).alias("tn"),
    ]


def metric_columns() -> list[Column]:
    """Return ``positives``, ``n``, the confusion counts, accuracy, precision, recall and F1."""
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    return [
        (tp + fn).alias("positives"),
        total.alias("n"),
        tp,
        fp,
        fn,
        tn,
        percent(tp + tn, total).alias("accuracy"),
        percent(tp, tp + fp).alias("precision"),
        percent(tp, tp + fn).alias("recall"),
        percent(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def label_metrics(scored_df: DataFrame, is_flagged: Column | None = None) -> DataFrame:
    """Return two rows of metrics, one with each label as the positive class, even for empty input.

    ``is_flagged`` marks the predicted cancellations; by default it is derived from ``predicted_Y``.
    """
    counts = scored_df.agg(
        *confusion_counts(predicts_cancel() if is_flagged is None else is_flagged)
    )
    return _metrics_per_label(counts)


def label_metrics_by(scored_df: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute :func:`label_metrics` per row of ``groups`` in one pass, including empty groups."""
    counts = scored_df.groupBy(*groups.columns).agg(
        *confusion_counts(predicts_cancel())
    )
    return _metrics_per_label(
        groups.join(counts, groups.columns, "left").fillna(0), *groups.columns
    )


def _metrics_per_label(counts: DataFrame, *keys: str) -> DataFrame:
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    per_label_counts = explode_records(
        [
            {"positive_label": CANCEL, "tp": tp, "fp": fp, "fn": fn, "tn": tn},
            {"positive_label": RENEW, "tp": tn, "fp": fn, "fn": fp, "tn": tp},
        ]
    )
    return counts.select(*keys, per_label_counts).select(
        *keys, "positive_label", *metric_columns()
    )
