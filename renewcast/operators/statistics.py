"""Feature scaling and exact rank statistics, computed from value counts instead of sorted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.functions.numbers import floor_div, null_as_zero, safe_divide
from renewcast.operators.sequences import RunningSum, Sequences, GroupSum
from renewcast.operators.skew import find_hot_keys, join_lookup
from renewcast.runtime import materialize


def area_under_curve(
    counts: DataFrame, group_column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``auc`` per group: the probability that a positive outranks a negative.

    Ties count as half. ``counts`` has one row per ``group_column`` (low cardinality) and ``value``,
    with ``positives`` and ``negatives`` counts. ``extra_aggs`` are additional aggregates over those
    rows. The AUC is null if either class is absent.
    """
    ranked = (
        Sequences.few(counts, group_column)
        .scan(["value"], beaten=RunningSum("negatives"))
        .rows()
    )
    u_statistic = F.sum(F.col("positives") * (F.col("beaten") - F.col("negatives") / 2))
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked.groupBy(group_column).agg(
        safe_divide(u_statistic, pair_count).alias("auc"), *extra_aggs
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the ``median`` per group, averaging the two middle values for an even count.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory.
    """
    counts = materialize(
        df.filter(F.isnotnull(value_column)).groupBy(*keys, value_column).count()
    )
    ranked = (
        Sequences.by_key(counts, find_hot_keys(counts, *keys))
        .scan([value_column], through=RunningSum("count"), total=GroupSum("count"))
        .rows()
    )
    lower_rank = floor_div(F.col("total") + 1, 2)
    upper_rank = floor_div(F.col("total") + 2, 2)
    is_middle_value = (F.col("through") >= lower_rank) & (
        F.col("through") - F.col("count") < upper_rank
    )
    return (
        ranked.filter(is_middle_value)
        .groupBy(*keys)
        .agg(F.avg(value_column).alias("median"))
    )


def with_descending_rank(
    df: DataFrame, value_column: str, id_column: str, name: str
) -> DataFrame:
    """Add a 1-based descending rank by non-null ``value_column``; ties share the lowest rank."""
    df = materialize(df)
    ranks = (
        Sequences.few(df.groupBy(value_column).count())
        .scan([F.desc(value_column)], through=RunningSum("count"))
        .rows()
        .select(value_column, (F.col("through") - F.col("count") + 1).alias(name))
    )
    return join_lookup(df, materialize(ranks), [value_column], spread_by=[id_column])


def standardize(df: DataFrame, columns: Mapping[str, Column]) -> list[Column]:
    """Return z-scores of ``columns``, using their mean and population standard deviation in ``df``.

    Nulls and constant columns become 0.
    """
    stats = df.agg(
        *[
            F.struct(
                F.avg(column), F.stddev_pop(column), F.min(column) < F.max(column)
            ).alias(name)
            for name, column in columns.items()
        ]
    ).first()
    scaled = []
    for name, column in columns.items():
        mean, stddev, has_variance = stats[name]
        scaled.append(
            (
                null_as_zero((column - mean) / stddev) if has_variance else F.lit(0.0)
            ).alias(name)
        )
    return scaled
