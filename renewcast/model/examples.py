"""From training features to merged, balanced and split examples."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.features.cohorts import CANCEL, LABEL, RENEW, has_label
from renewcast.functions.numbers import safe_divide, round_tenth
from renewcast.operators.sampling import exact_sample_filter, random_hash, uniform
from renewcast.runtime import materialize
from renewcast.sources.tables import PERIOD_ID

# The model's inputs, in the order of its feature vector, with their types as features.
INPUT_TYPES = {
    "last_failed_order": "boolean",
    "last_order_OTIF": "boolean",
    "last_order_issue": "boolean",
    "subscription_type": "string",
    "delivered_orders": "bigint",
    "avg_rating": "double",
    "total_order_issues": "bigint",
    "payment_declined_orders": "bigint",
    "total_cancel": "bigint",
    "no_order_days": "bigint",
    "otif_late": "double",
}
MODEL_INPUTS = tuple(INPUT_TYPES)
COUNT_INPUTS = (
    "delivered_orders",
    "total_order_issues",
    "payment_declined_orders",
    "total_cancel",
)

TEST_FRACTION = Fraction(1, 5)
TRAIN, TEST, UNUSED = "train", "test", "unused"


def numeric_sql(name: str) -> str:
    """A feature or the label as a double: true and ``renew`` are 1, whichever values occur."""
    is_text = name in ("subscription_type", LABEL)
    return (
        f"CAST({name} = '{RENEW}' AS DOUBLE)" if is_text else f"CAST({name} AS DOUBLE)"
    )


def as_numeric(name: str) -> Column:
    return F.expr(numeric_sql(name))


def as_log_scaled(name: str) -> Column:
    """:func:`as_number`, with counts as ``ln(1 + count)`` so that huge accounts don't dominate."""
    return F.log1p(name) if name in COUNT_INPUTS else as_numeric(name)


def in_split(split: str) -> Column:
    return F.col("split") == split


def discretize_features(features: DataFrame) -> DataFrame:
    """The rating to one decimal, and the late rate in percent in steps of ten: a third is 30."""
    return features.withColumns(
        {
            "avg_rating": round_tenth("avg_rating"),
            "otif_late": round_tenth("otif_late") * 100,
        }
    )


def model_examples(features: DataFrame) -> DataFrame:
    """One example per distinct combination of the inputs at training resolution.

    It takes the id and label of the lowest subscription id, even if others disagree.
    ``merged_rows`` and ``cancel_rows`` tell what was merged.
    """
    first = F.min_by(has_label(CANCEL), PERIOD_ID)
    return (
        discretize_features(features)
        .groupBy(*MODEL_INPUTS)
        .agg(
            F.min(PERIOD_ID).alias(PERIOD_ID),
            F.when(first, CANCEL).otherwise(RENEW).alias(LABEL),
            F.count("*").alias("merged_rows"),
            F.count_if(has_label(CANCEL)).alias("cancel_rows"),
        )
        .select(PERIOD_ID, *MODEL_INPUTS, LABEL, "merged_rows", "cancel_rows")
    )


def count_by_label(rows: DataFrame) -> dict[str, int]:
    counts = [F.count_if(has_label(label)).alias(label) for label in (CANCEL, RENEW)]
    return rows.agg(*counts).first().asDict()


def balanced_sample(examples: DataFrame, seed: int) -> DataFrame:
    """Mark as ``kept`` exactly ``sample_rows`` random examples of each label.

    That is the size of the rarer label, so nothing is kept if a label is absent.
    """
    return _downsample_majority(examples, seed)[0]


def train_test_split(examples: DataFrame, seed: int) -> DataFrame:
    """Balance the examples, then ``split`` the kept ones: a fifth, rounded up, are test rows.

    The split isn't stratified, and is independent of the balancing draw.
    """
    balanced, kept_rows = _downsample_majority(examples, seed)
    test_rows = math.ceil(kept_rows * TEST_FRACTION)
    tested = exact_sample_filter(
        balanced.filter("kept"), random_hash(PERIOD_ID, seed, "test"), test_rows
    )
    return balanced.select(
        *examples.columns,
        F.lit(kept_rows - test_rows).cast("long").alias("train_rows"),
        F.lit(test_rows).cast("long").alias("test_rows"),
        _split_column(F.col("kept"), tested),
    )


def approx_balanced_split(examples: DataFrame, seed: int) -> DataFrame:
    """Balance and split by independent draws: no sort is needed, but sizes are only near exact."""
    examples = materialize(examples)
    sizes = count_by_label(examples)
    keep_chance = safe_divide(F.lit(min(sizes.values())), _label_count_column(sizes))
    kept = uniform(PERIOD_ID, seed, "keep") < keep_chance
    tested = uniform(PERIOD_ID, seed, "test") < float(TEST_FRACTION)
    return examples.select(
        "*", keep_chance.alias("keep_chance"), _split_column(kept, tested)
    )


def _downsample_majority(examples: DataFrame, seed: int) -> tuple[DataFrame, int]:
    examples = materialize(examples)
    sizes = count_by_label(examples)
    sample_rows = min(sizes.values())
    is_commoner = has_label(max(sizes, key=sizes.get))
    sampled = exact_sample_filter(
        examples.filter(is_commoner), random_hash(PERIOD_ID, seed, "keep"), sample_rows
    )
    balanced = examples.select(
        "*",
        _label_count_column(sizes).alias("label_rows"),
        F.lit(sample_rows).cast("long").alias("sample_rows"),
        (~is_commoner | sampled).alias("kept"),
    )
    return balanced, 2 * sample_rows


def _label_count_column(sizes: dict[str, int]) -> Column:
    return F.when(has_label(CANCEL), sizes[CANCEL]).otherwise(sizes[RENEW]).cast("long")


def _split_column(kept: Column, tested: Column) -> Column:
    return F.when(~kept, UNUSED).when(tested, TEST).otherwise(TRAIN).alias("split")
