"""Test the skew-resistant operators against standard windows, joins and brute-force results."""

import random
import statistics as plain_statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from renewcast.operators import intervals, sampling, statistics
from renewcast.operators.sequences import (
    PrecedingMax,
    Lead,
    RowNumber,
    RunningSum,
    Sequences,
    GroupSum,
)
from renewcast.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_children,
    join_lookup,
    join_parent,
)
from renewcast.runtime import configured
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: keys 0 and null each have about a third of the rows; most times tie."""
    rng = random.Random(3)
    records = [
        (
            row_id,
            rng.choice([0, None, rng.randrange(1, 60)]),
            rng.choice([None, 5, 5, 5, rng.randrange(40)]),
            rng.choice([None, rng.randrange(-9, 9)]),
        )
        for row_id in range(600)
    ]
    return spark.createDataFrame(
        records, "id long, key long, time long, value long"
    ).checkpoint()


def test_finds_exactly_the_hot_keys(rows):
    hot_keys = find_hot_keys(rows, "key")
    assert {row.key for row in rows.filter(hot_keys.matches()).collect()} == {0, None}
    assert hot_keys.pieces > 4
    assert not find_hot_keys(rows, "id")
    assert not find_hot_keys(rows.limit(0), "key")
    assert find_hot_keys(rows.filter("key = 0"), "key")
    assert not find_hot_keys(rows.select("key"), "key", distinct=True)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_and_lookup_joins_match_standard_join(spark, rows, how):
    parents_df = spark.range(0, 60, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("name")
    )
    expected = rows.join(parents_df, "key", how).collect()
    salted_df = join_parent(rows, parents_df, find_hot_keys(rows, "key"), ["id"], how)
    assert_same_rows(salted_df.collect(), expected)
    assert_same_rows(
        join_lookup(rows, parents_df, ["key"], ["id"], how).collect(), expected
    )


def test_join_children_matches_left_join(spark, rows):
    parents_df = spark.range(80).select(
        F.col("id").alias("key"), (-F.col("id")).alias("name")
    )
    hot_keys = find_hot_keys(rows, "key")
    for children_df in (rows, rows.filter("key > 0")):
        joined_df = join_children(parents_df, children_df, hot_keys, ["id"])
        assert_same_rows(
            joined_df.collect(), parents_df.join(children_df, "key", "left").collect()
        )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.greatest(F.col("id") - 10_000, F.lit(0))
    )
    parents_df = spark.range(30_000).toDF("key")
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_parent(
            skewed_df, parents_df, find_hot_keys(skewed_df, "key"), ["id"]
        )
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 3_000


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="'inner' or 'left'"):
        join_parent(rows, rows, HotKeys(("key",)), ["id"], how="full")


@pytest.mark.parametrize("grouping", ["hot keys", "all large", "one group"])
def test_scans_match_standard_window_functions(rows, grouping):
    keys = [] if grouping == "one group" else ["key"]
    if grouping == "hot keys":
        sequences = Sequences.by_key(rows, find_hot_keys(rows, "key"))
    else:
        sequences = Sequences.few(rows, *keys)
    order_by = [F.desc_nulls_last("time"), "id"]
    scanned = sequences.scan(
        order_by,
        position=RowNumber(),
        following=Lead("value"),
        reach=PrecedingMax("value"),
        running=RunningSum("value"),
        total=GroupSum("value"),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(*order_by)
    expected_df = rows.select(
        "*",
        F.row_number().over(ordered_window),
        F.lead("value").over(ordered_window),
        F.max("value").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.zeroifnull(F.sum("value").over(ordered_window)),
        F.zeroifnull(F.sum("value").over(group_window)),
    )
    assert_same_rows(scanned.rows().collect(), expected_df.collect())


def test_scan_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn("key", F.lit(0))
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        scanned = Sequences.by_key(skewed_df, find_hot_keys(skewed_df, "key")).scan(
            ["id"], next=Lead("id")
        )
        partition_counts = (
            scanned.rows()
            .groupBy(F.spark_partition_id())
            .agg(F.count("next"))
            .collect()
        )
    assert sum(row[1] for row in partition_counts) == 29_999
    assert max(row[1] for row in partition_counts) < 6_000


@pytest.mark.parametrize("points_per_task", [2, 2**16])
def test_latest_covering_interval_matches_brute_force(spark, points_per_task):
    rng = random.Random(5)
    points = [(rng.choice([0, 0, 1, 2]), rng.randrange(300)) for _ in range(500)] + [
        (0, None)
    ]
    interval_rows = [(0, -1, None, 500), (0, -2, 20, 270)]
    for interval_id in range(120):
        start = rng.randrange(0, 300, 5)
        length = rng.choice([-1, 0, 3, 9, 40])
        interval_rows.append(
            (rng.choice([0, 1, 3]), interval_id, start, start + length)
        )
    expected = []
    for key, time in set(points[:-1]):
        matches = [
            (low, id_)
            for k, id_, low, high in interval_rows[1:]
            if k == key and low <= time <= high
        ]
        if matches:
            expected.append((key, time, max(matches)[1]))
    actual_df = intervals.find_latest_covering_interval(
        spark.createDataFrame(points, "key long, time long"),
        spark.createDataFrame(interval_rows, "key long, id long, start long, end long"),
        "key",
        points_per_task,
    )
    assert_same_rows(actual_df.collect(), expected)


def test_exact_median(rows):
    values_by_key = {}
    for row in rows.filter("value is not null").collect():
        values_by_key.setdefault(row.key, []).append(row.value)
    expected = [
        (key, float(plain_statistics.median(values)))
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        statistics.exact_median(rows, ["key"], "value").collect(), expected
    )


def test_area_under_curve_matches_pairwise_concordance(spark):
    rng = random.Random(7)
    counts = [
        ("mixed", value, rng.randrange(4), rng.randrange(4)) for value in range(50)
    ]
    pairs = [
        (
            positives * negatives,
            1 if pos_score > neg_score else 0.5 if pos_score == neg_score else 0,
        )
        for _, pos_score, positives, _ in counts
        for _, neg_score, _, negatives in counts
    ]
    expected_auc = sum(count * concordance for count, concordance in pairs) / sum(
        count for count, _ in pairs
    )
    counts_df = spark.createDataFrame(
        [*counts, ("one class", 1, 5, 0)],
        "name string, value long, positives long, negatives long",
    )
    actual = statistics.area_under_curve(counts_df, "name").collect()
    assert_same_rows(actual, [("mixed", expected_auc), ("one class", None)])


def test_random_position_depends_on_seed_and_column_name_but_not_partitioning(rows):
    def get_shuffled_ids(df, seed, column):
        positioned_df = sampling.with_random_position(df, "id", seed, column)
        return [row.id for row in positioned_df.orderBy(column).collect()]

    baseline = get_shuffled_ids(rows, 7, "draw")
    assert sorted(baseline) == list(range(600))
    assert abs(plain_statistics.correlation(baseline, list(range(600)))) < 0.15
    assert get_shuffled_ids(rows.orderBy("value").repartition(7), 7, "draw") == baseline
    assert get_shuffled_ids(rows, 8, "draw") != baseline
    assert get_shuffled_ids(rows, 7, "other_draw") != baseline


@pytest.mark.parametrize("count", [0, 1, 777, 49_999, 50_000, 50_001])
def test_exact_sample_selects_rows_with_smallest_hashes(spark, count):
    ids_df = spark.range(-25_000, 25_000)
    hash_col = sampling.random_hash("id", 7, "test")
    sample_df = ids_df.filter(sampling.exact_sample_filter(ids_df, hash_col, count))
    assert set(sample_df.collect()) == set(
        ids_df.orderBy(hash_col).limit(count).collect()
    )
