"""Tests that key-based scan pruning keeps all matching rows and skips gaps between outlier keys."""

import random

import pytest
from pyspark.sql import functions as F

from renewcast.operators.pruning import key_range_filter, build_key_filter
from renewcast.operators.skew import MAX_BROADCAST_ROWS_SETTING
from renewcast.runtime import configured
from renewcast.sources.versioned import VersionedTable


def _make_keys_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "id long")


def _count_scanned_rows(df) -> int:
    """Collect ``df`` and return the number of rows output by its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "values",
    [
        [],
        [None],
        [7, 7, None],
        [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1],
        [2**60 + n**3 for n in range(200)],
        [random.Random(n).getrandbits(n % 63 + 1) * (-1) ** n for n in range(500)],
    ],
)
def test_skip_gaps_keeps_all_non_null_keys(spark, values):
    keys_df = _make_keys_df(spark, values)
    filtered_rows = keys_df.filter(
        key_range_filter(keys_df, "id", skip_gaps=True)
    ).collect()
    assert [row.id for row in filtered_rows] == [
        value for value in values if value is not None
    ]


def test_skip_gaps_avoids_full_table_scan_with_outlier_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), {"id": "bigint"}, key=["id"])
    table.replace(spark.range(0, 20_000, numPartitions=20))
    batch_df = _make_keys_df(spark, [3, 9_500, *range(19_800, 20_000), 2**62])

    assert (
        _count_scanned_rows(table.read().filter(key_range_filter(batch_df, "id")))
        == 20_000
    )
    assert (
        _count_scanned_rows(
            table.read().filter(key_range_filter(batch_df, "id", skip_gaps=True))
        )
        == 3_000
    )
    assert table.lookup(batch_df).count() == 202


def test_key_filter_matches_on_all_key_columns(spark, as_if_large):
    df = spark.range(1000).select(
        F.explode(F.lit(["north", "south"])).alias("region"), "id"
    )
    expected_keys = [("north", 1), ("north", 999), ("south", 500)]
    keys_df = spark.createDataFrame(
        [*expected_keys, ("west", 1), (None, 2), ("north", None)], df.columns
    )
    assert sorted(build_key_filter(keys_df)(df).collect()) == expected_keys


@pytest.mark.parametrize("kind", ["long", "int"])
def test_approximate_key_filter_prunes_most_unmatched_rows_above_broadcast_limit(
    spark, kind
):
    expected_ids = range(-20_000, 20_000, 20)
    df = spark.range(-20_000, 20_000).select(F.col("id").cast(kind))
    with configured(spark, {MAX_BROADCAST_ROWS_SETTING: "100"}):
        key_filter = build_key_filter(
            _make_keys_df(spark, [*expected_ids, 0, None]), exact=False
        )
    filtered_ids = [row.id for row in key_filter(df).collect()]
    assert set(expected_ids) <= set(filtered_ids)
    assert len(set(filtered_ids)) == len(filtered_ids) < 1.5 * len(expected_ids)
