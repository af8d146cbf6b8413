"""Test that task counts scale with input size, even when the session has few partitions."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from renewcast.catalog import QUERIES
from renewcast.features.cohorts import LABEL, RENEW
from renewcast.model.segments import SEGMENT_INPUTS, subscriber_segments
from renewcast.plain_sql import load_statements
from renewcast.runtime import (
    ROWS_PER_TASK_SETTING,
    bounded_tasks,
    configured,
    shuffle_partitions,
)
from renewcast.sources import snapshots
from renewcast.sources.tables import PERIOD_ID, Tables
from tests.comparing import assert_matches_sql, assert_same_rows

TASKS = 24
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def spreading(spark):
    """Return a context manager that checks the parallelism of the jobs run inside it.

    Tasks are sized so that ``row_count`` rows need ``TASKS`` tasks. On exit, at least one stage
    must have had 75% of that number or more.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex

    @contextmanager
    def assert_parallelism(row_count: int):
        settings = {
            ROWS_PER_TASK_SETTING: str(row_count // TASKS),
            ADVISORY_PARTITION_SIZE_KEY: "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.files.maxPartitionNum": "2",
        }
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            with configured(spark, settings):
                yield
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        assert max(stage.numTasks for stage in stages if stage) >= TASKS * 3 / 4

    return assert_parallelism


@pytest.fixture
def assert_spreads(spark, awkward_folder, spreading):
    def check(query: str, table: str) -> None:
        with spreading(Tables.from_parquet(spark, awkward_folder)[table].count()):
            result_df = QUERIES[query](spark, awkward_folder)
            assert_matches_sql(result_df, awkward_folder, load_statements()[query])

    return check


def test_bounded_tasks_keeps_stricter_settings_and_restores_config_on_last_exit(spark):
    with configured(
        spark, {MAX_PARTITION_BYTES_KEY: "1GB", ADVISORY_PARTITION_SIZE_KEY: "64k"}
    ):
        original_conf = spark.conf.getAll
        first_ctx = bounded_tasks(spark, 25_000_000)
        second_ctx = bounded_tasks(spark, 10)
        first_ctx.__enter__()
        with second_ctx:
            first_ctx.__exit__(None, None, None)
            assert shuffle_partitions(spark) == 100
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "16000000"
            assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "64k"
        assert spark.conf.getAll == original_conf


def test_coalesced_partition_size_stays_bounded_as_input_grows(spark):
    def get_max_partition_size(row_count: int) -> int:
        keys_df = (
            spark.range(0, row_count, numPartitions=2)
            .select(F.xxhash64("id"))
            .distinct()
        )
        with bounded_tasks(spark, row_count):
            sizes_df = (
                keys_df.select(F.spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
            return sizes_df.agg(F.max("count")).first()[0]

    settings = {
        ROWS_PER_TASK_SETTING: "1000",
        ADVISORY_PARTITION_SIZE_KEY: "1GB",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with configured(spark, settings):
        assert get_max_partition_size(120_000) < 1.25 * get_max_partition_size(20_000)


def test_profile_table_distributes_distinct_values_across_tasks(spark, spreading):
    id_col = F.col("id")
    df = spark.range(0, 1000, numPartitions=2).select(
        "id", (id_col % 7).alias("day"), F.when(id_col < 10, "né").alias("note")
    )
    with spreading(1000):
        profile = snapshots.profile_table(df).collect()
    assert sorted(profile) == [
        ("day", 1000, 0, 7, None),
        ("id", 1000, 0, 1000, None),
        ("note", 1000, 990, 1, 20),
    ]


def test_segmentation_scales_tasks_with_order_count_without_changing_results(
    spark, awkward_folder, spreading
):
    expected = QUERIES["subscriber_segments"](spark, awkward_folder).collect()
    with spreading(Tables.from_parquet(spark, awkward_folder).orders.count()):
        assert_same_rows(
            QUERIES["subscriber_segments"](spark, awkward_folder).collect(), expected
        )


def test_segmentation_distributes_distinct_points_across_tasks(spark, spreading):
    id_col = F.col("id")
    features_df = spark.range(0, 1000, numPartitions=2).select(
        id_col.alias(PERIOD_ID),
        F.lit(RENEW).alias(LABEL),
        *[id_col.alias(name) for name in SEGMENT_INPUTS],
    )
    with spreading(1000):
        rows = subscriber_segments(features_df, seed=7).collect()
    assert sorted(row[PERIOD_ID] for row in rows) == list(range(1000))
    assert {row.segment for row in rows} == {1, 2, 3, 4, 5}
