"""Physical plan regression tests that catch extra shuffles and lost filter pushdown."""

import re

import pytest

from renewcast.features import assembly, behaviour, cohorts, order_facts
from renewcast.plans.incremental import StoredOrderFacts
from renewcast.runtime import configured
from renewcast.settings import QUERY_DATES
from renewcast.sources import extracts
from renewcast.sources.tables import PERIOD_ID, Tables


@pytest.fixture
def tables(spark, data_root):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with configured(spark, settings):
        yield Tables.from_parquet(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\), [A-Z]", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_cohort_scans_share_one_shuffle(tables, plan_of):
    assert get_shuffle_keys(plan_of(cohorts.training_cohort(tables, QUERY_DATES))) == [
        "user_id"
    ]
    scoring_df = cohorts.scoring_cohort(tables, QUERY_DATES.as_of, QUERY_DATES.today)
    assert get_shuffle_keys(plan_of(scoring_df)) == ["user_id"]


def test_features_scan_each_table_once_without_python_udfs(tables, plan_of):
    tables = cohorts.filter_tables_for_training(tables, QUERY_DATES)
    facts = assembly.build_cohort_facts(
        tables, lambda: cohorts.training_cohort(tables, QUERY_DATES)
    )
    plan = plan_of(
        assembly.aggregate_feature_totals(
            facts, [PERIOD_ID], assembly.TRAINING_COUNTING
        )
    )
    assert plan.count("FileScan parquet") == 7
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|note:|remark:", plan
    )
    assert "GreaterThanOrEqual(schedule_on," in plan
    assert plan.count("GreaterThanOrEqual(order_id,") == 4


def test_aggregation_reuses_period_join_partitioning(tables, plan_of):
    keys = get_shuffle_keys(plan_of(behaviour.activity_totals(tables)))
    assert [key for key in keys if PERIOD_ID in key] == [PERIOD_ID] * 2


def test_unused_fact_tables_are_not_scanned(tables, plan_of):
    plan = plan_of(order_facts.order_facts(tables).select("order_id", "issue_id"))
    assert plan.count("FileScan parquet") == 2


def test_incremental_update_filters_unchanged_orders_directly_after_scan(
    spark, tables, plan_of, tmp_path
):
    facts = StoredOrderFacts(spark, str(tmp_path))
    facts.build(tables)
    plan_lines = plan_of(facts.changes(tables, everything=tables)).splitlines()
    for name in ("meal_ratings", "order_issue"):
        (scan_index,) = [
            i for i, line in enumerate(plan_lines) if f"{name}.parquet" in line
        ]
        preceding_lines = [
            line
            for line in plan_lines[:scan_index]
            if not re.search("Filter|Project", line)
        ]
        assert re.search("BroadcastHashJoin.*LeftSemi", preceding_lines[-1])


def test_each_export_run_is_read_with_partition_pruning(
    spark, awkward_folder, plan_of, tmp_path
):
    lines_df = extracts.read_lines(spark, awkward_folder)
    run_dfs = list(extracts.ingest_by_run(lines_df, str(tmp_path)))
    assert [run_df.first().run_at.day for run_df in run_dfs] == [9, 9, 16, 16, 24, 24]
    assert all(
        re.search(r"PartitionFilters: \[\(region.*run_id", plan_of(run_df))
        for run_df in run_dfs
    )
