import shlex

import pytest

from renewcast import cli
from renewcast.model.risk import REPORT_SCHEMA
from renewcast.plans.run_folder import RunFolder
from renewcast.runtime import materialize
from renewcast.sources.csv_files import read_text_columns, table_path, write_table
from renewcast.streaming.status_log import TopStatus
from tests import made_up

TRAIN_WINDOW_ARGS = "--train-start 2023-01-01 --train-end 2024-05-15"


def run_cli(command: str) -> None:
    cli.main(shlex.split(command))


def test_jobs_share_outputs_through_run_folder(spark, data_root, tmp_path):
    run = RunFolder(str(tmp_path))
    run_cli(f"snapshot --run {tmp_path} --tables {data_root / 'sf0.001'}")
    run_cli(
        f"training-table --run {tmp_path} {TRAIN_WINDOW_ARGS} --now 2024-06-30T15:00 --also-csv"
    )
    run_cli(f"train --run {tmp_path} --trees 1 --max-depth 2")
    periods_df = read_text_columns(spark, table_path(run.raw, "user_subscriptions"))
    write_table(materialize(periods_df.drop("promo_id")), run.raw, "user_subscriptions")
    run_cli(f"report --run {tmp_path} --as-of 2024-06-30 --single-line order_details")
    training_df = read_text_columns(spark, run.training_csv)
    assert len(training_df.columns) == 39
    assert training_df.count() == spark.read.parquet(run.training_table).count()
    report_df = read_text_columns(spark, run.report)
    assert report_df.columns == list(REPORT_SCHEMA) and not report_df.isEmpty()


def test_serving_model_produces_reports_and_call_lists(spark, awkward_folder, tmp_path):
    tables_arg = f"--tables {awkward_folder}"
    registry_arg = f"--registry {tmp_path / 'models'}"
    run = RunFolder(str(tmp_path / "run"))
    day = "2024-06-30"
    fit_args = f"{TRAIN_WINDOW_ARGS} --cut 2024-03-01 --trees 1"
    date_args = f"--first-day {day} --last-day {day}"
    run_cli(
        f"promote {registry_arg} {tables_arg} {fit_args} --run-id first --now {day}"
    )
    run_cli(f"report --run {run.path} {registry_arg} {tables_arg} --as-of {day}")
    run_cli(
        f"backfill --run {run.path} {registry_arg} {tables_arg} {date_args} --now {day}"
    )
    run_cli(
        f"worklist --run {run.path} {tables_arg} --as-of {day} --out {tmp_path} --control-share 0"
    )
    logged_df = spark.read.parquet(run.log("cohort_metrics"))
    backfilled_df = spark.read.parquet(run.metrics_by_day).drop("as_of")
    assert set(backfilled_df.collect()) == set(logged_df.collect())
    assert not read_text_columns(spark, str(tmp_path / "calls")).isEmpty()
    assert spark.read.parquet(str(tmp_path / "control")).isEmpty()


def test_query_uses_dates_from_cli_arguments(spark, sample_folder, tmp_path):
    output_path = str(tmp_path / "fees")
    with pytest.raises(SystemExit, match="--as-of"):
        run_cli(f"query fee_movements --tables {sample_folder} {TRAIN_WINDOW_ARGS}")
    run_cli(
        f"query fee_movements --tables {sample_folder} {TRAIN_WINDOW_ARGS} --as-of 2023-03-15 --out {output_path}"
    )
    months = [row.month_start for row in spark.read.parquet(output_path).collect()]
    assert str(max(months)) == "2023-03-01"


def test_stream_processes_landing_folder(spark, tmp_path):
    table_name = "order_histories"
    made_up.write_table(
        tmp_path / table_name / "1.parquet", table_name, [(1, 5, None, None)] * 2
    )
    run_cli(f"stream top-status --landing {tmp_path} --out {tmp_path / 'top'}")
    assert TopStatus(spark, str(tmp_path / "top")).read().collect() == [
        (1, 5, None, None, 2)
    ]


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        run_cli("query --help")
    assert "monthly_churn: Cancellations" in capsys.readouterr().out
