"""Scoring jobs: the daily risk report and backfills of features, reports and metrics."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from renewcast import files
from renewcast.features.scoring import scoring_features, scoring_features_by_day
from renewcast.functions.times import timestamp_ntz_literal
from renewcast.model.classifier import ChurnModel
from renewcast.model.metrics import label_metrics, label_metrics_by
from renewcast.model.risk import REPORT_SCHEMA, build_report_rows
from renewcast.plans.run_folder import RunFolder, store
from renewcast.runtime import materialize, run_concurrently
from renewcast.settings import midnight
from renewcast.sources.csv_files import csv_writer, read_csv
from renewcast.sources.tables import Tables

COHORT_METRICS_LOG = "cohort_metrics"


def publish_risk_report(
    tables: Tables, run: RunFolder, as_of: datetime, now: datetime
) -> DataFrame:
    """Build features for subscriptions active at ``as_of`` and call :func:`write_risk_report`."""
    return write_risk_report(
        scoring_features(tables, as_of, midnight(now)), run, as_of, now
    )


def write_risk_report(
    features: DataFrame, run: RunFolder, as_of: datetime, now: datetime
) -> DataFrame:
    """Score with the run's saved model, overwrite the CSV report and read it back.

    The logged metrics cover the whole scored cohort, with open periods counted as renewals.
    """
    spark = features.sparkSession
    scored = ChurnModel.load(run.scoring_model).score(features)
    report = build_report_rows(scored, timestamp_ntz_literal(as_of), now).select(
        *REPORT_SCHEMA
    )
    run_concurrently(
        spark,
        lambda: store(label_metrics(scored), run.log(COHORT_METRICS_LOG)),
        lambda: csv_writer(report).save(run.report),
    )
    return read_risk_report(spark, run)


def read_risk_report(spark: SparkSession, run: RunFolder) -> DataFrame:
    return read_csv(spark, run.report, REPORT_SCHEMA)


def backfill_features(
    tables: Tables, run: RunFolder, first_day: date, last_day: date, now: datetime
) -> DataFrame:
    """Write scoring features for each day in the range and read those partitions back."""
    features = scoring_features_by_day(tables, first_day, last_day, midnight(now))
    return _write_daily_partitions(
        features, _date_range(first_day, last_day), run.features_by_day
    )


def backfill_reports(
    features: DataFrame, run: RunFolder, first_day: date, last_day: date, now: datetime
) -> DataFrame:
    """Write one CSV report per day in the range using the run's saved model, and read them back.

    ``features`` is the output of :func:`backfill_features`. Outcomes are as of ``now``, so the
    reports show past predictions alongside actual results.
    """
    scored = ChurnModel.load(run.scoring_model).score(features)
    as_of = F.col("as_of").cast("timestamp_ntz")
    reports = build_report_rows(scored, as_of, now).select("as_of", *REPORT_SCHEMA)
    paths = _overwrite_daily_partitions(
        reports, _date_range(first_day, last_day), run.reports_by_day, csv_writer
    )
    return read_csv(features.sparkSession, paths, REPORT_SCHEMA)


def backfill_metrics(
    features: DataFrame, run: RunFolder, first_day: date, last_day: date
) -> DataFrame:
    """Write the saved model's metrics for each day in the range and read those partitions back.

    ``features`` is the output of :func:`backfill_features`. Each day's metrics match what a run for
    that date would log: they cover the whole cohort, with open periods counted as renewals. Days
    without subscriptions are zero-filled.
    """
    days = _date_range(first_day, last_day)
    date_spine = features.sparkSession.range(len(days), numPartitions=1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("as_of")
    )
    metrics = label_metrics_by(
        ChurnModel.load(run.scoring_model).score(features), date_spine
    )
    return _write_daily_partitions(materialize(metrics), days, run.metrics_by_day)


def _date_range(first_day: date, last_day: date) -> list[date]:
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet").mode("overwrite")


def _write_daily_partitions(rows: DataFrame, days: list[date], path: str) -> DataFrame:
    partition_paths = _overwrite_daily_partitions(rows, days, path, _parquet_writer)
    reader = rows.sparkSession.read.schema(rows.schema).option("basePath", path)
    return reader.parquet(*partition_paths).select(*rows.columns)


def _overwrite_daily_partitions(
    rows: DataFrame,
    days: list[date],
    path: str,
    writer: Callable[[DataFrame], DataFrameWriter],
) -> list[str]:
    """Overwrite only the partitions for ``days`` under ``path`` and return their paths."""
    partitioned_writer = writer(rows.hint("rebalance", "as_of")).partitionBy("as_of")
    partitioned_writer.option("partitionOverwriteMode", "dynamic").save(path)
    partition_paths = {day: files.join(path, f"as_of={day}") for day in days}
    # Dynamic partition overwrite skips days with no rows, which would leave stale data in place.
    written_days = {row.as_of for row in rows.select("as_of").distinct().collect()}
    for day in partition_paths.keys() - written_days:
        writer(rows.drop("as_of").limit(0)).save(partition_paths[day])
    return list(partition_paths.values())
