"""The command line: one subcommand per job. Cluster and database settings come from Spark's own."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import date, datetime

from pyspark.sql import SparkSession

from renewcast import files
from renewcast.catalog import QUERIES
from renewcast.features.training import training_features_with_dates
from renewcast.plans import reporting, training
from renewcast.plans.daily import DailyRun
from renewcast.plans.intake import take_in_export
from renewcast.plans.promotion import ModelRegistry
from renewcast.plans.run_folder import RunFolder
from renewcast.plans.worklist import publish_worklist
from renewcast.runtime import build_session
from renewcast.settings import ModelSettings, OutreachRules, RunDates
from renewcast.sources import snapshots
from renewcast.sources.database import Database
from renewcast.sources.schemas import (
    FEATURE_SOURCES,
    SCORING_SOURCES,
    SOURCE_TABLES,
    Schema,
)
from renewcast.sources.tables import Tables
from renewcast.streaming.alerts import LateDeliveryAlerts
from renewcast.streaming.base import Pace, read_stream
from renewcast.streaming.status_log import (
    HourlyPunctuality,
    PaymentRetrySessions,
    TopStatus,
)
from renewcast.streaming.subscriptions import ActivityCounters, RatingAverages

Arguments = argparse.Namespace

# Each streaming job with the tables it reads as streams.
STREAMS = {
    "top-status": (TopStatus, ["order_histories"]),
    "hourly-punctuality": (HourlyPunctuality, ["order_histories"]),
    "payment-retry-sessions": (PaymentRetrySessions, ["order_histories"]),
    "late-delivery-alerts": (LateDeliveryAlerts, ["order_histories", "order_issue"]),
    "activity-counters": (ActivityCounters, ["meal_orders"]),
    "rating-averages": (RatingAverages, ["meal_ratings"]),
}

_TIME_ARG_KWARGS = {"type": datetime.fromisoformat, "metavar": "TIME"}
_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "DATE"}
_OPTIONS = {
    "run": {"help": "the run's folder, in which the jobs find each other's outputs"},
    "root": {"help": "the folder for all runs' work and for the archive"},
    "region": {"help": "the region that the run is filed under"},
    "run-id": {
        "help": "the scheduler's id of the run; using it again resumes or replaces the run"
    },
    "tables": {"help": "a folder of Parquet source tables"},
    "csv-tables": {"help": "a folder of CSV source tables"},
    "single-line": {
        "nargs": "+",
        "default": (),
        "choices": SOURCE_TABLES,
        "metavar": "TABLE",
        "help": "CSV tables whose values hold no line breaks, so that one file is read in parallel",
    },
    "registry": {"help": "the folder of model versions, of which one is serving"},
    "out": {"help": "the folder to store the result in"},
    "landing": {
        "help": "the folder in which Parquet files arrive, one subfolder per table"
    },
    "every": {"help": "keep running, with batches this far apart, such as '1 minute'"},
    "train-start": {
        **_TIME_ARG_KWARGS,
        "help": "the earliest start of a training subscription",
    },
    "train-end": {
        **_TIME_ARG_KWARGS,
        "help": "the latest start of a training subscription",
    },
    "as-of": {**_TIME_ARG_KWARGS, "help": "the day to score"},
    "now": {
        **_TIME_ARG_KWARGS,
        "help": "the time from which outcomes are judged (default: --as-of)",
    },
    "first-day": {**_DATE_ARG_KWARGS, "help": "the first day to report on"},
    "last-day": {**_DATE_ARG_KWARGS, "help": "the last day to report on"},
    "cut": {
        **_TIME_ARG_KWARGS,
        "help": "learn from what was settled by then, and test on later starts",
    },
    "rest-days": {
        "type": int,
        "help": "the days for which a contacted user is left alone",
    },
    "control-share": {"type": float, "help": "the share of users who are never called"},
    "trees": {"type": int, "help": "the number of boosted trees"},
    "max-depth": {"type": int, "help": "the depth of each tree"},
    "learning-rate": {"type": float, "help": "the weight of each further tree"},
    "seed": {"type": int, "help": "the seed of all random draws"},
    "also-csv": {"action": "store_true", "help": "write a CSV copy of the table too"},
    "fresh": {"action": "store_true", "help": "redo all stages of an unfinished run"},
}
_SOURCE_OPTIONS = "tables csv-tables single-line"
_MODEL_OPTIONS = "trees max-depth learning-rate seed"


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Copy the source tables, by default from the database, into the run's raw CSV folders."""
    raw = RunFolder(args.run).raw
    snapshots.write_snapshot(_load_source_tables(spark, args), raw)
    snapshots.key_summary(spark, raw).show()


def training_table(spark: SparkSession, args: Arguments) -> None:
    """Write the run's training table, by default from its raw CSV."""
    dates = RunDates(args.train_start, args.train_end, as_of=args.now, now=args.now)
    run = RunFolder(args.run)
    tables = _source(spark, args, FEATURE_SOURCES)
    training.write_training_table(tables, run, dates, args.also_csv)
    spark.read.parquet(run.log(training.LABEL_COUNTS_LOG)).show()


def train(spark: SparkSession, args: Arguments) -> None:
    """Fit, save and evaluate a model from the run's training table."""
    training.train_model(
        spark, RunFolder(args.run), _apply_overrides(ModelSettings(), args)
    ).show()


def promote(spark: SparkSession, args: Arguments) -> None:
    """Fit a new model version, and let it serve if it is no worse than the serving one."""
    dates = RunDates(args.train_start, args.train_end, as_of=args.now, now=args.now)
    features = training_features_with_dates(_load_source_tables(spark, args), dates)
    registry = ModelRegistry(spark, args.registry)
    settings = _apply_overrides(ModelSettings(), args)
    registry.challenge(args.run_id, features, args.cut, args.cut, settings)
    registry.standing().show()


def report(spark: SparkSession, args: Arguments) -> None:
    """Write the run's risk report with its own or the serving model, by default from raw CSV."""
    run = _get_scoring_run_folder(spark, args)
    tables = _source(spark, args, SCORING_SOURCES)
    reporting.publish_risk_report(tables, run, args.as_of, args.now or args.as_of)
    spark.read.parquet(run.log(reporting.COHORT_METRICS_LOG)).show()


def worklist(spark: SparkSession, args: Arguments) -> None:
    """Turn the run's risk report into the day's call list and control group."""
    reported = reporting.read_risk_report(spark, RunFolder(args.run))
    tables = Tables.from_parquet(spark, args.tables)
    rules = _apply_overrides(OutreachRules(), args)
    publish_worklist(reported, tables, args.out, args.as_of, rules).groupBy(
        "action"
    ).count().show()


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Write features, risk reports and metrics for a range of past days with a saved model."""
    run = _get_scoring_run_folder(spark, args)
    days = (args.first_day, args.last_day)
    tables = _source(spark, args, SCORING_SOURCES)
    features = reporting.backfill_features(tables, run, *days, args.now)
    reporting.backfill_reports(features, run, *days, args.now)
    reporting.backfill_metrics(features, run, *days)


def intake(spark: SparkSession, args: Arguments) -> None:
    """Archive another system's CSV export, with all its columns and its scoring features."""
    run = (files.join(args.root, "archive"), args.region, args.run_id)
    take_in_export(spark, args.csv_tables, *run, args.as_of, args.single_line).show(100)


def daily(spark: SparkSession, args: Arguments) -> None:
    """Run or resume the daily job: snapshot, training table, model, report and archive."""
    dates = _get_run_dates(args)
    settings = _apply_overrides(ModelSettings(), args)
    run = DailyRun(
        _load_source_tables(spark, args),
        args.root,
        args.region,
        args.run_id,
        dates,
        settings,
    )
    run.execute(resume=not args.fresh)
    run.journal.finished().orderBy("stage_no").show()


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a stored table current from arriving files; continues where it last stopped."""
    kind, streamed = STREAMS[args.name]
    needs_tables = kind in (ActivityCounters, RatingAverages)
    job = kind(_load_source_tables(spark, args) if needs_tables else spark, args.out)
    streams = [
        read_stream(spark, files.join(args.landing, name), name) for name in streamed
    ]
    job.start(*streams, pace=Pace(args.every)).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query; show its first rows, or store all of them in a new Parquet folder."""
    function = QUERIES[args.name]
    accepted = inspect.signature(function).parameters
    options = {}
    if "dates" in accepted:
        if not (args.train_start and args.train_end and args.as_of):
            raise SystemExit(
                f"{args.name} needs --train-start, --train-end and --as-of."
            )
        options["dates"] = _get_run_dates(args)
    if "settings" in accepted:
        options["settings"] = _apply_overrides(ModelSettings(), args)
    result = function(spark, args.tables, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="renewcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        job: Callable, required: str, optional: str, **details
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, **details
        )
        command.set_defaults(job=job)
        for option in (*required.split(), *optional.split()):
            needed = option in required.split()
            command.add_argument(f"--{option}", required=needed, **_OPTIONS[option])
        return command

    add(snapshot, "run", _SOURCE_OPTIONS)
    add(training_table, "run train-start train-end now", f"also-csv {_SOURCE_OPTIONS}")
    add(train, "run", _MODEL_OPTIONS)
    add(
        promote,
        "registry run-id train-start train-end cut now",
        f"{_SOURCE_OPTIONS} {_MODEL_OPTIONS}",
    )
    add(report, "run as-of", f"now registry {_SOURCE_OPTIONS}")
    add(worklist, "run tables out as-of", "rest-days control-share seed")
    add(backfill, "run first-day last-day now", f"registry {_SOURCE_OPTIONS}")
    add(intake, "csv-tables root region run-id as-of", "single-line")
    add(
        daily,
        "root region run-id train-start train-end as-of",
        f"now fresh {_SOURCE_OPTIONS} {_MODEL_OPTIONS}",
    )
    add(stream, "landing out", f"every {_SOURCE_OPTIONS}").add_argument(
        "name", choices=STREAMS
    )
    add(
        query,
        "tables",
        f"out train-start train-end as-of now {_MODEL_OPTIONS}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}: {run.__doc__.splitlines()[0]}" for name, run in QUERIES.items()
        ),
    ).add_argument("name", choices=QUERIES, metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("renewcast").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args)


def _source(
    spark: SparkSession, args: Arguments, needed: Mapping[str, Schema]
) -> Tables:
    """The tables named on the command line, else the run's snapshot; of CSV only what is needed."""
    if args.tables:
        return Tables.from_parquet(spark, args.tables)
    folder = args.csv_tables or RunFolder(args.run).raw
    return Tables.from_csv(spark, folder, needed, args.single_line)


def _load_source_tables(spark: SparkSession, args: Arguments) -> Tables:
    """Every column of the tables named on the command line, else of the database."""
    if args.tables:
        return Tables.from_parquet(spark, args.tables, whole=True)
    if args.csv_tables:
        return Tables.from_export(
            spark, args.csv_tables, FEATURE_SOURCES, args.single_line
        )
    return Database.from_settings(spark).tables()


def _get_scoring_run_folder(spark: SparkSession, args: Arguments) -> RunFolder:
    return RunFolder(
        args.run, args.registry and ModelRegistry(spark, args.registry).serving_path()
    )


def _get_run_dates(args: Arguments) -> RunDates:
    return RunDates(
        args.train_start, args.train_end, args.as_of, args.now or args.as_of
    )


def _apply_overrides(defaults, args: Arguments):
    """A copy of the settings with those fields changed that the command line gives."""
    given = {field.name: getattr(args, field.name) for field in fields(defaults)}
    return replace(
        defaults, **{name: value for name, value in given.items() if value is not None}
    )
