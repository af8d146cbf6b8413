"""Daily pipeline from source tables to the archived risk report, resumable at each stage."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast import files
from renewcast.model.classifier import ChurnModel
from renewcast.model.examples import TRAIN, in_split
from renewcast.operators.reshape import constant_rows
from renewcast.plans import reporting, training
from renewcast.plans.run_folder import RunFolder
from renewcast.runtime import map_concurrently, create_scratch_folder, run_concurrently
from renewcast.settings import ModelSettings, RunDates
from renewcast.sources.archive import Archive, run_folder_name, run_path
from renewcast.sources.schemas import SOURCE_TABLES, to_ddl
from renewcast.sources.snapshots import convert_snapshot, write_snapshot
from renewcast.sources.tables import Tables, parquet_path

log = logging.getLogger(__name__)

REPORT_DATASET = "risk_report"
MODEL_DATASET = "classifier"
LOG_DATASETS = (
    training.LABEL_COUNTS_LOG,
    training.MODEL_METRICS_LOG,
    reporting.COHORT_METRICS_LOG,
)

_CONVERTED_MARKER = "_CONVERTED"


class RunJournal:
    """Append-only log of a run's attempts and the stages each attempt completed.

    Each attempt begins with a stage 0 record that marks it as a fresh start or a resume. Only
    stages completed since the last fresh start count as finished.
    """

    _SCHEMA = {
        "attempt": "int",
        "stage_no": "int",
        "stage": "string",
        "row_count": "bigint",
        "parameters": "string",
    }
    _FRESH, _RESUMED = "fresh start", "resumed"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def begin(self, parameters: str, stage_count: int, resume: bool) -> tuple[int, int]:
        """Start an attempt and return its number and the number of stages to skip.

        A run is resumed only if it is incomplete and was started with the same source and settings.
        """
        last = None
        if files.exists(self.spark, self.path):
            last = self._records().orderBy(F.desc("attempt"), "stage_no").first()
        attempt = last.attempt + 1 if last else 1
        skip = (
            self.finished().count()
            if resume and last and last.parameters == parameters
            else 0
        )
        if skip == stage_count:
            skip = 0
        self.record(
            attempt, 0, self._RESUMED if skip else self._FRESH, parameters=parameters
        )
        return attempt, skip

    def record(
        self,
        attempt: int,
        stage_no: int,
        stage: str,
        row_count: int = 0,
        parameters: str = "",
    ) -> None:
        values = dict(
            zip(self._SCHEMA, (attempt, stage_no, stage, row_count, parameters))
        )
        constant_rows(self.spark, [values]).write.mode("append").json(self.path)

    def finished(self) -> DataFrame:
        """Return each completed stage with the attempt that completed it and its row count."""
        records = self._records()
        fresh_start = (
            records.filter(F.col("stage") == self._FRESH).agg(F.max("attempt")).scalar()
        )
        return records.filter(
            (F.col("stage_no") > 0) & (F.col("attempt") >= fresh_start)
        ).select(
            "stage_no",
            "stage",
            F.col("attempt").alias("finished_in_attempt"),
            "row_count",
        )

    def _records(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self._SCHEMA)).json(self.path)


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run for one region, staged in ``<root>/work`` and archived to ``<root>/archive``.

    Each stage reads only the persisted output of earlier stages, overwrites its own output, and
    returns the number of rows written.
    """

    source: Tables
    root: str
    region: str
    run_id: str
    dates: RunDates
    settings: ModelSettings = ModelSettings()

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    @property
    def work(self) -> RunFolder:
        return RunFolder(
            run_path(files.join(self.root, "work"), self.region, self.run_id)
        )

    @property
    def archive(self) -> Archive:
        return Archive(self.spark, files.join(self.root, "archive"))

    @property
    def journal(self) -> RunJournal:
        return RunJournal(self.spark, files.join(self.work.path, "journal"))

    def execute(self, resume: bool = True) -> None:
        """Run the stages in order, stopping at the first failure.

        After a failure, the next call resumes from the first incomplete stage unless ``resume`` is
        false. After a completed run, it reruns every stage and overwrites that run's output.
        """
        stages = {
            "snapshot": self.take_snapshot,
            "training_table": self.write_training_table,
            "model": self.train_model,
            "report": self.publish_report,
            "archive": self.archive_outputs,
        }
        parameters = repr((self.source.origin, self.dates, self.settings))
        attempt, skip = self.journal.begin(parameters, len(stages), resume)
        for stage_no, (stage, run_stage) in list(enumerate(stages.items(), start=1))[
            skip:
        ]:
            row_count = run_stage()
            self.journal.record(attempt, stage_no, stage, row_count)
            log.info("Attempt %d finished %s with %d rows.", attempt, stage, row_count)

    def take_snapshot(self) -> int:
        write_snapshot(self.source, self.work.raw)
        return self._convert_snapshot()

    def write_training_table(self) -> int:
        return training.write_training_table(
            self._snapshot(), self.work, self.dates
        ).count()

    def train_model(self) -> int:
        metrics = training.train_model(self.spark, self.work, self.settings)
        return metrics.filter(in_split(TRAIN)).first().n

    def publish_report(self) -> int:
        as_of, now = self.dates.as_of, self.dates.now
        return reporting.publish_risk_report(
            self._snapshot(), self.work, as_of, now
        ).count()

    def archive_outputs(self) -> int:
        """Archive the raw tables, model and logs, then the report.

        Returns the total row count of the raw tables and the report.
        """
        spark = self.spark
        run_folder = self.work
        snapshot_path = self._typed_snapshot()
        model_path = self.archive.path(self.region, self.run_id, "model", MODEL_DATASET)

        def archive_log(name: str) -> None:
            self._keep(spark.read.parquet(run_folder.log(name)), "logs", name)

        def archive_raw_table(name: str) -> None:
            self._keep(
                spark.read.parquet(parquet_path(snapshot_path, name)), "raw", name
            )

        run_concurrently(
            spark,
            lambda: map_concurrently(spark, archive_raw_table, SOURCE_TABLES),
            lambda: map_concurrently(spark, archive_log, LOG_DATASETS),
            lambda: ChurnModel.load(run_folder.model).save(model_path),
        )
        self._keep(
            reporting.read_risk_report(spark, run_folder), "process", REPORT_DATASET
        )
        inventory = self.archive.inventory(run=(self.region, self.run_id))
        return inventory.filter("folder != 'logs'").agg(F.sum("row_count")).first()[0]

    def archived_report(self) -> DataFrame:
        """Read the run's report from the archive, adding region and run folder columns."""
        return self.archive.get(
            self.region, self.run_id, "process", REPORT_DATASET
        ).select(
            F.lit(self.region).alias("region"),
            F.lit(run_folder_name(self.run_id)).alias("run_folder"),
            "*",
        )

    def _snapshot(self) -> Tables:
        return Tables.from_parquet(self.spark, self._typed_snapshot())

    def _typed_snapshot(self) -> str:
        """Return the path of the Parquet snapshot. It is temporary, so a restart rebuilds it."""
        if not files.exists(self.spark, files.join(self._scratch, _CONVERTED_MARKER)):
            self._convert_snapshot()
        return self._scratch

    def _convert_snapshot(self) -> int:
        row_count = convert_snapshot(self.spark, self.work.raw, self._scratch)
        if not files.exists(
            self.spark, marker := files.join(self._scratch, _CONVERTED_MARKER)
        ):
            files.create_marker(self.spark, marker)
        return row_count

    @cached_property
    def _scratch(self) -> str:
        return create_scratch_folder(self.spark, "typed-snapshot")

    def _keep(self, df: DataFrame, folder: str, dataset: str) -> None:
        self.archive.put(df, self.region, self.run_id, folder, dataset)
