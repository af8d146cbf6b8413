"""Training jobs: write the training table, then fit and save a model from it."""

from pyspark.sql import DataFrame, SparkSession

from renewcast import files
from renewcast.features.cohorts import LABEL, label_counts
from renewcast.features.training import training_table
from renewcast.model.classifier import ChurnModel
from renewcast.model.examples import (
    INPUT_TYPES,
    TEST,
    TRAIN,
    in_split,
    model_examples,
    train_test_split,
)
from renewcast.model.metrics import label_metrics_by
from renewcast.operators.reshape import constant_rows
from renewcast.plans.run_folder import RunFolder, store
from renewcast.runtime import bounded_tasks, run_concurrently
from renewcast.settings import ModelSettings, RunDates
from renewcast.sources.csv_files import csv_writer, read_csv
from renewcast.sources.schemas import to_ddl
from renewcast.sources.tables import PERIOD_ID, Tables

LABEL_COUNTS_LOG = "label_counts"
MODEL_METRICS_LOG = "model_metrics"


def write_training_table(
    tables: Tables, run: RunFolder, dates: RunDates, also_csv: bool = False
) -> DataFrame:
    """Overwrite the run's training table, log the label counts, and return the stored table."""
    with bounded_tasks(tables.spark, tables.order_count):
        training_df, _ = run_concurrently(
            tables.spark,
            lambda: store(training_table(tables, dates), run.training_table),
            lambda: store(label_counts(tables, dates), run.log(LABEL_COUNTS_LOG)),
        )
    if also_csv:
        csv_writer(training_df).save(run.training_csv)
    return training_df


def read_training_features(spark: SparkSession, run: RunFolder) -> DataFrame:
    """Read each subscription's features and label from the training table, falling back to CSV."""
    schema = {PERIOD_ID: "bigint", **INPUT_TYPES, LABEL: "string"}
    if files.exists(spark, run.training_table) or not files.exists(
        spark, run.training_csv
    ):
        return spark.read.schema(to_ddl(schema)).parquet(run.training_table).distinct()
    return read_csv(spark, run.training_csv, schema).distinct()


def fit_and_save(
    features: DataFrame, run: RunFolder, settings: ModelSettings
) -> DataFrame:
    """Merge, balance and split the features, then fit and save a model on the training split.

    Returns the examples with their ``split`` column.
    """
    examples = train_test_split(model_examples(features), settings.seed)
    ChurnModel.fit(examples.filter(in_split(TRAIN)), settings).save(run.model)
    return examples


def train_model(
    spark: SparkSession, run: RunFolder, settings: ModelSettings
) -> DataFrame:
    """Fit a model on the run's training table, then log and return its train and test metrics.

    Metrics are computed with the reloaded model, so they also validate the saved artifact.
    """
    examples = fit_and_save(read_training_features(spark, run), run, settings)
    scored = ChurnModel.load(run.model).score(
        examples.filter(in_split(TRAIN) | in_split(TEST))
    )
    metrics = label_metrics_by(
        scored, constant_rows(spark, [{"split": TRAIN}, {"split": TEST}])
    )
    return store(metrics.drop("positives"), run.log(MODEL_METRICS_LOG))
