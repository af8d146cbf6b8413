"""Folder layout for the outputs shared between the jobs of a run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from renewcast import files


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class RunFolder:
    """Output paths for one run. If set, ``served_model`` overrides the scoring model's path."""

    path: str
    served_model: str | None = None

    @property
    def raw(self) -> str:
        return files.join(self.path, "raw")

    @property
    def training_table(self) -> str:
        return files.join(self.path, "training", "orders.parquet")

    @property
    def training_csv(self) -> str:
        return files.join(self.path, "training", "orders.csv")

    @property
    def model(self) -> str:
        return files.join(self.path, "model", "classifier")

    @property
    def scoring_model(self) -> str:
        return self.served_model or self.model

    @property
    def report(self) -> str:
        return files.join(self.path, "process", "risk_report.csv")

    @property
    def features_by_day(self) -> str:
        return files.join(self.path, "backfill", "features")

    @property
    def reports_by_day(self) -> str:
        return files.join(self.path, "backfill", "reports")

    @property
    def metrics_by_day(self) -> str:
        return files.join(self.path, "backfill", "metrics")

    def log(self, name: str) -> str:
        return files.join(self.path, "logs", name)
