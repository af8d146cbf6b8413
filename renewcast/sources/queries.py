"""Snapshot, export and archive queries over a folder of Parquet tables.

Queries that persist data write to ``target``, which defaults to a scratch folder that exists for
the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from renewcast.runtime import map_concurrently, create_scratch_folder
from renewcast.settings import QUERY_REGION, QUERY_RUN_ID
from renewcast.sources import extracts, snapshots
from renewcast.sources.schemas import SOURCE_TABLES
from renewcast.sources.tables import Tables


def csv_snapshot(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the source tables as CSV, read them back with their schemas and profile each column."""
    target = target or create_scratch_folder(spark, "snapshot")
    snapshots.write_snapshot(Tables.from_parquet(spark, folder), target)
    return snapshots.column_profile(Tables.from_csv(spark, target))


def extract_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest raw export lines as typed subscription rows, partitioned by region and run."""
    lines_df = extracts.read_lines(spark, folder)
    return extracts.ingest(lines_df, target or create_scratch_folder(spark, "exports"))


def extract_validation(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count each export's validation errors by type and quarantine the rejected lines."""
    validated_df = extracts.validate_lines(extracts.read_lines(spark, folder))
    extracts.quarantine(validated_df, target or create_scratch_folder(spark, "exports"))
    return extracts.count_errors_by_run(validated_df)


def extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subscriptions added, changed or removed between consecutive full exports."""
    validated_df = extracts.validate_lines(extracts.read_lines(spark, folder))
    return extracts.changes_between_exports(extracts.get_valid_rows(validated_df))
