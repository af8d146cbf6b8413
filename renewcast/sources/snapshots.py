"""Raw CSV snapshots of the seven source tables used as run input, and metrics to verify them."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.functions.numbers import null_as_zero
from renewcast.operators.reshape import explode_records, constant_rows, union_all
from renewcast.runtime import bounded_tasks, map_concurrently, materialize
from renewcast.sources import csv_files
from renewcast.sources.schemas import FEATURE_SOURCES, SOURCE_TABLES, quote_identifier
from renewcast.sources.tables import Tables, parquet_path

COMPRESSION_SETTING = "spark.renewcast.snapshotCompression"


def write_snapshot(source: Tables, folder: str) -> None:
    """Write a full copy of each source table to its own CSV folder, overwriting existing data.

    Uncompressed, the files would be larger than all other run output combined, so they are gzipped
    unless ``spark.renewcast.snapshotCompression`` is set to another codec or ``none``.
    """
    compression = source.spark.conf.get(COMPRESSION_SETTING, "gzip")

    def write(name: str) -> None:
        csv_files.write_table(source[name], folder, name, compression)

    map_concurrently(source.spark, write, SOURCE_TABLES)


def convert_snapshot(spark: SparkSession, folder: str, parquet_folder: str) -> int:
    """Convert a full snapshot to Parquet, casting known columns, and return the total row count.

    Fails fast if a column needed for features is missing or unparseable. Downstream jobs can then
    prune columns and skip files instead of each reparsing the CSV.
    """
    csv_tables = Tables.from_export(spark, folder, FEATURE_SOURCES)
    parquet_tables = Tables.from_parquet(spark, parquet_folder)

    def convert(name: str) -> int:
        path = parquet_path(parquet_folder, name)
        csv_tables[name].write.mode("overwrite").parquet(path, compression="zstd")
        return parquet_tables[name].count()

    with bounded_tasks(spark):
        return sum(map_concurrently(spark, convert, SOURCE_TABLES))


def key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column count, row count, key cardinality and key range of each snapshot table."""

    def summarise(name: str) -> DataFrame:
        raw_df = csv_files.read_text_columns(spark, csv_files.table_path(folder, name))
        key = F.col(next(iter(SOURCE_TABLES[name]))).cast("long")
        return raw_df.agg(
            F.lit(name).alias("table_name"),
            F.lit(len(raw_df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        )

    return union_all(map_concurrently(spark, summarise, SOURCE_TABLES))


def column_profile(tables: Tables) -> DataFrame:
    """Run :func:`profile_table` on each source table and union the results."""

    def profile(name: str) -> DataFrame:
        return profile_table(tables[name]).select(F.lit(name).alias("table_name"), "*")

    return union_all(map_concurrently(tables.spark, profile, SOURCE_TABLES))


def profile_table(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus total code points for strings.

    Compare the profiles of a source and its copy to check for lost or corrupted values.
    """
    spark = df.sparkSession
    column_metadata = [
        {"column_no": index, "column_name": name, "is_text": dtype == "string"}
        for index, (name, dtype) in enumerate(df.dtypes)
    ]
    stats_df = constant_rows(spark, column_metadata).join(
        _column_stats(df), "column_no", "left"
    )
    profile_df = stats_df.select(
        "column_name",
        *[
            null_as_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        F.when(F.col("is_text"), null_as_zero("text_length")).alias("text_length"),
    )
    with bounded_tasks(spark, df.count()):
        return materialize(profile_df)


def _column_stats(df: DataFrame) -> DataFrame:
    """Compute statistics for each ``column_no`` from its value frequencies.

    Values are unpivoted and grouped by a key with one field per data type. Multiple distinct counts
    in one aggregation would instead carry a field and a buffer for every column with each value.
    """
    data_types = {field.dataType.simpleString(): field.dataType for field in df.schema}
    value_cols = {dtype: f"value_{index}" for index, dtype in enumerate(data_types)}
    null_cols = {
        value_cols[dtype]: F.lit(None).cast(data_types[dtype]) for dtype in data_types
    }
    unpivoted = explode_records(
        {
            **null_cols,
            value_cols[dtype]: F.col(quote_identifier(name)),
            "column_no": index,
        }
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    value_counts_df = df.select(unpivoted).groupBy(*null_cols, "column_no").count()
    frequency = F.col("count")
    is_null = reduce(and_, map(F.isnull, null_cols))
    length = F.length(value_cols["string"]) if "string" in value_cols else F.lit(0)
    return value_counts_df.groupBy("column_no").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(is_null, frequency)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.sum(length * frequency).alias("text_length"),
    )
