"""Ingest raw CSV subscription exports, stored line by line, whose column order varies by run.

Spark's CSV parser repairs malformed quoting and turns invalid values into nulls. Ingestion must do
neither, so each line is validated against RFC 4180 and strict formats, and assigned an outcome.
"""

from collections.abc import Iterator
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewcast import files
from renewcast.functions.numbers import null_as_false
from renewcast.operators.reshape import explode_records
from renewcast.operators.skew import join_lookup
from renewcast.runtime import materialize, run_concurrently
from renewcast.sources.csv_files import strip_zero_fraction
from renewcast.sources.schemas import EXTRACT_LINES, SOURCE_TABLES
from renewcast.sources.tables import read_parquet_table

VALID_OUTCOME = "good"
ERROR_OUTCOMES = ("bad_header", "bad_shape", "bad_value", "missing_key")

RUN_KEYS = ("region", "run_id")
FIELDS = SOURCE_TABLES["user_subscriptions"]
VALUE_COLUMNS = tuple(name for name in FIELDS if name != "id")

# Matches one field and its trailing comma, anchored to the previous match. Possessive quantifiers
# keep matching iterative, so arbitrarily long notes can't overflow the stack.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_INTEGER_PATTERN = r"\A-?[0-9]++(\.0)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "extract_lines", EXTRACT_LINES)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line once, adding the eight typed columns and the first matching ``outcome``.

    ``bad_header``: a column is missing. ``bad_shape``: the record is malformed or its field count
    differs from the header's. ``bad_value``: a field doesn't parse. ``missing_key``: ``id`` or
    ``user_id`` is null. Otherwise ``good``. Whitespace is not trimmed, empty fields become null,
    and the raw text is retained only for rejected lines.
    """
    split_df = lines_df.withColumns(
        {
            "names": F.split("header_line", ","),
            "fields": F.regexp_extract_all(
                F.concat("data_line", F.lit(",")), F.lit(_FIELD_PATTERN)
            ),
        }
    )
    is_well_formed = (F.array_join("fields", ",") == F.col("data_line")) & (
        F.size("fields") == F.size("names")
    )
    fields_df = split_df.select(
        *lines_df.columns,
        (F.size(F.array_except(F.lit(list(FIELDS)), "names")) > 0).alias("bad_header"),
        (~null_as_false(is_well_formed)).alias("bad_shape"),
        *[
            F.get("fields", (F.array_position("names", name) - 1).cast("int")).alias(
                f"{name}_text"
            )
            for name in FIELDS
        ],
    )
    text_cols = {name: F.col(f"{name}_text") for name in FIELDS}
    parsed_df = fields_df.withColumns(
        {f"{name}_text": _unquote(text) for name, text in text_cols.items()}
    ).withColumns(
        {name: _parse_value(text, FIELDS[name]) for name, text in text_cols.items()}
    )
    has_parse_error = reduce(
        or_, [(text != "") & F.isnull(name) for name, text in text_cols.items()]
    )
    outcome = (
        F.when(F.col("bad_header"), "bad_header")
        .when(F.col("bad_shape"), "bad_shape")
        .when(has_parse_error, "bad_value")
        .when(F.isnull("id") | F.isnull("user_id"), "missing_key")
        .otherwise(VALID_OUTCOME)
    )
    rejected_text = {
        name: F.when(~_is_valid(), F.col(name)) for name in ("header_line", "data_line")
    }
    return materialize(
        parsed_df.select(
            *lines_df.columns, *FIELDS, outcome.alias("outcome")
        ).withColumns(rejected_text)
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return a typed subscription row for each valid line, without deduplicating lines or ids."""
    return validated_df.filter(_is_valid()).select(
        "line_id", "region", "run_id", "run_at", *FIELDS
    )


def ingest(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write valid lines as typed records to ``rows`` and rejected lines to ``quarantine``.

    Each line is written to exactly one of the two. Re-ingesting a run overwrites its partitions in
    both and leaves other runs unchanged. Returns the stored rows.
    """
    return _fill_null_run_keys(_ingest(lines_df, folder))


def ingest_by_run(lines_df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """:func:`ingest` the lines, then yield a scan of each stored run's partition, oldest first."""
    stored_df = _ingest(lines_df, folder)
    runs_df = (
        stored_df.groupBy(*RUN_KEYS)
        .agg(F.min("run_at").alias("run_at"))
        .orderBy("run_at", *RUN_KEYS)
    )
    for run in runs_df.toLocalIterator():
        run_filter = reduce(
            and_, [F.col(name).eqNullSafe(run[name]) for name in RUN_KEYS]
        )
        yield _fill_null_run_keys(stored_df.filter(run_filter))


def quarantine(validated_df: DataFrame, folder: str) -> DataFrame:
    """Write the rejected lines unchanged, with their outcome, and read them back."""
    rejected_df = validated_df.filter(~_is_valid()).select(*EXTRACT_LINES, "outcome")
    return _fill_null_run_keys(
        _overwrite_run_partitions(
            validated_df, rejected_df, files.join(folder, "quarantine")
        )
    )


def count_errors_by_run(validated_df: DataFrame) -> DataFrame:
    """Return each run's line counts by outcome, duplicated valid id count and ``clean`` flag."""
    outcomes = (VALID_OUTCOME, *ERROR_OUTCOMES)
    return (
        validated_df.groupBy("region", "run_id", F.when(_is_valid(), F.col("id")))
        .agg(
            F.count("*").alias("line_count"),
            *[F.count_if(F.col("outcome") == name).alias(name) for name in outcomes],
        )
        .groupBy("region", "run_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("line_count", *outcomes)],
            F.count_if(F.col(VALID_OUTCOME) > 1).alias("repeated_ids"),
        )
        .withColumn("clean", F.col(VALID_OUTCOME) == F.col("line_count"))
    )


def changes_between_exports(valid_df: DataFrame) -> DataFrame:
    """Return the ids ``added``, ``changed`` or ``missing`` between a region's consecutive exports.

    ``valid_df`` is the output of :func:`get_valid_rows`. Ids are deduplicated within each export,
    keeping the last line. Typed values are compared, so formatting and column order don't matter.
    A window over each id's versions, one row per export, compares all exports in a single pass.
    """
    region_window = Window.partitionBy("region").orderBy("run_at")
    exports_df = materialize(
        valid_df.select("region", "run_at")
        .distinct()
        .withColumns(
            {
                "previous_run": F.lag("run_at").over(region_window),
                "next_run": F.lead("run_at").over(region_window),
            }
        )
    )
    versions_df = valid_df.groupBy("region", "run_at", "id").agg(
        F.max_by(F.struct(*VALUE_COLUMNS), "line_id").alias("values")
    )
    id_window = Window.partitionBy("region", "id").orderBy("run_at")
    history_df = join_lookup(
        versions_df, exports_df, ["region", "run_at"], spread_by=["id"]
    ).withColumns(
        {
            "earlier": F.lag("values").over(id_window),
            "is_new": ~F.equal_null(
                F.lag("run_at").over(id_window), F.col("previous_run")
            ),
            "goes": ~F.equal_null(F.lead("run_at").over(id_window), F.col("next_run")),
        }
    )
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(~F.equal_null(f"values.{name}", f"earlier.{name}"), name)
            for name in VALUE_COLUMNS
        ],
    )
    is_changed = ~F.col("is_new") & F.isnotnull("earlier") & (changed_columns != "")
    change_events = explode_records(
        [
            {
                "run_at": F.col("run_at"),
                "change_type": F.when(F.col("is_new"), "added").when(
                    is_changed, "changed"
                ),
                "changed_columns": F.when(is_changed, changed_columns),
            },
            {
                "run_at": F.col("next_run"),
                "change_type": F.when(F.col("goes"), "missing"),
                "changed_columns": None,
            },
        ]
    )
    return (
        history_df.select("region", "id", change_events)
        .filter(F.isnotnull("change_type"))
        .select("region", "run_at", "id", "change_type", "changed_columns")
    )


def _ingest(lines_df: DataFrame, folder: str) -> DataFrame:
    validated_df = validate_lines(lines_df)
    stored_df, _ = run_concurrently(
        lines_df.sparkSession,
        lambda: _overwrite_run_partitions(
            validated_df, get_valid_rows(validated_df), files.join(folder, "rows")
        ),
        lambda: quarantine(validated_df, folder),
    )
    return stored_df


def _overwrite_run_partitions(
    validated_df: DataFrame, df: DataFrame, path: str
) -> DataFrame:
    """Overwrite the partitions at ``path`` for every run in ``validated_df`` with ``df``."""
    spark = df.sparkSession
    if files.exists(spark, path):
        # Dynamic partition overwrite skips runs with no rows, so clear their stale data explicitly.
        for run in (
            validated_df.select(*RUN_KEYS)
            .subtract(df.select(*RUN_KEYS))
            .toLocalIterator()
        ):
            if files.exists(
                spark, stale_path := files.partition_path(path, **run.asDict())
            ):
                df.drop(*RUN_KEYS).limit(0).write.mode("overwrite").parquet(stale_path)
    writer = df.write.partitionBy(*RUN_KEYS).option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _fill_null_run_keys(df: DataFrame) -> DataFrame:
    """Restore empty regions and run ids, which Spark reads from partition paths as null."""
    return df.fillna("", list(RUN_KEYS))


def _is_valid() -> Column:
    return F.col("outcome") == VALID_OUTCOME


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes. Inner quotes stay escaped, as no number or timestamp contains one."""
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_value(text: Column, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(dtype))
    return F.when(
        text.rlike(_INTEGER_PATTERN), strip_zero_fraction(text).try_cast(dtype)
    )
