"""Write CSV files with headers, and read them back by column name with an explicit schema.

The round trip is lossless, except that empty strings are read back as null.

Multiline CSV is not splittable, so each file is read by a single task. Callers can pass
``single_line`` if no value contains a line break; this is validated and enables parallel reads.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from renewcast import files
from renewcast.sources.schemas import Schema, source_table_name, quote_identifier

# Follow RFC 4180. By default Spark escapes quotes with backslashes and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Required formats for types where a plain cast would round, truncate or accept ambiguous input.
_TYPE_PATTERNS = {
    "decimal(12,2)": r"[-+]?\d*+(\.\d{0,2}0*+)?",
    "double": r"(?i)[-+]?([\d.]++(e[-+]?\d++)?|nan|inf|infinity)",
    "timestamp_ntz": r"[-+]?\d{4,6}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*+)?)?)?",
    "boolean": "(?i)(true|false)",
}

# Multiline files are not splittable, so cap each file at a size that one task can handle.
_MAX_ROWS_PER_FILE = 2_000_000

Paths = str | list[str]


class MissingColumnError(ValueError):
    """A required column is missing from a CSV header."""


class LineBreakError(ValueError):
    """A CSV file read with ``single_line`` contains a multiline value."""


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer in overwrite mode that adds a header to each file."""
    return (
        rows.write.format("csv")
        .mode("overwrite")
        .options(
            **_CSV_OPTIONS,
            lineSep="\n",
            emptyValue="",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            maxRecordsPerFile=_MAX_ROWS_PER_FILE,
        )
    )


def write_table(
    rows: DataFrame, folder: str, name: str, compression: str = "none"
) -> None:
    writer = csv_writer(rows).option("zlib.compress.level", "BEST_SPEED")
    writer.save(table_path(folder, name), compression=compression)


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.csv")


def find_table(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table's path, falling back to its name in the source database."""
    path = table_path(folder, name)
    return (
        path
        if files.exists(spark, path)
        else table_path(folder, source_table_name(name))
    )


def read_text_columns(spark: SparkSession, path: Paths) -> DataFrame:
    """Read all columns as strings. The read fails if headers differ between files."""
    return _csv_reader(spark, multi_line=True).csv(path)


def read_csv(
    spark: SparkSession, path: Paths, schema: Schema, single_line: bool = False
) -> DataFrame:
    """Read and cast the ``schema`` columns by name, ignoring column order and extra columns.

    A missing column raises :class:`MissingColumnError`. An unparseable value fails the job that
    reads it, reporting the file, column and value. A truncated record also fails the job.
    """
    raw_df = _read_raw_csv(spark, path, schema, schema, single_line)
    return raw_df.select([_typed(name, dtype) for name, dtype in schema.items()])


def read_csv_all_columns(
    spark: SparkSession,
    path: Paths,
    schema: Schema,
    required: Collection[str],
    single_line: bool = False,
) -> DataFrame:
    """Read all columns, validating the ``required`` ones as in :func:`read_csv`.

    Other ``schema`` columns are optional and are cast only if all their values parse. The rest
    remain strings, so unused columns are preserved and cannot fail the job.
    """
    raw_df = _read_raw_csv(spark, path, schema, required, single_line)
    dtypes = {name: schema.get(name, "string") for name in raw_df.columns}
    optional = [
        name
        for name, dtype in dtypes.items()
        if dtype != "string" and name not in required
    ]
    if optional:
        checks = [
            (F.col(name) != "") & F.isnull(_parse_column(name, dtypes[name]))
            for name in optional
        ]
        error_flags = raw_df.agg(*map(F.bool_or, checks)).first()
        dtypes |= {
            name: "string"
            for name, has_errors in zip(optional, error_flags)
            if has_errors
        }
    return raw_df.select([_typed(name, dtype) for name, dtype in dtypes.items()])


def strip_zero_fraction(text: Column) -> Column:
    return F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)


def _read_raw_csv(
    spark: SparkSession,
    path: Paths,
    schema: Schema,
    required: Collection[str],
    single_line: bool,
) -> DataFrame:
    raw_df = read_text_columns(spark, path)
    missing = [name for name in required if name not in raw_df.columns]
    if missing:
        raise MissingColumnError(f"{path} lacks the column(s) {', '.join(missing)}.")
    if single_line:
        _check_no_line_breaks(spark, path)
    elif any(schema.get(name, "string") == "string" for name in raw_df.columns):
        return raw_df
    return _csv_reader(spark, multi_line=False).schema(raw_df.schema).csv(path)


def _check_no_line_breaks(spark: SparkSession, path: Paths) -> None:
    """Raise if any line has an odd number of quotes, which indicates a multiline value."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    unbalanced_df = spark.read.text(path).filter(quote_count % 2 == 1)
    if sample := unbalanced_df.select(
        "_metadata.file_path", F.left(line, F.lit(200))
    ).first():
        raise LineBreakError(
            f"A value in {sample[0]} goes on after the line {sample[1]!r}."
        )


def _csv_reader(spark: SparkSession, multi_line: bool):
    # Disable column pruning so the parser detects records with too few or too many fields.
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
        columnPruning=False,
    )


def _parse_column(name: str, dtype: str) -> Column:
    text = F.col(name)
    if dtype in _TYPE_PATTERNS:
        return F.when(text.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z"), text.try_cast(dtype))
    # Exporters that store nullable integers as floats write 12 as "12.0".
    return strip_zero_fraction(text).try_cast(dtype)


def _typed(name: str, dtype: str) -> Column:
    text = F.col(quote_identifier(name))
    if dtype == "string":
        return F.nullif(text, F.lit("")).alias(name)
    error_msg = F.format_string(
        f"Unreadable {dtype} '%s' in column {name} of %s", text, "_metadata.file_path"
    )
    return F.when(
        text != "", F.coalesce(_parse_column(name, dtype), F.raise_error(error_msg))
    ).alias(name)
