"""Shared helpers for corpus operators: table reading, text handling and document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewcast import files
from renewcast.sources.tables import parquet_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_TABLE_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Repartition small tables in few files to use all cores."""
    path = parquet_path(folder, name)
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and files.get_size_bytes(spark, path) < _SMALL_TABLE_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a compact document join key that works even if ``doc_id`` is null or duplicated.

    Rows are the same document if they match on id, text and ``extra_cols``. Keys sort by
    ``doc_id``, nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text", F.isnull("text"), *extra_cols).alias("content"),
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()]
    )


def unpack_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo :func:`pack_rows` and append ``added_cols``, replacing columns of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in original_cols], *added_cols
    )


def pack_distinct_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply :func:`pack_rows` and deduplicate on :func:`document_key`, added as ``identity``."""
    tie_break_cols = [
        F.col("row")[name].alias(name) for name in docs.columns if name != "text"
    ]
    dedup_window = Window.partitionBy("identity").orderBy(
        F.struct(*tie_break_cols).cast("string")
    )
    ranked = pack_rows(docs, identity=document_key(*extra_cols)).withColumn(
        "n", F.row_number().over(dedup_window)
    )
    return ranked.filter(F.col("n") == 1).drop("n")


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters read its result instead of recomputing it."""
    return F.explode(F.array(value))
