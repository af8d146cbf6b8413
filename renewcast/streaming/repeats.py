"""Skew-tolerant stream deduplication, for any number of duplicates arriving any time apart.

A streaming ``distinct`` does no partial aggregation before its shuffle, so all copies of a heavily
duplicated row would go through a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_BUCKETS = 256


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update mode.

    Uses an aggregation so that duplicates are combined map-side. The aggregation outputs a row in
    every batch that contains it, and the row is new if it has only been seen with that batch's
    timestamp.
    """
    return (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def distinct_in_lanes(stream: DataFrame) -> DataFrame:
    """Deduplicate the input of a stream-stream join, where an upstream aggregation is not allowed.

    Rows are randomly salted into buckets, deduplicated within each bucket, and then deduplicated
    globally. This needs at least twice the state of :func:`deduplicate_stream`.
    """
    salted_df = stream.withColumn("_lane", (F.rand(seed=0) * _NUM_BUCKETS).cast("int"))
    return salted_df.distinct().drop("_lane").distinct()
