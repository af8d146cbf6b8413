"""Helpers for unpivoting columns into rows and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression with one row per record; values are columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def constant_rows(
    spark: SparkSession, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as report headings, without a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records))
