"""Parallel reads of the source tables over JDBC.

Spark's built-in JDBC partitioning splits the key range into equal strides. With sparse ids or
skewed keys (such as one order with a third of the log), one connection would read most of the
data. This module counts rows in progressively finer key ranges to build evenly sized partitions.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from itertools import chain, pairwise
from operator import floordiv, truediv
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from renewcast.sources.schemas import SOURCE_TABLES, source_table_name
from renewcast.sources.tables import Tables

SETTINGS_PREFIX = "spark.renewcast.source."

# Databases compare these types differently, so they are never used as partition columns.
_UNPARTITIONABLE_TYPES = ("string", "double")
_READ_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
_BUCKETS_PER_SPLIT = 32

Value = int | Decimal | datetime


class ValueRange(NamedTuple):
    low: Value
    high: Value
    rows: int


@dataclass(frozen=True)
class Database:
    """A source database. ``options`` holds Spark's JDBC options, including credentials.

    Each table is read over at most ``connections`` connections, in partitions of about
    ``slice_rows`` rows.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    slice_rows: int = 1_000_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Configured by ``spark.renewcast.source.url``, ``.user``, ``.password`` and the like."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to the source database's JDBC address."
            )
        return cls(
            spark,
            url=options.pop("url"),
            connections=int(options.pop("connections", cls.connections)),
            slice_rows=int(options.pop("sliceRows", cls.slice_rows)),
            options=options,
        )

    def tables(self) -> Tables:
        # Hash the URL: it may contain a password, and the origin is written to the run journal.
        return Tables(
            self.spark, self.read, hashlib.sha256(self.url.encode()).hexdigest()
        )

    def read(self, name: str) -> DataFrame:
        """Read a full source table and lowercase its column names."""
        df = self._select(source_table_name(name), self.slices(name))
        return df.toDF(*[column.lower() for column in df.columns]).coalesce(
            self.connections
        )

    def slices(self, name: str) -> list[str]:
        """Return disjoint SQL predicates covering all rows, including any inserted after counting.

        Partitions by the table's key, then splits skewed keys by the remaining columns.
        """
        columns = [
            column
            for column, dtype in SOURCE_TABLES[name].items()
            if dtype not in _UNPARTITIONABLE_TYPES
        ]
        return self._divide(source_table_name(name), "1 = 1", columns)

    def _divide(
        self, table: str, base_predicate: str, columns: Sequence[str]
    ) -> list[str]:
        if not columns:
            return [base_predicate]
        column = columns[0]
        source_sql = f"{table} WHERE {base_predicate}"
        ((*stats, total),) = self._ask(
            f"SELECT {_column_stats_sql(column)}, COUNT(*) AS total FROM {source_sql}"
        )
        if total <= self.slice_rows:
            return [base_predicate]
        ranges = self._packed(self._refined(source_sql, column, ValueRange(*stats)))
        row_counts = dict(
            zip(_partition_predicates(column, ranges), [r.rows for r in ranges])
        )
        row_counts[f"{column} IS NULL"] = total - sum(row_counts.values())
        predicates = []
        for predicate, row_count in row_counts.items():
            split_columns = columns[1:] if row_count > self.slice_rows else []
            predicates += self._divide(
                table, f"{base_predicate} AND {predicate}", split_columns
            )
        return predicates

    def _refined(
        self, source_sql: str, column: str, value_range: ValueRange
    ) -> list[ValueRange]:
        """Recursively split a range evenly until each part fits a partition or has one value."""
        low, high, row_count = value_range
        if row_count <= self.slice_rows or low == high:
            return [value_range]
        cases = " ".join(
            f"WHEN {column} <= {_sql_literal(split_point)} THEN {bucket_id}"
            for bucket_id, split_point in enumerate(
                _even_split_points(low, high), start=1
            )
        )
        buckets = self._ask(
            f"SELECT {_column_stats_sql('v')} FROM (SELECT {column} AS v, CASE {cases} ELSE 0 END AS part"
            f" FROM {source_sql} AND {column} BETWEEN {_sql_literal(low)} AND {_sql_literal(high)}) parted"
            " GROUP BY part"
        )
        if len(buckets) < 2:
            return [value_range]
        subranges = [
            self._refined(source_sql, column, ValueRange(*bucket))
            for bucket in sorted(buckets)
        ]
        return list(chain.from_iterable(subranges))

    def _packed(self, ranges: Sequence[ValueRange]) -> list[ValueRange]:
        """Merge adjacent ranges while their combined row count fits in one partition."""
        merged = [ranges[0]]
        for current in ranges[1:]:
            last = merged[-1]
            if last.rows + current.rows <= self.slice_rows:
                merged[-1] = ValueRange(
                    last.low, current.high, last.rows + current.rows
                )
            else:
                merged.append(current)
        return merged

    def _select(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        options = {**_READ_OPTIONS, **self.options}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def _ask(self, query: str) -> list[Row]:
        """Push down an aggregate query and collect the result (at most a few dozen rows)."""
        return self._select(f"({query}) answer").collect()


def _column_stats_sql(column: str) -> str:
    return (
        f"MIN({column}) AS lowest, MAX({column}) AS highest, COUNT({column}) AS filled"
    )


def _even_split_points(low: Value, high: Value) -> list[Value]:
    divide = truediv if isinstance(low, Decimal) else floordiv
    offsets = {
        divide((high - low) * i, _BUCKETS_PER_SPLIT)
        for i in range(1, _BUCKETS_PER_SPLIT)
    }
    return [low + offset for offset in sorted(offsets)]


def _sql_literal(value: Value) -> str:
    return f"'{value}'" if isinstance(value, datetime) else f"{Decimal(value):f}"


def _partition_predicates(column: str, ranges: Sequence[ValueRange]) -> list[str]:
    """Return one predicate per range, widened so that together they cover every non-null value."""
    boundaries = [_sql_literal(value_range.low) for value_range in ranges[1:]]
    if not boundaries:
        return [f"{column} IS NOT NULL"]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]}",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]
