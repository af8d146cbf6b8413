"""A single entry point to the seven source tables, used by every job."""

from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast import files
from renewcast.functions.times import timestamp_ntz_literal
from renewcast.operators.pruning import key_range_filter, build_key_filter
from renewcast.operators.skew import HotKeys, find_hot_keys
from renewcast.sources import csv_files
from renewcast.sources.schemas import OUTREACH_TABLES, SOURCE_TABLES, Schema, to_ddl

# The billing period key, as named in the orders table and in all outputs.
PERIOD_ID = "user_subscription_id"


def parquet_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def read_parquet_table(
    spark: SparkSession, folder: str, name: str, schema: Schema
) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(parquet_path(folder, name))


class Tables:
    """Lazily loads each table on first access.

    ``tables[name]`` returns a table as stored. The properties rename each ``id`` to the matching
    foreign key name, so that tables can be joined by column name. ``origin`` identifies the source.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        origin: str = "",
    ):
        self.spark = spark
        self.origin = origin
        self._open = cache(load_table)

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, whole: bool = False
    ) -> "Tables":
        """Load tables from ``<folder>/<name>.parquet``.

        Reads the declared columns, or all columns in the files if ``whole`` is true.
        """

        def load_table(name: str) -> DataFrame:
            schema = (SOURCE_TABLES | OUTREACH_TABLES)[name]
            if whole:
                file_dtypes = spark.read.parquet(parquet_path(folder, name)).dtypes
                schema = {
                    column: schema.get(column, dtype) for column, dtype in file_dtypes
                }
            return read_parquet_table(spark, folder, name, schema)

        return cls(spark, load_table, files.qualify_path(spark, folder))

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, Schema] = SOURCE_TABLES,
        single_line: Collection[str] = (),
    ) -> "Tables":
        """Load only the ``schemas`` columns from ``<folder>/<name>.csv``, a file or a folder.

        Tables listed in ``single_line`` must not contain multiline values.
        """

        def load_table(name: str) -> DataFrame:
            path = csv_files.find_table(spark, folder, name)
            return csv_files.read_csv(spark, path, schemas[name], name in single_line)

        return cls(spark, load_table, files.qualify_path(spark, folder))

    @classmethod
    def from_export(
        cls,
        spark: SparkSession,
        folder: str,
        required: Mapping[str, Schema],
        single_line: Collection[str] = (),
    ) -> "Tables":
        """Like :meth:`from_csv`, but load all columns rather than only the ``required`` ones."""

        def load_table(name: str) -> DataFrame:
            path = csv_files.find_table(spark, folder, name)
            schema = SOURCE_TABLES[name]
            return csv_files.read_csv_all_columns(
                spark, path, schema, required[name], name in single_line
            )

        return cls(spark, load_table, files.qualify_path(spark, folder))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def replacing(self, **tables: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden, keyed by their stored names."""
        return Tables(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def for_orders_between(self, start: datetime, end: datetime) -> "Tables":
        """Filter to orders scheduled in this inclusive range, keeping all of their child rows.

        Child tables have no delivery date, so their scans are pruned with :func:`key_range_filter`.
        """
        schedule_filter = F.col("schedule_on").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
        get_order_id_filter = cache(
            lambda: key_range_filter(self.orders.filter(schedule_filter), "order_id")
        )

        def load_table(name: str) -> DataFrame:
            if "order_id" in SOURCE_TABLES[name]:
                return self[name].filter(get_order_id_filter())
            return (
                self[name].filter(schedule_filter)
                if name == "meal_orders"
                else self[name]
            )

        return Tables(self.spark, load_table)

    def near_orders(self, orders_df: DataFrame) -> "Tables":
        """Prune child tables to these orders with a cheap filter that may keep extra rows."""
        apply_key_filter = build_key_filter(orders_df.select("order_id"), exact=False)
        child_tables = [
            name for name, schema in SOURCE_TABLES.items() if "order_id" in schema
        ]
        return self.replacing(
            **{name: apply_key_filter(self[name]) for name in child_tables}
        )

    @property
    def plans(self) -> DataFrame:
        return self["subscriptions"].withColumnRenamed("id", "subscription_id")

    @property
    def periods(self) -> DataFrame:
        return self["user_subscriptions"].withColumnRenamed("id", PERIOD_ID)

    @property
    def orders(self) -> DataFrame:
        return self["meal_orders"].withColumnRenamed("id", "order_id")

    @property
    def details(self) -> DataFrame:
        return self["order_details"]

    @property
    def issues(self) -> DataFrame:
        return self["order_issue"]

    @property
    def ratings(self) -> DataFrame:
        return self["meal_ratings"]

    @property
    def histories(self) -> DataFrame:
        return self["order_histories"]

    @cached_property
    def order_count(self) -> int:
        """The number of orders, used to size jobs that join their child tables."""
        return self.orders.count()

    @cached_property
    def busy_users(self) -> HotKeys:
        """Hot keys for users with a large share of all periods, such as company accounts."""
        return find_hot_keys(self.periods, "user_id")

    @cached_property
    def busy_periods(self) -> HotKeys:
        """Hot keys for periods with a large share of all orders, such as office subscriptions."""
        return find_hot_keys(self.orders.filter(F.isnotnull(PERIOD_ID)), PERIOD_ID)
