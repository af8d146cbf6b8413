"""Stored tables that are brought up to date with new rows instead of being rebuilt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.features.order_facts import (
    ORDER_FACT_COLUMNS,
    with_all_facts,
    with_issues,
    with_punctuality,
    with_ratings,
)
from renewcast.operators.pruning import build_key_filter
from renewcast.operators.reshape import union_all
from renewcast.runtime import materialize
from renewcast.sources import extracts
from renewcast.sources.tables import PERIOD_ID, Tables
from renewcast.sources.versioned import VersionedTable


class CurrentSubscriptions:
    """The latest record of each exported subscription, keyed by region and id.

    Rows are never deleted, since a line missing from an export may just have been rejected. Merges
    are idempotent and independent of export order.
    """

    _SCHEMA = {
        "region": "string",
        **extracts.FIELDS,
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "line_id": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, self._SCHEMA, key=["region", "id"])

    def read(self) -> DataFrame:
        return self._table.read().drop("line_id")

    def merge(self, df: DataFrame) -> None:
        """Upsert typed export rows, taking all values from the latest run's highest ``line_id``."""
        updates = df.withColumns(
            {"first_seen": F.col("run_at"), "last_seen": F.col("run_at")}
        )
        self._table.merge(updates, self._newest)

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        return (
            versions.groupBy("region", "id")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max(F.struct("last_seen", "line_id", *extracts.VALUE_COLUMNS)).alias(
                    "newest"
                ),
            )
            .select("region", "id", "first_seen", "newest.*")
        )


class StoredOrderFacts:
    """Order fact table, with ``touched`` flagging the orders updated since the last full build.

    Each order's top-ranked status history row is stored too, so an update never scans the existing
    status history (the largest table) or the order details.
    """

    _FIXED = {
        "order_id": "bigint",
        PERIOD_ID: "bigint",
        "schedule_on": "timestamp_ntz",
        "status": "int",
        "detail_rows": "bigint",
        "order_saving": "decimal(22,2)",
    }
    _SCHEMA = {
        **_FIXED,
        "issue_rows": "bigint",
        "issue_id": "bigint",
        "rating_rows": "bigint",
        "valid_ratings": "bigint",
        "rating_sum": "double",
        "low_rating": "double",
        "diff": "double",
        "otif": "boolean",
        "touched": "boolean",
        "history_status": "int",
        "expected_time": "timestamp_ntz",
        "created_at": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, self._SCHEMA, key=["order_id"])

    def read(self) -> DataFrame:
        return self._table.read().select(*ORDER_FACT_COLUMNS, "touched")

    def build(self, tables: Tables) -> None:
        """Run a full refresh of the facts for all orders."""
        facts = with_all_facts(tables.orders, tables)
        self._table.replace(facts.withColumn("touched", F.lit(False)))

    def update(self, batch: Tables, everything: Tables) -> None:
        """Upsert the result of :meth:`changes`. Reapplying the same batch has no effect."""
        self._table.upsert(self.changes(batch, everything))

    def changes(self, batch: Tables, everything: Tables) -> DataFrame:
        """Recompute facts for stored orders with new issues, ratings or history rows in ``batch``.

        ``everything`` must hold all issues and ratings to date, including the batch, so that values
        an order already had are not double-counted. It is filtered to the affected orders first.
        """
        new_rows = (batch.issues, batch.ratings, batch.histories)
        order_ids = materialize(
            union_all(df.select("order_id") for df in new_rows).distinct()
        )
        stored = materialize(self._table.lookup(order_ids))
        key_filter = build_key_filter(order_ids)
        stored_history = stored.select(
            "order_id",
            F.col("history_status").alias("status"),
            "expected_time",
            "created_at",
        )
        return (
            stored.select(*self._FIXED, F.lit(True).alias("touched"))
            .transform(with_issues, key_filter(everything.issues))
            .transform(with_ratings, key_filter(everything.ratings))
            .transform(with_punctuality, stored_history.unionByName(batch.histories))
        )
