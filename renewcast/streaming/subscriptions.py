"""Incremental per-subscription metrics that replace the daily full recompute.

Joins to the static tables run inside each micro-batch, where hot keys can be salted and scans
pruned to the batch's ids. A stream-static join would scan both tables in full on every trigger and
send all rows of an office subscription to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.features import measures
from renewcast.features.order_facts import join_orders_to_periods
from renewcast.functions.orders import valid_rating
from renewcast.operators.pruning import key_range_filter
from renewcast.operators.skew import find_hot_keys
from renewcast.runtime import cached
from renewcast.sources.tables import PERIOD_ID, Tables
from renewcast.streaming.base import AccumulatingTable
from renewcast.streaming.repeats import deduplicate_stream


def _filter_in_period_orders(orders_df: DataFrame, static_tables: Tables) -> DataFrame:
    periods_df = static_tables.periods.filter(
        key_range_filter(orders_df, PERIOD_ID, skip_gaps=True)
    )
    return join_orders_to_periods(
        orders_df, periods_df, find_hot_keys(orders_df, PERIOD_ID)
    )


class ActivityCounters(AccumulatingTable):
    """In-period order counts and the latest order per subscription, from a stream of orders."""

    schema = {
        PERIOD_ID: "bigint",
        "order_count": "bigint",
        "delivered_orders": "bigint",
        "total_cancel": "bigint",
        "payment_declined_orders": "bigint",
        "last_order_id": "bigint",
        "last_order_sub": "timestamp_ntz",
    }
    key = (PERIOD_ID,)

    def __init__(self, static_tables: Tables, path: str):
        super().__init__(static_tables.spark, path)
        self.fixed = static_tables

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset=[PERIOD_ID, "schedule_on"]).withColumnRenamed(
            "id", "order_id"
        )

    def add(self, batch_df: DataFrame, version: int) -> None:
        per_order_df = _filter_in_period_orders(batch_df, self.fixed).withColumns(
            {
                **measures.status_amounts(),
                "last_order_id": F.col("order_id"),
                "last_order_sub": F.col("schedule_on"),
            }
        )
        with cached(self._add_up(per_order_df)) as counts_df:
            self.table.merge(counts_df, self._add_up, version)

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        count_columns = list(measures.status_amounts())
        return (
            counts_df.groupBy(PERIOD_ID)
            .agg(
                *[F.sum(name).alias(name) for name in count_columns],
                F.max(F.struct("last_order_sub", "last_order_id")).alias("last"),
            )
            .select(PERIOD_ID, *count_columns, "last.*")
        )


class RatingAverages(AccumulatingTable):
    """Count, mean and minimum of valid ratings per subscription, from a stream of ratings.

    Ratings are deduplicated by order and value, however far apart the duplicates arrive.
    """

    schema = {
        PERIOD_ID: "bigint",
        "rating_count": "bigint",
        "avg_rating": "double",
        "low_rating": "double",
        "rating_total": "double",
    }
    key = (PERIOD_ID,)

    def __init__(self, static_tables: Tables, path: str):
        super().__init__(static_tables.spark, path)
        self.fixed = static_tables

    def read(self) -> DataFrame:
        return super().read().drop("rating_total")

    def changes(self, stream: DataFrame) -> DataFrame:
        # The state store compares keys bytewise, so add 0.0 to normalize -0.0 to 0.0.
        rating = (valid_rating() + 0.0).alias("rating")
        return deduplicate_stream(stream.select("order_id", rating).dropna())

    def add(self, batch_df: DataFrame, version: int) -> None:
        per_order_df = batch_df.groupBy("order_id").agg(
            F.count("*").alias("rating_count"),
            F.sum("rating").alias("rating_total"),
            F.min("rating").alias("low_rating"),
        )
        orders_df = self.fixed.orders.filter(
            key_range_filter(batch_df, "order_id", skip_gaps=True)
        )
        with (
            cached(per_order_df.join(orders_df, "order_id")) as rated_orders_df,
            cached(
                self._add_up(_filter_in_period_orders(rated_orders_df, self.fixed))
            ) as totals_df,
        ):
            self.table.merge(totals_df, self._add_up, version)

    @staticmethod
    def _add_up(totals_df: DataFrame) -> DataFrame:
        return (
            totals_df.groupBy(PERIOD_ID)
            .agg(
                F.sum("rating_count").alias("rating_count"),
                F.sum("rating_total").alias("rating_total"),
                F.min("low_rating").alias("low_rating"),
            )
            .withColumn("avg_rating", measures.subscription_mean_rating())
        )
