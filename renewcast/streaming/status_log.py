"""Live tables built from the order status log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.features.order_facts import top_status_agg, top_status_columns
from renewcast.functions.orders import (
    delivery_offset,
    is_declined,
    is_delivered,
    is_too_early,
    is_too_late,
)
from renewcast.functions.times import truncate_to_hour, minutes_between, time_bucket
from renewcast.operators.intervals import chain_intervals
from renewcast.operators.sequences import Sequences
from renewcast.operators.skew import find_hot_keys
from renewcast.runtime import cached
from renewcast.streaming.base import AccumulatingTable, LiveTable
from renewcast.streaming.repeats import deduplicate_stream

SESSION_GAP_MINUTES = 30


class TopStatus(LiveTable):
    """The highest-status log row per order, with the order's log row count including duplicates."""

    schema = {
        "order_id": "bigint",
        "history_status": "int",
        "expected_time": "timestamp_ntz",
        "created_at": "timestamp_ntz",
        "history_rows": "bigint",
    }
    key = ("order_id",)

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            stream.groupBy("order_id")
            .agg(top_status_agg().alias("top"), F.count("*").alias("history_rows"))
            .select("order_id", *top_status_columns(F.col("top")), "history_rows")
        )


class HourlyPunctuality(AccumulatingTable):
    """Hourly counts of distinct delivery confirmations: early, late, on time or no promise."""

    schema = {
        "hour_start": "timestamp_ntz",
        "confirmations": "bigint",
        "no_promise": "bigint",
        "too_early": "bigint",
        "too_late": "bigint",
        "on_time": "bigint",
    }
    key = ("hour_start",)

    def changes(self, stream: DataFrame) -> DataFrame:
        confirmations_df = stream.filter(is_delivered() & F.isnotnull("created_at"))
        return deduplicate_stream(
            confirmations_df.select("order_id", "expected_time", "created_at")
        )

    def add(self, batch_df: DataFrame, version: int) -> None:
        is_early = is_too_early(delivery_offset())
        is_late = is_too_late(delivery_offset())
        hourly_df = batch_df.groupBy(
            truncate_to_hour("created_at").alias("hour_start")
        ).agg(
            F.count("*").alias("confirmations"),
            F.count_if(F.isnull("expected_time")).alias("no_promise"),
            F.count_if(is_early).alias("too_early"),
            F.count_if(is_late).alias("too_late"),
            F.count_if(~is_early & ~is_late).alias("on_time"),
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in self.schema if name not in self.key
        ]
        self.table.merge(
            hourly_df, lambda df: df.groupBy(*self.key).agg(*sum_exprs), version
        )


class PaymentRetrySessions(AccumulatingTable):
    """Distinct declined payments per order, sessionized with a maximum gap of 30 minutes.

    A late-arriving attempt can merge two stored sessions. ``session_window`` would need a watermark
    to update them, and would sort all attempts of a stuck order in one task. Instead, attempts are
    pre-aggregated into 30-minute buckets, each of which always falls within a single session, and
    the buckets are merged with the order's stored sessions.
    """

    schema = {
        "order_id": "bigint",
        "first_attempt": "timestamp_ntz",
        "last_attempt": "timestamp_ntz",
        "attempts": "bigint",
    }
    key = ("order_id", "first_attempt")

    def changes(self, stream: DataFrame) -> DataFrame:
        attempts_df = stream.filter(is_declined() & F.isnotnull("created_at"))
        return deduplicate_stream(
            attempts_df.select("order_id", "status", "created_at")
        )

    def add(self, batch_df: DataFrame, version: int) -> None:
        buckets_df = batch_df.groupBy(
            "order_id", time_bucket("created_at", SESSION_GAP_MINUTES)
        ).agg(
            F.min("created_at").alias("first_attempt"),
            F.max("created_at").alias("last_attempt"),
            F.count("*").alias("attempts"),
        )
        existing_sessions_df = self.table.lookup(batch_df.select("order_id"))
        intervals_df = buckets_df.select(
            *self.schema, F.lit(True).alias("is_new")
        ).unionByName(existing_sessions_df.withColumn("is_new", F.lit(False)))
        with cached(intervals_df):
            sessionized_df = chain_intervals(
                Sequences.by_key(intervals_df, find_hot_keys(intervals_df, "order_id")),
                order=["first_attempt", "is_new"],
                end="last_attempt",
                breaks=lambda max_end: minutes_between(max_end, "first_attempt")
                > SESSION_GAP_MINUTES,
            )
            updated_sessions_df = (
                sessionized_df.groupBy("order_id", "chain_no")
                .agg(
                    F.min("first_attempt").alias("first_attempt"),
                    F.max("last_attempt").alias("last_attempt"),
                    F.sum("attempts").alias("attempts"),
                    F.bool_or("is_new").alias("has_grown"),
                )
                .filter("has_grown")
            )
            superseded_sessions_df = sessionized_df.filter(
                ~F.col("is_new") & ~F.col("opens_chain")
            )
            self.table.upsert(
                updated_sessions_df, version, remove=superseded_sessions_df
            )
