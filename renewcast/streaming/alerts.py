"""Stream-stream join that alerts on early or late deliveries followed by a complaint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from renewcast import files
from renewcast.functions.orders import delivery_offset, is_delivered, is_off_time
from renewcast.functions.times import minutes_between, time_bucket
from renewcast.sources.schemas import to_ddl
from renewcast.streaming.base import Pace, start_query
from renewcast.streaming.repeats import distinct_in_lanes

COMPLAINT_WINDOW_MINUTES = 24 * 60
NUM_SALTS = 4


def late_delivery_alerts(
    histories_df: DataFrame, issues_df: DataFrame, num_salts: int = NUM_SALTS
) -> DataFrame:
    """Join each early or late delivery to the issues reported for its order in the next 24 hours.

    Both sides are deduplicated. Supports batch and streaming inputs, and either side may arrive
    first. The join key includes a day bucket, with each complaint assigned to both its own day and
    the previous one. This spreads a hot order over many tasks and compares only rows that are close
    in time. Within a day, an order's deliveries are salted across ``num_salts`` tasks, and its
    complaints are replicated to each of them.
    """
    off_time_df = (
        histories_df.filter(is_delivered() & is_off_time(delivery_offset()))
        .select("order_id", F.col("created_at").alias("delivered_at"))
        .transform(distinct_in_lanes)
        .withColumn("day", time_bucket("delivered_at", COMPLAINT_WINDOW_MINUTES))
        .withColumn("salt", F.pmod(F.hash("delivered_at"), F.lit(num_salts)))
    )
    reported_day = time_bucket("reported_at", COMPLAINT_WINDOW_MINUTES)
    complaints_df = (
        issues_df.select(
            "order_id", "issue_id", F.col("created_at").alias("reported_at")
        )
        .dropna()
        .transform(distinct_in_lanes)
        .withColumn("day", F.explode(F.array(reported_day - 1, reported_day)))
        .withColumn("salt", F.explode(F.lit(list(range(num_salts)))))
    )
    wait_minutes = minutes_between("delivered_at", "reported_at")
    return (
        off_time_df.join(complaints_df, ["order_id", "day", "salt"])
        .filter(wait_minutes.between(0, COMPLAINT_WINDOW_MINUTES))
        .select(
            "order_id",
            "delivered_at",
            "issue_id",
            "reported_at",
            wait_minutes.alias("wait_minutes"),
        )
    )


class LateDeliveryAlerts:
    """An alerts table at ``path``, appended to exactly once per alert by Spark's file sink.

    ``num_salts`` determines the join keys in the state store, so it must not change across
    restarts.
    """

    schema = {
        "order_id": "bigint",
        "delivered_at": "timestamp_ntz",
        "issue_id": "bigint",
        "reported_at": "timestamp_ntz",
        "wait_minutes": "double",
    }

    def __init__(self, spark: SparkSession, path: str, num_salts: int = NUM_SALTS):
        self.spark = spark
        self.path = path
        self.salts = num_salts
        self._alerts = files.join(path, "alerts")

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(self._alerts)

    def start(
        self, histories_df: DataFrame, issues_df: DataFrame, pace: Pace = Pace()
    ) -> StreamingQuery:
        writer = late_delivery_alerts(
            histories_df, issues_df, self.salts
        ).writeStream.format("parquet")
        return start_query(
            histories_df.sparkSession,
            writer.option("path", self._alerts),
            self.path,
            pace,
        )
