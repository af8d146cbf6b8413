"""Shared streaming utilities: typed file sources, state store settings and an exactly-once sink.

These jobs use no watermark, because rows can arrive weeks late, duplicates can arrive arbitrarily
far apart, and late data must not be dropped. State is stored in RocksDB on the executors' disks
with changelog checkpointing, so it can exceed memory and survives the loss of an executor.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from renewcast import files
from renewcast.runtime import cached, configured
from renewcast.sources.schemas import SOURCE_TABLES, Schema, to_ddl
from renewcast.sources.versioned import VersionedTable

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, path: str, table_name: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Stream Parquet files from ``path`` using the source table's declared schema."""
    reader = spark.readStream.schema(to_ddl(SOURCE_TABLES[table_name]))
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


@dataclass(frozen=True)
class Pace:
    """Trigger and state partitioning settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available data and terminates. ``state_partitions`` defaults to the session's
    shuffle partitions and cannot change after the query's first start.
    """

    interval: str | None = None
    state_partitions: int | None = None


def start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, pace: Pace
) -> StreamingQuery:
    """Start a query with its checkpoint inside the table's folder, so the two stay together."""
    conf = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    if pace.state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(pace.state_partitions)
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", files.join(path, "checkpoint")
    ).trigger(**trigger)
    # The query copies the session config on start, so it is safe to restore the config afterwards.
    with configured(spark, conf):
        return writer.start()


class LiveTable(ABC):
    """A table at ``path`` that is kept up to date by a streaming query.

    Micro-batch ``n`` commits table version ``n``. On restart, Spark replays the last batch. If that
    version is already committed, the replay only rebuilds the state, so no row is lost or counted
    twice.
    """

    schema: Schema
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self.schema, self.key)

    def read(self) -> DataFrame:
        return self.table.read()

    def start(self, stream: DataFrame, pace: Pace = Pace()) -> StreamingQuery:
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit)
        )
        return start_query(stream.sparkSession, writer, self.table.path, pace)

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    def store(self, batch_df: DataFrame, version: int) -> None:
        """Upsert a micro-batch and commit it as ``version``."""
        self.table.upsert(batch_df, version)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == self.table.version():
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.store(batch_df, batch_id)


class AccumulatingTable(LiveTable):
    """A live table whose micro-batches contain only new rows, to be merged into the stored data."""

    def store(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            # Evaluate every partition so each commits its state, even if ``add`` reads only some.
            batch_df.count()
            self.add(batch_df, version)

    @abstractmethod
    def add(self, batch_df: DataFrame, version: int) -> None:
        """Merge a micro-batch into the table and commit the changed rows as ``version``."""
