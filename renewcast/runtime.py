"""Spark session setup, shared scratch storage and concurrent job submission."""

import math
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from renewcast import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK_SETTING = "spark.renewcast.rowsPerTask"

_ROWS_PER_TASK = 250_000
_BYTES_PER_ROW = 64
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "parquet.block.size",
)

# Per-session count of active bounded_tasks blocks, and the config to restore when the last exits.
_task_bounds_ref_counts: Counter[SparkSession] = Counter()
_task_bounds_exit_stacks: dict[SparkSession, ExitStack] = {}
_task_bounds_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``conf``.

    All other configuration is left to spark-submit.
    """
    builder = SparkSession.builder.appName("renewcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by all executors."
            )
        folder = tempfile.mkdtemp(prefix="renewcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder in shared storage that exists until the application ends."""
    return files.create_temp_folder(spark, get_shared_folder(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which is smaller and allows column pruning.

    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = rows.sparkSession
    path = files.join(create_scratch_folder(spark, prefix), "rows")
    with configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the context; lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    current = {key: spark.conf.get(key, None) for key in settings}
    # Skip values that already match: another thread may have set them and must be able to revert.
    to_restore = {
        key: value for key, value in current.items() if value != settings[key]
    }
    for key in to_restore:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Cap task size inside the block, so larger inputs produce more tasks rather than larger ones.

    Spark sizes tasks by compressed bytes, but narrow rows expand 10-20x in a sort or aggregation.
    This limits the size of file splits, written row groups and coalesced shuffle partitions, and
    starts shuffles with enough partitions for ``row_count`` rows. Settings that are already
    stricter are left unchanged. Blocks may overlap across threads.
    """
    with _task_bounds_lock:
        conf_context = configured(spark, _task_size_settings(spark, row_count))
        _task_bounds_exit_stacks.setdefault(spark, ExitStack()).enter_context(
            conf_context
        )
        _task_bounds_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _task_bounds_lock:
            _task_bounds_ref_counts[spark] -= 1
            if not _task_bounds_ref_counts[spark]:
                del _task_bounds_ref_counts[spark]
                _task_bounds_exit_stacks.pop(spark).close()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, overlapping jobs to keep the cluster busy."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent tasks with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda task: task(), tasks)


def _task_size_settings(spark: SparkSession, row_count: int) -> dict[str, str]:
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))
    task_bytes = rows_per_task * _BYTES_PER_ROW
    num_tasks = math.ceil(row_count / rows_per_task)
    conf = (
        {_INITIAL_PARTITIONS: str(num_tasks)}
        if num_tasks > shuffle_partitions(spark)
        else {}
    )
    for key in _TASK_BYTES_SETTINGS:
        size = spark.conf.get(key, None)
        if size is None or _parse_byte_size(size) > task_bytes:
            conf[key] = str(task_bytes)
    return conf


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``512``, ``64k`` or ``128MB``, into bytes."""
    size = size.strip().lower().removesuffix("b")
    return int(size.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(size[-1]) + 1)
