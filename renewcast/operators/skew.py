"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.runtime import shuffle_partitions

MIN_HOT_ROWS_SETTING = "spark.renewcast.minHotKeyRows"
MAX_BROADCAST_ROWS_SETTING = "spark.renewcast.maxBroadcastRows"

_MIN_HOT_ROWS = 10_000
_MAX_BROADCAST_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 64
_MIN_PARTITIONS = 32


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` that are too frequent for one task, identified by their hashes.

    ``pieces`` is the number of salt buckets the hottest key needs. The keys listed here affect only
    load balancing, never results.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    pieces: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.hashes)


def find_hot_keys(df: DataFrame, *columns: str, distinct: bool = False) -> HotKeys:
    """Sample the key columns to find values that would each fill half a shuffle partition.

    With ``distinct``, duplicate rows count once. Runs one small job. At most two keys per partition
    can reach that threshold, which bounds the data collected to the driver.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS)))
    max_hot_keys = max(2 * shuffle_partitions(spark), _MIN_PARTITIONS)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample = df.sample(fraction, seed=0)
    key_counts = dict(
        (sample.distinct() if distinct else sample)
        .select(F.xxhash64(*columns).alias("key"))
        .rollup("key")
        .count()
        .filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"), F.asc_nulls_first("key"))
        .take(max_hot_keys + 1)
    )
    hot_threshold = key_counts.pop(None, 0) / max_hot_keys
    hot_counts = {
        key: count for key, count in key_counts.items() if count > hot_threshold
    }
    if not hot_counts:
        return HotKeys(columns)
    return HotKeys(
        columns, tuple(hot_counts), math.ceil(max(hot_counts.values()) / hot_threshold)
    )


def join_parent(
    children: DataFrame,
    parents: DataFrame,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Many-to-one inner or left join of ``children`` to ``parents`` on ``hot_keys.columns``.

    The join keys must have the same types on both sides. Rows with a hot key are salted with a hash
    of ``spread_by``, which is deterministic across task retries. Only parents with hot keys are
    replicated.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    join_keys = list(hot_keys.columns)
    if not hot_keys:
        return children.join(parents, join_keys, how)
    num_salts = F.when(hot_keys.matches(), hot_keys.pieces).otherwise(1).cast("long")
    salted_children = children.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated_parents = parents.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted_children.join(replicated_parents, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def join_children(
    parents: DataFrame, children: DataFrame, hot_keys: HotKeys, spread_by: Sequence[str]
) -> DataFrame:
    """One-to-many left join of ``parents`` to ``children``.

    Adaptive execution can't split the right side of a left join, so children with hot keys are
    joined through :func:`join_parent`. All other parents use a regular left join.
    """
    join_keys = list(hot_keys.columns)
    if not hot_keys:
        return parents.join(children, join_keys, "left")
    hot_children = children.filter(hot_keys.matches())
    remaining_parents = parents.join(
        F.broadcast(hot_children.select(*join_keys).distinct()), join_keys, "left_anti"
    )
    return remaining_parents.join(
        children.filter(~hot_keys.matches()), join_keys, "left"
    ).unionByName(
        join_parent(
            hot_children, parents.filter(hot_keys.matches()), hot_keys, spread_by
        )
    )


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(_MAX_BROADCAST_ROWS))
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a narrow lookup table if its row count allows; otherwise use a salted join."""
    if can_broadcast(df.sparkSession, lookup.count()):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return join_parent(df, lookup, find_hot_keys(df, *join_keys), spread_by, how)
