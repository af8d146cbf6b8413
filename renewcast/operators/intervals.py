"""Operators on closed time intervals that avoid quadratic cost in the group size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.functions.numbers import ColumnOrName, floor_div
from renewcast.operators.sequences import PrecedingMax, RunningSum, Sequences
from renewcast.operators.skew import find_hot_keys
from renewcast.runtime import materialize

# On equal timestamps, starts sort before points and ends after them, so both bounds are inclusive.
_START, _POINT, _END = 0, 1, 2


def chain_intervals(
    intervals: Sequences,
    order: Sequence[ColumnOrName],
    end: str,
    breaks: Callable[[Column], Column],
) -> DataFrame:
    """Assign each group's intervals, sorted by start, to numbered chains (gaps and islands).

    Adds ``reach``, the latest end of all preceding intervals; ``opens_chain``, true for the first
    interval and wherever ``breaks(reach)`` is true; and ``chain_no``, the 1-based chain number.
    """
    max_prior_end = F.col("reach")
    return (
        intervals.scan(order, reach=PrecedingMax(end))
        .transform(
            lambda df: df.withColumn(
                "opens_chain", max_prior_end.isNull() | breaks(max_prior_end)
            )
        )
        .scan(order, chain_no=RunningSum(F.col("opens_chain").cast("long")))
        .rows()
    )


def find_latest_covering_interval(
    points: DataFrame, intervals: DataFrame, key: str, points_per_task: int = 2**16
) -> DataFrame:
    """For each distinct point, find the latest-starting interval in its group that covers it.

    ``points`` has the columns ``key`` and ``time``. ``intervals`` has ``key``, a unique ``id``,
    ``start`` and ``end``; ties on ``start`` are broken by the highest id. Returns ``key``, ``time``
    and ``id`` for covered points only.

    A range join would compare every point in a group with every interval. Instead, the points are
    indexed, which turns each interval into an index range. As in a segment tree, each range is
    decomposed into a few aligned power-of-two blocks. Each block keeps only its latest-starting
    interval, and each point is joined to the one block per level that contains it.
    """
    indexed_events = _index_points(points, intervals, key)
    index_ranges = (
        indexed_events.filter(F.col("kind") != _POINT)
        .groupBy(key, "id")
        .agg(
            F.min("time").alias("start"),
            (F.min("number") + 1).alias("low"),
            F.max("number").alias("high"),
        )
        .filter("low <= high")
    )
    first_block = F.expr("shiftright(low - 1, level) + 1")
    last_block = F.expr("shiftright(high + 1, level) - 1")
    latest_per_block = (
        index_ranges.withColumn(
            "level", _explode_levels(F.col("high") - F.col("low") + 1)
        )
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy(key, "level", "block")
        .agg(F.max(F.struct("start", "id")).alias("best"))
    )
    point_blocks = (
        indexed_events.filter(F.col("kind") == _POINT)
        .withColumn("level", _explode_levels(F.col("number")))
        .select(
            key,
            "time",
            "level",
            "number",
            F.expr("shiftright(number, level)").alias("block"),
        )
    )
    return (
        _join_blocks(point_blocks, latest_per_block, key, points_per_task)
        .groupBy(key, "time")
        .agg(F.max("best")["id"].alias("id"))
    )


def _index_points(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Union points with interval endpoints and add a running count of points per group."""
    endpoints = F.array(
        F.struct(F.col("start").alias("time"), F.lit(_START).alias("kind")),
        F.struct(F.col("end").alias("time"), F.lit(_END).alias("kind")),
    )
    events = (
        intervals.filter(F.col("start") <= F.col("end"))
        .select(key, "id", F.inline(endpoints))
        .unionByName(
            points.select(key, "time")
            .dropna()
            .distinct()
            .withColumn("kind", F.lit(_POINT)),
            allowMissingColumns=True,
        )
    )
    return materialize(
        Sequences.by_key(events, find_hot_keys(events, key))
        .scan(
            ["time", "kind", "id"],
            number=RunningSum((F.col("kind") == _POINT).cast("long")),
        )
        .rows()
    )


def _explode_levels(size: Column) -> Column:
    """Generate one row for every ``level`` with ``2 ** level <= size``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))


def _join_blocks(
    point_blocks: DataFrame, blocks: DataFrame, key: str, points_per_task: int
) -> DataFrame:
    """Salted join that replicates wide blocks once per ``points_per_task`` points to avoid skew."""
    num_salts = F.greatest(
        floor_div(F.expr("shiftleft(1L, level)"), points_per_task), F.lit(1)
    )
    return point_blocks.withColumn("piece", F.col("number") % num_salts).join(
        blocks.withColumn(
            "piece", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
        ),
        [key, "level", "block", "piece"],
    )
