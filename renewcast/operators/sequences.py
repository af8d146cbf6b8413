"""Skew-resistant ordered window functions that never process a large group in a single task.

Ordinary groups use a standard window. Large groups are range-partitioned into consecutive slices.
Each slice is aggregated to one row, these aggregates give every slice a carry value from the other
slices, and the slices are then processed in parallel. The result matches a standard window::

    Sequences.by_key(periods, find_hot_keys(periods, "user_id"))
        .scan(["start_date", "id"], number=RowNumber(), next_start=Lead("start_date"))
        .rows()
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from renewcast.functions.numbers import ColumnOrName, to_column, null_as_zero
from renewcast.operators.skew import HotKeys
from renewcast.runtime import materialize

_SLICE = "_slice"
_INDEX = "_index"
_TASK = "_task"


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class SlicedWindowFunction(ABC):
    """A window function that can be computed slice by slice."""

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Evaluate the function over an unsliced group."""

    @abstractmethod
    def carry(self, carry_window: WindowSpec) -> Column:
        """Compute the state a slice needs from the others, by windowing per-slice aggregates."""

    @abstractmethod
    def resume(self, window: WindowSpec, carry: Column) -> Column:
        """Evaluate the function over one slice, given its carry value."""


class RowNumber(SlicedWindowFunction):
    """The 1-based row number within the group."""

    def over(self, window):
        return F.row_number().over(window).cast("long")

    def carry(self, carry_window):
        return (
            null_as_zero(F.sum(F.count("*")).over(_preceding_frame(carry_window)))
            + 1
            - F.min(_INDEX)
        )

    def resume(self, window, carry):
        return carry + F.col(_INDEX)


@dataclass
class Lead(SlicedWindowFunction):
    """The next row's value, without skipping nulls; null for the last row."""

    value: ColumnOrName

    def _boxed(self) -> Column:
        return F.struct(to_column(self.value).alias("value"))

    def over(self, window):
        return F.lead(self.value).over(window)

    def carry(self, carry_window):
        return F.lead(F.min_by(self._boxed(), _INDEX)).over(carry_window)

    def resume(self, window, carry):
        return F.coalesce(F.lead(self._boxed()).over(window), carry)["value"]


@dataclass
class PrecedingMax(SlicedWindowFunction):
    """The maximum value over all preceding rows."""

    value: ColumnOrName

    def over(self, window):
        return F.max(self.value).over(_preceding_frame(window))

    def carry(self, carry_window):
        return F.max(F.max(self.value)).over(_preceding_frame(carry_window))

    def resume(self, window, carry):
        return F.greatest(self.over(window), carry)


@dataclass
class RunningSum(SlicedWindowFunction):
    """The cumulative sum through the current row, treating nulls as zero."""

    value: ColumnOrName

    def over(self, window):
        return null_as_zero(F.sum(self.value).over(_cumulative_frame(window)))

    def carry(self, carry_window):
        return null_as_zero(
            F.sum(F.sum(self.value)).over(_preceding_frame(carry_window))
        )

    def resume(self, window, carry):
        return self.over(window) + carry


@dataclass
class GroupSum(SlicedWindowFunction):
    """The sum over the whole group, treating nulls as zero."""

    value: ColumnOrName

    def over(self, window):
        return null_as_zero(F.sum(self.value).over(_unbounded_frame(window)))

    def carry(self, carry_window):
        return null_as_zero(
            F.sum(F.sum(self.value)).over(_unbounded_frame(carry_window))
        )

    def resume(self, window, carry):
        return carry


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys``, with large and ordinary groups held in separate DataFrames.

    Successive scans of the ordinary groups share one shuffle.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame | None
    large: DataFrame | None

    @classmethod
    def by_key(cls, df: DataFrame, hot_keys: HotKeys) -> "Sequences":
        """Group by a high-cardinality key, such as user or order; only ``hot_keys`` are large."""
        if not hot_keys:
            return cls(hot_keys.columns, df, None)
        return cls(
            hot_keys.columns,
            df.filter(~hot_keys.matches()),
            df.filter(hot_keys.matches()),
        )

    @classmethod
    def few(cls, df: DataFrame, *keys: str) -> "Sequences":
        """Group by low-cardinality keys, such as the label, treating every group as large.

        Without keys, all rows form a single group.
        """
        return cls(keys, None, df)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Sequences":
        """Apply a row-wise filter or projection."""
        return self._map(func, func)

    def distinct(self) -> "Sequences":
        """Deduplicate rows. Ordinary groups reuse the shuffle that a scan already requires."""
        return self._map(
            lambda df: df.repartition(*self.keys).distinct(), DataFrame.distinct
        )

    def scan(
        self, order: Sequence[ColumnOrName], **window_funcs: SlicedWindowFunction
    ) -> "Sequences":
        """Add one column per window function. ``order`` must have no ties within a group."""
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return self._map(
            lambda df: df.withColumns(
                {name: func.over(window) for name, func in window_funcs.items()}
            ),
            lambda df: _scan_in_slices(df, self.keys, order, window_funcs),
        )

    def rows(self) -> DataFrame:
        if self.large is None:
            return self.ordinary
        return (
            self.large
            if self.ordinary is None
            else self.ordinary.unionByName(self.large)
        )

    def _map(self, ordinary_func, large_func) -> "Sequences":
        return replace(
            self,
            ordinary=None if self.ordinary is None else ordinary_func(self.ordinary),
            large=None if self.large is None else large_func(self.large),
        )


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a global 1-based row number over a total order, without a single-partition window."""
    return Sequences.few(df).scan(order, **{name: RowNumber()}).rows()


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    window_funcs: dict[str, SlicedWindowFunction],
) -> DataFrame:
    slice_id = F.struct(
        F.struct(*keys).alias("group"), F.spark_partition_id().alias("number")
    )
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    sliced = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns({_SLICE: slice_id, _INDEX: F.monotonically_increasing_id()})
    )
    carry_window = Window.partitionBy(f"{_SLICE}.group").orderBy(f"{_SLICE}.number")
    # At most one row per shuffle partition plus one per large group, regardless of data size.
    carries = sliced.groupBy(_SLICE).agg(
        *[
            func.carry(carry_window).alias(f"_carry_{name}")
            for name, func in window_funcs.items()
        ]
    )
    slice_window = Window.partitionBy(_TASK, _SLICE).orderBy(_INDEX)
    result_columns = {
        name: func.resume(slice_window, F.col(f"_carry_{name}"))
        for name, func in window_funcs.items()
    }
    if not all(isinstance(func, RowNumber) for func in window_funcs.values()):
        # The window requires a shuffle, and hash partitioning would put several slices in one task.
        with_task_id = sliced.withColumn(_TASK, F.col(f"{_SLICE}.number"))
        sliced = with_task_id.repartitionById(
            max(1, sliced.rdd.getNumPartitions()), _TASK
        )
    joined = sliced.join(F.broadcast(carries), _SLICE)
    return joined.withColumns(result_columns).drop(_INDEX, _TASK, *carries.columns)
