"""Helpers for shipping code and read-only state to Python workers and limiting batch sizes."""

import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


class _PickleByValue:
    """Serializes a value together with its class definition, and unpickles as that value."""

    def __init__(self, value: object):
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._payload,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker reuses one instance across its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; a larger item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string or numeric list, or 0 for null."""
    if pa.types.is_list(values.type):
        sizes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values)
    return sizes.fill_null(0).to_numpy()


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, in batches of about ``batch_bytes``."""

    def batched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices_by_size(byte_sizes(batch), batch_bytes):
                yield func(batch[chunk])

    return F.arrow_udf(batched, return_type)(column)
