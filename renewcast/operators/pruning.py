"""Filters that prune large table scans by skipping rows that a join would discard."""

import math
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from renewcast.functions.times import timestamp_ntz_literal
from renewcast.operators.skew import can_broadcast
from renewcast.runtime import materialize

# Key-only rows are much narrower than lookup table rows, so more of them can be broadcast.
_KEYS_PER_LOOKUP_ROW = 10

# Bloom filter densities, with false positive rates ranging from 1% to 60%.
_KEYS_PER_BLOOM_WORD = (4, 8, 16, 32)
_BITS_PER_KEY = 4

_MAX_GAPS = 31
_BINS_PER_DOUBLING = 16


def key_range_filter(df: DataFrame, *keys: str, skip_gaps: bool = False) -> Column:
    """Build a predicate for other tables that limits each key to its min/max range in ``df``.

    It keeps every row that could match ``df``, so it never changes a join's result. When ids
    increase over time and ``df`` is recent, Parquet statistics let the scan skip most files.

    In an incremental batch, one late-arriving row can widen the range by years. With ``skip_gaps``,
    an extra small job finds the widest gaps between each integer key's values and excludes them.
    """
    return _range_filter_and_count(df, keys, skip_gaps)[0]


def build_key_filter(
    keys_df: DataFrame, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that keeps the rows matching a row of ``keys_df`` on all of its columns.

    Scans are pruned to the key range, excluding its gaps if ``exact``. Small key sets are
    broadcast, so non-matching rows are dropped in the scan stage. Large key sets are joined from a
    checkpoint, which lets adaptive execution split a hot key. If ``exact`` is false, that shuffle
    is avoided at the cost of false positives: rows that pass the Bloom filter from
    :func:`_build_bloom_filter`, or all rows in the key range if even the smallest Bloom filter is
    too large to broadcast.
    """
    in_range, key_count = _range_filter_and_count(
        keys_df, keys_df.columns, skip_gaps=exact
    )

    def is_broadcastable(row_count: int) -> bool:
        return can_broadcast(
            keys_df.sparkSession, math.ceil(row_count / _KEYS_PER_LOOKUP_ROW)
        )

    bloom_sizes = [
        math.ceil(key_count / keys_per_word) for keys_per_word in _KEYS_PER_BLOOM_WORD
    ]
    if is_broadcastable(key_count):
        filter_df, join_on = F.broadcast(keys_df), keys_df.columns
    elif exact:
        filter_df, join_on = materialize(keys_df.distinct()), keys_df.columns
    elif num_words := next(filter(is_broadcastable, bloom_sizes), None):
        filter_df, join_on = _build_bloom_filter(keys_df, num_words)
    else:
        return lambda df: df.filter(in_range)
    return lambda df: df.filter(in_range).join(filter_df, join_on, "left_semi")


def _build_bloom_filter(keys_df: DataFrame, num_words: int) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of the keys as a table of 64-bit words, along with its join condition.

    Each key's hash selects one word and a few bits within it. False positives are possible, but
    false negatives are not.
    """
    key_hash = F.xxhash64(
        *[F.col(field.name).try_cast(field.dataType) for field in keys_df.schema]
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), num_words)
    bit_positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bit_flags = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_flags)
    bloom_df = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(key_mask).alias("_mask")
        )
    )
    return F.broadcast(bloom_df), (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.col("_mask")) == key_mask
    )


def _range_filter_and_count(
    df: DataFrame, keys: Sequence[str], skip_gaps: bool
) -> tuple[Column, int]:
    integer_keys = [
        key for key in keys if isinstance(df.schema[key].dataType, IntegralType)
    ]
    skip_gap_keys = integer_keys if skip_gaps else []
    agg_exprs = [
        (
            F.percentile_approx(key, 0.5, 100)
            if key in skip_gap_keys
            else F.struct(F.min(key), F.max(key))
        )
        for key in keys
    ]
    row_count, *key_stats = df.agg(F.count("*"), *agg_exprs).first()
    in_range = F.lit(True)
    for key, stats in zip(keys, key_stats):
        key_ranges = (
            _find_key_ranges(df, key, stats or 0) if key in skip_gap_keys else [stats]
        )
        in_range &= reduce(
            or_, (_between(key, bounds) for bounds in key_ranges), F.lit(False)
        )
    return in_range, row_count


def _between(key: str, bounds: Sequence) -> Column:
    return F.col(key).between(
        *(
            timestamp_ntz_literal(bound) if isinstance(bound, datetime) else bound
            for bound in bounds
        )
    )


def _find_key_ranges(df: DataFrame, key: str, median: int) -> list[tuple[int, int]]:
    """Return a small set of ranges that together cover all values of ``key``.

    Values are binned by the logarithm of their distance from the median, so outliers don't reduce
    the resolution for other values, and a 64-bit key yields at most 2,051 bins to collect.
    """
    distance = F.col(key).cast("double") - float(median)
    bin_index = F.signum(distance) * F.ceil(
        _BINS_PER_DOUBLING * F.log2(1 + F.abs(distance))
    )
    binned = df.filter(F.isnotnull(key)).groupBy(bin_index).agg(F.min(key), F.max(key))
    bins = sorted(
        (min_value, max_value) for _, min_value, max_value in binned.collect()
    )
    if not bins:
        return []
    gaps = [(lower_bin[1], upper_bin[0]) for lower_bin, upper_bin in pairwise(bins)]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_GAPS])
    bounds = [bins[0][0], *(bound for gap in widest_gaps for bound in gap), bins[-1][1]]
    return list(zip(bounds[::2], bounds[1::2]))
