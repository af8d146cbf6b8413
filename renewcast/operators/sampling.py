"""Deterministic sampling based on a seeded hash of each row's id.

``sample`` and ``randomSplit`` depend on how rows are partitioned and give only approximate sizes.
Hashing the id gives the same result on any cluster and after any retry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.operators.sequences import with_row_number

_BITS_PER_PASS = 10


def random_hash(id_column: str, seed: int, salt: str) -> Column:
    """Return a pseudorandom 64-bit hash of the id. It permutes 64-bit ids, so they never collide.

    Different salts give independent values.
    """
    return F.xxhash64(F.lit(seed), F.lit(salt), F.col(id_column).cast("long"))


def uniform(id_column: str, seed: int, salt: str) -> Column:
    """Return :func:`random_hash` scaled to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(random_hash(id_column, seed, salt), 11) / float(2**53)


def exact_sample_filter(df: DataFrame, row_hash: Column, sample_size: int) -> Column:
    """Build a predicate that selects exactly the ``sample_size`` rows with the lowest ``row_hash``.

    Uses radix selection, so the rows are neither sorted nor shuffled. Each pass counts the hashes
    in 1,024 buckets by their next ten bits, then narrows to the bucket containing the cutoff. Ten
    billion rows take about four passes.
    """
    for shift in [*range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0]:
        bucket = F.shiftright(row_hash, shift)
        bucket_sizes = sorted(df.groupBy(bucket).count().collect())
        if sample_size >= sum(bucket_size for _, bucket_size in bucket_sizes):
            return F.lit(True)
        for prefix, bucket_size in bucket_sizes:
            if sample_size < bucket_size:
                break
            sample_size -= bucket_size
        if sample_size == 0:
            return bucket < prefix
        df = df.filter(bucket == prefix)
    raise ValueError("An exact sample needs unique ids.")


def with_random_position(
    df: DataFrame, id_column: str, seed: int, name: str
) -> DataFrame:
    """Add a 1-based row number in random order as column ``name``, which also salts the hash."""
    return with_row_number(df, [random_hash(id_column, seed, name)], name)
