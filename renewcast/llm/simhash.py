"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join.

The anchors are the codewords of a Hamming code, a covering code of radius 1: every fingerprint is
within one bit of exactly one anchor, its home anchor. Two fingerprints within the threshold are
therefore both within radius + threshold of either one's home anchor. Each distinct fingerprint is
replicated to all anchors within that distance and compared with the fingerprints in their buckets,
which finds every matching pair (Afrati et al., 2014).

At distance 2, the 31-bit code has a replication factor of 156. The 63-bit code has a factor of 652
but a bounded bucket size, so it is used only where near-duplicates create hot buckets.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.components import with_component_ids
from renewcast.llm.corpus import document_key, pack_distinct_documents, unpack_rows
from renewcast.llm.workers import apply_in_batches
from renewcast.operators.reshape import union_all
from renewcast.operators.skew import find_hot_keys, join_parent
from renewcast.runtime import shuffle_partitions, materialize_as_parquet

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_MAX_HAMMING_DISTANCE = 3

# A bucket of the 63-bit code holds at most 64 bit patterns times 2 values of the uncovered bit.
_MAX_BUCKET_SIZE = 128


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


@dataclass(frozen=True)
class HammingCode:
    """A perfect code with ``checks`` parity checks, applied to the low bits of a fingerprint.

    Bit positions are 1-based. A word's syndrome is the XOR of the positions of its set bits. It is
    0 for a codeword, and otherwise the position of the bit that differs from the nearest codeword.
    """

    checks: int
    covering_radius = 1

    @property
    def length(self) -> int:
        return (1 << self.checks) - 1

    def covered_bits(self, value: Column) -> Column:
        return value.bitwiseAND((1 << self.length) - 1)

    def syndrome(self, value: Column) -> Column:
        def parity_bit(check: int) -> Column:
            mask = sum(1 << i for i in range(self.length) if (i + 1) >> check & 1)
            return F.shiftleft(F.bit_count(value.bitwiseAND(mask)) % 2, check)

        return sum(map(parity_bit, range(self.checks)))

    def home(self, value: Column) -> Column:
        """Return the nearest codeword, which is the value's home anchor."""
        error_bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), self.syndrome(value)
        )
        return self.covered_bits(value).bitwiseXOR(F.shiftrightunsigned(error_bit, 1))

    def flips(self, spark: SparkSession, max_flips: int) -> DataFrame:
        """Map each syndrome to all XOR masks of at most ``max_flips`` bits that give a codeword."""
        masks = [[] for _ in range(self.length + 1)]
        for n_flips in range(max_flips + 1):
            for bits in combinations(range(1, self.length + 1), n_flips):
                masks[reduce(xor, bits, 0)].append(sum(1 << (bit - 1) for bit in bits))
        table = {
            "syndrome": range(len(masks)),
            "flips": pa.array(masks, pa.list_(pa.int64())),
        }
        return spark.createDataFrame(pa.table(table))


SHORT_CODE = HammingCode(5)
LONG_CODE = HammingCode(6)


def find_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode
) -> DataFrame:
    """Return each pair of the distinct ``fingerprint`` values within ``max_distance`` bits once."""
    pairs = _join_within_distance(fingerprints, fingerprints, max_distance, code)
    return pairs.filter(F.col("resident") < F.col("fingerprint"))


def find_hot_bucket_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return fingerprints whose short-code bucket exceeds the long code's maximum bucket size."""
    bucketed_df = fingerprints.withColumn("home", SHORT_CODE.home(F.col("fingerprint")))
    hot_buckets = (
        bucketed_df.groupBy("home").count().filter(F.col("count") > _MAX_BUCKET_SIZE)
    )
    return bucketed_df.join(
        materialize_as_parquet(hot_buckets, "crowds"), "home", "semi"
    ).select("fingerprint")


def find_pairs_skew_aware(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the pairs of :func:`find_fingerprint_pairs`, with at most 128 fingerprints per bucket.

    The two sides of a pair may be in either order. Hot buckets and their neighbours are joined with
    the long code and everything else with the short code, so a large cluster of near-duplicates
    doesn't increase the cost for the rest of the corpus.
    """
    hot_df = find_hot_bucket_fingerprints(fingerprints)
    if hot_df.isEmpty():
        return find_fingerprint_pairs(fingerprints, max_distance, SHORT_CODE)
    hot_df = materialize_as_parquet(hot_df, "crowded")
    cold_df = materialize_as_parquet(
        fingerprints.join(hot_df, "fingerprint", "anti"), "uncrowded"
    )
    return union_all(
        [
            find_fingerprint_pairs(cold_df, max_distance, SHORT_CODE),
            find_fingerprint_pairs(hot_df, max_distance, LONG_CODE),
            _join_within_distance(
                hot_df,
                _find_hot_bucket_neighbours(cold_df, hot_df, max_distance),
                max_distance,
                LONG_CODE,
            ),
        ]
    )


def _find_hot_bucket_neighbours(
    cold_df: DataFrame, hot_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the rows of ``cold_df`` within ``max_distance`` of ``hot_df`` on the short code's bits.

    On those bits, a hot bucket has at most 32 distinct values.
    """
    low_bits = SHORT_CODE.covered_bits(F.col("fingerprint"))
    patterns = (
        df.select(low_bits.alias("fingerprint")).distinct() for df in (cold_df, hot_df)
    )
    matched_df = _join_within_distance(*patterns, max_distance, SHORT_CODE).select(
        "resident"
    )
    return cold_df.join(matched_df, low_bits == F.col("resident"), "semi")


def _join_within_distance(
    build_df: DataFrame, probe_df: DataFrame, max_distance: int, code: HammingCode
) -> DataFrame:
    """Join on Hamming distance, returning ``resident`` (build side) and ``fingerprint`` (probe)."""
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"Anchor points serve distances of 0 to {_MAX_HAMMING_DISTANCE} bits."
        )
    spark = probe_df.sparkSession
    value = F.col("fingerprint")
    flip_masks = code.flips(spark, code.covering_radius + max_distance)
    bucketed_df = build_df.select(
        code.home(value).alias("anchor"), value.alias("resident")
    )
    replicated_df = (
        # The explode greatly expands a small input, so repartition across all tasks first.
        probe_df.repartition(shuffle_partitions(spark), value)
        .join(F.broadcast(flip_masks), code.syndrome(value) == F.col("syndrome"))
        .select(value, F.explode("flips").alias("flip"))
        .select(
            code.covered_bits(value).bitwiseXOR(F.col("flip")).alias("anchor"), value
        )
    )
    within_distance = F.bit_count(value.bitwiseXOR(F.col("resident"))) <= max_distance
    pairs = replicated_df.join(bucketed_df.hint("shuffle_hash"), "anchor").filter(
        within_distance
    )
    return pairs.select("resident", "fingerprint")


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component. ASCII letters are
    lowercased, and a text with fewer than ``shingle_words`` words is a single shingle. Null, empty
    and blank texts have fingerprint 0 and are matched like any other. Fingerprints are deduplicated
    before the similarity join, so exact duplicates don't add to its cost.

    Duplicate rows are preserved. ``component_id`` is null only if every id in the cluster is null.
    Other columns are ignored. Empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "identity.doc_id",
        "fingerprint",
        F.col("component_id.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_by_simhash` cluster: the lowest-id row, unchanged."""
    clusters = _assign_components(docs, shingle_words, max_distance)
    representatives = clusters.filter(
        F.col("identity") == F.col("component_id")
    ).select("identity")
    return unpack_rows(
        pack_distinct_documents(docs).join(representatives, "identity", "semi")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [fingerprint(text or b"", shingle_words) for text in texts.to_pylist()]
        return pa.array(hashes, pa.int64())

    fingerprint_col = apply_in_batches(
        compute_fingerprints, "long", F.col("text").cast("binary")
    )
    hashed_df = materialize_as_parquet(
        docs.select(document_key().alias("identity"), fingerprint_col.alias("node")),
        "fingerprints",
    )
    nodes = materialize_as_parquet(
        hashed_df.groupBy("node").agg(F.min("identity").alias("first_id")), "distinct"
    )
    distinct_df = nodes.select(F.col("node").alias("fingerprint"))
    components = with_component_ids(
        nodes, find_pairs_skew_aware(distinct_df, max_distance)
    ).drop("first_id")
    clustered_df = join_parent(
        hashed_df, components, find_hot_keys(hashed_df, "node"), ["identity"]
    )
    return clustered_df.withColumnRenamed("node", "fingerprint")
