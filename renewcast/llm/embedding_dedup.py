"""Near-duplicate detection for embeddings by cosine similarity, using a pivot-permutation index.

A vector's signature is its nearest pivots, nearest first, and the vector is added to the posting
lists of the first few. Within a list, pairs that share enough pivots are candidates, and are
verified in double precision (Chávez et al., 2008; Tellez et al., 2011).

The pivots are seeded random directions, so the probability of finding a pair depends only on its
angle and can be estimated up front, independently of the data. Tasks generate pivots one block at a
time, so their number can scale with the table. A pair is counted only in the lowest-numbered list
that contains both vectors. Long lists are compared in tiles of bounded size, which return a count
and one edge per vector instead of all matching pairs.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.llm.components import with_component_ids
from renewcast.llm.workers import slices_by_size, apply_in_batches
from renewcast.operators.skew import find_hot_keys, join_lookup, join_parent
from renewcast.runtime import materialize_as_parquet

_CELLS_AT_ONCE = 1 << 21
_PIVOTS_AT_ONCE = 1 << 12
_CALIBRATION_PAIRS = 500
_WIDENING_FACTORS = (1, 1.5, 2, 3)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length. Pre-scaling by a power of two is exact and prevents overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count shared pivot ids less than ``below`` for each pair of ``left`` and ``right`` rows."""
    pivots, local_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    local_ids = local_ids.reshape(-1, left.shape[1])
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[local_ids[len(left) :], np.arange(len(right))[:, None]] = right < below
    return sum(membership[ids_at_rank] for ids_at_rank in local_ids[: len(left)].T)


@dataclass(frozen=True)
class PivotIndex:
    """Index for matching vectors with a cosine similarity of at least ``threshold``.

    A vector's signature is its ``described_by`` nearest ``pivots``, and it is indexed under the
    first ``listed_under``. Candidates share a posting list and at least ``min_shared`` pivots.
    :meth:`sized_for` tunes the first three parameters to a table, so that synthetic pairs exactly
    at the threshold reach ``min_recall``; recall is higher for closer pairs. Each task compares two
    blocks of about ``block_vectors`` vectors.
    """

    threshold: float = 0.9
    described_by: int = 24
    listed_under: int = 8
    min_shared: int = 5
    min_recall: float = 0.97
    block_vectors: int = 1024
    seed: int = 0
    pivots: int = 1

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold is a cosine above 0.")
        if not 0 < max(self.listed_under, self.min_shared) <= self.described_by < 256:
            raise ValueError("Needs listed_under and min_shared <= described_by < 256.")

    def sized_for(self, n_vectors: int, dimensions: int) -> "PivotIndex":
        """Return an index with enough pivots for posting lists of about ``sqrt(n_vectors)``.

        Adding pivots lowers recall, which longer signatures compensate for. The posting lists grow
        only if tripling the signature length is not enough, as happens at low thresholds.
        """
        for factor in _WIDENING_FACTORS:
            index = replace(
                self,
                described_by=min(255, math.ceil(factor * self.described_by)),
                listed_under=min(255, math.ceil(factor * self.listed_under)),
                pivots=math.ceil(factor * self.listed_under) * math.isqrt(n_vectors),
            )
            if index.trial_recall(dimensions) >= self.min_recall:
                return index
        while index.pivots > index.listed_under:
            index = replace(index, pivots=index.pivots // 2)
            if index.trial_recall(dimensions) >= self.min_recall:
                break
        return index

    def trial_recall(self, dimensions: int) -> float:
        """Estimate candidate recall on random pairs with a similarity of exactly ``threshold``."""
        if dimensions == 1:
            return 1.0
        rng = np.random.default_rng([self.seed, dimensions, 1])
        anchors, orthogonal = map(
            _l2_normalize, rng.standard_normal((2, _CALIBRATION_PAIRS, dimensions))
        )
        orthogonal = _l2_normalize(
            orthogonal - anchors * np.sum(anchors * orthogonal, axis=1, keepdims=True)
        )
        neighbours = (
            self.threshold * anchors + math.sqrt(1 - self.threshold**2) * orthogonal
        )
        left, right = np.split(self.describe(np.concatenate([anchors, neighbours])), 2)
        matches = left[:, :, None] == right[:, None, :]
        shares_list = matches[:, : self.listed_under, : self.listed_under].any(
            axis=(1, 2)
        )
        return float(
            np.mean(
                shares_list
                & (matches.sum(axis=(1, 2)) >= min(self.min_shared, self.pivots))
            )
        )

    def describe(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's signature: the ids of its nearest pivots, nearest first."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1], 0])
        negated = -unit_vectors.astype(np.float32)
        k = min(self.described_by, self.pivots)
        top_ids = np.zeros((len(unit_vectors), k), np.int32)
        top_distances = np.full(top_ids.shape, np.inf, np.float32)
        for block_start in range(0, self.pivots, _PIVOTS_AT_ONCE):
            block_size = min(_PIVOTS_AT_ONCE, self.pivots - block_start)
            pivot_block = _l2_normalize(
                rng.standard_normal((block_size, unit_vectors.shape[1]), np.float32)
            )
            for rows in slices_by_size(
                np.full(len(unit_vectors), block_size), _CELLS_AT_ONCE
            ):
                distances = np.hstack(
                    [top_distances[rows], negated[rows] @ pivot_block.T]
                )
                nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
                prev_ids = np.take_along_axis(
                    top_ids[rows], nearest.clip(max=k - 1), axis=1
                )
                top_ids[rows] = np.where(
                    nearest < k, prev_ids, block_start + nearest - k
                )
                top_distances[rows] = np.take_along_axis(distances, nearest, axis=1)
        return np.take_along_axis(
            top_ids, top_distances.argsort(axis=1, kind="stable"), axis=1
        )

    def candidates(self, left: np.ndarray, right: np.ndarray, pivot: int) -> np.ndarray:
        """Return a mask of the signature pairs to verify in this pivot's posting list."""
        indexed = slice(self.listed_under)
        in_earlier_list = (
            _count_shared_pivots(left[:, indexed], right[:, indexed], below=pivot) > 0
        )
        return (
            _count_shared_pivots(left, right) >= min(self.min_shared, left.shape[1])
        ) & ~in_earlier_list


def cluster_embeddings(
    vectors: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster near-duplicate embeddings. Pairs below the threshold are never linked directly.

    For each row, return ``vec_id``, ``n_links`` (the number of other rows it directly matches),
    ``component_id`` (the minimum id in its component) and ``kept`` (whether it has that id).

    Identical vectors are indexed once, so duplicates add no comparisons. A vector that is null,
    empty or zero, or has a null or non-finite element, matches nothing, and vectors of different
    dimensions never match. Repeated rows are treated like any other duplicate. A row with a null id
    is never kept and never supplies a component id. Other columns are ignored. Empty input produces
    empty output.
    """
    hashed = vectors.select(
        "vec_id", "embedding", _vector_hash(F.col("embedding")).alias("content")
    )
    nodes = materialize_as_parquet(
        hashed.groupBy(
            "content",
            F.when(F.isnotnull("content"), F.col("embedding")).alias("vector"),
        )
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    ).filter(F.isnotnull("content"))
    nodes = nodes.withColumn("dimensions", F.size("vector"))
    dimension_counts = nodes.groupBy("dimensions").count().collect()
    indexes = {
        dimensions: index.sized_for(n, dimensions) for dimensions, n in dimension_counts
    }

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        dimensions, pivot, low, high = (part.as_py() for part in key)
        return _compare_tile(
            tile.sort_by("node"), pivot, low, high, indexes[dimensions]
        )

    postings = _build_postings(
        nodes.select("node", "copies", "vector", "dimensions"), indexes
    )
    tiles = _assign_tiles(postings, index.block_vectors).groupBy(
        "dimensions", "pivot", "low", "high"
    )
    tile_edges = materialize_as_parquet(
        tiles.applyInArrow(compare, "node long, root long, linked long"), "tile-links"
    )
    nodes_with_counts = nodes.drop("vector").join(
        tile_edges.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
    )
    components = with_component_ids(
        nodes_with_counts, tile_edges.select("node", "root")
    )

    members = materialize_as_parquet(hashed.drop("embedding"), "members")
    valid_members = members.filter(F.isnotnull("content"))
    joined = join_parent(
        valid_members, components, find_hot_keys(valid_members, "content"), ["vec_id"]
    )
    n_links = F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("linked", F.lit(0))
    component_id = F.coalesce("component_id", "vec_id")
    return joined.unionByName(
        members.filter(F.isnull("content")), allowMissingColumns=True
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _vector_hash(vector: Column) -> Column:
    """Return a 128-bit content hash, or null if the vector cannot be normalized."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    key = F.struct(
        *[F.xxhash64(F.lit(name), vector).alias(name) for name in ("high", "low")]
    )
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), key)


def _build_postings(nodes: DataFrame, indexes: dict[int, PivotIndex]) -> DataFrame:
    """Add each vector's signature from the index for its dimension, with a row per posting list."""

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(vectors).to_numpy()
        signatures = np.empty(len(vectors), object)
        for dimensions in np.unique(sizes):
            rows = np.flatnonzero(sizes == dimensions)
            unit_vectors = _l2_normalize(
                _to_matrix(vectors.take(rows)).astype(np.float64)
            )
            for row, pivots in zip(rows, indexes[dimensions].describe(unit_vectors)):
                signatures[row] = pivots
        return pa.array(signatures, pa.list_(pa.int32()))

    pivots = apply_in_batches(compute_signatures, "array<int>", F.col("vector"))
    nodes_with_pivots = materialize_as_parquet(
        nodes.withColumn("pivots", pivots), "described"
    )
    list_count_by_dimension = F.map_from_arrays(
        F.lit(list(indexes)).cast("array<int>"),
        F.lit([index.listed_under for index in indexes.values()]).cast("array<int>"),
    )
    indexed_pivots = F.slice("pivots", 1, list_count_by_dimension[F.col("dimensions")])
    return nodes_with_pivots.withColumn("pivot", F.explode(indexed_pivots))


def _assign_tiles(postings: DataFrame, block_vectors: int) -> DataFrame:
    """Split posting lists into blocks and replicate each vector to every tile with its block."""
    join_keys = ["dimensions", "pivot"]
    n_blocks = F.ceil(F.count("*") / block_vectors).alias("blocks")
    block_counts = materialize_as_parquet(
        postings.groupBy(*join_keys).agg(n_blocks), "pivot-lists"
    )
    return (
        join_lookup(postings, block_counts, join_keys, ["node"])
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _compare_tile(
    tile: pa.Table, pivot: int, low: int, high: int, index: PivotIndex
) -> pa.Table:
    nodes, copies, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    pivots = _to_matrix(tile["pivots"])
    unit_vectors = _l2_normalize(_to_matrix(tile["vector"]).astype(np.float64))
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    is_candidate = index.candidates(pivots[left], pivots[right], pivot)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )
    if len(rows) * unit_vectors.shape[1] > _CELLS_AT_ONCE:
        similarities = (unit_vectors[left] @ unit_vectors[right].T)[rows, columns]
    else:
        similarities = np.einsum(
            "ij,ij->i", unit_vectors[left[rows]], unit_vectors[right[columns]]
        )
    is_match = similarities >= index.threshold
    src = left[rows[is_match]]
    dst = right[columns[is_match]]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = _find_component_roots(len(nodes), src, dst)
    return pa.table(
        {"node": nodes, "root": nodes[roots], "linked": link_counts}
    ).filter(link_counts > 0)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
