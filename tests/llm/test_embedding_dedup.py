import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from renewcast.llm import embedding_dedup, queries
from renewcast.llm.embedding_dedup import PivotIndex, cluster_embeddings
from tests.llm.made_up import reference_connected_components, with_conflicting_columns


def _vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def _brute_force_groups(matrix: np.ndarray) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_id, n == component_id)
        for n, component_id in components.items()
    ]


def _collect_groups(spark, matrix: np.ndarray, index: PivotIndex) -> list:
    return sorted(
        cluster_embeddings(
            _vectors_df(spark, enumerate(matrix.tolist())), index
        ).collect()
    )


@pytest.mark.parametrize("dimensions", [3, 64])
def test_recall_is_high_for_pairs_just_above_threshold(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    bases = np.linalg.qr(rng.standard_normal((600, dimensions, 2))).Q
    angles = np.arccos(rng.uniform(0.89, 0.92, (600, 1)))
    rotated = np.cos(angles) * bases[:, :, 0] + np.sin(angles) * bases[:, :, 1]
    matrix = np.concatenate([bases[:, :, 0], 7 * rotated])

    actual = _collect_groups(spark, matrix, PivotIndex())
    expected = _brute_force_groups(matrix)

    assert all(
        row.n_links <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row.n_links for row in actual)
        >= 0.95 * sum(expected_row[1] for expected_row in expected)
        > 0
    )


def test_dense_cluster_split_into_blocks_counts_each_edge_once(spark, as_if_large):
    rng = np.random.default_rng(1)
    centroid = rng.standard_normal(64)
    dense_cluster = centroid + 0.08 * rng.standard_normal((450, 64))
    matrix = np.concatenate(
        [rng.standard_normal((300, 64)), dense_cluster, np.tile(centroid, (150, 1))]
    )
    matrix = rng.permutation(matrix)
    for index in (PivotIndex(block_vectors=60), PivotIndex()):
        assert _collect_groups(spark, matrix, index) == _brute_force_groups(matrix)


def _pairs_with_cosine(cosine: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = np.linalg.qr(np.random.default_rng(5).standard_normal((count, 64, 2))).Q
    return (
        bases[:, :, 0],
        cosine * bases[:, :, 0] + math.sqrt(1 - cosine**2) * bases[:, :, 1],
    )


def test_posting_lists_stay_short_and_recall_high_for_a_billion_vectors():
    index = PivotIndex().sized_for(10**9, 64)
    assert 10**9 * index.listed_under / index.pivots < 1.01 * math.sqrt(10**9)

    indexed_prefix = slice(index.listed_under)
    is_candidate = [
        bool({*left[indexed_prefix]} & {*right[indexed_prefix]})
        and len({*left} & {*right}) >= index.min_shared
        for left, right in zip(*map(index.describe, _pairs_with_cosine(0.9, 300)))
    ]
    assert np.mean(is_candidate) >= 0.95


def test_chunked_pivot_generation_gives_same_signatures(monkeypatch):
    index, (unit_vectors, _) = PivotIndex(pivots=500), _pairs_with_cosine(0.9, 40)
    unchunked_signatures = index.describe(unit_vectors)
    monkeypatch.setattr(embedding_dedup, "_PIVOTS_AT_ONCE", 17)
    monkeypatch.setattr(embedding_dedup, "_CELLS_AT_ONCE", 100)
    assert index.describe(unit_vectors).tolist() == unchunked_signatures.tolist()


def test_undersized_index_expands_only_for_dimensions_that_need_it(spark):
    undersized_index = PivotIndex(described_by=6, listed_under=2, min_shared=1)
    assert (
        undersized_index.sized_for(800, 64).listed_under
        > undersized_index.sized_for(2, 2).listed_under
        == 2
    )
    vectors = [
        *np.concatenate(_pairs_with_cosine(0.901, 400)).tolist(),
        [1.0, 1.0],
        [1.0, 1.1],
    ]

    actual = sorted(
        cluster_embeddings(
            _vectors_df(spark, enumerate(vectors)), undersized_index
        ).collect()
    )

    degrees = [row.n_links for row in actual]
    assert (
        max(degrees) == 1
        and sum(degrees[:800]) >= 0.95 * 800
        and degrees[800:] == [1, 1]
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 1e300]),
        (11, [1e-300, 1e-300]),
        (12, [1.0, 1.1]),
        (12, [1.0, 1.1]),
        (None, [1.0, 1.0]),
        (13, [1.0, 1.0, 0.0]),
        (14, [-1.0, -1.0]),
        (15, [2.0]),
        (16, [3.0]),
    ]
    expected = [
        *[(n, 0, n, True) for n in (*range(len(invalid_vectors)), 13, 14)],
        *[(n, 4, 10, n == 10) for n in (10, 11, 12, 12, None)],
        (15, 1, 15, True),
        (16, 1, 15, False),
    ]
    actual = cluster_embeddings(
        with_conflicting_columns(_vectors_df(spark, rows))
    ).collect()
    assert Counter(actual) == Counter(expected)
    assert cluster_embeddings(_vectors_df(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample_folder):
    table = pq.read_table(f"{sample_folder}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    actual = queries.embedding_dedup(spark, sample_folder).collect()
    assert sorted(actual) == _brute_force_groups(matrix)
