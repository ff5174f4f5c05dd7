import numpy as np
import pyarrow as pa
import pytest

from fleetvitals.llm import subspace_join
from fleetvitals.llm.embedding_dedup import group_duplicate_embeddings
from tests.llm.corpus import reference_component_ids
from tests.support import values


def brute_force(vectors: np.ndarray, min_cosine: float) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (row, adjacency[row].sum(), component_ids[row], component_ids[row] == row)
        for row in range(len(vectors))
    ]


@pytest.mark.parametrize(
    ("width", "min_cosine", "tile_bytes"),
    [(64, 0.9, 1 << 24), (20, 0.9, 16_000), (3, 0.99, 2_400)],
    ids=str,
)
def test_matches_brute_force_near_threshold_and_in_dense_cells(
    embeddings, width, min_cosine, tile_bytes
):
    rng = np.random.default_rng(width)
    vectors = rng.standard_normal((900, width))
    for row in range(300, 600):
        vectors[row] = (
            vectors[rng.integers(row)] + rng.uniform(0.35, 0.6) * vectors[row]
        )
    vectors[600:850] = vectors[0] + 0.05 * vectors[600:850]
    vectors[850:] = vectors[301]
    vectors[:850] *= rng.uniform(0.01, 100, (850, 1))
    groups = group_duplicate_embeddings(
        embeddings(enumerate(vectors.tolist())), min_cosine, tile_bytes
    )
    assert values(groups) == brute_force(vectors, min_cosine)


@pytest.mark.parametrize("tile_bytes", [1 << 24, 80_000])
def test_matches_brute_force_on_overlapping_near_duplicate_clusters(
    embeddings, tile_bytes
):
    rng = np.random.default_rng(7)
    centroids = rng.standard_normal(64) + np.array(
        [[0], [0.45], [0.5], [9]]
    ) * rng.standard_normal((4, 64))
    vectors = centroids[rng.integers(4, size=800)] + rng.uniform(
        0, 0.3, (800, 1)
    ) * rng.normal(size=(800, 64))
    vectors[700:] = vectors[:100]
    groups = group_duplicate_embeddings(
        embeddings(enumerate(vectors.tolist())), 0.9, tile_bytes
    )
    assert values(groups) == brute_force(vectors, 0.9)


def test_counts_large_near_duplicate_cluster_without_all_pairs_comparison(monkeypatch):
    rng = np.random.default_rng(1)
    comparison_counts = []
    original_verified = subspace_join._Tile._verified
    vectors = rng.standard_normal((6000, 64))
    vectors[:2000] = vectors[0] + 0.05 * rng.standard_normal((2000, 64))
    tile_fields = {
        "weight": 1,
        "block": 0,
        "is_resident": True,
        "low": 0,
        "high": 0,
        "shard": 0,
    }
    members = pa.Table.from_pylist(
        [
            {"node": node, "embedding": vector, **tile_fields}
            for node, vector in enumerate(vectors)
        ]
    )

    def verified_spy(tile, left, right):
        comparison_counts.append(len(left))
        return original_verified(tile, left, right)

    monkeypatch.setattr(subspace_join._Tile, "_verified", verified_spy)
    result = subspace_join._Tile(
        members, subspace_join._Subspaces.fit(members["embedding"], 64, 0.9, 0)
    ).links()
    assert result.to_pylist() == [
        {"node": node, "links": 1999, "root": 0} for node in range(2000)
    ]
    assert sum(comparison_counts) < 0.02 * 2000**2 / 2


def test_handles_edge_case_rows_and_cosine_exactly_at_threshold(embeddings):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [np.inf, 1.0],
    ]
    rows = [
        (1, [1.0]),
        (1, [1.0]),
        (1, None),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [0.0, -1e300]),
        (4, [0.0, -1e-300]),
    ]
    groups = group_duplicate_embeddings(
        embeddings([*rows, (None, [1.0]), *enumerate(invalid_vectors, 10)]), 0.9
    )
    expected_duplicates = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert values(groups) == expected_duplicates + [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 19)
    ]


def test_empty_input_returns_no_rows(embeddings):
    assert values(group_duplicate_embeddings(embeddings([]), 0.9)) == []
