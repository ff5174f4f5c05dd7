import numpy as np
import pytest

from fleetvitals.llm import vector_search
from fleetvitals.llm.vector_search import build_approximation_file, search_top_k
from tests.llm.corpus import table
from tests.support import values

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force(vectors: np.ndarray, queries: range, k: int) -> list[tuple]:
    def find_top_k(query: int) -> list[tuple]:
        return sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query])
            if vec_id != query
        )[:k]

    return [
        (query, rank, vec_id, -distance)
        for query in queries
        for rank, (distance, vec_id) in enumerate(find_top_k(query), 1)
    ]


@pytest.mark.parametrize(
    ("bits", "tile_bytes", "spread"),
    [(6, 1 << 25, 99), (1, 4000, 2), (4, 1 << 25, 5 * 10**8)],
)
def test_search_matches_brute_force_with_ties_and_duplicates(
    spark, bits, tile_bytes, spread
):
    vectors = np.random.default_rng(bits).integers(-spread, spread, (600, 12))
    vectors[::3] = vectors[0]
    df = table(spark, INTEGER_VECTOR_SCHEMA, enumerate(vectors.tolist()))
    result_df = search_top_k(
        build_approximation_file(df, bits), df.filter("vec_id % 7 = 0"), 5, tile_bytes
    )
    assert values(result_df) == brute_force(vectors, range(0, 600, 7), 5)


def test_distance_bounds_hold_and_prune_most_exact_comparisons(embeddings):
    vectors = np.random.default_rng(3).standard_normal((2000, 32))
    page = vector_search._Page.read(
        build_approximation_file(embeddings(enumerate(vectors.tolist()), 1)).toArrow(),
        0,
    )
    lower, upper = page.distance_bounds(vectors[:20])
    distances = -vectors[:20] @ page.vectors.T
    assert ((lower <= distances) & (distances <= upper)).all()
    assert (
        20 * 5
        <= vector_search._TopKAccumulator(np.arange(20), vectors[:20], 5).visit(page)
        < 0.02 * distances.size
    )


def test_scans_only_duplicates_that_can_reach_top_k(embeddings):
    duplicates = [(vec_id, [1.0, 2.0]) for vec_id in [*range(500, 0, -1), 1, 1]]
    df = embeddings([*duplicates, (501, [1.0, 3.0])], 1)
    index_df = build_approximation_file(df)
    assert sorted(
        vector_search._Page.read(index_df.toArrow(), 0).contenders(3).ids
    ) == [1, 1, 1, 2, 3, 4, 501]
    result_df = search_top_k(index_df, df.filter("vec_id IN (1, 400)"), 3)
    assert [row[2] for row in values(result_df)] == [501, 2, 3, 501, 1, 1]


def test_handles_edge_case_rows(embeddings):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan, 1.0]),
        (8, [np.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = embeddings(
        [
            (1, [1.0, 2.0]),
            (1, [1.0, 2.0]),
            (2, [0.5]),
            (3, []),
            (4, [0.0, -1.0, 7.0]),
            *invalid_rows,
        ]
    )
    result_df = search_top_k(
        build_approximation_file(df),
        df.filter("vec_id IS NULL OR vec_id NOT IN (3, 4)"),
        5,
    )
    assert values(result_df) == [
        *[(1, 1, 2, 0.5), (1, 2, 3, 0.0), (1, 3, 4, -2.0)],
        *[(2, 1, 1, 0.5), (2, 2, 1, 0.5), (2, 3, 3, 0.0), (2, 4, 4, 0.0)],
    ]


def test_handles_empty_index_or_queries(embeddings):
    non_empty_df = embeddings([(1, [1.0])])
    empty_df = embeddings([])
    assert (
        values(search_top_k(build_approximation_file(empty_df), non_empty_df, 5)) == []
    )
    assert (
        values(search_top_k(build_approximation_file(non_empty_df), empty_df, 5)) == []
    )
