"""Tests that the block join returns the same nearest neighbours as a brute-force search."""

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, tuples
from wardledger.llm.neighbours import Quantised, find_nearest_neighbours


def vectors(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def brute_force_neighbours(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(
            np.square(matrix.astype(float) - matrix[query_id]).sum(axis=1)
        )
        nearest_ids = [
            n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
        ][:k]
        neighbours += [
            (query_id, rank, n, float(distances[n]))
            for rank, n in enumerate(nearest_ids, 1)
        ]
    return neighbours


@pytest.mark.parametrize("dimensions", [1, 64, 1_500])
def test_distance_bounds_are_valid_and_tight_at_any_magnitude(dimensions):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, dimensions)) * 10.0 ** rng.choice(
        [-30, 0, 0, 30], (60, 1)
    )
    lower, upper = Quantised.of(points).distance_bounds(Quantised.of(points))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    norms = np.linalg.norm(points, axis=1)
    assert (lower <= distances).all() and (distances <= upper).all()
    assert (upper - lower <= 0.03 * (norms[:, None] + norms)).all()


@pytest.mark.parametrize(
    "block_values", [300, 2**22], ids=["many blocks", "many tiles"]
)
def test_neighbours_match_brute_force_when_a_third_of_vectors_are_identical(
    spark, block_values
):
    rng = np.random.default_rng(0)
    size = 12_000 if block_values > 300 else 900
    matrix = (100 + rng.normal(size=(size, 8))).astype(np.float32)
    matrix[::3] = matrix[0]
    matrix[1::30] = (
        matrix[1] + rng.normal(size=(size // 30, 8)).astype(np.float32) / 1e4
    )
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    stride = size // 120
    stride += stride % 3 == 0
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter(f"vec_id % {stride} = 0"), vectors_df, 10, block_values
    )
    assert_same_rows(
        tuples(neighbours_df),
        brute_force_neighbours(matrix, range(0, size, stride), 10),
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    assert_same_rows(
        tuples(find_nearest_neighbours(vectors_df.filter("vec_id != 3"), vectors_df)),
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (2, 1, 1, 2.0), (2, 2, 3, 4.0)],
    )


def test_handles_empty_input_on_either_side(spark):
    vectors_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert (
        find_nearest_neighbours(vectors_df, empty_df).isEmpty()
        and find_nearest_neighbours(empty_df, vectors_df).isEmpty()
    )
