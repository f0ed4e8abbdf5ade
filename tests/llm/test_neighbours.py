"""Test one-bit quantised nearest-neighbour search against exact search."""

import numpy as np

from reelgate.llm.bit_codes import Quantiser
from reelgate.llm.neighbours import build_index, search
from tests.llm.brute_force import compute_recall
from tests.llm.corpus import with_extra_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    vectors = 1 + rng.normal(size=(2000, 48)) * rng.uniform(0.1, 5, (2000, 1))
    queries = rng.normal(size=(50, 48))
    quantiser = Quantiser.around(np.ones(48), 256, seed=0)
    estimates, margins = map(
        np.array, zip(*quantiser.estimates(quantiser.encode(vectors), queries, 3.0))
    )
    errors = (estimates - queries @ vectors.T) / margins
    assert abs(errors.mean()) < 0.01 and 0.25 < errors.std() < 0.36
    assert (abs(errors) <= 1).mean() > 0.995


def test_recall_across_blocks_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(3000, 32)) * rng.uniform(0.5, 2, (3000, 1)) + 0.3
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = with_extra_columns(
        spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA),
        "score",
        "signs",
    )
    result = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 20 = 0"),
        block_values=32 * 1000,
    ).collect()
    assert len(result) == 150 * 20
    assert compute_recall(result, dict(enumerate(matrix)), 20) > 0.99


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (2, [1.0, 9.0]),
        (1, [-(2.0**100), 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)],
        VECTOR_SCHEMA,
    )
    result = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id not between 1 and 3"),
        block_values=2,
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -(2.0**100)),
    ]
