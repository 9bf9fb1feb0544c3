from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import nearest
from tests.llm.corpus import read_table_rows, table
from tests.support import assert_same_rows, rows, get_dataset_dir
from tillroll.llm.distances import dequantize, encode
from tillroll.llm.hilbert import hilbert_keys
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.queries import embedding_neighbours


def recall(results, vectors, query_stride):
    query_ids = [vec_id for vec_id in vectors if vec_id % query_stride == 0]
    exact_scores = {
        (query_id, neighbour_id): score
        for query_id in query_ids
        for score, neighbour_id in nearest(vectors, query_id)
    }
    hits = [
        (score, exact_scores[query_id, neighbour_id])
        for query_id, _, neighbour_id, score in results
        if (query_id, neighbour_id) in exact_scores
    ]
    assert len(results) == len(exact_scores) and all(
        score == pytest.approx(expected, rel=1e-12) for score, expected in hits
    )
    return len(hits) / len(exact_scores)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_stored_embeddings_meet_recall_target(spark):
    data_dir = get_dataset_dir("sf0.1")
    assert (
        recall(
            rows(embedding_neighbours(spark, data_dir)),
            dict(read_table_rows(data_dir, "embeddings")),
            100,
        )
        >= 0.9
    )


def test_small_window_gives_high_recall_on_clustered_vectors(spark, no_shortcuts):
    rng = np.random.default_rng(12)
    matrix = rng.normal(size=(150, 32))[
        rng.integers(150, size=4500)
    ] + 0.1 * rng.normal(size=(4500, 32))
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    embeddings_df = table(spark, "embeddings", vectors.items())
    neighbours_df = nearest_neighbours(
        embeddings_df, F.col("vec_id") % 50 == 0, window=16, stretch=200
    )
    assert recall(rows(neighbours_df), vectors, 50) >= 0.95


def test_breaks_ties_by_id_and_excludes_invalid_rows(spark):
    vectors = {n: [1.0, 0.0] for n in range(0, 60, 2)} | {
        1: [1.0, 1.0],
        3: [1.0, -1.0],
        5: [1.0, 2.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    edge_case_rows = [
        (None, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (200, [3.0]),
        (201, [5.0]),
        (300, [1.0] * 5000),
    ]
    embeddings_df = table(
        spark,
        "embeddings",
        [*vectors.items(), *enumerate(invalid_vectors, 100), *edge_case_rows],
    )
    neighbours_df = nearest_neighbours(embeddings_df, F.lit(True))
    expected = [
        (query_id, rank, neighbour_id, score)
        for query_id in vectors
        for rank, (score, neighbour_id) in enumerate(nearest(vectors, query_id), 1)
    ]
    assert_same_rows(neighbours_df, [*expected, (200, 1, 201, 2.0), (201, 1, 200, 2.0)])


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e30])
def test_quantization_error_is_within_reported_bound(scale):
    matrix = scale * np.random.default_rng(13).standard_cauchy(size=(300, 17))
    reconstructed, error_bounds = dequantize(encode(matrix), 17)
    assert (np.linalg.norm(matrix - reconstructed, axis=1) <= error_bounds).all()
    assert (error_bounds < 0.02 * np.linalg.norm(matrix, axis=1)).all()


def test_near_duplicates_with_same_quantized_code_are_ranked_by_exact_distance(
    spark, no_shortcuts
):
    rng = np.random.default_rng(14)
    matrix = rng.normal(size=(1200, 16))
    matrix[::3] = matrix[0] + 1e-5 * rng.normal(size=(400, 16))
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    embeddings_df = table(spark, "embeddings", vectors.items())
    neighbours_df = nearest_neighbours(
        embeddings_df, F.col("vec_id") % 20 == 0, n_curves=2, window=1200, stretch=500
    )
    assert recall(rows(neighbours_df), vectors, 20) == 1


def test_vectors_with_duplicate_ids_are_scored_independently(spark):
    embeddings_df = table(
        spark,
        "embeddings",
        [(0, [1.0]), (1, [2.0]), (5, [2.0]), (1, [9.0]), (7, [9.0])],
    )
    neighbours_df = nearest_neighbours(embeddings_df, F.col("vec_id") == 0, n_curves=2)
    assert_same_rows(neighbours_df, [(0, 1, 1, 1.0), (0, 2, 5, 1.0), (0, 3, 7, 8.0)])
