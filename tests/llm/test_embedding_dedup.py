"""Tests that binary quantisation gives unbiased estimates and that near-duplicate edges match brute force."""

from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_sorted,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import read_input_table
from tickloom.llm import queries
from tickloom.llm.embedding_dedup import (
    embedding_components,
    estimate_inner_products,
    quantize,
    random_rotation,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_components(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_connected_components(
        len(unit_vectors), np.argwhere(adjacency).tolist()
    )
    return [
        (node, n_matches - 1, component, node == component)
        for node, (n_matches, component) in enumerate(zip(adjacency.sum(1), components))
    ]


def test_estimates_are_unbiased_and_within_error_bound():
    vector, noise = np.random.default_rng(0).standard_normal((2, 1, 48), np.float32)
    query = vector + noise
    rotations = [random_rotation(48, seed) for seed in range(600)]
    estimates, bounds = (
        np.array(
            [
                estimate_inner_products(query @ rotation, *quantize(vector @ rotation))
                for rotation in rotations
            ]
        )
        .reshape(-1, 2)
        .T
    )
    errors = estimates - (query @ vector.T).item()
    assert abs(errors.mean()) < 3 * errors.std() / len(errors) ** 0.5
    assert (
        bounds.mean() / 2 < errors.std() < bounds.mean()
        and (abs(errors) < 4 * bounds).all()
    )


@pytest.mark.parametrize("dimensions, tile_rows", [(64, 2_048), (12, 100)])
def test_edges_near_threshold_and_in_dense_cluster_match_brute_force(
    spark, dimensions, tile_rows
):
    rng = np.random.default_rng(dimensions)
    topics = np.append(rng.integers(1, 500, 1_800), np.zeros(900, int))
    vectors = rng.standard_normal((500, dimensions))[
        topics
    ] + 0.27 * rng.standard_normal((len(topics), dimensions))
    vectors[-200:] = vectors[-1]
    labels = (topics + (rng.random(len(topics)) < 0.1)) % 3
    df = spark.createDataFrame(
        zip(range(len(topics)), vectors.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )
    assert collect_sorted(
        embedding_components(df, tile_rows=tile_rows), "vec_id"
    ) == brute_force_components(vectors, labels)


def low_rank_crowd(draw: np.random.Generator) -> np.ndarray:
    """Generate random vectors, a third of which are near-duplicates that vary along only three directions."""
    vectors = draw.standard_normal((3_000, 64))
    vectors[:1_000] = vectors[0] + 0.3 * draw.standard_normal(
        (1_000, 3)
    ) @ draw.standard_normal((3, 64))
    return vectors


def uneven_dimensions(draw: np.random.Generator) -> np.ndarray:
    """Generate high-dimensional vectors whose variance is concentrated in a few dimensions."""
    return draw.standard_normal((1_500, 768)) / np.arange(1, 769) ** 1.5


@pytest.mark.parametrize("make_vectors", [low_rank_crowd, uneven_dimensions])
def test_edges_across_cell_boundaries_match_brute_force(spark, make_vectors):
    vectors = make_vectors(np.random.default_rng(0))
    df = spark.createDataFrame(
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], EMBEDDINGS_SCHEMA
    )
    actual = collect_sorted(embedding_components(df), "vec_id")
    expected = brute_force_components(vectors, np.zeros(len(vectors)))
    assert sum(row[1] for row in actual) // 2 == sum(row[1] for row in expected) // 2
    assert actual == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
    ]
    rows += [(14, [1.0, 1.0, 0.0], 1), (15, [1.0, 1.0], 2), (16, [-3.0], 1)]
    rows += [
        (20, [1e300, 1e300], 1),
        *[(21, [1e-300, 1.1e-300], 1)] * 2,
        (None, [2.0, 2.0], 1),
    ]
    result = embedding_components(
        with_conflicting_columns(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "node", "vector", "kept"
        )
    )
    expected_duplicates = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert (
        collect_sorted(result, "vec_id")
        == [(i, 0, i, True) for i in range(17)] + expected_duplicates
    )


def test_handles_empty_input(spark):
    assert (
        embedding_components(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect()
        == []
    )


def test_job_matches_brute_force(spark, small_dir):
    table = read_input_table(small_dir, "embeddings").sort_by("vec_id")
    ids = table["vec_id"].to_pylist()
    reference = brute_force_components(
        np.array(table["embedding"].to_pylist()), table["label"].to_numpy()
    )
    expected = [
        (ids[node], degree, ids[component], is_kept)
        for node, degree, component, is_kept in reference
    ]
    assert (
        collect_sorted(queries.embedding_near_duplicates(spark, small_dir), "vec_id")
        == expected
    )
