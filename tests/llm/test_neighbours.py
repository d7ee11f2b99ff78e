"""Tests for exact Hamming search and nearest-neighbour recall against brute force."""

import math

import numpy as np
import pytest

from labtally.definitions import build_definition_sql
from labtally.llm.binary_codes import CODE_BITS, MultiIndex, Quantizer
from labtally.llm.neighbours import build_index, measure_recall, nearest_neighbours
from labtally.llm.queries import similar_embeddings
from tests.results import run_sql


@pytest.fixture
def vectors(spark):
    def make_vectors_df(rows: list[tuple]):
        df = spark.createDataFrame(
            rows, "vec_id long, embedding array<float>"
        ).coalesce(2)
        return df.selectExpr(
            "*",
            *(
                f"'unrelated' AS {name}"
                for name in ("id", "vector", "code", "score", "rank")
            ),
        )

    return make_vectors_df


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 13, 26, CODE_BITS])
def test_probing_finds_exactly_the_codes_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    flip_masks = (
        np.packbits(rng.random((3000, CODE_BITS)) < rng.random((3000, 1)) ** 2, axis=1)
        .view(np.uint64)
        .ravel()
    )
    query = rng.integers(1 << CODE_BITS, dtype=np.uint64)

    matches = MultiIndex(flip_masks ^ query).within(query, radius)

    assert (
        matches.tolist()
        == np.flatnonzero(np.bitwise_count(flip_masks) <= radius).tolist()
        != []
    )


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(0).normal(size=(500, 80)) * np.linspace(0.2, 3, 80)

    untrained, trained = (Quantizer.fit(sample, iterations=count) for count in (0, 30))

    assert (
        np.abs(sample @ trained.rotation).mean()
        > 1.05 * np.abs(sample @ untrained.rotation).mean()
    )
    assert trained.rotation.T @ trained.rotation == pytest.approx(
        np.eye(CODE_BITS), abs=1e-9
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_samples(spark, sample_root, scale):
    expected_dtypes, exact = run_sql(
        str(sample_root / scale), build_definition_sql("exact_neighbours")
    )

    result = similar_embeddings(spark, str(sample_root / scale))

    actual = {(row.query_id, row.vec_id): row.score for row in result.collect()}
    hits = [
        (actual[query_id, vec_id], score)
        for query_id, _, vec_id, score in exact
        if (query_id, vec_id) in actual
    ]
    assert result.dtypes == expected_dtypes and len(actual) == len(exact)
    assert len(hits) >= 0.9 * len(exact)
    assert all(math.isclose(*scores, rel_tol=1e-12) for scores in hits)


def test_clustered_data_uses_small_radius_and_breaks_ties_by_id_across_shards_and_blocks(
    vectors,
):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(40, 24)), 20, axis=0) + rng.normal(
        0, 0.1, (800, 24)
    )
    embeddings = vectors(list(enumerate([*points.tolist(), *[[9.0] * 24] * 400])))
    queries = embeddings.filter("vec_id % 5 = 0")

    index = build_index(embeddings, sample_rows=900, block_values=24 * 100)

    assert index.radius < 12 and index.shards == 12
    assert measure_recall(index, queries) > 0.95
    duplicates = nearest_neighbours(index, embeddings.filter("vec_id = 802"), k=4)
    assert sorted(duplicates.collect()) == [
        (802, rank, vec_id, 0) for rank, vec_id in enumerate([800, 801, 803, 804], 1)
    ]


def test_radius_decreases_as_row_count_exceeds_sample_size(vectors):
    embeddings = vectors(
        list(enumerate(np.random.default_rng(2).normal(size=(12_000, 8)).tolist()))
    )

    small_index, large_index = (
        build_index(embeddings.filter(f"vec_id < {count}"), sample_rows=300)
        for count in (300, 12_000)
    )

    assert large_index.radius <= small_index.radius - 6
    assert measure_recall(large_index, embeddings.filter("vec_id % 200 = 0")) > 0.93


def test_outlier_query_returns_nearest_neighbours(vectors):
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(3, 24)), 20, axis=0) + rng.normal(
        0, 0.01, (60, 24)
    )
    outlier = rng.normal(size=24)
    index = build_index(vectors(list(enumerate(points.tolist()))))

    neighbours = nearest_neighbours(
        index, vectors([(0, points[0].tolist()), (100, outlier.tolist())])
    ).collect()

    assert (
        index.radius < 4
        and sorted(row.query_id for row in neighbours) == [0] * 10 + [100] * 10
    )
    expected_ids = np.argsort(np.linalg.norm(points - outlier, axis=1))[:10]
    assert [row.vec_id for row in sorted(neighbours)[10:]] == expected_ids.tolist()


def test_excludes_invalid_vectors_and_deduplicates_rows(vectors):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [90.0, 4.0]),
        (2, [-3e38, 0.0]),
    ]
    embeddings = vectors(
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )

    neighbours = nearest_neighbours(build_index(embeddings), embeddings).collect()

    assert {row.query_id for row in neighbours} == {0, 1, 2} and len(neighbours) == 6
    assert sorted(neighbours)[:2] == [(0, 1, 1, 5), (0, 2, 2, pytest.approx(3e38))]


def test_empty_index_returns_no_neighbours(vectors):
    index = build_index(vectors([]))

    assert nearest_neighbours(index, vectors([])).collect() == []
    assert nearest_neighbours(index, vectors([(1, [1.0])])).collect() == []
