import math

import numpy as np
import pytest

from linepulse.llm import queries
from linepulse.llm.codes import Quantizer, random_rotation
from linepulse.llm.neighbours import build_index, find_nearest_neighbours
from tests.support import create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, score string"


def assert_recall(neighbours, vectors, query_ids, k):
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        true_top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        rows = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        exact_scores = sorted(scores[[row.vec_id for row in rows]], reverse=True)
        assert [row.score for row in rows] == pytest.approx(exact_scores, abs=1e-12)
        hits += len({row.vec_id for row in rows} & set(true_top_k))
    assert hits >= 0.98 * k * len(query_ids)


def test_recall_on_stored_embeddings(spark, medium_data):
    embedding_rows = (
        spark.read.parquet(f"{medium_data}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    neighbours = queries.embedding_neighbours(spark, medium_data).collect()
    assert_recall(
        neighbours,
        np.array([row.embedding for row in embedding_rows]),
        range(0, len(embedding_rows), 20),
        20,
    )


def test_recall_on_uncentred_unnormalized_vectors_across_blocks(
    spark, fragmented, monkeypatch
):
    monkeypatch.setattr("linepulse.llm.neighbours.INDEX_BLOCK_ROWS", 400)
    monkeypatch.setattr("linepulse.llm.neighbours.QUERY_BLOCK_ROWS", 15)
    rng = np.random.default_rng(0)
    vectors = (
        (rng.normal(size=(2000, 37)) + 0.5) * rng.uniform(0.5, 2, (2000, 1))
    ).astype(np.float32)
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [(n, vector.tolist(), "") for n, vector in enumerate(vectors)],
    )
    neighbours = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), 10
    ).collect()
    assert_recall(neighbours, vectors.astype(float), range(0, 2000, 50), 10)


def test_recall_on_clustered_vectors_with_few_probes_and_sampled_training(
    spark, monkeypatch
):
    monkeypatch.setattr("linepulse.llm.neighbours.CELL_ROWS", 100)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 70))[rng.integers(40, size=6000)] + 0.5 * rng.normal(
        size=(6000, 70)
    )
    vectors = vectors.astype(np.float32)
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [(n, vector.tolist(), "") for n, vector in enumerate(vectors)],
    )
    index = build_index(vectors_df, max_sample_numbers=2500 * 70)
    assert index.rows.count() == 6000 and 5 * index.spaces[70].probes < len(
        index.spaces[70].centres
    )
    neighbours = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 50 = 0"), 20
    ).collect()
    assert_recall(neighbours, vectors.astype(float), range(0, 6000, 50), 20)


@pytest.mark.parametrize("dimensions", [64, 100])
def test_estimates_are_unbiased_and_mostly_within_error_bound(dimensions):
    rng = np.random.default_rng(0)
    centroid, query = rng.normal(size=(2, dimensions))
    quantizer = Quantizer(centroid, random_rotation(dimensions, 1))
    vectors = centroid + rng.normal(size=(2000, dimensions)) + 0.3 * query
    bits, *scalars = zip(*map(quantizer.encode, vectors))
    packed = np.frombuffer(b"".join(bits), np.uint64).reshape(2000, -1)
    estimates, bounds = quantizer.estimate(query[None], packed, *map(np.array, scalars))
    errors = (estimates - vectors @ query) / bounds
    assert (
        abs(np.mean(errors)) < 0.2
        and np.mean(np.abs(errors) < 2.5) > 0.97
        and np.std(errors) > 0.8
    )


def test_searches_only_vectors_of_same_dimension(spark):
    rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [2.0, 1.0, 1.0]),
        (20, [1.0, 0.0]),
        (21, [3.0, 1.0]),
        (22, [2.0, 0.0]),
    ]
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, [(*row, "") for row in [*rows, (40, [1.0])]]
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0").union(
        create_df(spark, VECTORS_SCHEMA, [(60, [1.0] * 4, "")])
    )
    result_df = find_nearest_neighbours(
        build_index(vectors_df, max_sample_numbers=0), queries_df, 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (20, 1, 21, 3.0),
        (20, 2, 22, 2.0),
    ]


def test_breaks_ties_by_smallest_id_with_many_duplicate_vectors(spark, fragmented):
    vectors = np.random.default_rng(0).normal(size=(3000, 16)).astype(np.float32)
    vectors[::3] = 3
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [(n, vector.tolist(), "") for n, vector in enumerate(vectors)],
    )
    neighbours = sorted(
        find_nearest_neighbours(
            build_index(vectors_df), vectors_df.filter("vec_id IN (3, 300)"), 3
        ).collect()
    )
    assert [row.vec_id for row in neighbours] == [0, 6, 9, 0, 3, 6]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [(*row, "") for row in [*rows, *enumerate(invalid_vectors, 10)]],
    )
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], "")]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    assert (
        find_nearest_neighbours(build_index(vectors_df), vectors_df, 5).collect() == []
    )
