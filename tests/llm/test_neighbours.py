"""Test the block matrix k-NN join against a brute-force reference."""

import math

import numpy as np

from pairloom.llm import jobs, jobs_sql, neighbours
from pairloom.llm.neighbours import (
    TILE_CANDIDATES,
    _QuantizedVectors,
    find_nearest_neighbours,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, load, run_sql

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(queries, candidates, k):
    def get_valid_vectors(rows):
        non_null = {
            vec_id: vector
            for vec_id, vector in rows
            if vec_id is not None and vector and None not in vector
        }
        return {
            vec_id: vector
            for vec_id, vector in non_null.items()
            if all(map(math.isfinite, vector)) and any(vector)
        }

    results, candidates = [], get_valid_vectors(candidates)
    for query_id, query in get_valid_vectors(queries).items():
        same_dim = {
            vec_id: vector
            for vec_id, vector in candidates.items()
            if len(vector) == len(query)
        }
        distances = [
            (math.dist(query, vector), vec_id)
            for vec_id, vector in same_dim.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, dist)
            for rank, (dist, vec_id) in enumerate(sorted(distances)[:k], 1)
        ]
    return results


def test_matches_brute_force_with_many_blocks_ties_and_invalid_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(300, 4)) * rng.choice([1e-3, 1, 1e3], (300, 1))
    ).tolist()
    vectors += [[1.0, 2.0, 3.0, 4.0]] * 200 + (
        5 + rng.normal(size=(50, 4)) * 1e-7
    ).tolist()
    vectors += [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [math.inf] * 4,
    ]
    vectors += [[1.0], [2.0, 0.0], [3.0, 1.0]]
    rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[8])]
    df = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))

    actual_df = find_nearest_neighbours(
        df, df, 5, query_block_bytes=30_000, candidate_block_bytes=5_000
    )

    assert_same_rows(actual_df, brute_force_knn(rows, rows, 5))


def test_query_batches_do_not_requantize_or_reshuffle_candidates(
    spark, monkeypatch, capsys
):
    def join_and_capture_plan(*args):
        batch_df = original_join_wave(*args)
        batch_df.explain()
        plans.append(capsys.readouterr().out)
        return batch_df

    original_join_wave = neighbours._join_wave
    plans = []
    monkeypatch.setattr(neighbours, "_join_wave", join_and_capture_plan)
    rows = list(enumerate(np.random.default_rng(3).normal(size=(60, 4)).tolist()))
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(2)

    assert_same_rows(
        find_nearest_neighbours(df, df, 2, query_block_bytes=1500),
        brute_force_knn(rows, rows, 2),
    )

    assert len(plans) == 3 and not any("_quantise" in plan for plan in plans)
    assert all(
        plan.count("Exchange") == plan.count("Exchange hashpartitioning(query_id") == 1
        for plan in plans
    )


def test_matches_brute_force_with_multiple_tiles_per_block(spark):
    n_rows = spark.sparkContext.defaultParallelism * TILE_CANDIDATES * 3 // 2
    rows = list(enumerate(np.random.default_rng(1).normal(size=(n_rows, 3)).tolist()))
    actual_df = find_nearest_neighbours(
        spark.createDataFrame(rows[:5], VECTOR_SCHEMA),
        spark.createDataFrame(rows, VECTOR_SCHEMA),
    )
    assert_same_rows(actual_df, brute_force_knn(rows[:5], rows, 10))


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], VECTOR_SCHEMA)
    assert (
        find_nearest_neighbours(df.limit(0), df).count()
        == find_nearest_neighbours(df, df.limit(0)).count()
        == 0
    )


def test_quantized_distance_bounds_hold_and_are_tight():
    for dim in (64, 2000):
        a, b = np.random.default_rng(dim).normal(size=(2, 40, dim))
        left = _QuantizedVectors(a)
        right = _QuantizedVectors(b)
        distances = np.linalg.norm(a[:, None] - b, axis=2)
        upper_bounds = left.upper_bounds(right)
        assert (distances <= upper_bounds).all() and (
            upper_bounds < 1.025 * distances
        ).all()
        for column, limits in enumerate(distances.T):
            assert left.may_be_within(right, limits)[:, column].all()
            assert not left.may_be_within(right, 0.975 * limits)[:, column].any()


def test_distance_pruning_has_no_false_negatives_at_any_magnitude():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(150, 8)) * rng.choice(
        [0, 1e-120, 1e-30, 1, 1e30, 1e120], (150, 1)
    )
    vectors = np.concatenate(
        [vectors, vectors * (1 + 1e-12), rng.choice([-127.0, 0, 127], (50, 8))]
    )
    quantized = _QuantizedVectors(vectors)
    assert quantized.may_be_within(quantized, np.full(len(vectors), np.inf)).all()
    for column, vector in enumerate(vectors):
        assert quantized.may_be_within(
            quantized, np.linalg.norm(vectors - vector, axis=1)
        )[:, column].all()


def test_search_embeddings_matches_sql_and_brute_force(spark, sample_dir):
    actual_df = jobs.search_embeddings(spark, sample_dir)
    assert_same_table(actual_df, run_sql(jobs_sql.NEAREST_EMBEDDINGS_SQL, sample_dir))
    rows = [(row["vec_id"], row["embedding"]) for row in load(sample_dir, "embeddings")]
    assert_same_rows(
        actual_df, brute_force_knn([row for row in rows if row[0] % 100 == 0], rows, 10)
    )
