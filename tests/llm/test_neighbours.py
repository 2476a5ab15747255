"""Test the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.neighbours import (
    SearchParams,
    _prune_duplicate_vectors,
    _Shard,
    build_index,
    search_index,
    tune_search_params,
)
from tests.llm.support import read_sample_rows, table, add_conflicting_columns
from tests.support import assert_rows, to_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(vectors, query_ids, k=10):
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        for rank, (distance, vec_id) in enumerate(candidates[:k], start=1):
            yield query_id, rank, vec_id, distance


def compute_recall(result_df, vectors, query_ids):
    rows = sorted(to_tuples(result_df))
    expected = list(find_exact_neighbours(vectors, query_ids))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in rows:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    return len({row[::2] for row in rows} & {row[::2] for row in expected}) / len(
        expected
    )


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    query, *prefixes = (rng.permutation(12)[:5].tolist() for _ in range(30))
    shard = _Shard(
        pa.table({"vec_id": range(29), "vector": [[1.0]] * 29, "prefix": prefixes})
    )

    def get_rank(pivot, prefix):
        return prefix.index(pivot) if pivot in prefix else 5

    assert shard.footrules(np.array(query)).tolist() == [
        sum(
            abs(get_rank(pivot, query) - get_rank(pivot, prefix)) for pivot in range(12)
        )
        for prefix in prefixes
    ]


def test_pruning_duplicate_vectors_preserves_neighbours():
    ids = np.random.default_rng(0).permutation(90).tolist()
    vectors = {n: [1.0, 1.0] if n % 3 else [n / 50, 2.0] for n in ids}
    entries = _prune_duplicate_vectors(
        pa.table({"vec_id": ids, "vector": list(vectors.values())}), k=10
    )
    retained_vectors = dict(zip(*entries.to_pydict().values()))
    assert len(retained_vectors) == 30 + 11
    for query_id in ids:
        actual = find_exact_neighbours(
            retained_vectors | {query_id: vectors[query_id]}, [query_id]
        )
        assert list(actual) == list(find_exact_neighbours(vectors, [query_id]))


@pytest.mark.parametrize("clusters", [1, 40])
def test_tuned_params_reach_high_recall_on_held_out_queries(spark, clusters):
    rng = np.random.default_rng(clusters)
    centres = rng.normal(0, 3, (clusters, 24))[rng.integers(clusters, size=4000)]
    vectors = dict(enumerate((centres + rng.normal(0, 1, (4000, 24))).tolist()))
    embeddings_df = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    index = build_index(
        embeddings_df, pivot_count=256, prefix_length=32, shard_rows=500
    )
    params = tune_search_params(index, embeddings_df.filter("vec_id % 40 = 1"))
    assert params.measured_recall >= 0.97 and params.share < 0.5
    assert clusters == 1 or params.probes < 32
    result_df = search_index(
        index, embeddings_df.filter("vec_id % 40 = 0"), params, block_rows=30
    )
    assert compute_recall(result_df, vectors, range(0, 4000, 40)) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    vectors = {n: [1.0, 1.0] if n % 3 else [float(n), 2.0] for n in range(-3, 90)}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*vectors.items(), *enumerate(invalid, 100), (None, [1.0, 1.0])]
    rows += [(1, [1.0, 1.0]), (2, [5.0, 5.0])]
    embeddings_df = add_conflicting_columns(
        table(spark, rows, EMBEDDING_SCHEMA), "vector", "shard", "prefix", "score"
    )
    index = build_index(embeddings_df, shard_rows=25)
    result_df = search_index(index, embeddings_df, SearchParams(probes=512, share=1))
    assert_rows(result_df, list(find_exact_neighbours(vectors, vectors)))
    assert index.entries.groupBy("shard").count().filter("count > 40").isEmpty()


def test_float32_vectors_keep_their_type_and_use_float64_distances(spark):
    # The squares of these components overflow single precision.
    samples = np.random.default_rng(0).normal(0, 1e30, (40, 6)).astype(np.float32)
    vectors = dict(enumerate(samples.tolist()))
    rows = [
        *vectors.items(),
        (40, [math.inf] * 6),
        (41, [math.nan] * 6),
        (42, [0.0] * 6),
    ]
    index = build_index(table(spark, rows, "vec_id long, embedding array<float>"))
    assert dict(index.entries.dtypes)["vector"] == "array<float>"
    result_df = search_index(
        index, table(spark, rows, EMBEDDING_SCHEMA), SearchParams(probes=512, share=1)
    )
    assert compute_recall(result_df, vectors, range(40)) == 1


@pytest.mark.parametrize("count", [0, 1, 4])
def test_small_table_returns_all_candidates(spark, count):
    vectors = {n: [n + 1.0] for n in range(count)}
    embeddings_df = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    index = build_index(embeddings_df)
    result_df = search_index(
        index, embeddings_df, tune_search_params(index, embeddings_df)
    )
    assert_rows(result_df, list(find_exact_neighbours(vectors, vectors)))


def test_job_reaches_90_percent_recall(spark, sample_shop):
    vectors = dict(read_sample_rows(sample_shop, "embeddings", "vec_id", "embedding"))
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert (
        compute_recall(queries.nearest_vectors(spark, sample_shop), vectors, query_ids)
        >= 0.9
    )
