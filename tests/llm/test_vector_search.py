"""Tests that M-tree search matches brute force and prunes most rows on clustered data."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from barflow.llm import jobs, mtree, plain_sql
from barflow.llm.vector_search import VectorIndex, quantize_embedding
from barflow.sources.tables import create_local_df
from tests.llm.corpora import run_duckdb_query, sample, with_clashing_columns

RNG = np.random.default_rng(5)
CENTRES = RNG.integers(-1_000, 1_000, (40, 16))
VECTOR_DISTRIBUTIONS = {
    "clusters": CENTRES[RNG.integers(40, size=4_000)]
    + RNG.integers(-9, 9, (4_000, 16)),
    "even": RNG.integers(-99, 99, (900, 32)),
    "ties": RNG.integers(-1, 2, (900, 3)),
    "copies": np.ones((500, 4), int),
    "lengths": RNG.integers(-9, 9, (900, 2)) * 10 ** RNG.integers(7, size=(900, 1)),
}


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
@pytest.mark.parametrize("page_size", [2, 16])
def test_mtree_search_returns_exact_top_k(shape, page_size):
    vectors = VECTOR_DISTRIBUTIONS[shape]
    ids = np.random.default_rng(1).permutation(len(vectors))
    pages = mtree.build(ids, vectors, page_size)
    assert max(len(page.targets) for page in pages) <= page_size
    assert sorted(
        vec_id for page in pages if page.is_leaf for vec_id in page.targets
    ) == sorted(ids)
    search = mtree.BestFirstSearch(pages, vectors[:30], ids[:30], 5)
    for query_idx, scores in enumerate(vectors[:30] @ vectors.T):
        top_k = [
            row_idx for row_idx in np.lexsort((ids, -scores)) if row_idx != query_idx
        ][:5]
        assert search.ids[query_idx].tolist() == ids[top_k].tolist()
        assert search.scores[query_idx].tolist() == scores[top_k].tolist()


def test_pruning_skips_most_evaluations_on_clustered_data():
    vectors = VECTOR_DISTRIBUTIONS["clusters"]
    search = mtree.BestFirstSearch(
        mtree.build(np.arange(4_000), vectors, 64), vectors[:200], None, 5
    )
    assert search.evaluations < 0.15 * 200 * 4_000


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_search_applies_top_k_thresholds_from_other_trees(shape):
    vectors = VECTOR_DISTRIBUTIONS[shape]
    ids = np.arange(len(vectors))
    queries = vectors[:30]
    in_shard = ids % 4 == 0
    pages = mtree.build(ids[in_shard], vectors[in_shard], 16)
    other_search = mtree.BestFirstSearch(
        mtree.build(ids[~in_shard], vectors[~in_shard], 16), queries, None, 5
    )
    thresholds = other_search.scores[:, -1], other_search.ids[:, -1]
    search = mtree.BestFirstSearch(pages, queries, None, 5, thresholds)
    for query_idx, (kth_score, kth_id) in enumerate(zip(*thresholds)):
        ranked = sorted(zip(-vectors[in_shard] @ queries[query_idx], ids[in_shard]))[:5]
        actual = search.ids[query_idx][search.scores[query_idx] != mtree.NO_SCORE]
        assert actual.tolist() == [
            vec_id for score, vec_id in ranked if (score, vec_id) < (-kth_score, kth_id)
        ]
    assert (
        search.evaluations <= mtree.BestFirstSearch(pages, queries, None, 5).evaluations
    )


def test_heavily_duplicated_id_is_indexed_once(spark):
    vectors = dict(enumerate(VECTOR_DISTRIBUTIONS["ties"][:20].tolist()))
    duplicate_id_rows = [(7, [2, n, 0]) for n in range(2_000)]
    vectors_df = create_local_df(
        spark, [*vectors.items(), *duplicate_id_rows], "vec_id long, vector array<long>"
    )
    index = VectorIndex.build(vectors_df, shard_values=100)
    assert [row.targets for row in index.pages.collect()] == [list(vectors)]
    actual = index.search(
        vectors_df.toDF("query_id", "vector"), 3, skip_own_id=True
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(vectors, vectors, 3)


@pytest.mark.parametrize(("k", "wave_growth"), [(3, 16), (3, 2), (60, 2)])
def test_handles_edge_case_vectors_across_shards_and_blocks(
    spark, tmp_path, k, wave_growth
):
    vectors = dict(enumerate(VECTOR_DISTRIBUTIONS["ties"][:150].tolist())) | {
        200: [],
        201: [5],
        202: [1, 1, 1, 7],
        203: [2**31 + 1, 1, 0],
        204: [2**31 - 1, 2, 0],
    }
    excluded_rows = [
        (300, None),
        (301, [1, None, 1]),
        (None, [9, 9, 9]),
        (201, [6]),
        (0, vectors[0]),
    ]
    vectors_df = create_local_df(
        spark, [*vectors.items(), *excluded_rows], "vec_id long, vector array<long>"
    )
    VectorIndex.build(
        with_clashing_columns(vectors_df), str(tmp_path), shard_values=100, page_size=4
    )
    index = VectorIndex.open(spark, str(tmp_path))
    assert index.pages.select("shard").distinct().count() > 5
    queries_df = with_clashing_columns(
        vectors_df.withColumnRenamed("vec_id", "query_id")
    )
    result_df = index.search(
        queries_df, k, skip_own_id=True, block_values=200, wave_growth=wave_growth
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, vectors, k
    )


def test_handles_fewer_than_k_rows_empty_inputs_and_int64_overflow(spark):
    vectors_df = create_local_df(
        spark, [(1, [2**40]), (2, [-(2**40)])], "vec_id long, vector array<long>"
    )
    queries_df = vectors_df.toDF("query_id", "vector")
    index = VectorIndex.build(vectors_df)
    actual = index.search(queries_df.filter("query_id = 1"), 5).collect()
    assert sorted(map(tuple, actual)) == [(1, 1, 1, 2**63 - 1), (1, 2, 2, 1 - 2**63)]
    assert index.search(queries_df.limit(0), 5).collect() == []
    assert VectorIndex.build(vectors_df.limit(0)).search(queries_df, 5).collect() == []


def test_quantization_returns_null_for_null_or_non_finite_values(spark):
    embeddings = [[0.5, -0.001], None, [None], [math.nan], [1.0, -math.inf], []]
    embeddings_df = create_local_df(spark, zip(embeddings), "embedding array<float>")
    actual = [
        row[0]
        for row in embeddings_df.select(
            quantize_embedding(col("embedding"), 256)
        ).collect()
    ]
    assert actual == [[128, -1], None, None, None, None, []]


def test_nearest_embeddings_job_on_sample_data(spark, samples):
    embeddings = sample(samples, "embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in embeddings
    }
    actual = jobs.nearest_embeddings(spark, samples).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert sorted(map(tuple, actual)) == run_duckdb_query(
        plain_sql.NEAREST_EMBEDDINGS, samples
    )
