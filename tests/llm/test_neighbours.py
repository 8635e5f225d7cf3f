"""Test multi-index nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from salesprep.llm import MultiIndex, jobs
from salesprep.llm.codebooks import Codebooks
from tests.llm.corpora import (
    collect_sorted_rows,
    read_parquet_rows,
    with_conflicting_columns,
)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def cosine_similarity(a, b) -> float:
    return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)


def brute_force_knn(vectors: dict, query_id: int, k: int) -> list[int]:
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        candidate_ids,
        key=lambda vec_id: (
            -cosine_similarity(vectors[query_id], vectors[vec_id]),
            vec_id,
        ),
    )[:k]


def test_recall_and_exact_scores(spark, medium_source):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(medium_source, "embeddings")
    }
    actual = sorted(jobs.nearest_neighbours(spark, medium_source).collect())
    expected = {
        query_id: brute_force_knn(vectors, query_id, 5)
        for query_id in sorted(vectors)
        if query_id % 50 == 0
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in expected for rank in range(1, 6)
    ]
    assert np.mean([row.vec_id in expected[row.query_id] for row in actual]) >= 0.9
    scores = [
        cosine_similarity(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(scores, abs=1e-14)


def test_clustered_vectors_reach_high_recall_at_low_search_depth(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 16)).repeat(40, axis=0) + rng.normal(
        0, 0.1, (4000, 16)
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = MultiIndex.build(vectors_df, sample_rows=1000)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert index.cell_sizes.sum() == 4000 and index.depth_for(5, 0.98) < 400
    assert index.measure_recall(queries_df, index.search(queries_df, 5), 5) >= 0.9


@pytest.mark.parametrize("spread", [0, 0.01], ids=["copies", "near copies"])
def test_exhaustive_search_is_exact_when_skewed_cell_spans_shards(
    spark, tiny_chunks, spread
):
    embeddings = np.random.default_rng(1).normal(size=(150, 7))
    embeddings[::3] = embeddings[0] + spread * embeddings[::3]
    vectors = dict(enumerate(embeddings.tolist()))
    vectors_df = table(spark, list(vectors.items()))
    actual = (
        MultiIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id < 12"), 4, recall=1)
        .collect()
    )
    expected = [
        vec_id
        for query_id in range(12)
        for vec_id in brute_force_knn(vectors, query_id, 4)
    ]
    assert [row.vec_id for row in sorted(actual)] == expected


def test_search_prunes_duplicates_that_cannot_rank_in_top_k(spark):
    embeddings = np.random.default_rng(3).normal(size=(300, 6)).tolist()
    vectors = {
        vec_id: embeddings[vec_id if vec_id % 3 else vec_id % 2 * 3]
        for vec_id in range(300)
    }
    vectors_df = table(spark, list(vectors.items()))
    index = MultiIndex.build(vectors_df)
    candidate_ids = sorted(row.id for row in index.contenders(4).entries.collect())
    assert index.cell_sizes.sum() == 300
    assert candidate_ids == [vec_id for vec_id in vectors if vec_id % 3 or vec_id < 30]

    actual = index.search(vectors_df.filter("vec_id % 5 = 0"), 4, recall=1).collect()
    expected = [
        vec_id
        for query_id in range(0, 300, 5)
        for vec_id in brute_force_knn(vectors, query_id, 4)
    ]
    assert [row.vec_id for row in sorted(actual)] == expected


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (11, [3e200, 4e200]),
        (12, [2e-200]),
        (12, [2e-200]),
        (None, [1.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
    )
    result_df = MultiIndex.build(vectors_df).search(
        vectors_df.filter("vec_id <= 10"), 5
    )
    assert collect_sorted_rows(result_df) == [
        (10, 1, 12, 1),
        (10, 2, 11, pytest.approx(0.6)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    index = MultiIndex.build(table(spark, rows))
    assert index.search(table(spark, [(0, [1.0])]), 5).collect() == []


def test_traverse_yields_all_cells_in_distance_order():
    rng = np.random.default_rng(2)
    first_codebook = rng.normal(size=(9, 3))
    second_codebook = rng.normal(size=(7, 3))
    query = np.eye(6)[0]
    centroids = [
        np.concatenate([a, b]) for a in first_codebook for b in second_codebook
    ]
    distances = np.linalg.norm(np.array(centroids) - query, axis=1)
    assert list(Codebooks(first_codebook, second_codebook).traverse(query)) == list(
        np.argsort(distances)
    )
