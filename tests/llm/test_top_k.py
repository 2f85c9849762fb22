"""Tests for the top-k threshold algorithm against brute-force search."""

from random import Random

import duckdb
import numpy as np
import pytest

from ordermart.llm.queries import nearest_vectors
from ordermart.llm.top_k import SortedLists, quantise, top_k_inner_product
from ordermart.sources.tables import table_path
from ordermart.sql import get_query_sql
from ordermart.workspace import create_local_dataframe
from tests.comparison import assert_same_table
from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    def inner_product(left, right):
        return min(sum(a * b for a, b in zip(left, right, strict=False)), 2**63 - 1)

    return sorted(
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in queries
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-inner_product(query, vector), vec_id)
                for vec_id, vector in candidates
                if vec_id != query_id
            )[:k],
            1,
        )
    )


@pytest.mark.parametrize(
    ("dimensions", "spread", "shard_rows"), [(2, 2, 1000), (3, 50, 70), (24, 3, 3)]
)
def test_top_k_matches_brute_force(spark, dimensions, spread, shard_rows):
    rng = Random(12)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(dimensions)])
        for vec_id in range(300)
    ]
    rows += [
        (300, [0] * dimensions),
        (310, []),
        (320, [1]),
        *((vec_id, rows[0][1]) for vec_id in range(401, 409)),
        rows[1],
    ]
    vectors_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA)
    )
    top_k_df = top_k_inner_product(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 5, shard_rows, block_rows=16
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(
        [row for row in rows if row[0] % 10 == 0], rows, 5
    )


def test_search_terminates_early():
    vectors = np.random.default_rng(13).integers(-1000, 1000, (50_000, 3)).astype(float)
    query = np.array([3.0, -2.0, 0.0])
    top_k, (depth,) = SortedLists(np.arange(50_000), vectors).search(
        query[None], 5, own_ids=np.array([-1])
    )
    assert (
        top_k.ids[0].tolist()
        == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
    )
    assert depth < 1000


def test_each_query_in_block_terminates_at_its_own_threshold():
    rng = np.random.default_rng(19)
    vectors = rng.integers(-1000, 1000, (30_000, 4)).astype(float)
    vectors[::3] = 900
    queries = np.vstack([[0, 0, -1, 0], [0, 0, 0, 0], vectors[2:200]])
    top_k, depths = SortedLists(np.arange(30_000), vectors).search(
        queries, 5, own_ids=np.arange(200)
    )
    scores = queries @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert top_k.ids.tolist() == np.argsort(-scores, kind="stable")[:, :5].tolist()
    assert depths[0] < 100 < np.median(depths) < depths[1]


def test_large_components_do_not_lose_precision(spark):
    rows = [
        (0, [2**30 + 1, 1]),
        (1, [2**30 + 1, 2]),
        (2, [2**30 + 1, 3]),
        (3, [2**62, 0]),
    ]
    vectors_df = create_local_dataframe(spark, rows, VECTOR_SCHEMA)
    assert collect_sorted_rows(
        top_k_inner_product(vectors_df.limit(1), vectors_df, 5)
    ) == brute_force_top_k(rows[:1], rows, 5)


def test_excludes_invalid_vectors(spark):
    invalid_embeddings = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        *enumerate([[0.5, -0.001], [1.0, 1.0], *invalid_embeddings]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = quantise(
        create_local_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    )
    assert collect_sorted_rows(top_k_inner_product(vectors_df, vectors_df, 5)) == [
        (0, 1, 1, 127 * 256),
        (1, 1, 0, 127 * 256),
    ]
    assert top_k_inner_product(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert top_k_inner_product(vectors_df.limit(0), vectors_df, 5).isEmpty()


def test_sample_search_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "embeddings")).create_view(
            "embeddings"
        )
        expected = connection.sql(get_query_sql(nearest_vectors)).to_arrow_table()
    assert_same_table(nearest_vectors(spark, sample_dir).toArrow(), expected)
