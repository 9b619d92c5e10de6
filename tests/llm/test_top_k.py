"""Tests for branch-and-bound top-k search against brute-force pairwise scoring."""

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import plans, plans_sql
from rowtide.llm.top_k import VerticalBlock, prune_candidates, top_k
from tests.llm.corpus import sort_rows, query_sorted_rows, with_conflicting_columns
from tests.support.builders import frame
from tests.support.results import collect_sorted_rows

INTEGER_EMBEDDING_SCHEMA = "vec_id bigint, embedding array<bigint>"


@pytest.mark.parametrize(
    ("spread", "dimensions", "tile_vectors"),
    [(100, 43, 10_000), (2, 12, 10_000), (100, 43, 400)],
)
def test_top_k_matches_brute_force(spark, spread, dimensions, tile_vectors):
    matrix = np.random.default_rng(0).integers(-spread, spread, (4000, dimensions))
    matrix[::3] = matrix[0]
    vectors_df = frame(spark, INTEGER_EMBEDDING_SCHEMA, *enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, len(matrix), 50):
        scores = (matrix @ matrix[query_id]).tolist()
        neighbors = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        ]
    queries_df = vectors_df.where("vec_id % 50 = 0")
    result_df = top_k(
        queries_df, vectors_df, 5, tile_queries=70, tile_vectors=tile_vectors
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_prunes_exactly_the_candidates_below_threshold():
    matrix = np.random.default_rng(1).normal(size=(1000, 64)) * 0.8 ** np.arange(64)
    table = pa.table({"vec_id": range(len(matrix)), "embedding": matrix.tolist()})
    scores = matrix[:10] @ matrix.T
    thresholds = np.sort(scores, axis=1)[:, -5]
    candidates = prune_candidates(
        VerticalBlock(table[:10], 64), VerticalBlock(table, 64), thresholds, 5, False
    )
    assert np.array_equal(candidates, np.nonzero(scores >= thresholds[:, None]))


def test_handles_edge_case_vectors(spark):
    large = 2**30 + 1
    rows = [(0, [large, 1]), (1, [large]), (1, [large]), (2, []), (3, [0, -1, 9])]
    rows += [(4, None), (5, [1, None]), (None, [1, 1]), (6, [2**62, 2**62])]
    vectors_df = with_conflicting_columns(frame(spark, INTEGER_EMBEDDING_SCHEMA, *rows))
    result_df = top_k(vectors_df.where("vec_id IN (0, 4, 5)"), vectors_df, 5)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, large**2),
        (0, 2, 2, 0),
        (0, 3, 3, -1),
    ]


def test_scores_floats_as_doubles_and_can_include_self_matches(spark):
    vectors_df = frame(
        spark, "vec_id bigint, embedding array<float>", (1, [0.5]), (2, [0.25])
    )
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 1, exclude_own=False)) == [
        (1, 1, 1, 0.25),
        (2, 1, 1, 0.125),
    ]


def test_handles_empty_queries_or_candidates(spark):
    vectors_df = frame(spark, INTEGER_EMBEDDING_SCHEMA, (1, [1]))
    empty_df = frame(spark, INTEGER_EMBEDDING_SCHEMA)
    assert [
        top_k(*inputs, 5).count()
        for inputs in (
            (vectors_df, empty_df),
            (empty_df, vectors_df),
            (vectors_df, vectors_df),
        )
    ] == [0] * 3


def test_plan_matches_reference_sql(spark, sample_shop, tmp_path):
    invalid_embeddings = [
        None,
        *([value] * 64 for value in (None, float("nan"), float("-inf"))),
    ]
    invalid_df = frame(
        spark,
        "vec_id bigint, embedding array<float>",
        *zip(range(1000, 1200, 50), invalid_embeddings),
    )
    input_df = plans.table(spark, sample_shop, "embeddings").unionByName(
        invalid_df, allowMissingColumns=True
    )
    input_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = query_sorted_rows(plans_sql.TOP_K_INNER_PRODUCT_SQL, tmp_path)
    assert collect_sorted_rows(plans.nearest_vectors(spark, str(tmp_path))) == expected
