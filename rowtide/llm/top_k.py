"""Exact top-k search by inner product, with columnar branch-and-bound.

Vectors are laid out vertically, one contiguous row per dimension, and scores are accumulated one
block of dimensions at a time. By Cauchy-Schwarz, the remaining dimensions add at most the product
of the two residual norms. Candidates whose upper bound is below a query's k-th best score are
pruned, and the rest are compacted (de Vries et al., "Efficient k-NN Search on Vertically
Decomposed Data", 2002).
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from rowtide.llm.workers import prepare_workers
from rowtide.runtime.scratch import materialize

BLOCK_DIMENSIONS = 8
# Number of queries and vectors that a task scores at a time, sized to fit the CPU cache.
BATCH_QUERIES, STRIPE_VECTORS = 64, 1024
# Below this fraction of remaining candidates, per-pair scoring beats a full matrix product.
COMPACTION_THRESHOLD = 1 / 16
# Bounds are widened by this fraction of the maximum possible score to cover rounding error.
_TOLERANCE = 1e-9


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    tile_queries: int = 4096,
    tile_vectors: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, or all if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``: an exact long if both inputs are integral, otherwise a double. Ties go
    to the smaller ``vec_id``. With ``exclude_own``, a query never matches its own id.

    The inputs are hash-partitioned into blocks of about ``tile_queries`` and ``tile_vectors`` rows,
    and a task searches one pair of blocks at a time. Nothing is broadcast, so both may be large.

    Rows are skipped if the id or vector is null, a component is null or not finite, or the squared
    norm overflows the score type. Shorter vectors are zero-padded. Rows are deduplicated; distinct
    queries with the same id share one ranking. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    prepare_workers(vectors.sparkSession)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, vectors = materialize(
        _filter_valid_vectors(queries, score_type)
    ), materialize(_filter_valid_vectors(vectors, score_type))
    block_counts = {
        "query_block": max(1, ceil(queries.count() / tile_queries)),
        "vector_block": max(1, ceil(vectors.count() / tile_vectors)),
    }

    def group_by_tile(rows: DataFrame, hash_col: str):
        bucket = pmod(
            xxhash64("vec_id", "embedding"), lit(block_counts[hash_col])
        ).cast("int")
        for name, count in block_counts.items():
            all_buckets = explode(sequence(lit(0), lit(count - 1)))
            rows = rows.withColumn(name, bucket if name == hash_col else all_buckets)
        return rows.groupBy(*block_counts)

    def search(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        return search_tile(query_rows, vector_rows, k, exclude_own)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        group_by_tile(queries, "query_block")
        .cogroup(group_by_tile(vectors, "vector_block"))
        .applyInArrow(search, f"query_id long, vec_id long, score {score_type}")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _filter_valid_vectors(rows: DataFrame, score_type: str) -> DataFrame:
    # A null component makes the sum null, and NaN is greater than any limit.
    squared_norm = expr(
        "aggregate(embedding, 0D, (sum, x) -> sum + double(x) * double(x))"
    )
    limit = 2.0**63 if score_type == "long" else float("inf")
    return (
        rows.select(
            col("vec_id").cast("long"), col("embedding").cast(f"array<{score_type}>")
        )
        .where(isnotnull("vec_id") & (squared_norm < limit))
        .distinct()
    )


class VerticalBlock:
    """Vectors in dimension-major layout, with their residual norms after each dimension block."""

    def __init__(self, rows: pa.Table, dimensions: int):
        embeddings = rows["embedding"].combine_chunks()
        components = embeddings.flatten().to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        self.exact = np.zeros((len(embeddings), dimensions), components.dtype)
        self.exact[
            np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]
        ] = components
        transposed = np.ascontiguousarray(self.exact.T, np.float64)
        self.blocks = transposed.reshape(-1, BLOCK_DIMENSIONS, len(embeddings))
        suffix_norms = np.sqrt(
            np.cumsum((self.blocks**2).sum(axis=1)[::-1], axis=0)[::-1]
        )
        self.norms = suffix_norms[0]
        self.remaining = np.vstack([suffix_norms[1:], np.zeros(len(embeddings))])


def search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    """Return the top ``k`` vectors per query as ``query_id``, ``vec_id`` and ``score``."""
    length_arrays = (
        pc.list_value_length(rows["embedding"]) for rows in (queries, vectors)
    )
    max_length = max(pc.max(lengths).as_py() or 1 for lengths in length_arrays)
    dimensions = BLOCK_DIMENSIONS * ceil(max_length / BLOCK_DIMENSIONS)

    def split_rows(rows: pa.Table, size: int) -> list[VerticalBlock]:
        return [
            VerticalBlock(rows[i : i + size], dimensions)
            for i in range(0, len(rows), size)
        ]

    score_type = vectors.schema.field("embedding").type.value_type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    stripes = split_rows(vectors, STRIPE_VECTORS)
    results = [
        _search_stripes(batch, stripes, k, exclude_own)
        for batch in split_rows(queries, BATCH_QUERIES)
    ]
    return pa.Table.from_batches(
        [pa.record_batch(cols, schema=schema) for cols in results], schema
    )


def _search_stripes(
    queries: VerticalBlock, stripes: list[VerticalBlock], k: int, exclude_own: bool
) -> list[np.ndarray]:
    """Scan the stripes, using each query's running k-th best score as its pruning threshold."""
    thresholds = np.full(len(queries.ids), -np.inf)
    top_query_idx, ids, scores = (
        np.empty(0, dtype) for dtype in (np.int64, np.int64, queries.exact.dtype)
    )
    for stripe in stripes:
        query_idx, vector_idx = prune_candidates(
            queries, stripe, thresholds, k, exclude_own
        )
        exact_scores = np.einsum(
            "ij,ij->i", queries.exact[query_idx], stripe.exact[vector_idx]
        )
        top_query_idx = np.append(top_query_idx, query_idx)
        ids = np.append(ids, stripe.ids[vector_idx])
        scores = np.append(scores, exact_scores)
        order = np.lexsort((ids, -scores, top_query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            top_query_idx[order], top_query_idx[order]
        )
        kth_idx = order[rank == k - 1]
        keep_idx = order[rank < k]
        thresholds[top_query_idx[kth_idx]] = scores[kth_idx]
        top_query_idx = top_query_idx[keep_idx]
        ids = ids[keep_idx]
        scores = scores[keep_idx]
    return [queries.ids[top_query_idx], ids, scores]


def prune_candidates(
    queries: VerticalBlock,
    stripe: VerticalBlock,
    thresholds: np.ndarray,
    k: int,
    exclude_own: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the (query, vector) pairs that may reach the query's threshold."""
    tolerance = _TOLERANCE * queries.norms * stripe.norms.max()
    min_scores = thresholds - tolerance
    partial_scores = np.zeros((len(queries.ids), len(stripe.ids)))
    is_candidate = (queries.ids[:, None] != stripe.ids) | (not exclude_own)
    blocks = iter(range(len(stripe.blocks)))
    for block in blocks:
        partial_scores += queries.blocks[block].T @ stripe.blocks[block]
        upper_bounds = partial_scores + np.outer(
            queries.remaining[block], stripe.remaining[block]
        )
        is_candidate &= upper_bounds >= min_scores[:, None]
        if np.count_nonzero(is_candidate) < COMPACTION_THRESHOLD * is_candidate.size:
            break
    else:
        # The thresholds pruned too little, but the scores are now complete and give tighter ones.
        if len(stripe.ids) > k:
            kth_scores = np.partition(
                np.where(is_candidate, partial_scores, -np.inf), -k, axis=1
            )[:, -k]
            is_candidate &= partial_scores >= (kth_scores - tolerance)[:, None]
    (query_idx, vector_idx), partial_scores = (
        np.nonzero(is_candidate),
        partial_scores[is_candidate],
    )
    for block in blocks:
        partial_scores += (
            queries.blocks[block][:, query_idx] * stripe.blocks[block][:, vector_idx]
        ).sum(axis=0)
        upper_bounds = (
            partial_scores
            + queries.remaining[block][query_idx] * stripe.remaining[block][vector_idx]
        )
        mask = upper_bounds >= min_scores[query_idx]
        query_idx = query_idx[mask]
        vector_idx = vector_idx[mask]
        partial_scores = partial_scores[mask]
    return query_idx, vector_idx
