"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, "Optimal aggregation
algorithms for middleware", 2001).

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard for
one block. It builds a sorted list per dimension, which a query scans in ascending or descending order depending on the
sign of its component. The queries in a block scan together, so newly seen vectors are scored in one matrix product.
The last values read give an upper bound on the score of any unseen vector, and a query terminates once that bound
falls below its kth score. The top k rows from each shard are then merged.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, row_number, transform, when

from ordermart.llm.batches import flatten_lists
from ordermart.workspace import create_scratch_table

SHARD_ROWS = 1 << 14
BLOCK_ROWS = 1 << 13
SCORES_PER_BATCH = 1 << 18
INT64_LIMITS = np.iinfo(np.int64)
MAX_EXACT_DOUBLE_INT = 1 << 53
RESULT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


class TopKAccumulator:
    """Tracks the ``ids`` and ``scores`` of each query's top ``k`` candidates. Empty slots have a score of -inf."""

    def __init__(self, num_queries: int, k: int, dtype: np.dtype):
        self.k = k
        self.ids = np.zeros((num_queries, k), np.int64)
        self.scores = np.full((num_queries, k), -np.inf, dtype)

    def admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge ``scores`` (queries x ids) into the top k. ``ids`` must be ascending; ``scores`` is overwritten."""
        rows = np.arange(len(query_indices))
        candidate_ids = [self.ids[query_indices]]
        candidate_scores = [self.scores[query_indices]]
        for _ in range(min(self.k, len(ids))):
            best = scores.argmax(axis=1)
            if (scores[rows, best] < self.scores[query_indices, -1]).all():
                break
            candidate_ids.append(ids[best])
            candidate_scores.append(scores[rows, best])
            scores[rows, best] = -np.inf
        all_ids = np.column_stack(candidate_ids)
        all_scores = np.column_stack(candidate_scores)
        top_indices = rows[:, None], np.lexsort((all_ids, -all_scores))[:, : self.k]
        self.ids[query_indices], self.scores[query_indices] = (
            all_ids[top_indices],
            all_scores[top_indices],
        )


class SortedLists:
    """A vector index with one sorted list per dimension, readable in ascending or descending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.vectors = vectors[id_order]
        self.rising = np.argsort(self.vectors, axis=0)
        self.falling = self.rising[::-1]

    def _read(self, queries: np.ndarray, positions: slice) -> np.ndarray:
        """Return the row indices at ``positions`` in the lists the queries need. All-zero queries scan ascending."""
        ascending = (queries < 0) | (queries == 0).all(axis=1, keepdims=True)
        return np.union1d(
            self.rising[positions, ascending.any(axis=0)],
            self.falling[positions, (queries > 0).any(axis=0)],
        )

    def _bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of rows beyond the first ``depth`` entries of its lists."""
        dimensions = np.arange(queries.shape[1])
        low, high = (
            self.vectors[order[depth - 1], dimensions]
            for order in (self.rising, self.falling)
        )
        return np.minimum(queries, 0) @ low + np.maximum(queries, 0) @ high

    def search(
        self, queries: np.ndarray, k: int, own_ids: np.ndarray
    ) -> tuple[TopKAccumulator, np.ndarray]:
        """Return each query's top ``k`` rows, excluding its own id, and the scan depth it reached.

        The depth doubles on each iteration. A query stays active when its bound equals its kth score, because an
        unseen row with a smaller id could win the tie.
        """
        top_k = TopKAccumulator(len(queries), k, queries.dtype)
        depths = np.zeros(len(queries), int)
        active = np.arange(len(queries))
        seen = np.zeros(len(self.ids), bool)
        depth = 0
        while len(active) and not seen.all():
            next_depth = min(max(2 * depth, k), len(seen))
            scanned_rows = self._read(queries[active], slice(depth, next_depth))
            new_rows = scanned_rows[~seen[scanned_rows]]
            ids = self.ids[new_rows]
            vectors = self.vectors[new_rows].T
            for batch in np.array_split(
                active, len(active) * len(new_rows) // SCORES_PER_BATCH + 1
            ):
                scores = queries[batch] @ vectors
                scores[own_ids[batch, None] == ids] = -np.inf
                top_k.admit(batch, ids, scores)
            seen[new_rows], depths[active], depth = True, next_depth, next_depth
            active = active[
                self._bounds(queries[active], depth) >= top_k.scores[active, -1]
            ]
        return top_k, depths


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a zero-padded matrix, with a common width and a dtype giving exact products."""
    flattened = [flatten_lists(table["vector"].combine_chunks()) for table in tables]
    width = max(np.bincount(rows).max(initial=1) for _, rows in flattened)
    max_abs = max(
        max(int(values.max(initial=0)), -int(values.min(initial=0)))
        for values, _ in flattened
    )
    dtype = float if max_abs**2 * int(width) < MAX_EXACT_DOUBLE_INT else object
    matrices = [np.zeros((len(table), width), np.int64) for table in tables]
    for matrix, (values, rows) in zip(matrices, flattened, strict=True):
        matrix[
            rows,
            np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(matrix)))[rows],
        ] = values
    return [matrix.astype(dtype) for matrix in matrices]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return RESULT_SCHEMA.empty_table()
    queries, vectors = _to_padded_matrices(block, shard)
    query_ids = block["vec_id"].to_numpy()
    top_k, _ = SortedLists(shard["vec_id"].to_numpy(), vectors).search(
        queries, min(k, len(shard)), query_ids
    )
    filled = top_k.scores > -np.inf
    scores = np.clip(top_k.scores[filled], INT64_LIMITS.min, INT64_LIMITS.max).astype(
        np.int64
    )
    return pa.table(
        [np.repeat(query_ids, filled.sum(axis=1)), top_k.ids[filled], scores],
        schema=RESULT_SCHEMA,
    )


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, mapping each ``embedding`` component to ``floor(x * scale)``.

    An embedding that is null, or has a null or non-finite component, becomes a null vector.
    """
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    vector = when(all_finite, transform(components, lambda x: floor(x * scale)))
    return embeddings.select("vec_id", vector.alias("vector"))


def _materialise_vectors(vectors: DataFrame) -> DataFrame:
    """Materialise the valid rows with a partitioning hash (``lot``), so task retries partition them identically."""
    valid_df = vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    row_hash = "xxhash64(monotonically_increasing_id()) AS lot"
    return create_scratch_table(
        valid_df.selectExpr(
            "CAST(vec_id AS BIGINT)", "CAST(vector AS ARRAY<BIGINT>)", row_hash
        )
    )


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id, and a
    query never matches its own id. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded, and scores are clamped to the 64-bit range. Duplicate candidate rows are ranked separately, and
    query rows with the same id share one ranking.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    queries = _materialise_vectors(queries)
    candidates = _materialise_vectors(candidates)
    spark = queries.sparkSession
    num_shards = max(ceil(candidates.count() / shard_rows), 1)
    # Candidates are replicated to every block, so use the fewest blocks that fit the size limit and keep cores busy.
    num_blocks = max(
        ceil(queries.count() / block_rows),
        ceil(spark.sparkContext.defaultParallelism / num_shards),
    )
    # The search is CPU-heavy relative to its input, so fix the partition count instead of deriving it from data size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replicated_df = df.selectExpr(
            "vec_id",
            "vector",
            f"CAST(pmod(lot, {num_buckets}) AS INT) AS {bucket_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )
        return replicated_df.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    query_groups = replicate_and_group(
        queries, "block", num_blocks, "shard", num_shards
    )
    candidate_groups = replicate_and_group(
        candidates, "shard", num_shards, "block", num_blocks
    )
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
