"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

The inner product is not a distance metric. An extra coordinate maps a shard's vectors onto a sphere, where the largest
inner product is the smallest Euclidean distance (Bachrach et al., RecSys 2014), allowing triangle inequality pruning.

A tree is stored implicitly in its shard's row order. A node is a contiguous range of slots: its vantage point, then
the half of the remaining points that lie within the vantage point's `radius`, then the outer half.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from cupel.llm.arrays import ragged_indices
from cupel.operators.dedup import top_per_key
from cupel.session import materialize

_INDEX_SCHEMA = "dimensions int, shard int, vec_id bigint, vector array<double>, slot int, radius double"

# Upper bounds on rounding error for unit-sphere distances, and for scores relative to the maximum possible score.
_DISTANCE_TOLERANCE = 1e-6
_SCORE_TOLERANCE = 1e-12

_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index. `rows` holds every valid vector with its shard and its slot in that shard's tree."""

    rows: DataFrame
    shards: int
    leaf_size: int


def build_index(
    vectors: DataFrame, shard_size: int = 16_384, leaf_size: int = 256
) -> VectorIndex:
    """Index rows of `vec_id` and `embedding`. Shards are hash-partitioned by id, so equal vectors cause no skew.

    Rows without an id are dropped, as are vectors that are null, empty, zero or contain a null or non-finite value.
    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = _num_partitions(valid_vectors, shard_size)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        order, radii = _build_vp_tree(_project_to_sphere(_to_matrix(shard)), leaf_size)
        with_slots = shard.take(order).append_column(
            "slot", pa.array(np.arange(len(order), dtype=np.int32))
        )
        return with_slots.append_column("radius", pa.array(radii))

    sharded = valid_vectors.select(
        "dimensions", _partition_id(num_shards).alias("shard"), "vec_id", "vector"
    )
    trees = sharded.groupBy("dimensions", "shard").applyInArrow(
        build_shard_tree, _INDEX_SCHEMA
    )
    return VectorIndex(materialize(trees), num_shards, leaf_size)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_size: int = 4_096,
) -> DataFrame:
    """Return the top `k` rows per query: `query_id`, 1-based `rank`, `vec_id` and the exact inner product as `score`.

    A branch is pruned if `relaxation` times its distance lower bound exceeds the current k-th neighbour's distance.
    1 gives exact search; higher values trade recall for speed. Ties go to the smaller id, and a query never matches
    its own id. Queries are filtered as in `build_index` and compared only with vectors of the same dimension. Each
    task searches one shard for one block of queries, so its memory use is bounded.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("relaxation and count must be at least 1")
    valid_queries = _filter_valid_vectors(queries)
    leaf_size = index.leaf_size
    num_blocks = _num_partitions(valid_queries, block_size)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (shard.num_rows and block.num_rows):
            return _build_result_table(
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            )
        return _TreeSearch(shard.sort_by("slot"), block, leaf_size, k).run(relaxation)

    group_keys = ("dimensions", "shard", "block")
    trees = index.rows.withColumn("block", _explode_partition_ids(num_blocks)).groupBy(
        *group_keys
    )
    query_blocks = (
        valid_queries.withColumn("block", _partition_id(num_blocks))
        .withColumn("shard", _explode_partition_ids(index.shards))
        .groupBy(*group_keys)
    )
    candidates = trees.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    top_k = top_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if there are none. Use it to tune `relaxation`."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    hit_rate = coalesce(avg(zeroifnull("hit")), lit(1.0))
    return (
        exact.select("query_id", "vec_id")
        .join(hits, ["query_id", "vec_id"], "left")
        .agg(hit_rate)
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so the comparison also rejects NaN.
    is_valid = forall("vector", lambda value: F.abs(value) < math.inf) & exists(
        "vector", lambda value: value != 0
    )
    deduplicated = (
        df.filter(isnotnull("vec_id") & is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return deduplicated.withColumn("dimensions", size("vector"))


def _num_partitions(df: DataFrame, partition_size: int) -> int:
    return max(1, math.ceil(df.count() / partition_size))


def _partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _build_result_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return np.column_stack(
        [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
    )


def _distances(points: np.ndarray, vantage_point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (points @ vantage_point), 0))


def _split_slot(start: int, end: int) -> int:
    """Return the first slot of a node's outer half."""
    return (start + 1 + end) // 2


def _build_vp_tree(points: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a vantage-point tree, returning the row index in each slot and the radius of each vantage point slot.

    A node's vantage point is its point farthest from the parent's vantage point, since outlying points split best.
    """
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_size:
            vantage_idx = order[end - 1]
            remaining = order[start : end - 1]
            middle = _split_slot(start, end)
            distances = _distances(points[remaining], points[vantage_idx])
            by_distance = np.argsort(distances, kind="stable")
            order[start:end] = np.append(vantage_idx, remaining[by_distance])
            radii[start] = distances[by_distance[middle - start - 1]]
            stack += [(start + 1, middle), (middle, end)]
    return order, radii


class _TreeSearch:
    """Searches one tree for a block of queries at once, keeping each query's top-k ids and scores sorted."""

    def __init__(
        self, shard: pa.Table, block: pa.Table, leaf_size: int, k: int
    ) -> None:
        self._leaf_size, self._count = leaf_size, k
        self._vectors = _to_matrix(shard)
        self._vector_ids = shard["vec_id"].to_numpy()
        self._queries = _to_matrix(block)
        self._query_ids = block["vec_id"].to_numpy()
        self._points = _project_to_sphere(self._vectors)
        self._radii = shard["radius"].to_numpy()
        norms = np.linalg.norm(self._queries, axis=1)
        self._query_points = np.column_stack(
            [self._queries / norms[:, None], np.zeros(len(norms))]
        )
        self._top_scores = norms * np.linalg.norm(self._vectors, axis=1).max()
        self._ids = np.full((len(norms), k), _SENTINEL_ID)
        self._scores = np.full((len(norms), k), -np.inf)

    def run(self, relaxation: float) -> pa.Table:
        """Descend to each query's own leaf for an initial search radius, then visit the other nodes within it."""
        self._walk(relaxation, at_home=True)
        self._walk(relaxation, at_home=False)
        query_idx, rank = np.nonzero(self._scores > -np.inf)
        return _build_result_table(
            self._query_ids[query_idx],
            self._ids[query_idx, rank],
            self._scores[query_idx, rank],
        )

    def _walk(self, relaxation: float, at_home: bool) -> None:
        # Track a lower bound on each query's distance to a node. It is non-positive on the path to its own leaf.
        all_queries = np.arange(len(self._queries))
        stack = [(0, len(self._vectors), all_queries, np.zeros(len(all_queries)))]
        while stack:
            start, end, queries, lower_bounds = stack.pop()
            should_visit = (
                lower_bounds <= 0
                if at_home
                else relaxation * (lower_bounds - _DISTANCE_TOLERANCE)
                <= self._reach(queries)
            )
            queries = queries[should_visit]
            lower_bounds = lower_bounds[should_visit]
            is_leaf = end - start <= self._leaf_size
            self._offer(
                queries if at_home else queries[lower_bounds > 0],
                slice(start, end if is_leaf else start + 1),
            )
            if len(queries) and not is_leaf:
                margins = (
                    _distances(self._query_points[queries], self._points[start])
                    - self._radii[start]
                )
                middle = _split_slot(start, end)
                stack.append((middle, end, queries, np.maximum(lower_bounds, -margins)))
                stack.append(
                    (start + 1, middle, queries, np.maximum(lower_bounds, margins))
                )

    def _reach(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the distance to its k-th neighbour, or infinity until it has k."""
        return np.sqrt(
            np.maximum(2 - 2 * self._scores[queries, -1] / self._top_scores[queries], 0)
        )

    def _offer(self, queries: np.ndarray, slots: slice) -> None:
        """Select candidates by matrix product, then rescore with a fixed summation order so that equal vectors tie."""
        vectors = self._vectors[slots]
        ids = self._vector_ids[slots]
        approx_scores = self._queries[queries] @ vectors.T
        thresholds = self._scores[queries, -1]
        if len(ids) > self._count:
            # Keep k + 1 candidates, because one of them may be the query itself.
            unfilled = np.isinf(thresholds)
            thresholds[unfilled] = np.partition(
                approx_scores[unfilled], -self._count - 1
            )[:, -self._count - 1]
        row, slot = np.nonzero(
            approx_scores
            >= (thresholds - _SCORE_TOLERANCE * self._top_scores[queries])[:, None]
        )
        is_not_self = self._query_ids[queries[row]] != ids[slot]
        query_idx, slot = queries[row[is_not_self]], slot[is_not_self]
        if len(query_idx):
            scores = sum(
                self._queries[query_idx, axis] * vectors[slot, axis]
                for axis in range(vectors.shape[1])
            )
            self._keep_best(query_idx, ids[slot], scores)

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected_queries, candidate_counts = np.unique(query_idx, return_counts=True)
        query_idx = np.concatenate(
            [query_idx, np.repeat(affected_queries, self._count)]
        )
        ids = np.concatenate([ids, self._ids[affected_queries].ravel()])
        scores = np.concatenate([scores, self._scores[affected_queries].ravel()])
        _, rank = ragged_indices(candidate_counts + self._count)
        top_k = np.lexsort((ids, -scores, query_idx))[rank < self._count].reshape(
            -1, self._count
        )
        self._ids[affected_queries], self._scores[affected_queries] = (
            ids[top_k],
            scores[top_k],
        )
