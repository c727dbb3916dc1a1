"""Test tree-based nearest neighbour search against a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cupel.llm import queries
from cupel.llm.neighbours import build_index, nearest_neighbours, recall
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_sorted_values

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 3,
    [1.0, None, 1.0],
    [math.nan, 1.0, 1.0],
    [1.0, -math.inf, 1.0],
]


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return add_conflicting_columns(
        spark.createDataFrame(table), "vector", "shard", "score", "rank"
    )


def find_neighbours_brute_force(rows, is_query, top_k):
    neighbours = []
    for query_id, query in (row for row in rows if is_query(row[0])):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        ranked = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:top_k], start=1)
        ]
    return sorted(neighbours)


@pytest.fixture(scope="module")
def rows():
    """Generate vectors with widely varying norms, a third of them identical, plus three of a different dimension."""
    rng = np.random.default_rng(2)
    points = rng.normal(size=(600, 3)) * rng.lognormal(0, 0.5, (600, 1))
    points[::3] = [2.0, -1.0, 0.5]
    return [*enumerate(points.tolist()), (700, [1.0]), (701, [-2.0]), (702, [3.0])]


@pytest.fixture(scope="module")
def vectors(large, rows):
    return make_vectors_df(
        large,
        [
            *rows,
            *rows[:5],
            *enumerate(INVALID_VECTORS, start=800),
            (None, [1.0, 1.0, 1.0]),
        ],
    )


@pytest.fixture(scope="module")
def index(vectors):
    return build_index(vectors, shard_size=250, leaf_size=8)


def test_search_without_relaxation_is_exact_with_ties_and_invalid_rows(
    rows, vectors, index
):
    neighbours_df = nearest_neighbours(
        index, vectors.filter("vec_id % 5 = 0"), 6, block_size=70
    )
    assert collect_sorted_values(
        neighbours_df, *neighbours_df.columns
    ) == find_neighbours_brute_force(rows, lambda vec_id: vec_id % 5 == 0, 6)


def test_larger_relaxation_factor_reduces_recall(vectors, index):
    exact_df, relaxed_df = (
        nearest_neighbours(index, vectors, 6, relaxation) for relaxation in (1, 1_000)
    )
    assert 0.2 < recall(relaxed_df, exact_df) < 1
    with pytest.raises(ValueError, match="at least 1"):
        nearest_neighbours(index, vectors, 6, 0.5)


def test_empty_index_or_query_set_returns_no_neighbours(large, vectors, index):
    empty_df = make_vectors_df(large, [])
    assert nearest_neighbours(build_index(empty_df), vectors, 3).isEmpty()
    assert nearest_neighbours(index, empty_df, 3).isEmpty()


def test_embedding_neighbours_query_has_high_recall_and_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet").to_pydict()
    expected = find_neighbours_brute_force(
        [*zip(table["vec_id"], table["embedding"], strict=True)],
        lambda vec_id: vec_id % 20 == 0,
        20,
    )
    actual = collect_sorted_values(
        queries.embedding_neighbours(spark, str(data_root / "sf0.1")),
        "query_id",
        "vec_id",
        "score",
    )
    assert len(actual) == len(expected)
    assert len(
        set(actual) & {(query_id, *neighbour) for query_id, _, *neighbour in expected}
    ) >= 0.95 * len(expected)
