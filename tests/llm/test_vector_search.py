"""Top-k search against scores of all pairs."""

import numpy as np
import pytest

from fleetscope.llm import vector_search
from fleetscope.llm.vector_search import SortedLists, nearest_embeddings, top_products


def best_of_all(queries, vectors, k):
    out = []
    for q, a in queries.items():
        scored = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), v) for v, b in vectors.items() if v != q)
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [7, 8192])
def test_same_as_all_pairs(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-3, 4, 5).tolist() for i in range(60)}  # small values: many ties
    vectors |= {60: [], 61: [2], 62: [0] * 5, 63: vectors[0], 64: vectors[0]}
    table = spark.createDataFrame([*vectors.items(), (0, vectors[0]), (None, [9] * 5), (99, None)], "vec_id long, vector array<long>")
    queries = {i: v for i, v in vectors.items() if i % 4 == 0}
    got = top_products(table.where("vec_id % 4 = 0").withColumnRenamed("vec_id", "query_id"), table, 5)
    assert sorted(map(tuple, got.collect())) == best_of_all(queries, vectors, 5)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(1, [1]), (2, [5])], "vec_id long, vector array<long>")
    queries = table.withColumnRenamed("vec_id", "query_id")
    assert sorted(map(tuple, top_products(queries, table, 5).collect())) == [(1, 1, 2, 5), (2, 1, 1, 5)]
    assert top_products(queries, table.limit(0), 5).collect() == []
    assert top_products(queries.limit(0), table, 5).collect() == []


def test_reading_stops_early_where_few_dimensions_decide():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (5000, 8))
    vectors[:, 0] = rng.permutation(5000)
    lists = SortedLists(np.arange(5000), vectors)
    query = np.array([100, 1, 1, 0, 0, 0, 0, 0])
    scored = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            scored.append(np.size(key))
            return super().__getitem__(key)

    lists.vectors = vectors.view(Watched)
    rows, scores = lists.search(query, 5, -1)
    assert sorted(scores.tolist()) == sorted(np.sort(vectors @ query)[-5:].tolist())
    assert sum(scored) < 500


def test_embeddings_with_odd_components(spark, tmp_path):
    rows = [
        (0, [0.5, -0.25], 1),
        (1, [0.001, 1.0], 1),
        (2, [float("nan"), 1.0], 1),
        (3, [float("inf"), 1.0], 1),
        (4, [None, 1.0], 1),
        (5, None, 1),
        (6, [-0.001, -1.0], None),
    ]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in nearest_embeddings(spark, str(tmp_path)).orderBy("rank").collect()]
    assert got == [(0, 1, 6, -128 + 64 * 256), (0, 2, 1, -64 * 256)]
