"""Exact search for the vectors with the highest inner products, by sorted lists and a threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.sources.tables import read_table

#: Vectors, and queries, of one task.
SHARD_ROWS = 8192
#: List entries read in the first step; each further step reads twice as many.
FIRST_STEP = 8
#: Embeddings are searched in steps of 1 / SCALE.
SCALE = 256


class SortedLists:
    """Vectors of one shard, with a list for each dimension that orders them by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(vectors.T, self.rows, axis=1)

    def search(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows and their scores; ties go to smaller ids, and the row with id ``own`` is left out.

        All lists are read at once, from the end at which the query's component gains most. Each row met is scored in full.
        A row not met yet scores no more than the entries just read would together, so reading ends once the kth
        score is above that bound.
        """
        n = len(self.ids)
        up, down = np.flatnonzero(query >= 0), np.flatnonzero(query < 0)
        met = np.zeros(n, dtype=bool)
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        read, step = 0, FIRST_STEP
        while read < n and not met.all():
            end = min(n, read + step)
            before = met.copy()
            met[self.rows[up, n - end : n - read]] = True
            met[self.rows[down, read:end]] = True
            new = np.flatnonzero(met & ~before)
            new = new[self.ids[new] != own]
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ query])
            if len(rows) > k:
                kth = np.partition(scores, len(scores) - k)[len(scores) - k]
                rows, scores = rows[scores >= kth], scores[scores >= kth]
                best = np.lexsort([self.ids[rows], -scores])[:k]
                rows, scores = rows[best], scores[best]
            bound = query[up] @ self.values[up, n - end] + query[down] @ self.values[down, end - 1]
            if len(rows) == k and scores.min() > bound:
                break
            read, step = end, 2 * step
        return rows, scores


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of a matrix; short ones end in zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            width = max(1, *(max(t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)) for t in (vectors, queries)))
            lists = SortedLists(vectors.column("vec_id").to_numpy(), _matrix(vectors.column("vector"), width))
            for query_id, query in zip(queries.column("query_id").to_pylist(), _matrix(queries.column("vector"), width), strict=True):
                rows, scores = lists.search(query, k, query_id)
                out["query_id"] += [query_id] * len(rows)
                out["vec_id"] += lists.ids[rows].tolist()
                out["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return search


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id and score.

    ``queries`` has query_id and ``vectors`` vec_id, both a vector of longs; other columns are ignored. A vector with
    the query's id is not among its results. Ties go to the smaller vec_id; a query gets fewer rows if there are fewer
    vectors. Rows without id or vector take no part, rows that share an id count as the one with the greatest
    vector, and missing components of shorter vectors are 0. Scores must fit in a long.

    Queries meet all vectors in tiles of bounded size. In each, the threshold algorithm reads sorted lists, one per
    dimension, and stops when no vector that it hasn't met can be among the best. The fewer dimensions
    carry the score, the earlier that is.
    """
    vectors, queries = (
        table.select(F.col(key).cast("long"), F.col("vector").cast("array<long>")).where(f"{key} IS NOT NULL AND vector IS NOT NULL").groupBy(key).agg(F.max("vector").alias("vector"))
        for table, key in ((vectors, "vec_id"), (queries, "query_id"))
    )
    shards, blocks = (max(1, -(-table.count() // SHARD_ROWS)) for table in (vectors, queries))
    tiles = ["shard", "block"]
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    found = (
        vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), each(blocks).alias("block"), "vec_id", "vector")
        .groupBy(*tiles)
        .cogroup(queries.select(each(shards).alias("shard"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"), "query_id", "vector").groupBy(*tiles))
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` embeddings with the highest inner product for each one whose id is divisible by ``every``.

    Embeddings are compared in whole steps of 1 / 256. Those that are null or hold a component that is null or not finite are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = read_table(spark, root, "embeddings").where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    return top_products(vectors.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id"), vectors, k)
