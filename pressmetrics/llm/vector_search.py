"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are cut into blocks.  In each block every dimension has a sorted list of the
vectors.  The lists are read from both ends in step, for many queries at once; the best score
that an unread vector could still have is the sum over the lists' current values, and a query
stops once that bound is below its kth score.  The vectors that a step meets are scored by one
matrix product.  The winners of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 21      # components of the vectors whose lists are searched together, at most
LEAST_BLOCK = 1 << 18  # smaller blocks aren't worth a task of their own
QUERIES = 1 << 20    # components of the queries that a task answers against one block
AT_ONCE = 2048       # queries and vectors that one matrix product scores
SCALE = 1024


def usable_vector(vector: Column) -> Column:
    """True for vectors that aren't null and hold only finite components."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))


class SortedLists:
    """A block of integer vectors with a sorted list for each dimension, stored in the order in which the lists meet them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        n = len(ids)
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, order, axis=0)
        met = np.full(n, n)
        for column in order.T:
            met[column] = np.minimum(met[column], np.minimum(np.arange(n), np.arange(n)[::-1]))
        rows = np.argsort(met, kind="stable")
        self.ids, self.vectors, self.met = ids[rows], vectors[rows], met[rows]

    def best(self, own_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector id and score of the k best vectors of each query, ties to the smaller id.

        ``own_ids`` are ascending and unique; a vector with the id of a query takes no part in it.
        """
        # Doubles hold these integers exactly and multiply much faster, unless they are huge.
        largest = float(np.abs(self.vectors).max()) * float(np.abs(queries).max()) * queries.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64
        lowest = -np.inf if kind is np.float64 else np.iinfo(np.int64).min
        queries, vectors, values = queries.astype(kind), self.vectors.astype(kind), self.values.astype(kind)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        n, start, depth = len(self.ids), 0, 4 * k
        kth = np.full(len(queries), lowest, kind)
        reading = np.arange(len(queries))
        found = np.empty(0, int), np.empty(0, int), np.empty(0, kind)
        while len(reading) and start < n:
            end = int(np.searchsorted(self.met, min(depth, n)))
            while start < end:
                stop = min(end, start + AT_ONCE)
                scores = queries[reading] @ vectors[start:stop].T
                at = np.minimum(np.searchsorted(own_ids[reading], self.ids[start:stop]), len(reading) - 1)
                own = own_ids[reading][at] == self.ids[start:stop]
                scores[at[own], np.flatnonzero(own)] = lowest
                if start == 0 and stop > k:
                    kth = np.partition(scores, stop - k, axis=1)[:, stop - k]
                query, row = np.nonzero((scores >= kth[reading, None]) & (scores > lowest))
                new = reading[query], row + start, scores[query, row]
                found, kth = self._kept(*map(np.concatenate, zip(found, new, strict=True)), kth, k)
                start = stop
            depth = min(depth, n)
            bound = up[reading] @ values[n - depth] + down[reading] @ values[depth - 1]
            reading = reading[bound >= kth[reading]]
            depth *= 4
        query, row, score = found
        return query, self.ids[row], score.astype(np.int64)

    def _kept(self, query: np.ndarray, row: np.ndarray, score: np.ndarray, kth: np.ndarray, k: int) -> tuple[tuple, np.ndarray]:
        """The k best finds of each query, and every query's kth score so far."""
        order = np.lexsort((self.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kth = kth.copy()
        kth[query[place == k - 1]] = score[place == k - 1]
        return (query[place < k], row[place < k], score[place < k]), kth


def _searched(k: int):
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            lists = SortedLists(vectors["vec_id"].to_numpy(), np.stack(vectors["values"].to_list()))
            queries = queries.sort_values("vec_id")
            for start in range(0, len(queries), AT_ONCE):
                asked = queries.iloc[start : start + AT_ONCE]
                own_ids = asked["vec_id"].to_numpy()
                query, vec_id, score = lists.best(own_ids, np.stack(asked["values"].to_list()), k)
                found.append(pd.DataFrame({"query_id": own_ids[query], "vec_id": vec_id, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    return search


def _components(vectors: DataFrame) -> int:
    return vectors.agg(F.sum(F.greatest(F.size("embedding"), F.lit(1)).cast("long"))).first()[0] or 1


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest integer inner product for each query.

    Both inputs have ``vec_id`` (long) and ``embedding`` (array of numbers).  Components
    count as floor(1024 * x).  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, ties going to the smaller vec_id; a query with fewer than k candidates gets
    them all.  Vectors that are null, empty or hold null or non-finite components take no
    part.  Rows with the query's own vec_id are no candidates for it.  Queries meet only
    vectors of their own length.  Of repeated query ids the smallest vector counts; repeated
    candidates are one each.  Scores must fit a 64-bit integer.

    Every query must meet every vector, so both are dealt over a grid of blocks; no side is
    broadcast or collected.
    """
    def scaled(df: DataFrame) -> DataFrame:
        values = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
        return df.where(usable_vector(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("values"))

    asked = scaled(queries).groupBy("vec_id").agg(F.min("values").alias("values"))
    held = scaled(vectors).distinct()
    size = _components(vectors)
    across = max(-(-size // BLOCK), min(3 * vectors.sparkSession.sparkContext.defaultParallelism, -(-size // LEAST_BLOCK)))
    down = -(-_components(queries) // QUERIES)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).withColumn("length", F.size("values")))

    cell = ["block", "batch", "length"]
    found = (dealt(asked, "batch", down, "block", across).groupBy(*cell)
             .cogroup(dealt(held, "block", across, "batch", down).groupBy(*cell))
             .applyInPandas(_searched(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
