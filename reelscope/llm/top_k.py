"""Exact top-k search by inner product with a pivot table."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors of a block of candidates and of queries; a task holds one of each.
CANDIDATES = 1 << 13
QUERIES = 1 << 13

PIVOTS = 24

# Candidates whose scores are computed at a time.
STEP = 256

FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down.

    Rows without an id, and vectors that are null, empty or hold a null or
    non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


class PivotTable:
    """A block of vectors with their distances to pivots among them.

    One more coordinate gives every vector the same length, so the nearest
    vector to a query is the one with the highest inner product.  By the
    triangle inequality, a query's and a vector's distances to a pivot differ
    by no more than their own distance, which bounds the score from above.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors ** 2).sum(axis=1)
        self.square = squares.max()
        lift = np.sqrt(self.square - squares)
        nearest, columns, pivots = np.full(len(ids), np.inf), [], [int(squares.argmax())]
        for _ in range(min(PIVOTS, len(ids))):
            pivot = pivots[-1]
            columns.append(np.sqrt(np.maximum(0, 2 * self.square - 2 * (vectors @ vectors[pivot] + lift * lift[pivot]))))
            nearest = np.minimum(nearest, columns[-1])
            pivots.append(int(nearest.argmax()))  # The next pivot is far from all earlier ones.
        self.pivots, self.distances = vectors[pivots[:-1]], np.stack(columns)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own, ties to the smaller id."""
        square = query @ query
        to_pivots = np.sqrt(np.maximum(0, square + self.square - 2 * (self.pivots @ query)))
        apart = np.abs(self.distances - to_pivots[:, None]).max(axis=0)
        most = (square + self.square - apart ** 2) / 2 + 1e-9 * (square + self.square) + 1e-6
        order = np.argsort(-most)
        ids, scores = self.ids[:0], np.empty(0)
        for start in range(0, len(order), STEP):
            if len(ids) == k and most[order[start]] < scores[-1]:
                break  # No candidate left can reach the k-th best score.
            block = order[start:start + STEP]
            block = block[self.ids[block] != query_id]
            ids, scores = np.concatenate([ids, self.ids[block]]), np.concatenate([scores, self.vectors[block] @ query])
            ranked = np.lexsort((ids, -scores))
            ids, scores = ids[ranked], scores[ranked]
            # Repeated rows stand side by side now, and must not take the places of others.
            new = np.append(True, (np.diff(ids) != 0) | (np.diff(scores) != 0))[:len(ids)]
            ids, scores = ids[new][:k], scores[new][:k]
        return ids, scores


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both sides have ``vec_id, vector`` with whole numbers as components, as
    ``integer_vectors`` gives them.  Returns ``query_id, rank, vec_id, score``.
    Only vectors of equal length are compared, and none with its own id.  Ties
    go to the smaller id, and repeated rows count once.  Scores are exact below
    2**53.

    Queries and candidates are cut into blocks by a hash of their id.  Every
    pair of blocks is one task's work, and it returns ``k`` rows per query.
    """
    candidate_blocks = max(1, math.ceil(candidates.count() / CANDIDATES))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn("width", F.size("vector")))

    def search(wanted: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(wanted) and len(block):
            table = PivotTable(block["vec_id"].to_numpy(), np.stack(block["vector"]))
            for query_id, query in zip(wanted["vec_id"], wanted["vector"]):
                ids, scores = table.best(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["query_block", "candidate_block", "width"]
    found = (dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks).groupBy(*keys)
             .cogroup(dealt(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInPandas(search, FOUND))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
