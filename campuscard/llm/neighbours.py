"""Nearest vectors by collision counting on single projections.

Every vector is projected on a few random lines, and each line keeps its
values sorted.  A query looks at a window around its own value on every line.
Widening all windows together stands for hashing again with wider buckets.
Vectors found in enough windows at once are compared with the query; the
search stops when enough of them were.

Vectors and queries are cut into blocks that meet two at a time.  Every vector
is indexed in its block, and every block answers every query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuscard.session import ship_package

LINES = 64
WIDEN = 1.3


def collision_search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
                     enough: int, threshold: float = 0.75) -> Iterator[tuple[int, int, float]]:
    """``query, vector, distance`` of the ``k`` nearest found for each query, nearest first, ties by id."""
    lines = np.random.default_rng(11).normal(size=(vectors.shape[1], LINES))
    values = np.ascontiguousarray((vectors @ lines).T)
    order = np.argsort(values, axis=1, kind="stable")
    values = np.take_along_axis(values, order, axis=1)
    start = max(float(values.std(axis=1).mean()) / 2, 1e-12)
    for query, query_id in zip(queries, query_ids):
        at, width, hits = query @ lines, start, np.zeros(len(vectors), dtype=np.int64)
        seen = [(place, place) for place in map(np.searchsorted, values, at)]
        while True:
            window = [(np.searchsorted(own, x - width), np.searchsorted(own, x + width, side="right"))
                      for own, x in zip(values, at)]
            # Only what the wider windows add is counted.
            added = [part for own, (low, high), (first, last) in zip(order, seen, window) for part in (own[first:low], own[high:last])]
            hits += np.bincount(np.concatenate(added), minlength=len(vectors))
            near = np.flatnonzero(hits >= threshold * LINES)
            if len(near) >= min(enough, len(vectors)):
                break
            seen, width = window, width * WIDEN
        near = near[ids[near] != query_id]
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        for i in np.lexsort((ids[near], distance))[:k]:
            yield query_id, ids[near[i]], distance[i]


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and holds finite numbers only."""
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & ~bad & F.exists(vector_col, lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, enough: int = 1000, block: int = 4096,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found nearest to each query.

    ``score`` is the Euclidean distance in double precision; equal distances
    go by the smaller id.  A query never finds a row with its own id.  Vectors
    that are null, zero or hold null or non-finite numbers take no part, and
    vectors only meet queries of their own length.  ``enough`` vectors are
    compared with each query in every block: more of them raise recall.
    """
    ship_package(vectors.sparkSession)

    def prepared(rows: DataFrame) -> DataFrame:
        return usable(rows, vector_col).select(F.col(id_col).cast("long").alias("id"),
                                               F.col(vector_col).cast("array<double>").alias("vector"),
                                               F.size(vector_col).alias("length"))

    rows, asked = prepared(vectors), prepared(queries)
    parts, turns = -(-rows.count() // block) or 1, -(-asked.count() // block) or 1

    def met(side: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))

    def search(some: pd.DataFrame, these: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(these):
            found = list(collision_search(np.stack(some["vector"]), some["id"].to_numpy(), np.stack(these["vector"]),
                                          these["id"].to_numpy(), k, enough))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["length", "part", "turn"]
    found = (met(rows, "part", parts, "turn", turns).groupBy(*keys)
             .cogroup(met(asked, "turn", turns, "part", parts).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
