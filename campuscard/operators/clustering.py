"""Clustering students by visit-count vectors (Lloyd's k-means to a fixed point).

Vectors are kept sparse, one row per student with parallel ``slots`` and
``counts`` arrays, and checkpointed once.  Each round is one Spark job:

* ``mapInPandas`` assigns every student of an Arrow batch to its nearest
  centre with numpy (the k centres, k x merchants numbers, travel with the
  function); ties go to the smaller cluster number;
* the assigned vectors are exploded and summed per (cluster, slot) as exact
  integers, together with the cluster sizes -- a grouped aggregate that
  combines map-side, so only k x merchants partial sums per task shuffle.

Centres are those integer sums divided by the sizes.  The loop stops when a
round reproduces exactly the sums and sizes of the centres it started from:
then every centre is the mean of its members and every member is at a
nearest centre, which is the fixed point Lloyd's algorithm always reaches.
A cluster left empty is re-seeded with the student farthest from its centre,
so no cluster stays empty while at least k distinct vectors exist.  Only the
k x merchants sums and a few counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuscard.operators.similarity import sparse_vectors
from campuscard.session import shared_dir, ship_package

#: Visit counts that a task compares with the centres at once, about.
ENTRIES_AT_ONCE = 500_000

ASSIGNED_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("dist_sq", T.DoubleType()),
    T.StructField("slots", T.ArrayType(T.IntegerType())),
    T.StructField("counts", T.ArrayType(T.LongType())),
])


def _assigner(centres: np.ndarray):
    """A mapInPandas function assigning sparse vectors to the nearest of ``centres``."""
    centre_norms = (centres * centres).sum(axis=1)

    def assign_some(pdf: pd.DataFrame) -> pd.DataFrame:
        n = len(pdf)
        # Only the slots that a student uses enter the products.
        sizes = pdf["slots"].map(len).to_numpy()
        rows = np.repeat(np.arange(n), sizes)
        slots = np.concatenate([np.asarray(s, dtype=np.int64) for s in pdf["slots"]] or [np.zeros(0, np.int64)])
        counts = np.concatenate([np.asarray(c, dtype=np.float64) for c in pdf["counts"]] or [np.zeros(0)])
        norms = np.bincount(rows, counts * counts, minlength=n)
        products = np.stack([np.bincount(rows, counts * centre[slots], minlength=n) for centre in centres], axis=1)
        dist = norms[:, None] - 2.0 * products + centre_norms[None, :]
        # Distances that differ by rounding alone are ties, which go to the smaller cluster.
        slack = 1e-12 * (norms + centre_norms.max() + 1.0)
        best = np.argmax(dist <= (dist.min(axis=1) + slack)[:, None], axis=1)
        return pd.DataFrame({
            "account_id": pdf["account_id"],
            "cluster": best.astype(np.int32),
            "dist_sq": np.maximum(dist[np.arange(n), best], 0.0),
            "slots": pdf["slots"],
            "counts": pdf["counts"],
        })

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            # Some students at a time: a batch may hold millions of counts.
            part = pdf["slots"].map(len).cumsum() // ENTRIES_AT_ONCE
            for _, some in pdf.groupby(part.to_numpy()):
                yield assign_some(some)
    return assign


def _round_stats(assigned: DataFrame) -> tuple[dict[int, int], dict[tuple[int, int], int]]:
    """Cluster sizes and exact per-(cluster, slot) sums of an assignment, in one job."""
    entries = assigned.select("cluster", F.explode(F.arrays_zip("slots", "counts")).alias("e"))
    sums = entries.groupBy("cluster", F.col("e.slots").alias("slot")).agg(F.sum("e.counts").alias("total"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("total")).withColumn("slot", F.lit(-1))
    sizes_out: dict[int, int] = {}
    sums_out: dict[tuple[int, int], int] = {}
    for row in sums.unionByName(sizes).collect():
        if row["slot"] == -1:
            sizes_out[int(row["cluster"])] = int(row["total"])
        else:
            sums_out[(int(row["cluster"]), int(row["slot"]))] = int(row["total"])
    return sizes_out, sums_out


def _centres_from(sizes: dict[int, int], sums: dict[tuple[int, int], int], previous: np.ndarray) -> np.ndarray:
    centres = previous.copy()
    for c in range(previous.shape[0]):
        if sizes.get(c, 0):
            centres[c, :] = 0.0
    for (c, slot), total in sums.items():
        centres[c, slot] = total / sizes[c]
    return centres


def _seed(vectors: DataFrame, k: int, width: int) -> np.ndarray:
    """k-means++ seeding, made deterministic.

    The first centre is the student with the smallest id hash; each next one
    is drawn with probability proportional to its squared distance from the
    centres chosen so far, using a hash of the student id as the random
    number (the largest ``log(u) / d`` wins, a weighted draw).  Only students
    at a positive distance qualify, so the centres are distinct vectors; fewer
    than k come back when fewer distinct vectors exist.
    """
    def dense(row) -> np.ndarray:
        out = np.zeros(width, dtype=np.float64)
        out[list(row["slots"])] = list(row["counts"])
        return out

    first = vectors.orderBy(F.xxhash64("account_id"), "account_id").limit(1).collect()
    if not first:
        return np.zeros((0, width))
    centres = [dense(first[0])]
    for j in range(1, k):
        scored = vectors.mapInPandas(_assigner(np.stack(centres)), ASSIGNED_SCHEMA)
        uniform = (F.pmod(F.xxhash64("account_id", F.lit(j)), F.lit(1 << 31)) + 1) / F.lit(float((1 << 31) + 1))
        pick = (scored.where(F.col("dist_sq") > 0)
                .withColumn("_key", F.log(uniform) / F.col("dist_sq"))
                .orderBy(F.col("_key").desc(), "account_id")
                .limit(1).collect())
        if not pick:
            break
        centres.append(dense(pick[0]))
    return np.stack(centres)


def kmeans_fixed_point(long_counts: DataFrame, k: int = 6, max_rounds: int = 500) -> DataFrame:
    """Assign every student to one of ``k`` clusters at a k-means fixed point.

    ``long_counts`` holds (account_id, idx, visits) with visits > 0 and idx
    in 0..n-1.  Returns (account_id, cluster, dist_sq), dist_sq being the
    squared distance to the student's cluster centre.
    """
    spark = long_counts.sparkSession
    shared_dir(spark)
    ship_package(spark)
    vectors = (sparse_vectors(long_counts).select("account_id", "slots", "counts")
               .checkpoint(eager=True))
    width_row = vectors.agg(F.max(F.array_max("slots")).alias("m")).collect()[0]
    width = 0 if width_row["m"] is None else int(width_row["m"]) + 1
    centres = _seed(vectors, k, max(width, 1))
    n_distinct = centres.shape[0]
    if n_distinct == 0:
        return spark.createDataFrame([], "account_id string, cluster int, dist_sq double")

    def assign(current: np.ndarray) -> DataFrame:
        return vectors.mapInPandas(_assigner(current), ASSIGNED_SCHEMA)

    for _ in range(max_rounds):
        assigned = assign(centres)
        sizes, sums = _round_stats(assigned)
        empty = [c for c in range(centres.shape[0]) if sizes.get(c, 0) == 0]
        if empty and n_distinct >= k:
            far = (assigned.where(F.col("dist_sq") > 0)
                   .orderBy(F.col("dist_sq").desc(), "account_id")
                   .limit(len(empty)).collect())
            if far:
                for c, row in zip(empty, far):
                    centres[c, :] = 0.0
                    centres[c, list(row["slots"])] = list(row["counts"])
                continue
        updated = _centres_from(sizes, sums, centres)
        if np.array_equal(updated, centres):
            return assigned.select("account_id", "cluster", "dist_sq")
        centres = updated
    raise RuntimeError(f"k-means reached no fixed point in {max_rounds} rounds")
