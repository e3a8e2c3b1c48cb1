"""Distances between students' merchant visit-count vectors.

* :func:`all_pair_distances` -- every pair a < b of a bounded set of sparse
  vectors (the quota sample, at most 525 students).  Tiles of students meet
  pairwise, each unordered pair of tiles once, in a cogrouped
  ``applyInPandas`` task that computes the distance matrix with numpy.
* :func:`nearest_neighbours` -- the exact k nearest students of every
  student.  Students are ordered by norm and tiled; a first pass over
  neighbouring tiles bounds each student's k-th distance, and the exact pass
  pairs only tiles whose norm ranges can hold a neighbour
  (``|a - b| >= | |a| - |b| |``).  Pairs are never materialised as rows, a
  task holds two tiles at most, and the per-student merge sees at most k
  rows per tile pair.
* :func:`approximate_neighbours` -- each tile first meets only its neighbours
  in a few one-dimensional orderings; students that share a neighbour are then
  compared, many in one group, until the lists settle.  Groups compare in a
  fixed number of columns and measure only the nearest in full.

Vectors enter in sparse form, ``(account_id, idx, visits)``; the exact searches
densify only the slots their two tiles use.  Squared distances are exact integers:
dot products run through float64 BLAS only when every squared norm is below
2**52 (which makes every partial sum exact), else through int64.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuscard.operators.ordering import with_position
from campuscard.session import shared_dir, ship_package

NEIGHBOUR_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("neighbour_id", T.StringType()),
    T.StructField("dist_sq", T.LongType()),
])


def sparse_vectors(long_counts: DataFrame) -> DataFrame:
    """(account_id, idx, visits) rows as one row per account with parallel arrays."""
    return _with_norm(long_counts
                      .groupBy("account_id")
                      .agg(F.sort_array(F.collect_list(F.struct(F.col("idx").cast("int").alias("i"),
                                                                F.col("visits").cast("bigint").alias("v"))))
                           .alias("entries")))


def sparse_from_counts(visits: DataFrame, index: DataFrame) -> DataFrame:
    """Sparse vectors over ``index`` (merchant_id, idx) for every account in ``visits``.

    Visits to merchants outside the index are dropped; an account left with
    none keeps an empty (all-zero) vector.
    """
    entry = F.when(F.col("idx").isNotNull(),
                   F.struct(F.col("idx").cast("int").alias("i"), F.col("visits").cast("bigint").alias("v")))
    return _with_norm(visits.join(index, "merchant_id", "left")
                      .groupBy("account_id")
                      .agg(F.sort_array(F.collect_list(entry)).alias("entries")))


def _with_norm(entries: DataFrame) -> DataFrame:
    return entries.select("account_id",
                          F.col("entries.i").alias("slots"),
                          F.col("entries.v").alias("counts"),
                          F.aggregate(F.col("entries.v"), F.lit(0).cast("bigint"),
                                      lambda acc, v: acc + v * v).alias("norm_sq"))


def _joined(arrays: pd.Series) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *arrays], dtype=np.int64, casting="unsafe")


def _dense(slots: pd.Series, counts: pd.Series, used: np.ndarray) -> np.ndarray:
    """One row per vector, one column per slot of ``used`` (sorted)."""
    out = np.zeros((len(slots), max(len(used), 1)), dtype=np.int64)
    out[np.repeat(np.arange(len(slots)), [len(s) for s in slots]), np.searchsorted(used, _joined(slots))] = _joined(counts)
    return out


def _tile_kernel(k: int):
    def kernel(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or refs.empty:
            return pd.DataFrame({"account_id": pd.Series([], dtype=object),
                                 "neighbour_id": pd.Series([], dtype=object),
                                 "dist_sq": pd.Series([], dtype=np.int64)})
        refs = (refs.rename(columns=lambda c: c[2:] if c.startswith("r_") and c != "r_tile" else c)
                .sort_values("account_id", kind="stable").reset_index(drop=True))
        dist = _squared_distances(queries, refs)
        ref_ids = refs["account_id"].to_numpy(dtype=object)
        q_ids = queries["account_id"].to_numpy(dtype=object)
        self_pair = q_ids[:, None] == ref_ids[None, :]
        big = np.iinfo(np.int64).max
        dist = np.where(self_pair, big, dist)
        keep = min(k, len(ref_ids))
        # Columns are in id order, so a stable sort orders ties by neighbour id.
        order = np.argsort(dist, axis=1, kind="stable")[:, :keep]
        picked = np.take_along_axis(dist, order, axis=1)
        valid = picked != big
        owners = np.repeat(q_ids, keep).reshape(len(q_ids), keep)[valid]
        nbrs = ref_ids[order][valid]
        dists = picked[valid]
        return pd.DataFrame({"account_id": owners, "neighbour_id": nbrs, "dist_sq": dists.astype(np.int64)})
    return kernel


PAIR_SCHEMA = T.StructType([
    T.StructField("account_a", T.StringType()),
    T.StructField("account_b", T.StringType()),
    T.StructField("dist_sq", T.LongType()),
])


def _squared_distances(queries: pd.DataFrame, refs: pd.DataFrame) -> np.ndarray:
    used = np.unique(_joined(pd.concat([queries["slots"], refs["slots"]])))
    q = _dense(queries["slots"], queries["counts"], used)
    r = _dense(refs["slots"], refs["counts"], used)
    qn = queries["norm_sq"].to_numpy(dtype=np.int64)
    rn = refs["norm_sq"].to_numpy(dtype=np.int64)
    if max(qn.max(initial=0), rn.max(initial=0)) < 2 ** 52:
        dot = (q.astype(np.float64) @ r.T.astype(np.float64)).astype(np.int64)
    else:
        dot = q @ r.T
    return qn[:, None] + rn[None, :] - 2 * dot


def _pair_kernel(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
    """All pairs between two tiles (or within one tile), each pair once as a < b."""
    if queries.empty or refs.empty:
        return pd.DataFrame({"account_a": pd.Series([], dtype=object), "account_b": pd.Series([], dtype=object),
                             "dist_sq": pd.Series([], dtype=np.int64)})
    refs = refs.rename(columns=lambda c: c[2:] if c.startswith("r_") and c != "r_tile" else c)
    dist = _squared_distances(queries, refs)
    a = queries["account_id"].to_numpy(dtype=object)
    b = refs["account_id"].to_numpy(dtype=object)
    if queries["q_tile"].iloc[0] == queries["r_tile"].iloc[0]:
        rows, cols = np.nonzero(a[:, None] < b[None, :])
    else:
        rows, cols = np.nonzero(np.ones((len(a), len(b)), dtype=bool))
    x, y = a[rows], b[cols]
    first = x < y
    return pd.DataFrame({"account_a": np.where(first, x, y), "account_b": np.where(first, y, x),
                         "dist_sq": dist[rows, cols].astype(np.int64)})


def all_pair_distances(vectors: DataFrame, tile_rows: int = 128) -> DataFrame:
    """Distance of every pair a < b of sparse vectors (account_id, slots, counts, norm_sq).

    Meant for vector sets with a known bound, such as the quota sample: m
    vectors give m(m-1)/2 rows.  Tiles of ``tile_rows`` meet pairwise (each
    unordered pair of tiles once, plus each tile with itself) in a cogrouped
    pandas task that densifies only the slots the two tiles use.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    stored = vectors.checkpoint(eager=True)
    tiles = max(1, math.ceil(stored.count() / tile_rows))
    tiled = stored.withColumn("tile", F.pmod(F.xxhash64("account_id"), F.lit(tiles)).cast("int"))
    every = F.sequence(F.lit(0), F.lit(tiles - 1))
    # Each unordered pair of tiles meets once: the query side takes partners at
    # or after its tile, the reference side partners at or before its own.
    queries = (tiled.select("*", F.explode(every).alias("partner")).where(F.col("tile") <= F.col("partner"))
               .select("account_id", "slots", "counts", "norm_sq",
                       F.col("tile").alias("q_tile"), F.col("partner").alias("r_tile")))
    # The reference side carries its own column names: both sides come from the
    # same frame, and distinct names keep the cogroup's two inputs apart.
    refs = (tiled.select("*", F.explode(every).alias("partner")).where(F.col("partner") <= F.col("tile"))
            .select(F.col("account_id").alias("r_account_id"), F.col("slots").alias("r_slots"),
                    F.col("counts").alias("r_counts"), F.col("norm_sq").alias("r_norm_sq"),
                    F.col("partner").alias("q_tile"), F.col("tile").alias("r_tile")))
    ship_package(spark)
    pairs = (queries.groupBy("q_tile", "r_tile")
             .cogroup(refs.groupBy("q_tile", "r_tile"))
             .applyInPandas(_pair_kernel, PAIR_SCHEMA))
    return pairs.select("account_a", "account_b", "dist_sq",
                        F.sqrt(F.col("dist_sq").cast("double")).alias("distance"))


def _best_k(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("account_id").orderBy(F.col("dist_sq").asc(), F.col("neighbour_id").asc())
    return (candidates.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("account_id", F.col("rank").cast("int").alias("rank"), "neighbour_id", "dist_sq"))


def _tiled_neighbours(tiled: DataFrame, pairs_of, k: int) -> DataFrame:
    """Run the tile kernel over the tile pairs produced by ``pairs_of(tile)``.

    ``tiled`` has (account_id, slots, counts, norm_sq, tile).  ``pairs_of``
    maps the tile column to an array of partner tiles.
    """
    queries = tiled.select("*", F.explode(pairs_of(F.col("tile"))).alias("partner"))
    queries = queries.select("account_id", "slots", "counts", "norm_sq",
                             F.col("tile").alias("q_tile"), F.col("partner").alias("r_tile"))
    # The reference side carries its own column names: both sides come from the
    # same frame, and distinct names keep the cogroup's two inputs apart.
    refs = tiled.select("*", F.explode(pairs_of(F.col("tile"))).alias("partner"))
    refs = refs.select(F.col("account_id").alias("r_account_id"), F.col("slots").alias("r_slots"),
                       F.col("counts").alias("r_counts"), F.col("norm_sq").alias("r_norm_sq"),
                       F.col("partner").alias("q_tile"), F.col("tile").alias("r_tile"))
    ship_package(tiled.sparkSession)
    candidates = (queries.groupBy("q_tile", "r_tile")
                  .cogroup(refs.groupBy("q_tile", "r_tile"))
                  .applyInPandas(_tile_kernel(k), NEIGHBOUR_SCHEMA))
    return _best_k(candidates, k)


def _tiled_over_pairs(tiled: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Run the tile kernel over an explicit list of (q_tile, r_tile) pairs."""
    queries = (tiled.join(pairs.withColumnRenamed("q_tile", "tile"), "tile")
               .select("account_id", "slots", "counts", "norm_sq",
                       F.col("tile").alias("q_tile"), "r_tile"))
    refs = (tiled.join(pairs.withColumnRenamed("r_tile", "tile"), "tile")
            .select(F.col("account_id").alias("r_account_id"), F.col("slots").alias("r_slots"),
                    F.col("counts").alias("r_counts"), F.col("norm_sq").alias("r_norm_sq"),
                    "q_tile", F.col("tile").alias("r_tile")))
    ship_package(tiled.sparkSession)
    candidates = (queries.groupBy("q_tile", "r_tile")
                  .cogroup(refs.groupBy("q_tile", "r_tile"))
                  .applyInPandas(_tile_kernel(k), NEIGHBOUR_SCHEMA))
    return _best_k(candidates, k)


def nearest_neighbours(long_counts: DataFrame, k: int = 10, tile_rows: int = 2048) -> DataFrame:
    """Exact k nearest other students by squared distance, ties by neighbour id.

    ``long_counts`` holds (account_id, idx, visits).  Returns (account_id,
    rank, neighbour_id, dist_sq) with min(k, students - 1) rows per student.

    Students are ordered by vector norm and cut into tiles.  A first pass
    compares each tile with its neighbours in that order, which gives every
    student a k-th distance ``r`` it can only improve on.  Since
    ``|a - b|^2 >= (|a| - |b|)^2``, a true neighbour of ``a`` has a norm within
    ``sqrt(r)`` of ``|a|``; the second pass therefore compares each tile only
    with the tiles whose norm range reaches its students' bounds.  The result
    is exact; the pruning decides only how much of the all-pairs work is done.
    """
    spark = long_counts.sparkSession
    shared_dir(spark)
    vectors = sparse_vectors(long_counts).checkpoint(eager=True)
    n = vectors.count()
    ranked = with_position(vectors, [F.col("norm_sq").asc(), F.col("account_id").asc()], "pos", start=0)
    tiled = (ranked.withColumn("tile", F.floor(F.col("pos") / F.lit(tile_rows)).cast("int")).drop("pos")
             .checkpoint(eager=True))
    tiles = max(1, math.ceil(n / tile_rows))
    near = _tiled_neighbours(tiled, lambda t: F.sequence(F.greatest(t - 1, F.lit(0)), t + 1), k)
    if tiles <= 2:
        return near  # both tiles met
    wanted = min(k, n - 1)
    bounds = (near.groupBy("account_id")
              .agg(F.max("dist_sq").alias("r"), F.count(F.lit(1)).alias("found"))
              .join(tiled.select("account_id", "tile", "norm_sq"), "account_id", "right")
              .withColumn("norm", F.sqrt(F.col("norm_sq").cast("double")))
              .withColumn("reach", F.when(F.col("found") >= wanted, F.sqrt(F.col("r").cast("double"))))
              .groupBy("tile")
              .agg(F.min("norm").alias("lo_norm"), F.max("norm").alias("hi_norm"),
                   F.min(F.col("norm") - F.col("reach")).alias("lo_reach"),
                   F.max(F.col("norm") + F.col("reach")).alias("hi_reach"),
                   F.count(F.when(F.col("reach").isNull(), F.lit(1))).alias("unbounded"))
              .orderBy("tile").collect())
    # One row per tile.  Tiles are in norm order, so the partners of each are one
    # run of tiles: the driver finds its ends, the executors list its members.
    lo_norms = [b["lo_norm"] for b in bounds]
    hi_norms = [b["hi_norm"] for b in bounds]
    runs = []
    for b in bounds:
        first, after = 0, len(bounds)
        if not b["unbounded"]:
            slack = 1e-9 * (1.0 + abs(b["hi_reach"]))
            first = bisect.bisect_left(hi_norms, b["lo_reach"] - slack)
            after = bisect.bisect_right(lo_norms, b["hi_reach"] + slack)
        runs.append((int(b["tile"]), first, after - 1))
    pair_frame = (spark.createDataFrame(runs, "q_tile int, first int, last int")
                  .select("q_tile", F.explode(F.sequence("first", "last")).alias("r_tile")))
    return _tiled_over_pairs(tiled, pair_frame, k)


def _projection(j: int) -> F.Column:
    """A pseudo-random projection of a sparse vector: sum of counts times a weight
    in [-1, 1] hashed from (slot, j).  j = 0 is the vector's squared norm."""
    if j == 0:
        return F.col("norm_sq").cast("double")
    return F.aggregate(
        F.arrays_zip("slots", "counts"), F.lit(0.0),
        lambda acc, e: acc + e["counts"] * ((F.pmod(F.xxhash64(e["slots"], F.lit(j)), F.lit(2001)) - 1000) / 1000.0))


# Columns in which a group of students is first compared.
_COLUMNS = 1024


def _columns(used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A column and a sign for every slot: its own column while there are enough, else hashed ones.

    Sums over hashed columns keep squared distances to a few percent, however
    many merchants there are.
    """
    if len(used) <= _COLUMNS:
        return np.arange(len(used)), np.ones(len(used), dtype=np.int64)
    mixed = (used.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64)
    return mixed % _COLUMNS, 1 - 2 * (mixed // _COLUMNS % 2)


def _group_kernel(k: int, slice_rows: int = 512):
    """The k nearest of every student within a group (student, slots, counts, norm_sq).

    Students are compared in a bounded number of columns.  Where those are
    hashed, the 4k that look nearest are compared again in all their slots, so
    the distances returned are exact.
    """
    def kernel(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("student", ignore_index=True)
        n = len(group)
        ends = np.cumsum(group["slots"].map(len))
        codes, used = pd.factorize(_joined(group["slots"]))
        counts = _joined(group["counts"])
        norms = group["norm_sq"].to_numpy(dtype=np.int64)
        columns, signs = _columns(used)
        exact = len(used) <= _COLUMNS and 4 * n * int(norms.max()) < 2 ** 52
        vectors = list(zip(np.split(codes, ends[:-1]), np.split(counts, ends[:-1])))
        folded = np.stack([np.bincount(columns[c], weights=signs[c] * v, minlength=min(len(used), _COLUMNS))
                           for c, v in vectors])
        if not exact:  # half the bytes are enough once what all have in common is taken off
            folded = (folded - folded.mean(axis=0)).astype(np.float32)
        lengths = (folded * folded).sum(axis=1)
        keep = min(k if exact else 4 * k, n - 1)
        # Exact squared distances are whole numbers: a fraction orders ties by student.
        fraction = (np.arange(n) / n).astype(folded.dtype)
        visits = np.zeros(len(used), dtype=np.int64)
        found = []
        for first in range(0, n if keep else 0, slice_rows):
            rows = np.arange(first, min(first + slice_rows, n))
            looks = folded[rows] @ folded.T
            looks *= -2
            looks += lengths[rows, None]
            looks += lengths
            looks += fraction
            looks[rows - first, rows] = np.inf
            near = np.sort(np.argpartition(looks, keep - 1, axis=1)[:, :keep], axis=1)
            if exact:
                dist = np.floor(np.take_along_axis(looks, near, axis=1)).astype(np.int64)
            else:
                dots = np.empty(near.shape, dtype=np.int64)
                for i, others in enumerate(near):
                    mine, amounts = vectors[first + i]
                    visits[mine] = amounts
                    slots, amounts = zip(*[vectors[j] for j in others])
                    shared = visits.take(np.concatenate(slots)) * np.concatenate(amounts)
                    dots[i] = np.add.reduceat(shared, np.cumsum([0] + [len(c) for c in slots[:-1]]))
                    visits[mine] = 0
                dist = norms[rows, None] + norms[near] - 2 * dots
            order = np.argsort(dist, axis=1, kind="stable")[:, :k]
            found.append((np.repeat(rows, order.shape[1]), np.take_along_axis(near, order, axis=1).ravel(),
                          np.take_along_axis(dist, order, axis=1).ravel()))
        owners, others, dists = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 3
        numbers = group["student"].to_numpy(dtype=np.int64)
        return pd.DataFrame({"student": numbers[owners], "neighbour": numbers[others], "dist_sq": dists})
    return kernel


def _nearest_met(members: DataFrame, vectors: DataFrame, k: int, known: DataFrame | None = None) -> DataFrame:
    """The k nearest among the students each one meets in its groups, and among those ``known``.

    ``members`` holds (ordering, part, student), one row per student and group.
    """
    met = (members.join(vectors.select("student", "slots", "counts", "norm_sq"), "student")
           .groupBy("ordering", "part")
           .applyInPandas(_group_kernel(k), "student long, neighbour long, dist_sq long"))
    nearest = Window.partitionBy("student").orderBy("dist_sq", "neighbour")
    return ((met if known is None else met.unionByName(known)).distinct()
            .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k).drop("n")
            .checkpoint(eager=True))


def _around(best: DataFrame, homes: DataFrame, k: int) -> DataFrame:
    """Groups of students that may be near each other because they share neighbours.

    A group holds the students of one part, their listed neighbours and, for
    each of them, the ``k`` nearest of those that list it, so a student whom
    many list costs no more than others.
    """
    listing = Window.partitionBy("neighbour").orderBy("dist_sq", "student")
    back = best.withColumn("n", F.row_number().over(listing)).where(F.col("n") <= k)
    links = (best.select("student", F.col("neighbour").alias("other"))
             .unionByName(back.select(F.col("neighbour").alias("student"), F.col("student").alias("other"))))
    return (links.join(homes, "student").select("part", F.col("other").alias("student"))
            .unionByName(homes.select("part", "student")).distinct()
            .withColumn("ordering", F.lit(0)))


def approximate_neighbours(long_counts: DataFrame, k: int = 10, tile_rows: int = 2048,
                           reach: int = 1, orderings: int = 4) -> DataFrame:
    """Approximate k nearest students: first guesses from orderings, improved through neighbours.

    Students are ordered by their squared norm and by ``orderings - 1``
    pseudo-random projections; in each ordering they are cut into tiles of
    ``tile_rows`` and every tile meets its ``reach`` neighbours on both sides.
    The more tiles there are, the more true neighbours lie outside these
    windows.  Neighbours of a student are mostly near each other, so students
    that share a neighbour are compared next, an eighth of a tile with all its
    neighbours at a time, over and over until a round changes at most one
    listed neighbour in a thousand.  Returns (account_id, neighbour_id,
    dist_sq) with exact distances.
    """
    spark = long_counts.sparkSession
    shared_dir(spark)
    ship_package(spark)
    # Numbers in the order of the ids stand for them until the end.
    vectors = with_position(sparse_vectors(long_counts).checkpoint(eager=True), ["account_id"], "student", start=0)
    keys = [f"_key{j}" for j in range(max(1, orderings))]
    students = (vectors.select("student", "account_id", *[_projection(j).alias(key) for j, key in enumerate(keys)])
                .checkpoint(eager=True))
    tiles = max(1, math.ceil(students.count() / tile_rows))
    last = max(0, tiles - 1 - reach)  # the last window of reach + 1 tiles
    members = homes = None
    for j, key in enumerate(keys if last else keys[:1]):
        ranked = with_position(students.select("student", key), [key, "student"], "pos", start=0)
        tile = F.floor(F.col("pos") / F.lit(tile_rows))
        windows = ranked.select("student", F.lit(j).alias("ordering"), F.explode(F.sequence(
            F.greatest(tile - reach, F.lit(0)), F.least(tile, F.lit(last)))).alias("part"))
        members = windows if members is None else members.unionByName(windows)
        if homes is None:
            homes = ranked.select("student", F.floor(F.col("pos") / F.lit(max(1, tile_rows // 8))).alias("part"))
    best = _nearest_met(members, vectors, k)
    while last:  # else all have met
        better = _nearest_met(_around(best, homes, k), vectors, k, known=best)
        changed = better.exceptAll(best).count()
        best = better
        if changed * 1000 <= best.count():
            break
    names = students.select("student", "account_id")
    return (best.join(names, "student")
            .join(names.select(F.col("student").alias("neighbour"), F.col("account_id").alias("neighbour_id")), "neighbour")
            .select("account_id", "neighbour_id", "dist_sq"))
