"""Near duplicates: all pairs of texts whose word n-grams have a high Jaccard similarity.

1. Each text becomes its set of distinct n-gram hashes.  Texts with the same
   set are one from here on.
2. Sets meet in tiles.  A tile key combines several min-hashes, and each set
   has enough keys that two sets at the threshold share none with a
   probability below one in a billion.  Tiles with the same members are
   merged.
3. Each set is first compared with the smallest one of its tiles, which ties
   large families of copies together with one comparison per text.
4. In tiles that still hold several components, every pair across components
   is checked: only sets in nearby size bands can match, and the bits set in
   one hashed bitmap but not in the other bound the overlap from above.  Pairs
   that pass are decided by intersecting the sorted sets themselves; what they
   join is not compared again.

Large tiles are cut into blocks that meet two at a time, so no task holds a
whole hot tile.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuscard.llm.components import components
from campuscard.llm.hashing import WordHasher, in_slices, mixed, windows
from campuscard.llm.texts import discard, saved
from campuscard.session import ship_package

ROWS_PER_KEY = 6
MISS = 1e-9
BLOCK = 512
_SEEDS = np.random.default_rng(1901).integers(0, 1 << 32, (2, 4096), dtype=np.uint32)


def key_count(similarity: float) -> int:
    """Tile keys per set so that a pair at this similarity shares one but for ``MISS``."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(MISS) / math.log(1 - similarity ** ROWS_PER_KEY))


def shingle_sets(texts: pa.Array, width: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, an empty one has none."""
    _, _, _, hashes, first = hasher.words(texts)
    grams = windows(hashes, width)
    for low, high in zip(first[:-1], first[1:]):
        if high - low >= width:
            yield np.unique(grams[low:high - width + 1])
        elif high > low:
            yield windows(hashes[low:high], int(high - low))
        else:
            yield np.zeros(0, dtype=np.uint64)


def tile_keys(grams: np.ndarray, count: int) -> np.ndarray:
    """``count`` keys of one set, each from ``ROWS_PER_KEY`` min-hashes."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    lanes = count * ROWS_PER_KEY
    lowest = np.empty(lanes, dtype=np.uint64)
    step = max(1, (1 << 16) // len(short))
    for lane in range(0, lanes, step):
        upto = min(lanes, lane + step)
        mask, factor = _SEEDS[0, lane:upto, None], _SEEDS[1, lane:upto, None] | np.uint32(1)
        lowest[lane:upto] = ((short ^ mask) * factor).min(axis=1)
    keys = np.arange(count, dtype=np.uint64)
    for row in lowest.reshape(count, ROWS_PER_KEY).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def bitmap(grams: np.ndarray) -> np.ndarray:
    """The set hashed to a power of two of bits, two to four for each n-gram, as bytes."""
    size = max(64, 1 << int(2 * len(grams) - 1).bit_length())
    bits = np.zeros(size, dtype=bool)
    bits[(grams & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little")


def _signed(docs: DataFrame, width: int, keys: int, lower: bool) -> DataFrame:
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("n_shingles", T.LongType()), T.StructField("print", T.BinaryType()),
                           T.StructField("keys", T.ArrayType(T.LongType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower)
        for batch in in_slices(batches):
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), tile_keys(s, keys))
                    if len(s) else (0, None, None) for s in shingle_sets(batch.column(1), width, hasher)]
            if rows:
                n, prints, tiles = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()), pa.array(prints, pa.binary()),
                     pa.array(tiles, pa.list_(pa.int64()))], names=schema.names)

    return docs.mapInArrow(sign, schema)


def _sets(docs: DataFrame, width: int, lower: bool) -> DataFrame:
    schema = T.StructType([T.StructField("set_id", docs.schema["set_id"].dataType),
                           T.StructField("grams", T.BinaryType())])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower)
        for batch in in_slices(batches):
            grams = [s.tobytes() for s in shingle_sets(batch.column(1), width, hasher)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())], names=schema.names)

    return docs.mapInArrow(collect, schema)


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity, by exact intersection."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < percent * len(b):
        return False
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar indeed."""
    @F.pandas_udf("boolean")
    def check(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                          for x, y in zip(one, other)], dtype=bool)

    one = sets.select(F.col("set_id").alias("a"), F.col("grams").alias("one"))
    other = sets.select(F.col("set_id").alias("b"), F.col("grams").alias("other"))
    return pairs.join(one.hint("merge"), "a").join(other.hint("merge"), "b").where(check("one", "other")).select("a", "b")


def tile_links(sets: list[np.ndarray], component: np.ndarray, block: np.ndarray,
               percent: int) -> Iterator[tuple[int, int]]:
    """Positions of similar sets from different components, one pair for each two that join.

    A bit set in one bitmap only stands for at least one n-gram that the other
    set lacks.  Bitmaps of the next larger size are folded to the smaller.
    Where two blocks meet, only pairs across them are compared.
    """
    n, group = np.array([len(s) for s in sets]), component.copy()
    maps = [bitmap(s) for s in sets]
    length, blocks = np.array([len(m) for m in maps]), len(np.unique(block))
    for size in np.unique(length):
        rows = np.flatnonzero((length == size) | (length == 2 * size))
        bits = np.stack([m if len(m) == size else m[:size] | m[size:] for m in (maps[r] for r in rows)]).view(np.uint64)
        for i in np.flatnonzero(length[rows] == size):
            at = rows[i]
            near = (group[rows] != group[at]) & ((length[rows] > size) | (rows > at))
            near &= 100 * np.minimum(n[rows], n[at]) >= percent * np.maximum(n[rows], n[at])
            if blocks > 1:
                near &= block[rows] != block[at]
            near = np.flatnonzero(near)
            lacks = np.bitwise_count(bits[i] & ~bits[near]).sum(axis=1, dtype=np.int64)
            extra = np.bitwise_count(bits[near] & ~bits[i]).sum(axis=1, dtype=np.int64)
            most = np.minimum(n[at] - lacks, n[rows[near]] - extra)
            for other in rows[near[100 * most >= percent * (n[at] + n[rows[near]] - most)]]:
                if group[other] != group[at] and alike(sets[at], sets[other], percent):
                    group[group == group[other]] = group[at]
                    yield at, other


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, lower: bool = True) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two texts are linked when their sets of ``width``-word n-grams overlap in
    at least ``percent`` of their union; ``component_id`` is the smallest id
    reachable by links, a text's own included.  ``lower`` ignores the case of
    A to Z.  A text with fewer words is one n-gram; null, empty and blank texts
    have none and are linked with nothing.  Ids are whole numbers; repeated
    rows are copies like any others.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = saved(_signed(texts, width, key_count(percent / 100), lower), "near-duplicates-signed")
    sets = saved(signed.where("n_shingles > 0").groupBy("print").agg(
        F.min("doc_id").alias("set_id"), F.first("keys").alias("keys")), "near-duplicates-sets")

    keys = sets.select("set_id", F.explode("keys").alias("key"))
    tiles = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("set_id").alias("center"),
                                    F.sum(F.shiftright(F.xxhash64("set_id"), 20)).alias("who")).where("members > 1")
    tiles = tiles.groupBy("members", "center", "who").agg(F.min("key").alias("key"))
    member = saved(keys.join(tiles.select("key", "members", "center"), "key"), "near-duplicates-members")

    involved = member.select("set_id").distinct().hint("shuffle_hash")
    grams = saved(_sets(texts.join(involved, texts["doc_id"] == involved["set_id"], "left_semi")
                        .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("set_id"), "text"), width, lower),
                  "near-duplicates-grams")
    first = member.groupBy("set_id").agg(F.min("center").alias("b")).where("set_id <> b").select(
        F.col("set_id").alias("a"), "b")
    links = saved(_verified(first, grams, percent), "near-duplicates-links")
    found = components(links)

    rest = saved(member.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")), "near-duplicates-rest")
    open_tiles = rest.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.max("set_id").alias("a")).where("low <> high")
    open_tiles = saved(open_tiles.select("key", "a"), "near-duplicates-open")
    pairs = (rest.where("members = 2 and set_id = center").join(open_tiles, "key")
             .select("a", F.col("center").alias("b")).distinct())
    met = (rest.where("members > 2").join(open_tiles.select("key"), "key").join(grams.hint("merge"), "set_id")
           .withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
           .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("key", "set_id", "component", "block", "grams", F.least("block", "other").alias("low"),
                   F.greatest("block", "other").alias("high")))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        ids = tile["set_id"].to_numpy()
        found = list(tile_links([np.frombuffer(g, np.uint64) for g in tile["grams"]], tile["component"].to_numpy(),
                                tile["block"].to_numpy(), percent))
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    across = met.groupBy("key", "low", "high").applyInPandas(compare, "a long, b long")
    more = saved(_verified(pairs, grams, percent).unionByName(across), "near-duplicates-links")
    if not more.isEmpty():
        found = components(links.unionByName(more))
    discard(member, grams, rest, open_tiles, links, more)

    classes = sets.select("print", "set_id").join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    return (signed.select("doc_id", "n_shingles", "print").join(classes, "print", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "set_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` without the rows that are linked with a smaller id, columns unchanged."""
    found = near_duplicates(docs, id_col, text_col, width, percent)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct().hint("shuffle_hash")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
    return rows.join(dropped, rows["id"] == dropped["doc_id"], "left_anti").select("doc.*")
