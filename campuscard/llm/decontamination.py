"""Find benchmark passages in training texts, and remove them or the texts that hold them.

The benchmark becomes a set of hashed windows of consecutive words, which every
task gets as a broadcast.  Texts are scanned where they lie: each window whose
hash is in the set is compared word by word with the benchmark's own window, so
nothing is removed because of a collision.  No text is shuffled.

A benchmark of more than ``most`` windows is broadcast in parts, one after the
other, and the texts are scanned once for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuscard.llm.hashing import WordHasher, in_slices, windows
from campuscard.llm.texts import discard, saved
from campuscard.session import ship_package

#: Digits, letters and everything beyond ASCII stay, in lower case; other signs part words.
_PLAIN = np.full(256, 0x20, dtype=np.uint8)
_PLAIN[0x30:0x3A] = np.arange(0x30, 0x3A)
_PLAIN[0x61:0x7B] = _PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)
_PLAIN[0x80:] = np.arange(0x80, 0x100)

FOUND = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
         T.StructField("hits", T.ArrayType(T.LongType())), T.StructField("items", T.ArrayType(T.StringType()))]
_NAMES = [field.name for field in FOUND]


def plain(texts: pa.Array) -> pa.Array:
    """The texts in lower case with blanks for all signs that part words; every byte keeps its place."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [
        None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_PLAIN[held])])


class Words:
    """The words of a batch of texts: their places, hashes, and the text each belongs to.

    Text ``i`` begins at byte ``at[i]`` and has the words ``first[i]`` to ``first[i + 1] - 1``.
    """

    def __init__(self, texts: pa.Array, hasher: WordHasher):
        texts = plain(texts)
        self.at = np.frombuffer(texts.buffers()[1], dtype=np.int64)
        self.data, self.starts, self.ends, self.hashes, self.first = hasher.words(texts)

    def joined(self, start: int, width: int) -> bytes:
        at = range(start, start + width)
        return b" ".join(self.data[self.starts[i]:self.ends[i]].tobytes() for i in at)

    def within_texts(self, at: np.ndarray, width: int) -> np.ndarray:
        """Those of the windows starting ``at`` that end in the same text."""
        return at[at + width <= self.first[np.searchsorted(self.first, at, side="right")]]


@dataclass
class WindowSet:
    """Benchmark windows: per width the sorted hashes, and for each window its words and items."""

    hashes: dict[int, np.ndarray]
    items: dict[bytes, list[str]]

    def found(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """``start, width, items`` of every benchmark window in these words."""
        for width, known in self.hashes.items():
            grams = windows(words.hashes, width)
            near = known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams
            for start in words.within_texts(np.flatnonzero(near), width).tolist():
                items = self.items.get(words.joined(start, width))
                if items is not None:
                    yield start, width, items


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``hash, width, words, items``: every distinct window; an item of fewer words is one window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in in_slices(batches):
            words, rows = Words(batch.column("text"), hasher), []
            for item, low, high in zip(batch.column("item").to_pylist(), words.first[:-1], words.first[1:]):
                size = int(min(width, high - low))
                if size:
                    grams = windows(words.hashes[low:high], size).view(np.int64)
                    rows += [(gram, size, words.joined(low + i, size), item) for i, gram in enumerate(grams.tolist())]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("hash", "width", "words", "item"), row)) for row in rows],
                pa.schema([("hash", pa.int64()), ("width", pa.int32()), ("words", pa.binary()), ("item", pa.string())]))

    return (benchmark.mapInArrow(cut, "hash long, width int, words binary, item string")
            .groupBy("hash", "width", "words").agg(F.collect_set(F.coalesce("item", F.lit(""))).alias("items")))


def _scan(rows: DataFrame, known: DataFrame, keep_text: bool) -> DataFrame:
    """``rows`` with the windows of ``known`` added to what was found in them before."""
    table = known.toArrow()
    hashes, widths = table["hash"].to_numpy().view(np.uint64), table["width"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(WindowSet(
        {int(w): np.unique(hashes[widths == w]) for w in np.unique(widths)},
        dict(zip(table["words"].to_pylist(), table["items"].to_pylist()))))
    kept = [f for f in rows.schema.fields if f.name not in _NAMES and (keep_text or f.name != "text")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in in_slices(batches):
            words = Words(batch.column("text"), hasher)
            change = np.zeros(len(words.starts) + 1, dtype=np.int64)
            items = [set(before) for before in batch.column("items").to_pylist()]
            for text, before in enumerate(batch.column("hits").to_pylist()):
                if before:
                    places = np.searchsorted(words.starts, np.array(before) + words.at[text])
                    change[places[::2]] += 1
                    change[places[1::2]] -= 1
            for start, width, found in shared.value.found(words):
                change[start] += 1
                change[start + width] -= 1
                items[np.searchsorted(words.first, start, side="right") - 1].update(found)
            hit = np.cumsum(change)[:-1] > 0
            counts, hits = [], []
            for text, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                own = hit[low:high]
                counts.append(int(own.sum()))
                edges = np.diff(own.astype(np.int8), prepend=0, append=0)
                runs = np.stack([words.starts[low:high][edges[:-1] == 1], words.ends[low:high][edges[1:] == -1]], 1)
                hits.append((runs.ravel() - words.at[text]).tolist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(np.diff(words.first).astype(np.int64)),
                 pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())),
                 pa.array([sorted(i) for i in items], pa.list_(pa.string()))], names=[*(f.name for f in kept), *_NAMES])

    return rows.mapInArrow(scan, T.StructType([*kept, *FOUND]))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", most: int = 500_000) -> DataFrame:
    """``docs`` with what they share with the benchmark, in place of the text column.

    Words are runs of letters, digits and characters beyond ASCII; case does
    not count.  A word is hit if it lies in a window of ``width`` words that an
    item of the benchmark holds too; an item of fewer words counts as one
    window.  Adds ``n_words``, ``n_hit`` (words hit), ``hits`` (first and last
    byte, end exclusive, of each run of hit words, one after the other) and
    ``items`` (ids of the items found, as sorted strings; a null id is '').
    Columns of these names are replaced.  Null and empty texts have no words.
    Repeated rows are judged alike.  An empty benchmark hits nothing.
    """
    ship_package(docs.sparkSession)
    known = saved(_benchmark_windows(benchmark.select(F.col(item_col).cast("string").alias("item"),
                                                      F.col(item_text_col).alias("text")), width), "benchmark-windows")
    parts = -(-known.count() // most) or 1
    rows = docs.select(*[F.col(c) for c in docs.columns if c not in (text_col, "text", *_NAMES)],
                       F.col(text_col).alias("text"), F.array().cast("array<long>").alias("hits"),
                       F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        before, last = rows, part == parts - 1
        rows = _scan(rows, known.where(F.pmod("hash", F.lit(parts)) == part), keep_text=not last)
        if not last:
            rows = saved(rows, "benchmark-hits")
            if part:
                discard(before)
    discard(known)
    return rows


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text_col: str = "text",
                  **options) -> DataFrame:
    """``docs`` without what they share with the benchmark, columns unchanged.

    ``remove`` is ``documents`` to drop every text with a hit, or ``passages``
    to cut the hit words out of it and keep the rest.  Other options are those
    of ``benchmark_hits``.
    """
    if remove not in ("documents", "passages"):
        raise ValueError(f"remove is 'documents' or 'passages', not {remove!r}")
    found = benchmark_hits(docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text")), benchmark, **options)
    if remove == "documents":
        return found.where("n_hit = 0").select("doc.*")
    whole = F.encode(F.col("doc").getField(text_col), "UTF-8")
    edges = F.concat(F.array(F.lit(0).cast("long")), "hits", F.array(F.octet_length(whole).cast("long")))
    pieces = F.transform(F.sequence(F.lit(0), (F.size("hits") / 2).cast("int")), lambda i: F.decode(F.substring(
        whole, F.get(edges, 2 * i).cast("int") + 1, (F.get(edges, 2 * i + 1) - F.get(edges, 2 * i)).cast("int")), "UTF-8"))
    text = F.when(F.col("n_hit") > 0, F.array_join(pieces, "")).otherwise(F.col("doc").getField(text_col))
    return found.withColumn("cut", text).select(
        *[F.col("cut").alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns])
