"""Remove passages that occur more than once anywhere in the collection.

Finding repeats by recompression: in rounds, runs of one symbol and pairs of
neighbouring symbols get a name that is a hash of what they replace.  Whether
two neighbours pair up depends on those two alone, so equal passages end up
with equal symbols everywhere but near their ends.  Each symbol keeps the range
of words that decided it.

1. A symbol whose name is unique in the collection proves that no window around
   its range occurs twice.  This clears nearly all text with one row for
   several words.
2. The windows that are left are verified by a hash of their own words.

Texts that are equal as a whole are looked at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.llm.hashing import WordHasher, in_slices, mixed, windows
from campuscard.llm.texts import discard, saved
from campuscard.session import ship_package

ROUNDS = 6
_STEP = np.uint64(0x9E3779B97F4A7C15)


def recompress(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``name, low, high`` of the symbols of a sequence; ``ends`` marks places that belong to no text.

    ``low`` to ``high`` is the range of places that decided the symbol.  A
    symbol next to the end of a text has that end in its range.
    """
    names, fixed = words, ends
    low = np.arange(len(words))
    high = low + 1
    first = np.ones(len(names), dtype=bool)
    first[1:] = (names[1:] != names[:-1]) | fixed[1:] | fixed[:-1]
    at = np.flatnonzero(first)
    after = np.append(at[1:], len(names))
    names = np.where(after - at > 1, mixed(names[at] * _STEP + (after - at).astype(np.uint64)), names[at])
    low, high, fixed = low[np.maximum(at - 1, 0)], high[np.minimum(after, len(high) - 1)], fixed[at]
    for turn in range(ROUNDS):
        left = (mixed(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        opens, closes = left & ~fixed, ~left & ~fixed
        pair = np.zeros(len(names), dtype=bool)
        pair[:-1] = opens[:-1] & closes[1:]
        second = np.zeros(len(names), dtype=bool)
        second[1:] = pair[:-1]
        before, behind = np.append(low[:1], low[:-1]), np.append(high[1:], high[-1:])
        low, high = np.where(closes & ~second, before, low), np.where(opens, behind, high)
        names = np.where(pair, mixed(names * _STEP + np.append(names[1:], names[-1:])), names)
        low, high, names, fixed = (x[~second] for x in (low, high, names, fixed))
    return names, low, high


class Parser:
    """Symbols and windows of a batch of texts."""

    def __init__(self, texts: pa.Array, hasher: WordHasher, width: int):
        _, _, _, self.hashes, self.first = hasher.words(texts)
        self.width, count = width, len(texts)
        text_of = np.repeat(np.arange(count), np.diff(self.first))
        sequence = np.zeros(len(self.hashes) + count + 1, dtype=np.uint64)
        sequence[np.arange(len(self.hashes)) + text_of + 1] = self.hashes
        self.start = self.first[:-1] + np.arange(count) + 1  # place of each text's first word
        ends = np.zeros(len(sequence), dtype=bool)
        ends[self.first + np.arange(count + 1)] = True
        names, low, high = recompress(sequence, ends)
        ended = np.cumsum(ends)
        good = (high - low <= width) & ~ends[low] & (ended[low] == ended[high - 1])
        self.names, self.low, self.high = names[good], low[good], high[good]
        self.symbols = np.searchsorted(self.low, np.append(self.start, len(sequence)))

    def open_windows(self, text: int, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that hold no unique symbol; ``repeated`` numbers the others."""
        words = self.hashes[self.first[text]:self.first[text + 1]]
        count = len(words) - self.width + 1
        if count <= 0:
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        unique = np.ones(self.symbols[text + 1] - self.symbols[text], dtype=bool)
        unique[repeated] = False
        at = slice(self.symbols[text], self.symbols[text + 1])
        low, high = self.low[at][unique] - self.start[text], self.high[at][unique] - self.start[text]
        change = np.zeros(len(words) + 2, dtype=np.int64)
        np.add.at(change, np.maximum(high - self.width, 0), 1)
        np.add.at(change, low + 1, -1)
        starts = np.flatnonzero(np.cumsum(change)[:count] == 0)
        return starts.astype(np.int32), windows(words, self.width)[starts].view(np.int64) if len(starts) else \
            np.zeros(0, dtype=np.int64)


def _sha(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _parsed(docs: DataFrame, width: int) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in in_slices(batches):
            texts = batch.column("text").cast(pa.binary())
            parser = Parser(texts, hasher, width)
            names = pa.ListArray.from_arrays(pa.array(parser.symbols - parser.symbols[0], pa.int32()),
                                             pa.array(parser.names[parser.symbols[0]:].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(np.diff(parser.first).astype(np.int64)),
                 pa.array([_sha((t.as_py() or b"").split()) for t in texts], pa.string()), names],
                names=["doc_id", "row", "n_words", "sha", "names"])

    return docs.mapInArrow(parse, "doc_id long, row long, n_words long, sha string, names array<long>")


def _windows(docs: DataFrame, width: int) -> DataFrame:
    """Texts that have windows left, with the starts and hashes of those."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in in_slices(batches):
            parser, rows = Parser(batch.column("text"), hasher, width), []
            for i, repeated in enumerate(batch.column("repeated")):
                starts, hashes = parser.open_windows(i, np.array(repeated.as_py() or [], dtype=np.int64))
                if len(starts):
                    rows.append((i, starts, hashes))
            if rows:
                taken, starts, hashes = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(taken)), batch.column("text").take(pa.array(taken)),
                     pa.array(starts, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64()))],
                    names=["row", "text", "starts", "hashes"])

    return docs.mapInArrow(find, "row long, text string, starts array<int>, hashes array<long>")


def _removed(docs: DataFrame, width: int) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, starts in zip(batch.column("text").cast(pa.binary()), batch.column("starts")):
                words = text.as_py().split()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                at = np.unique(np.array(starts.as_py(), dtype=np.int64))
                change[at] += 1
                change[at + width] -= 1
                covered = np.cumsum(change)[:-1] > 0
                removed.append(int(covered.sum()))
                kept.append(b" ".join(w for w, c in zip(words, covered) if not c))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())],
                                             names=["row", "n_removed", "kept_text"])

    return docs.mapInArrow(remove, "row long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` and ``kept_text`` for every row of ``docs``.

    A word goes if some window of ``width`` consecutive words around it starts
    at another place too, in any text.  ``kept_sha256`` is the hash of the
    words left, joined by one space; ``kept_text`` has them where some but not
    all words went and is null elsewhere.  Null texts have no words.  Ids are
    whole numbers; rows that share one, or are equal as a whole, are judged as
    texts of their own.
    """
    ship_package(docs.sparkSession)
    # Ids can repeat, so steps meet by a hash of id and text.  Rows equal in both are copies, which go as a whole below.
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    parsed = saved(_parsed(texts, width), "passages-symbols")
    texts_seen = saved(parsed.drop("names"), "passages-counts")
    groups = texts_seen.groupBy("sha").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("copies"))
    single = saved(parsed.where(f"n_words >= {width}").join(groups.hint("merge"), "sha").where("row = first_row")
                   .select("row", "names"), "passages-texts")
    discard(parsed)
    names = single.select("row", F.posexplode("names").alias("number", "name"))
    twice = names.groupBy("name").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("name")
    repeated = names.join(twice.hint("merge"), "name").groupBy("row").agg(F.collect_list("number").alias("repeated"))

    open_rows = single.select("row").distinct().join(repeated, "row", "left")
    left = saved(_windows(texts.select("row", "text").join(open_rows.hint("merge"), "row"), width), "passages-windows")
    discard(single)
    places = left.select("row", F.explode(F.arrays_zip("starts", "hashes")).alias("at")).select(
        "row", "at.starts", "at.hashes")
    again = places.groupBy("hashes").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("hashes")
    found = places.join(again.hint("merge"), "hashes").groupBy("row").agg(F.collect_list("starts").alias("starts"))
    removed = _removed(left.select("row", "text").join(found.hint("merge"), "row"), width)

    whole = (F.col("copies") > 1) & (F.col("n_words") >= width)
    rows = texts_seen.join(groups, "sha").withColumn("row", F.when(F.col("copies") == 1, F.col("row")))
    return rows.join(removed, "row", "left").select(
        "doc_id", "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.sha2(F.lit(""), 256)).when(F.col("n_removed") > 0, F.sha2("kept_text", 256))
        .otherwise(F.col("sha")).alias("kept_sha256"),
        F.when(~whole, F.col("kept_text")).alias("kept_text"))
