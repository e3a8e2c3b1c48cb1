"""Predict the language of a text with Bloom filters over its letter n-grams.

One filter holds all languages: each slot is a bitmask with one bit per
language.  The slots of an n-gram, combined by AND, name every language that
knows it, in one lookup.  A text is given to the language that knows most of
its n-grams, after taking off the matches that chance alone would give in a
filter as full as that language's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuscard.llm.hashing import mixed
from campuscard.session import ship_package

UNDETERMINED = "und"
WIDTH = 3
HASHES = 3
BLOCK = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the letter n-grams of a text, in blocks.

    Case is ignored, and whatever is no letter counts as a blank.  Blanks stand
    at the ends of an n-gram only.  A text without letters has none.
    """
    text = f" {(text or '').lower()} "
    for start in range(0, len(text) - WIDTH + 1, BLOCK):
        part = text[start:start + BLOCK + WIDTH - 1].encode("utf-32-le", "replace")
        codes = np.frombuffer(part, dtype=np.uint32).astype(np.uint64)
        codes = np.where(_letters()[codes.astype(np.int64)], codes, np.uint64(32))
        middle = np.flatnonzero(codes[1:-1] != 32)
        if len(middle):
            yield mixed((codes[middle] << np.uint64(42)) | (codes[middle + 1] << np.uint64(21)) | codes[middle + 2])


@dataclass
class LanguageFilter:
    """Bit-sliced Bloom filter; ``slots[i, j]`` has the bits of languages ``64 j`` to ``64 j + 63``."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owner: np.ndarray) -> LanguageFilter:
        """``grams[i]`` is known to ``languages[owner[i]]``.  Slots are four times the largest vocabulary's bits."""
        largest = int(np.bincount(owner, minlength=1).max()) if len(owner) else 1
        size = 1 << int(4 * HASHES * largest).bit_length()
        slots = np.zeros((size, (len(languages) + 63) // 64 or 1), dtype=np.uint64)
        for at in cls._places(grams, size):
            np.bitwise_or.at(slots, (at, owner // 64), np.uint64(1) << (owner % 64).astype(np.uint64))
        return cls(languages, slots)

    @staticmethod
    def _places(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
        step = (grams >> np.uint64(32)) | np.uint64(1)
        for i in range(HASHES):
            yield ((grams + np.uint64(i) * step) & np.uint64(size - 1)).astype(np.int64)

    def chance(self) -> np.ndarray:
        """How often each language claims an n-gram it does not know."""
        return np.array([((self.slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() ** HASHES
                         for i in range(len(self.languages))])

    def predict(self, text: str | None, chance: np.ndarray) -> tuple[str, float]:
        """The language and its share of all corrected matches; ``und`` for a text without letters."""
        matches, total = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            total += len(grams)
            masks = None
            for at in self._places(grams, len(self.slots)):
                masks = self.slots[at] if masks is None else masks & self.slots[at]
            matches += [np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(matches))]
        if not total or not len(matches):
            return UNDETERMINED, 0.0
        real = np.maximum(0, (matches - total * chance) / (1 - chance))
        best = int(real.argmax())
        return self.languages[best], float(real[best] / real.sum()) if real.sum() else 0.0


def train(labelled: DataFrame, most_grams: int = 50_000, share: float = 0.5) -> LanguageFilter:
    """Filter of the n-grams of ``labelled`` (text, lang).

    A language knows an n-gram if it uses it at least ``share`` times as often
    as the language that uses it most; its ``most_grams`` commonest are kept,
    which bounds the filter.  Languages are ordered by name.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                found.setdefault(lang, []).extend(ngrams(text.as_py()))
            for lang, grams in found.items():
                seen, times = np.unique(np.concatenate(grams or [np.zeros(0, np.uint64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(seen.view(np.int64)), pa.array(times)],
                    names=["lang", "gram", "times"])

    counts = (labelled.where("lang is not null").select("text", "lang")
              .mapInArrow(count, "lang string, gram long, times long")
              .groupBy("lang", "gram").agg(F.sum("times").alias("times")))
    rate = F.col("times") / F.sum("times").over(Window.partitionBy("lang"))
    known = counts.withColumn("rate", rate).withColumn("top", F.max("rate").over(Window.partitionBy("gram"))).where(
        F.col("rate") >= F.col("top") * share)
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    rows = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most_grams).select(
        "lang", "gram").toPandas()
    languages = sorted(rows["lang"].unique())
    owner = np.searchsorted(np.array(languages, dtype=object), rows["lang"].to_numpy(dtype=object)) if languages \
        else np.zeros(0, dtype=np.int64)
    return LanguageFilter.build(languages, rows["gram"].to_numpy(dtype=np.int64).view(np.uint64), owner)


def predict_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of the text column.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    ship_package(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name not in (text_col, "lang_pred", "score")]
    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = model.chance()
        for batch in batches:
            found = [model.predict(text.as_py(), chance) for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=schema.names)

    return docs.mapInArrow(predict, schema)
