"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents become token ids, followed by one end id.  Only documents longer
than a sequence are cut.  The pieces are then packed by minimum bin slack: for
each sequence, a subset-sum program over the lengths still available finds the
fullest feasible combination, which is taken out.

Which document has a length does not matter for the packing, only how many
pieces have it.  So the program runs over the counts per length (at most one
per token of a sequence) and takes a combination out as often as the counts
allow.  Every piece finds its place from its number among the pieces of its
length; no task ever holds more than its own share of them.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuscard.llm.texts import saved
from campuscard.session import ship_package

END_ID = 0


class WordCoder(dict):
    """Token ids of a word, as little-endian unsigned 32-bit numbers.

    For tokenizers that end words at blanks and drop the blanks, the ids of a
    text are those of its words in turn, so each distinct word is encoded once
    and remembered; the memory is emptied when it holds ``most`` words.  Words
    of Latin letters, digits and plain punctuation go through the faster
    byte-pair coder, which is given the same vocabulary; all others through
    the tokenizer itself.
    """

    PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")
    PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[^A-Za-z0-9À-ÖØ-öø-ÿ]+")

    def __init__(self, path: str, most: int = 400_000):
        super().__init__()
        from tokenizers import Tokenizer

        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        self.pairs = self._byte_pairs(path)

    def _byte_pairs(self, path: str):
        """The vocabulary as byte strings, a word's end written as a zero byte; None if it has no word ends."""
        import tiktoken

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        end = model.get("end_of_word_suffix")
        lower = any(n.get("type") == "Lowercase" for n in (described.get("normalizer") or {}).get("normalizers", []))
        if model.get("type") != "BPE" or not end or not lower:
            return None
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        others = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {}
        for token, number in model["vocab"].items():
            if token not in special:
                word = token.removesuffix(end)
                ranks[bytes(byte_of[c] for c in word) + b"\0" * (word != token)] = number
        return tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self.pairs and self.PLAIN.fullmatch(text) and "<|" not in text:
            ids = [i for part in self.PARTS.findall(text.lower())
                   for i in self.pairs._core_bpe.encode_single_piece(part.encode() + b"\0")]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        if len(self) >= self.most:
            self.clear()
        self[word] = coded = np.array(ids, dtype="<u4").tobytes()
        return coded

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best; ``available`` has the counts, longest first.

    Bit ``s`` of ``reached`` says that some choice adds up to ``s``.  Choices
    of longer pieces are preferred, so short ones stay for later gaps.
    """
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length, count in available.items():
        left, some = min(count, room // length), 1
        while left > 0:
            take = min(some, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & mask
            left, some = left - take, some * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length in sequences of ``capacity``.

    One row per place in a combination: pieces number ``first`` to ``first +
    times - 1`` of this ``length`` stand at ``offset`` in the sequences from
    ``sequence`` on.
    """
    left = {length: counts[length] for length in sorted(counts, reverse=True) if counts[length] > 0}
    used = dict.fromkeys(left, 0)
    places, sequence = [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = fullest({n: c for n, c in left.items() if c}, capacity - longest) if longest < capacity else {}
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            for _ in range(n):
                places.append((length, used[length], times, sequence, offset))
                used[length] += times
                offset += length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(places, columns=["length", "first", "times", "sequence", "offset"]).sort_values(
        ["length", "first"], ignore_index=True)


def _cut(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text), numbered within their task and length."""
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("piece", T.IntegerType()),
                           *[T.StructField(c, T.LongType()) for c in
                             ("start", "length", "ids_crc32", "task", "nth")]])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task = WordCoder(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows, texts = [], batch.column(1).cast(pa.binary())
            for row in range(len(texts)):
                ids = coder.encode(texts[row].as_py() or b"") + end
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start:start + 4 * capacity]
                    length = len(part) // 4
                    rows.append((row, start // (4 * capacity), start // 4, length, zlib.crc32(part), task,
                                 seen[length]))
                    seen[length] += 1
            if rows:
                taken, piece, *others = map(pa.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(taken), piece.cast(pa.int32()), *[c.cast(pa.int64()) for c in others]],
                    names=schema.names)

    return docs.mapInArrow(pieces, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document and its place in a sequence of ``capacity`` tokens.

    ``tokenizer`` is a tokenizer file that drops blanks, readable on every
    machine; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A null text counts as empty and still has its end id.  Repeated rows are
    packed as often as they come.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = saved(_cut(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                        tokenizer, capacity), "packing-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.withColumn("earlier", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)))
    # One row per length: never more than the capacity.
    counts = {r["length"]: r["pieces"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("pieces")).collect()}
    plan = packing_plan(counts, capacity)
    first, sequence, offset = (plan[c].to_numpy("int64") for c in ("first", "sequence", "offset"))
    wide = np.int64(1) << 44  # more pieces than one length can have
    keys = plan["length"].to_numpy("int64") * wide + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy("int64") * wide + number.to_numpy("int64"), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy("int64") - first[at],
                             "offset": offset[at]})

    placed = pieces.join(by_task.drop("pieces"), ["length", "task"]).withColumn(
        "place", place("length", F.col("earlier") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
