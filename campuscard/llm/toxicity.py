"""Score texts for toxicity after undoing obfuscated spelling.

Writers hide words by look-alike signs (``1d10t``), stretched letters
(``idiooot``) and separated letters (``i d i o t``).  A noisy channel turns each
such spelling into a lattice of the letters it may stand for; Viterbi search
under a character model of the whole collection picks the likeliest reading.
Where signs at the end may be letters or mere punctuation (``a$$``), and where
a doubled letter may be meant as one (``idioot``), all readings count.
The restored words are then scored by a logistic regression over the words and
word beginnings that set toxic texts apart.

Only the scorer learns from labels, on a bounded sample of them.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuscard.llm.texts import saved
from campuscard.session import ship_package

#: Letters that a sign may stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "¡": "i"}
#: Log probabilities in the channel: a double letter meant as one, a look-alike sign that
#: stands for nothing, a new word among separated letters.
SINGLED, DROPPED, PARTED = -6.0, -9.0, -3.0
EDGES = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"
ENDINGS = ".,;:!?'\")"
SYMBOLS = 28  # blank, a to z, any other letter
STEMS = (5, 7)
LETTERS = re.compile(r"[^\W\d_]+")
STRETCHED = re.compile(r"(.)\1\1")
DOUBLED = re.compile(r"([^\W\d_])\1+")
RUNS = re.compile(r"(.)\1*", re.DOTALL)
MOST_OPTIONS = 16  # more than any sign has
REMEMBERED = 64  # longest token worth remembering
#: Amounts, dates and the like; these stay numbers.
NUMBER = re.compile(r"[^\w@]*\d[\W\d]*")
TRAILING = re.compile(r"([^\w\s])\1+$")
SPACED = re.compile(r"(?<!\S)[^\W_](?:([ \t]{1,3}|[ \t]?[.*_-][ \t]?)[^\W_])(?:\1[^\W_])+(?!\S)")

_CODES = np.zeros(256, dtype=np.int64)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = 27


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, counted over every text (one column)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                code = _CODES[np.frombuffer(b"  " + (text.as_py() or b"") + b" ", dtype=np.uint8)]
                total += np.bincount(code[:-2] * SYMBOLS ** 2 + code[1:-1] * SYMBOLS + code[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["letters", "times"])

    # One row per letter triple at most, whatever the size of the collection.
    rows = texts.mapInArrow(count, "letters long, times long").groupBy("letters").agg(F.sum("times")).collect()
    counts = np.zeros(SYMBOLS ** 3)
    for letters, times in rows:
        counts[letters] = times
    pairs = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    single = (pairs.sum(axis=(0, 1)) + 1) / (pairs.sum() + SYMBOLS)
    after_one = (pairs.sum(axis=0) + 20 * single) / (pairs.sum(axis=(0, 2))[:, None] + 20)
    return np.log((pairs + 5 * after_one[None]) / (pairs.sum(axis=2, keepdims=True) + 5))


def singled(word: str) -> str:
    """The word with every doubled or longer stretched letter written once."""
    return DOUBLED.sub(r"\1", word)


@cache
def _options(sign: str, times: int, spaced: bool) -> list[tuple[str, tuple[int, ...], float]]:
    """What a sign written once, twice or more often may stand for: letters, their codes, log probability."""
    letters = sign if sign.isalpha() else LOOKS_LIKE.get(sign, "")
    options = [(letter, SINGLED if times == 2 else 0.0) for letter in letters]
    if times > 1:
        options += [(letter * 2, 0.0) for letter in letters]
    if not sign.isalpha():
        options.append(("", DROPPED if letters else 0.0))
    if spaced:
        options += [(" " + text, cost + PARTED) for text, cost in options if text]
    return [(text, tuple(map(_code, text)), cost) for text, cost in options]


class Restorer(dict):
    """Words that a token stands for; each distinct token of ordinary length is read once and remembered."""

    def __init__(self, model: np.ndarray, most: int = 300_000):
        super().__init__()
        self.model, self.most = model.tolist(), most

    def __missing__(self, token: str) -> tuple[str, ...]:
        words = self.restored(token)
        if len(token) <= REMEMBERED:
            if len(self) >= self.most:
                self.clear()
            self[token] = words
        return words

    def restored(self, token: str) -> tuple[str, ...]:
        core = token.strip(EDGES)
        signs = not token.isalpha() and any(c in LOOKS_LIKE for c in token)
        if core.isalpha() and not signs and not STRETCHED.search(core):
            return (core,)
        if any(c.isalpha() for c in token) or signs and not NUMBER.fullmatch(token):
            ends = {token.rstrip(ENDINGS), TRAILING.sub("", token).rstrip(ENDINGS), token.rstrip(EDGES), token}
            return tuple({word for end in ends for word in LETTERS.findall(self.read(end))})
        return ()

    def read(self, written: str, spaced: bool = False) -> str:
        """The likeliest letters behind ``written``; ``spaced`` letters may belong to several words.

        Each sign leaves one small array of back pointers, one for each pair of
        last letters that is still possible, so time and memory grow with the length only.
        """
        states, scores, trail = [(0, 0)], [0.0], []
        for run in RUNS.finditer(written):
            options = _options(run[1], min(3, run.end() - run.start()), spaced)
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for state, ((one, two), score) in enumerate(zip(states, scores)):
                for option, (_, codes, cost) in enumerate(options):
                    a, b, total = one, two, score + cost
                    for code in codes:
                        total += self.model[a][b][code]
                        a, b = b, code
                    if (a, b) not in best or total > best[a, b][0]:
                        best[a, b] = (total, state * MOST_OPTIONS + option)
            states, scores = list(best), [score for score, _ in best.values()]
            trail.append((options, array("H", [back for _, back in best.values()])))
        state = max(range(len(states)), key=lambda i: scores[i] + self.model[states[i][0]][states[i][1]][0])
        letters = []
        for options, back in reversed(trail):
            state, option = divmod(back[state], MOST_OPTIONS)
            letters.append(options[option][0])
        return "".join(reversed(letters))

    def apart(self, text: str) -> set[str]:
        """Words written as separate letters in a lower-case text."""
        words = set()
        for run in SPACED.finditer(text):
            letters = "".join(c for c in run[0] if c.isalnum())
            words.update(self.read(letters, spaced=True).split())
            if letters.isalpha():
                words.add(letters)
        return words

    def words(self, text: str | None) -> set[str]:
        """Distinct restored words of a text in lower case, each also with its doubled letters made single."""
        text = (text or "").lower()
        words = self.apart(text).union(*map(self.__getitem__, set(text.split())))
        return words | set(map(singled, words))


def terms_of(words: set[str]) -> set[str]:
    """The words, and the beginnings of longer ones, marked by a hyphen."""
    return words | {word[:n] + "-" for word in words for n in STEMS if len(word) > n}


@dataclass
class ToxicityModel:
    """What scoring needs: the letter model, and a weight for each telling term.

    Terms are kept under their spelling with doubled letters made single, so a
    word is looked up once, however its letters are doubled.  A term that has a
    double letter itself needs one in the word too.
    """

    letters: np.ndarray
    terms: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2))

    def __post_init__(self):
        self.spelled: dict[str, list[tuple[re.Pattern, int]]] = {}
        for term, number in self.terms.items():
            word, stem = term.removesuffix("-"), term.endswith("-")
            pattern = "".join(f"{re.escape(run[1])}{{{len(run[0])},}}" for run in RUNS.finditer(word))
            self.spelled.setdefault(singled(word) + "-" * stem, []).append(
                (re.compile(pattern if stem else pattern + r"\Z"), number))
        self.stems = sorted({len(key) - 1 for key in self.spelled if key.endswith("-")})

    def matches(self, word: str) -> list[int]:
        """Numbers of the terms that the word is or begins with."""
        short = singled(word)
        keys = [short, *(short[:n] + "-" for n in self.stems if n < len(short))]
        return [number for key in keys for pattern, number in self.spelled.get(key, ()) if pattern.match(word)]

    def features(self, words: Iterable[str]) -> list[int]:
        return sorted({number for word in words for number in self.matches(word)})

    def score(self, words: set[str]) -> float:
        return self.chance(self.features(words), len(words))

    def chance(self, found: Iterable[int], size: int) -> float:
        """How likely a text with these terms and ``size`` different tokens is toxic.

        Without any telling term the length alone would decide, so the result is
        halved: such texts, empty ones among them, are never called toxic.
        """
        found = list(found)
        signal = self.weights[0] + self.weights[1] * np.log1p(size) + self.weights[2:][found].sum()
        return float((1 if found else 0.49) / (1 + np.exp(-signal)))


class Scorer(dict):
    """Scores texts; the terms behind each distinct token of ordinary length are remembered."""

    def __init__(self, model: ToxicityModel, most: int = 1_000_000):
        super().__init__()
        self.model, self.most, self.restorer = model, most, Restorer(model.letters, most=0)

    def __missing__(self, token: str) -> tuple[int, ...]:
        found = tuple(self.model.features(self.restorer.restored(token)))
        if len(token) <= REMEMBERED:
            if len(self) >= self.most:
                self.clear()
            self[token] = found
        return found

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        tokens = set(text.split())
        found = set(self.model.features(self.restorer.apart(text))).union(*filter(None, map(self.__getitem__, tokens)))
        return self.model.chance(found, len(tokens))


def _fit(features: list[tuple[list[int], float]], labels: np.ndarray, terms: int, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, with a ridge on all weights but the constant."""
    x = np.zeros((len(labels), terms + 2))
    for row, (found, size) in enumerate(features):
        x[row, [0, *(2 + t for t in found)]] = 1
        x[row, 1] = size
    penalty = np.full(terms + 2, ridge)
    penalty[0] = 1e-6
    weights = np.zeros(terms + 2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (labels - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(texts: DataFrame, labelled: DataFrame, frequent: float = 0.01) -> ToxicityModel:
    """Learn from ``texts`` (text) how words are spelled and from ``labelled`` (text, label 0/1) which are toxic.

    ``labelled`` should be a bounded sample, such as ``training_rows`` gives.
    Terms are kept that appear mostly in toxic texts, and in at least five of
    them or the share ``frequent``, whichever is more.
    Without labels of both kinds every score is one half at most.
    """
    ship_package(texts.sparkSession)
    letters = letter_model(texts)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            words = [" ".join(sorted(restorer.words(text))) for text in texts]
            sizes = [len(set((text or "").lower().split())) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(words, pa.string()),
                                              pa.array(sizes, pa.int64())], names=["label", "words", "size"])

    rows = saved(labelled.where("label is not null").select("label", "text").mapInArrow(
        restore, "label int, words string, size long"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for label, words in zip(batch.column("label").to_pylist(), batch.column("words").to_pylist()):
                seen[label].update(terms_of(set(words.split())))
        for label, terms in seen.items():
            times = np.fromiter(terms.values(), dtype=np.int64, count=len(terms))
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array(times * label), pa.array(times * (1 - label))],
                names=["term", "toxic", "clean"])

    least = max(5.0, frequent * rows.where("label = 1").count())
    chosen = (rows.mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= least) & (F.col("toxic") > F.col("clean"))).orderBy("term").collect())
    model = fitted = ToxicityModel(letters, {row["term"]: i for i, row in enumerate(chosen)})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fitted.features(set(words.split())) for words in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(found, pa.list_(pa.int32())), batch.column("size")],
                names=["label", "found", "size"])

    sample = rows.mapInArrow(features, "label int, found array<int>, size long").collect()
    model.weights = np.zeros(2 + len(model.terms))
    labels = np.array([r["label"] for r in sample], dtype=float)
    if len(set(labels)) == 2:
        model.weights = _fit([(r["found"], np.log1p(r["size"])) for r in sample], labels, len(model.terms))
    else:
        model.weights[0] = -1e-9
    return model


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) in place of the text column; null texts score as empty ones."""
    ship_package(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name not in (text_col, "score")]
    schema = T.StructType([*kept, T.StructField("score", T.DoubleType())])
    names = [f.name for f in kept]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = [scorer.score(text.as_py()) for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(scores, pa.float64())],
                                             names=[*names, "score"])

    return docs.mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more, columns unchanged."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    return score_texts(rows, model).where(F.col("score") < limit).select("doc.*")


def training_rows(docs: DataFrame, labels: DataFrame, held_out: int = 0, folds: int = 5,
                  most: int = 10_000) -> DataFrame:
    """``text, label`` of at most about ``most`` labelled documents outside the held-out fold.

    The fold of a document is the CRC-32 of its id modulo ``folds``.  Which
    rows are taken depends on their ids only.
    """
    usable = labels.where(F.col("toxic").isNotNull() & (fold(F.col("doc_id"), folds) != held_out)).select(
        "doc_id", F.col("toxic").cast("int").alias("label"))
    share = min(1.0, most / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fold(doc_id, folds: int):
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
