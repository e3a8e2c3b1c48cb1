"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Fixed patterns find the usual spellings.  A linear-chain conditional random
field over word shapes adds spellings that the patterns miss, such as phone
numbers without a country code or ``name at host dot com``.  It is trained from
the small labelled table below and decoded by Viterbi over many word sequences
at once.  Only words near a digit, an ``@`` or a spelled-out ``dot`` are decoded;
all other words are outside by definition.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.session import ship_package

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # start, place in KINDS, end

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Made-up sentences; marked words are personal data of the kind before the colon.
LABELLED = """
call me at [phone:555-010-4477] after six
phone [phone:(555) 010-2233] or leave a note
my number is [phone:555 010 9876] thanks
tel. [phone:030 5550 1234] office hours
reach us on [phone:(020) 5550 1199] today
fax [phone:555.010.7788] please
mobile [phone:07555 010 123] ask for the desk
phone: [phone:(415) 555-0133] ext
write to [email:anna at example dot org] soon
mail [email:b.lee (at) example (dot) com] for details
contact [email:info [at] example [dot] net] now
send it to [email:jo_k AT mail DOT example DOT com] today
paid with card [card:4000/1234/5678/9010] yesterday
card number [card:4000.1234.5678.9010] expires soon
charge [card:4000_1234_5678_9010] once
server [ip:10,20,30,40] was down
ping [ip:192.168.010.001:8080] again
licensed under version 2.0 of the terms
the year 2014 was better than 2013 for us
page 12 of 340 and section 4.1.2
it costs 1,250.00 or 3.50 each
born on 12.05.1987 in a town
on 2014-09-01 at 10:30 we met at noon
released in 1999 with 16 parts and 3 more
he looked at the house at 5 dot
room 101 and 202 at the end
order 20140901 has 4 items at 9.99
serial AB-1234-CD and model X200
meet at example street at 7
values 1 2 3 4 5 6 and 7 8 9
ratio 3.14159 and 2.71828 hold
the score was 3-2 and then 4-4
isbn 978-3-16-148410-0 is a book
between 10000 and 20000 people at once
"""


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind; of each kind they do not overlap."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            spans.append((start, 0, done))
        at = text.find("@", at + 1)
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((match.start(), 2, match.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def shape(word: str) -> str:
    """The form of a word: runs of digits by length, runs of letters as one sign, the rest as it is.

    Forms longer than any labelled one are all unknown, and share a blank.
    """
    word = re.sub(r"[0-9]+", lambda m: "d" * min(len(m[0]), 5), word.translate(_PLAIN))
    form = re.sub(r"a+", "a", re.sub(r"[^\W\d_]+", lambda m: m[0] if set(m[0]) == {"d"} else "a", word))
    return form if len(form) <= LONGEST_FORM else " "


LONGEST_FORM = 64
_PLAIN = str.maketrans({"d": "a", "D": "A"})
CUES = frozenset("at dot phone tel fax mobile call number card mail email contact server ping ip".split())
WORD = re.compile(r"\S+")


def features(words: list[str]) -> list[list[str]]:
    """Shapes of each word and its neighbours, and the few words that hint at personal data."""
    shapes = [shape(w) for w in words]
    cues = [c if (c := w.strip("()[].:,").lower()) in CUES else "" for w in words]
    padded, hints = ["", "", *shapes, "", ""], ["", *cues, ""]
    return [[f"0{padded[i + 2]}", f"-{padded[i + 1]}", f"+{padded[i + 3]}", f"-0{padded[i + 1]} {padded[i + 2]}",
             f"0+{padded[i + 2]} {padded[i + 3]}", f"c{hints[i + 1]}", f"p{hints[i]}", f"n{hints[i + 2]}", "all"]
            for i in range(len(words))]


class ShapeField:
    """Linear-chain conditional random field; label 0 is outside, the others are ``KINDS``."""

    def __init__(self, sentences: list[tuple[list[str], list[int]]], steps: int = 150, ridge: float = 0.02):
        self.names: dict[str, int] = {}
        for words, _ in sentences:
            for name in (n for names in features(words) for n in names):
                self.names.setdefault(name, len(self.names))
        labels = len(KINDS) + 1
        self.weights, self.moves = np.zeros((len(self.names) + 1, labels)), np.zeros((labels, labels))
        squares = [np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)]
        known = [(self.numbers(words), np.array(tags)) for words, tags in sentences]
        for _ in range(steps):
            change, moved = -ridge * self.weights, -ridge * self.moves
            for numbers, tags in known:
                self._gradient(numbers, tags, change, moved)
            for part, slope, square in zip((self.weights, self.moves), (change, moved), squares):
                square += slope ** 2
                part += 0.5 * slope / np.sqrt(square)
        self.weights[-1] = 0

    def numbers(self, words: list[str]) -> np.ndarray:
        """Numbers of the features of each word; unknown ones share a last number without weight."""
        return np.array([[self.names.get(n, len(self.names)) for n in names] for names in features(words)])

    def _gradient(self, numbers: np.ndarray, tags: np.ndarray, change: np.ndarray, moved: np.ndarray) -> None:
        """Add observed minus expected counts, by forward and backward sums."""
        own = self.weights[numbers].sum(axis=1)
        forward, backward = own.copy(), np.zeros_like(own)
        for i in range(1, len(own)):
            forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + self.moves, axis=0)
        for i in range(len(own) - 2, -1, -1):
            backward[i] = np.logaddexp.reduce(self.moves + own[i + 1] + backward[i + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        expected = -np.exp(forward + backward - total)
        expected[np.arange(len(tags)), tags] += 1
        np.add.at(change, numbers, expected[:, None, :])
        for i in range(1, len(own)):
            moved -= np.exp(forward[i - 1][:, None] + self.moves + own[i] + backward[i] - total)
            moved[tags[i - 1], tags[i]] += 1

    def decode(self, sequences: list[list[str]], most: int = 100_000) -> list[np.ndarray]:
        """Likeliest labels of each sequence.

        Sequences of similar length are decoded side by side, about ``most``
        words at a time, so one long sequence does not widen all others.
        """
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        found: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(order)
        start = 0
        while start < len(order):
            group = order[start:start + max(1, most // len(sequences[order[start]]))]
            for i, tags in zip(group, self._viterbi([sequences[i] for i in group])):
                found[i] = tags
            start += len(group)
        return found

    def _viterbi(self, sequences: list[list[str]]) -> Iterator[np.ndarray]:
        """Labels of sequences that come longest first."""
        sizes = np.array([len(words) for words in sequences])
        own = np.zeros((len(sequences), sizes[0], self.moves.shape[0]))
        for row, words in enumerate(sequences):
            own[row, :sizes[row]] = self.weights[self.numbers(words)].sum(axis=1)
        back = np.zeros(own.shape, dtype=np.int8)
        for i in range(1, sizes[0]):
            live = int((sizes > i).sum())
            ways = own[:live, i - 1, :, None] + self.moves
            back[:live, i] = ways.argmax(axis=1)
            own[:live, i] += ways.max(axis=1)
        for row, size in enumerate(sizes):
            tags = np.zeros(size, dtype=np.int64)
            tags[-1] = own[row, size - 1].argmax()
            for at in range(size - 1, 0, -1):
                tags[at - 1] = back[row, at, tags[at]]
            yield tags


def labelled_sentences(table: str = LABELLED) -> list[tuple[list[str], list[int]]]:
    """Words and labels of each marked sentence."""
    sentences = []
    for line in table.strip().splitlines():
        words, tags = [], []
        for part in re.split(r"(\[(?:email|ip|card|phone):.*?\](?= |$))", line):
            kind, _, marked = part[1:-1].partition(":") if part[:1] == "[" else ("", "", "")
            new = (marked if kind in KINDS else part).split()
            words += new
            tags += [KINDS.index(kind) + 1 if kind in KINDS else 0] * len(new)
        sentences.append((words, tags))
    return sentences


@cache
def trained_field() -> ShapeField:
    return ShapeField(labelled_sentences())


SIGN = re.compile(r"[0-9@]")


def _sequences(text: str) -> Iterator[list[re.Match]]:
    """Words within four of a digit, an @ or a spelled-out dot, as they follow each other in a line."""
    start_of_line = 0
    for line in text.split("\n"):
        low, start_of_line = start_of_line, start_of_line + len(line) + 1
        if not SIGN.search(line) and "dot" not in line and "DOT" not in line:
            continue
        words = list(WORD.finditer(text, low, low + len(line)))
        near = np.zeros(len(words) + 8, dtype=bool)
        for i, word in enumerate(words):
            if SIGN.search(word[0]) or word[0].strip("()[]").lower() == "dot":
                near[i:i + 9] = True
        start = None
        for i, close in enumerate([*near[4:-4], False]):
            if close and start is None:
                start = i
            elif not close and start is not None:
                yield words[start:i]
                start = None


def _plausible(kind: int, text: str) -> bool:
    """What any value of a kind has, however it is written."""
    digits = len(_digits(text))
    return (bool(re.search(r"(?i)(?:@|\bat\b).*(?:\.|\bdot\b)", text)), digits >= 4 and len(re.findall(r"[0-9]+", text)) >= 4,
            12 <= digits <= 19 and _luhn(_digits(text)), 9 <= digits <= 15)[kind]


def all_spans(texts: list[str], field: ShapeField) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans of each text, and those with what the field adds outside them."""
    base = [pattern_spans(text) for text in texts]
    sequences = [(i, words) for i, text in enumerate(texts) for words in _sequences(text)]
    added: list[list[Span]] = [list(spans) for spans in base]
    for (i, words), tags in zip(sequences, field.decode([[w[0] for w in words] for _, words in sequences])):
        edges = np.flatnonzero(np.diff(tags, prepend=-1, append=-1))
        for first, after in zip(edges[:-1], edges[1:]):
            kind = int(tags[first]) - 1
            if kind >= 0:
                start, end = words[first].start(), words[after - 1].end()
                end = start + len(texts[i][start:end].rstrip(".,;:!?*%$&#|"))
                if _plausible(kind, texts[i][start:end]) and not any(a < end and start < b for a, _, b in base[i]):
                    added[i].append((start, kind, end))
    return list(zip(base, map(sorted, added)))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: counts of the pattern spans by kind, their hash, and all spans.

    Returns the id, ``n_email, n_ip, n_card, n_phone, base_sha256, spans``.
    Spans are ``kind:start:end`` in characters, end exclusive, by start and
    then kind.  A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = trained_field()
        for batch in batches:
            found = all_spans([t or "" for t in batch.column(1).to_pylist()], field)
            counts = [[sum(s[1] == kind for s in base) for base, _ in found] for kind in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array([hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found], pa.string()),
                 pa.array([written(spans) for _, spans in found], pa.string())], names=names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS)
                           + ", base_sha256 string, spans string")
