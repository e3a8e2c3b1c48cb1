"""Small made-up documents with the odd cases every operator must stand."""

import random

WORDS = "river stone lamp window garden paper cloud engine silver bridge market candle".split()
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def prose(seed: int, words: int = 60) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "s", "ed", "er", "ly"]) for _ in range(words))


def documents() -> list[tuple]:
    """Null and empty texts, copies, near copies, shared passages, one long text; a column clashes with results."""
    base = prose(1, 80).split()
    near = " ".join(base[:-1] + ["changed"])
    texts = [" ".join(base), "\t".join(base), near, prose(2), prose(3) + "\n" + prose(9, 40), prose(4) + " " + prose(9, 40),
             None, "", " \n ", "one", "One", prose(5, 3), prose(6, 5000), "is " * 60, "is " * 50, "É à ü x", prose(2)]
    return [(i, text, "en", [None, "a", "b"][i % 3], "old") for i, text in enumerate(texts)]
