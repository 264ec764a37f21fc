"""Small made-up corpora for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, score double, row string, document long, `key` int"


def prose(seed: int, n_words: int, n_letters: int = 12) -> str:
    """Invented words, a few lines of them."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefghijklmnoprstuvw"[:n_letters + 8]) for _ in range(r.randint(2, 8))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + 9]) for i in range(0, n_words, 9))


def frame(spark, texts: list[tuple[int | None, str | None]], lang: str | None = "en"):
    """Documents with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, lang, "site", 0.5, "x", 1, 2) for i, t in texts], SCHEMA)


ODD = [(None, "a b c"), (None, None), (900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (904, "x" * 5000), (905, "é漢🙂 ▁  z")]
