"""Small corpora made up for the tests, with odd rows: nulls, blanks, repeats and a very long text."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa", "to", "vi") for b in ("ba", "den", "fir", "gol", "hum", "jes", "kat", "lon")]
ODD = [None, "", " \t\n ", "one", "two words", "Two  WORDS", "é è ñ 漢字", "x" * 5000, "same line\nsame line\nother"]


def prose(seed: int, length: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + (".\n" if i % 17 == 16 else "") for i in range(length))


def documents(spark, texts: list[str | None], first: int = 0):
    """A documents table, with columns that clash with names the operators give."""
    rows = [(first + i, text, "en", f"s{i % 4}" if i % 9 else None, len(text or ""), "kept", -1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, size long").repartition(3)


def corpus() -> list[str | None]:
    shared = prose(1, 60)
    texts = [prose(i, 40 + 7 * i) for i in range(20)]
    texts += [texts[3], texts[3], f"{texts[5]} {shared} end", f"start {shared}", f"{shared} {shared}", prose(99, 20_000)]
    return texts + ODD + ODD
