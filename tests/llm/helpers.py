"""Plain-Python versions of what the operators measure, and made-up prose for the tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(seed: int, n: int, vocabulary: int = 5000) -> str:
    """Made-up prose of ``n`` words."""
    draw = random.Random(seed)
    return " ".join("w" + "abcdefghij"[k % 10] + str(k) for k in (draw.randrange(vocabulary) for _ in range(n)))


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
    return {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()


def documents(spark, rows):
    """A documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    full = [(*r, *("en", "a")[len(r) - 2 :], len(r[1] or "")) if len(r) < 4 else (*r, len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCS)
