"""Identify languages by cross-parsing entropy.

A suffix automaton of labelled text recognises every string that occurs in it.
A new text is cut into the longest phrases that each language's text contains;
the language that needs the fewest phrases, normalised by the length of its
labelled text, wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.words import slices, unused_name

#: Texts are parsed in stretches of this many bytes, so that many advance together.
STRETCH = 1024
UNKNOWN = "und"


def suffix_automaton(text: bytes, symbols: np.ndarray, width: int) -> np.ndarray:
    """Transitions (state, symbol) of the automaton of all substrings of ``text``; -1 where there is none."""
    after: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols[np.frombuffer(text, np.uint8)].tolist():
        new = len(after)
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in after[p]:
            after[p][c] = new
            p = link[p]
        if p >= 0:
            q = after[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                split = len(after)
                after.append(dict(after[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and after[p].get(c) == q:
                    after[p][c] = split
                    p = link[p]
                link[q] = link[new] = split
        last = new
    table = np.full((len(after), width), -1, np.int32)
    for state, moves in enumerate(after):
        table[state, list(moves)] = list(moves.values())
    return table


def crossing_phrases(table: np.ndarray, coded: np.ndarray, begin: np.ndarray, length: np.ndarray, state: np.ndarray, following: list[int]) -> np.ndarray:
    """How many phrases more each stretch has when it goes on with the last phrase of the one before it.

    ``following`` lists the stretches that have one before them, and ``state`` is where each one's own parse ends.
    Both parses run side by side until they meet, mostly after a phrase or two; from there on they are the same.
    """
    cells, more, ends = memoryview(table), np.zeros(len(begin), np.int64), state.tolist()
    for j in following:
        through, own, extra = ends[j - 1], 0, 0
        for symbol in coded[begin[j] : begin[j] + length[j]].tobytes():
            a, b = cells[through + symbol], cells[own + symbol]
            extra += (a & 1) - (b & 1)
            through, own = a >> 1, b >> 1
            if through == own:
                break
        else:
            ends[j] = through
        more[j] = extra
    return more


class LanguageModels:
    """One automaton per language, as tables that thousands of texts walk at once.

    A cell holds twice the next state's row start, plus 1 where the symbol starts a new phrase.
    """

    def __init__(self, texts: dict[str, bytes]):
        self.names = sorted(texts)
        seen = np.unique(np.frombuffer(b"".join(texts.values()), np.uint8))
        self.symbols = np.zeros(256, np.uint8)  # 0: a byte that no labelled text holds
        self.symbols[seen] = np.arange(1, len(seen) + 1)
        self.width = len(seen) + 2  # the last symbol pads a stretch
        self.tables, self.scale = [], []
        for name in self.names:
            moves = suffix_automaton(texts[name], self.symbols, self.width)
            start = np.where(moves[0] < 0, 0, moves[0])
            table = np.where(moves < 0, start[None, :] * self.width * 2 + 1, moves * self.width * 2)
            table[0] = start * self.width * 2 + 1
            table[:, -1] = 0
            self.tables.append(table.astype(np.int32).ravel())
            self.scale.append(np.log2(len(texts[name]) + 1))

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases per text (rows) and language (columns); text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.

        Each stretch is first parsed as if it began a text; then the phrases that cross into it are put right.
        """
        sizes = np.diff(bounds)
        parts = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = bounds[:-1][owner] + number * STRETCH
        length = np.minimum(STRETCH, bounds[1:][owner] - begin)
        order = np.argsort(-length, kind="stable")
        begin, length, owner = begin[order], length[order], owner[order]
        coded = self.symbols[data]
        found = np.zeros((len(self.names), len(owner)), np.int32)
        state = np.zeros((len(self.names), len(owner)), np.int32)
        running = np.searchsorted(-length, -np.arange(STRETCH), "left")  # stretches longer than t
        for t in range(int(length[0]) if len(length) else 0):
            n = running[t]
            symbol = coded[begin[:n] + t]
            for k, table in enumerate(self.tables):
                cell = table.take(state[k, :n] + symbol)
                found[k, :n] += cell & 1
                np.right_shift(cell, 1, out=state[k, :n])
        out = np.zeros((len(sizes), len(self.names)))
        place = np.argsort(order)
        following = np.flatnonzero(number).tolist()
        for k, table in enumerate(self.tables):
            more = crossing_phrases(table, coded, begin[place], length[place], state[k, place], following)
            out[:, k] = np.bincount(owner, found[k], len(sizes)) + np.bincount(owner[place], more, len(sizes))
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        lettered = pc.match_substring_regex(lower, r"\p{L}").to_numpy(zero_copy_only=False)
        if not self.names or not lettered.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bounds = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
        cost = self.phrases(np.frombuffer(lower.buffers()[2], np.uint8), bounds) * np.array(self.scale)
        best = cost.argmin(axis=1)
        ranked = np.sort(cost, axis=1)
        score = np.ones(len(texts)) if len(self.names) == 1 else 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9)
        names = np.where(lettered, np.array(self.names, object)[best], UNKNOWN)
        return names.tolist(), np.where(lettered, score, 0.0)


def labelled_sample(docs: DataFrame, text_col: str, lang_col: str, bytes_per_language: int, documents_per_language: int, seed: int) -> dict[str, bytes]:
    """Up to ``bytes_per_language`` of lower-case labelled text per language, from distinct texts drawn by hash.

    The share drawn follows from how many distinct texts a language has, so copies never crowd the others out.
    """
    named = docs.where(F.col(lang_col).isNotNull() & (F.coalesce(F.char_length(text_col), F.lit(0)) > 0))
    hashed = F.xxhash64(text_col, F.lit(seed))
    counts = {r[0]: r[1] for r in named.select(F.col(lang_col).alias("lang"), hashed.alias("hash")).distinct().groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, documents_per_language / n))))
    draw = F.pmod(hashed, F.lit(1 << 30)) / float(1 << 30)
    chosen = named.where(draw < F.element_at(share, F.col(lang_col)))
    chosen = chosen.select(F.col(lang_col).alias("lang"), draw.alias("draw"), F.substring(F.lower(text_col), 1, bytes_per_language).alias("text"))
    texts: dict[str, bytes] = {}
    for row in sorted(chosen.distinct().collect(), key=lambda r: (r["lang"], r["draw"], r["text"])):
        texts[row["lang"]] = (texts.get(row["lang"], b"") + row["text"].encode() + b"\n")[:bytes_per_language]
    return texts


def identified(
    docs: DataFrame, learn_from: Column, text_col: str = "text", lang_col: str = "lang",
    bytes_per_language: int = 40_000, documents_per_language: int = 60, seed: int = 3,
) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1: how much cheaper the best language is than the next).

    Languages are learned from rows where ``learn_from`` holds and the label is not null: about
    ``documents_per_language`` of them, up to ``bytes_per_language``. Every whole text is parsed. A null text and
    one without letters is ``und`` with score 0, as is every text if nothing is labelled. Equal costs go to the
    first language by name. Columns named like the added ones are replaced.
    """
    models = LanguageModels(labelled_sample(docs.where(learn_from), text_col, lang_col, bytes_per_language, documents_per_language, seed))
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    out = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"))
    parsed = unused_name(docs, "text to parse")
    source = docs.select(*kept, F.col(text_col).alias(parsed))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, parsed):
            names, score = shared.value.predict(batch[parsed])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    return source.mapInArrow(parse, out.schema)
