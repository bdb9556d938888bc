"""Find benchmark items in documents with SimHash windows.

Every document is read through windows as long as each benchmark item. A
window's 64-bit SimHash is compared with the items of its length: fingerprints
are cut into four blocks, and two that differ in at most 15 bits have a block
that differs in at most 3, so looking up the blocks finds all of them. What is
found counts once the shingles of item and window, weighted by how often they
occur, are similar enough.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.words import hashed_words, shingles, slices, unused_name

RADIUS, BLOCKS = 15, 4
#: 16-bit patterns with at most 3 bits: how a block may differ.
NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(16), n)], np.uint16)


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words in lower case without punctuation, and the bounds of each text's words."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    return hashed_words(pc.replace_substring_regex(lower, r"[^\p{L}\p{M}\p{N}]+", " "))


class Fingerprints:
    """SimHashes of any windows over a run of words, from running counts of the bits of their word pairs."""

    def __init__(self, hashes: np.ndarray, longest: int):
        self.lane = np.uint8 if longest < 256 else np.uint32
        bits = np.unpackbits(shingles(hashes, 2).view(np.uint8)).reshape(-1, 64).astype(self.lane, copy=False)
        # Several counts share an integer. They may wrap around and carry into each other: a difference of two
        # integers is that of exact sums, and there every count of a window fits its place.
        packed = bits.view(np.uint64)
        self.counts = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self.counts[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        ones = (self.counts.take(end - 1, axis=0) - self.counts.take(start, axis=0)).view(self.lane)
        return np.packbits(ones > ((end - start - 1) // 2)[:, None].astype(self.lane)).view(np.uint64)


def similarity(a: Counter, b: Counter) -> float:
    """Sum of the smaller over sum of the larger weights."""
    both = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return both / (a.total() + b.total() - both)


class ItemIndex:
    """Benchmark items by length in words, with their fingerprints and shingles."""

    def __init__(self, items: list[tuple[object, np.ndarray]], shingle_words: int, least: float):
        self.size, self.least = shingle_words, least
        self.by_length: dict[int, list[tuple[object, int, Counter]]] = {}
        for key, words in items:
            mark = int(Fingerprints(words, len(words)).of(np.array([0]), np.array([len(words)]))[0])
            self.by_length.setdefault(len(words), []).append((key, mark, Counter(shingles(words, shingle_words).tolist())))
        self.near = {}
        for length, group in self.by_length.items():
            marks = np.array([m for _, m, _ in group], np.uint64).view(np.uint16).reshape(-1, BLOCKS)
            self.near[length] = np.zeros((BLOCKS, 1 << 16), bool)
            for block in range(BLOCKS):
                self.near[length][block, (marks[:, block, None] ^ NEAR).ravel()] = True

    def matches(self, texts: pa.Array) -> dict[int, dict[object, tuple[float, int]]]:
        """For each text with a match: item, similarity and first word of its most similar window."""
        words, bounds = plain_words(texts)
        found: dict[int, dict[object, tuple[float, int]]] = {}
        if len(words) < self.size:
            return found
        prints, runs = Fingerprints(words, max(self.by_length)), shingles(words, self.size)
        sizes = np.diff(bounds)
        for length, group in self.by_length.items():
            step = max(length // 8, 1)
            docs = np.flatnonzero((sizes >= self.least * length) & (sizes >= self.size))
            room = np.maximum(sizes[docs] - length, 0)
            per_doc = -(-room // step) + 1
            owner = np.repeat(docs, per_doc)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
            start = bounds[owner] + np.minimum(number * step, np.repeat(room, per_doc))
            marks = prints.of(start, np.minimum(start + length, bounds[owner + 1]))
            parts = marks.view(np.uint16).reshape(-1, BLOCKS)
            near = self.near[length]
            maybe = np.flatnonzero(near[0][parts[:, 0]] | near[1][parts[:, 1]] | near[2][parts[:, 2]] | near[3][parts[:, 3]])
            for key, mark, weights in group:
                for k in maybe[np.bitwise_count(marks[maybe] ^ np.uint64(mark)) <= RADIUS]:
                    doc = int(owner[k])
                    best = self._best(runs, int(start[k]), length, step, int(bounds[doc]), int(bounds[doc + 1]), weights)
                    if best[0] >= self.least and best > found.get(doc, {}).get(key, (0.0, 0)):
                        found.setdefault(doc, {})[key] = best
        return found

    def _best(self, runs: np.ndarray, at: int, length: int, step: int, low: int, high: int, weights: Counter) -> tuple[float, int]:
        """The highest similarity among windows that begin within a step of ``at``, and where it begins in its text."""
        near = runs[max(at - step, low) : min(at + length + step, high) - self.size + 1].tolist()
        if sum(s in weights for s in near) < self.least * weights.total():
            return 0.0, 0
        begins = range(max(at - step, low), min(at + step, max(high - length, low)) + 1)
        return max((similarity(Counter(runs[b : min(b + length, high) - self.size + 1].tolist()), weights), low - b) for b in begins)


def item_blocks(items: DataFrame, id_col: str, text_col: str, shingle_words: int, lengths: int = 64, most: int = 5000) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Items as word hashes, in blocks of bounded size, by length. Items with fewer words than a shingle are left out."""
    block: list[tuple[object, np.ndarray]] = []
    texts = items.where(F.col(text_col).isNotNull()).select(id_col, text_col).distinct()
    for row in texts.orderBy(F.char_length(text_col), id_col).toLocalIterator():
        words = plain_words(pa.array([row[1]]))[0]
        if len(words) < shingle_words:
            continue
        if len(block) >= most or len({len(w) for _, w in block} | {len(words)}) > lengths:
            yield block
            block = []
        block.append((row[0], words))
    if block:
        yield block


def with_leaks(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
    shingle_words: int = 5, least: float = 0.8,
) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items found in each text, as (item, similarity, first_word).

    Words are compared in lower case and without punctuation. The items are a stated set of queries and go to the
    executors in blocks; each block reads the documents' texts once. A null text and an item with fewer words than a
    shingle match nothing; equal items under several ids are all listed. A column named ``leaks`` is replaced.
    """
    kind = items.schema[item_id].dataType.simpleString()
    leak = f"array<struct<item:{kind},similarity:double,first_word:int>>"
    kept = [c for c in docs.columns if c != "leaks"]
    out = docs.select(*kept, F.array().cast(leak).alias("leaks"))
    for block in item_blocks(items, item_id, item_text, shingle_words):
        out = _searched(out, kept, text_col, leak, ItemIndex(block, shingle_words, least))
    return out


def _searched(docs: DataFrame, kept: Iterable[str], text_col: str, leak: str, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names, source = [*kept, "leaks"], unused_name(docs, "text to search")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, source, 1 << 20):
            found = shared.value.matches(batch[source])
            leaks = batch["leaks"]
            if found:
                lists = leaks.to_pylist()
                for doc, items in found.items():
                    lists[doc] += [{"item": key, "similarity": s, "first_word": -at} for key, (s, at) in sorted(items.items())]
                leaks = pa.array(lists, leaks.type)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), leaks], names)

    return docs.withColumn(source, F.col(text_col)).mapInArrow(search, docs.schema)


def without_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with their own columns."""
    return with_leaks(docs, items, **options).where(F.size("leaks") == 0).select(*docs.columns)
