"""Words of whole texts, as native columns and as Arrow arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, as a regular expression.
GAP = r"[ \t-\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with primes added until no column of ``df`` has it."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "'"
    return name


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{GAP}|{GAP}$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, GAP))).cast("long")


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most_bytes`` of text, so that work memory stays bounded.

    A single longer text makes a run of its own.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(size.astype(np.int64)) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                run = batch.slice(a, b - a)
                # Joined to an empty array, the texts get buffers of their own; Arrow's text functions misread shared ones.
                own = pa.concat_arrays([run[column], run[column].slice(0, 0)])
                yield run.set_column(run.schema.get_field_index(column), column, own)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the bounds of each text's words (one more than texts)."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    bounds = np.asarray(split.offsets, dtype=np.int64)
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.empty(0, np.uint64)
    codes = coded.indices.to_numpy()
    real = (distinct != "")[codes] if len(distinct) else np.empty(0, bool)
    before = np.concatenate([[0], np.cumsum(real)])
    return hashes[codes[real]], before[bounds - bounds[0]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that nearby inputs have unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; the result is ``size - 1`` shorter."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count])
    return out


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text, A-Z in lower case, and the bounds of each text's set.

    A set is sorted. A text with fewer words is one shingle of all of them; a text without words has none.
    """
    hashes, bounds = hashed_words(pc.ascii_lower(texts.cast(pa.large_string())))
    count = np.diff(bounds)
    runs = np.where(count >= size, count - size + 1, (count > 0).astype(np.int64))
    ends = np.cumsum(runs)
    at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - runs), runs)
    every = shingles(np.concatenate([hashes, np.zeros(size, np.uint64)]), size)
    flat = every[at]
    for k in np.flatnonzero((count > 0) & (count < size)):
        own = hashes[bounds[k] : bounds[k + 1]]
        flat[ends[k] - 1] = shingles(own, len(own))[0]
    for a, b in zip(ends - runs, ends, strict=True):
        flat[a:b].sort()
    new = np.ones(len(flat), bool)
    new[1:] = flat[1:] != flat[:-1]
    new[(ends - runs)[runs > 0]] = True
    return flat[new], np.concatenate([[0], np.cumsum(new)])[np.concatenate([[0], ends])]
