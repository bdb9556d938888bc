"""Token counts per section of a document.

Whole documents are encoded once; each token's span of characters is joined to
the sections it overlaps. A token that crosses a boundary is allocated by a
stated rule, so the counts of a document's sections add up to its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeloom.llm.encoding import encoder
from lakeloom.llm.words import slices

RULES = ("first", "last", "largest", "shared")


def allocated(start: np.ndarray, end: np.ndarray, opens: np.ndarray, closes: np.ndarray, rule: str) -> np.ndarray:
    """Tokens allocated to each section, from sorted token spans and sorted sections that do not overlap.

    A token inside one section counts there. One that overlaps several counts in the ``first``, the ``last`` or the
    one that holds its ``largest`` part (the earlier of equals), or is ``shared`` by characters. A token that
    overlaps no section, such as one between sections, counts nowhere.
    """
    low = np.searchsorted(closes, start, "right")
    high = np.searchsorted(opens, end, "left")
    hit = high > low
    start, end, low, high = start[hit], end[hit], low[hit], high[hit]
    if rule in ("first", "last"):
        return np.bincount(low if rule == "first" else high - 1, minlength=len(opens)).astype(float)
    single = high - low == 1
    out = np.bincount(low[single], minlength=len(opens)).astype(float)
    for a, b, i, j in zip(start[~single], end[~single], low[~single], high[~single], strict=True):
        part = np.minimum(b, closes[i:j]) - np.maximum(a, opens[i:j])
        if rule == "largest":
            out[i + part.argmax()] += 1
        else:
            out[i:j] += part / part.sum()
    return out


def section_tokens(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", delimiter: str = "\n", rule: str = "first",
) -> DataFrame:
    """Tokens of each section of each text: id, section, start, end, n_tokens, doc_tokens.

    Sections are the stretches up to and including each ``delimiter`` and are numbered from 0; ``start`` and
    ``end`` count characters. ``tokenizer`` is the path of a tokenizer file. A null or empty text has one empty section.
    Repeated rows give repeated results.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, section int, start long, end long, n_tokens double, doc_tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = pc.fill_null(batch[text_col].cast(pa.large_string()), "")
            _, tokens, spans = encoder(tokenizer, spans=True, remembered=1_000_000).encode(texts, spans=True)
            lines = pc.split_pattern(texts, delimiter)
            per_text = np.diff(np.asarray(lines.offsets, dtype=np.int64))
            last = np.cumsum(per_text) - 1
            length = pc.utf8_length(lines.flatten()).to_numpy(zero_copy_only=False).astype(np.int64) + len(delimiter)
            length[last] -= len(delimiter)
            # One axis for all texts of the run: each text's characters follow those of the one before.
            closes = np.cumsum(length)
            opens = closes - length
            base = opens[last - per_text + 1]
            at = np.repeat(base, tokens)
            owner = np.repeat(np.arange(len(texts)), per_text)
            filled = length > 0
            n = np.zeros(len(length))
            n[filled] = allocated(spans[:, 0] + at, spans[:, 1] + at, opens[filled], closes[filled], rule)
            number = np.arange(len(owner)) - np.repeat(last - per_text + 1, per_text)
            yield pa.RecordBatch.from_arrays([
                batch[id_col].take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array(opens - base[owner]),
                pa.array(closes - base[owner]), pa.array(n), pa.array(tokens[owner]),
            ], [id_col, "section", "start", "end", "n_tokens", "doc_tokens"])

    return docs.select(id_col, text_col).mapInArrow(count, schema)
