"""Reorder documents so that a model learns to fill in a missing middle.

A text is cut at two drawn places between its units (a word with the white space
before it) into prefix, middle and suffix, and written with a marker before each
part and the middle last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.words import slices, unused_name

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
MARKERS = ("<P>", "<S>", "<M>")


class SkipList:
    """A text's units in order, with express lanes above them.

    Every link knows how many units and how many code points it passes. A link of one lane passes ``stride`` links of
    the lane below, so a unit is reached in a few steps per lane.
    """

    def __init__(self, code_points: Sequence[int], stride: int = 16):
        self.stride = stride
        links = (np.ones(len(code_points), np.int64), np.array(code_points, np.int64))
        self.lanes = [links]
        while len(links[0]) > stride:
            starts = np.arange(0, len(links[0]), stride)
            links = (np.add.reduceat(links[0], starts), np.add.reduceat(links[1], starts))
            self.lanes.append(links)

    def code_points_before(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        units = passed = link = 0
        for unit_width, width in reversed(self.lanes):
            link *= self.stride
            while link < len(width) and units + unit_width[link] <= rank:
                units += int(unit_width[link])
                passed += int(width[link])
                link += 1
        return passed


def infilled_text(text: str, draws: Sequence[int], percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, code points of prefix and middle, and the text in that form.

    ``draws`` are four whole numbers: two for the cuts, one for whether to reorder, one for which part leads.
    """
    widths = [len(unit) for unit in UNIT.findall(text)]
    n = len(widths)
    if not text or draws[2] % 100 >= percent or any(m in text for m in MARKERS):
        return n, "plain", None, None, text
    units = SkipList(widths)
    a, b = (units.code_points_before(rank) for rank in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first_percent:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def _infilled(batches: Iterator[pa.RecordBatch], text_col: str, digest: str, **shares: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text_col):
        drawn = ([int(d[k : k + 8], 16) for k in (0, 8, 16, 24)] for d in batch[digest].to_pylist())
        rows = [infilled_text(t or "", d, **shares) for t, d in zip(batch[text_col].to_pylist(), drawn, strict=True)]
        n, form, prefix, middle, text = zip(*rows, strict=True)
        counts = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
        described = pa.StructArray.from_arrays(counts, ["n_units", "form", "prefix_chars", "middle_chars"])
        batch = batch.set_column(batch.schema.get_field_index(text_col), text_col, pa.array(text, pa.string()))
        yield batch.set_column(batch.schema.get_field_index(digest), digest, described)


def infilled_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
) -> DataFrame:
    """``docs`` with ``percent`` per cent of the texts reordered, and how in a new last column ``infill``.

    ``infill`` holds n_units, form (plain, psm: prefix, suffix, middle; spm: suffix, prefix, middle), prefix_chars and
    middle_chars (null if plain). If ``docs`` has a column of that name, the new one's gets a prime. Empty texts and
    texts that hold a marker stay plain; a null text becomes empty. ``seed`` and a row's id fix its draws, so rows that
    share an id are cut alike; a null id counts as empty text.
    """
    name = unused_name(docs, "infill")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    described = f"`{name}` struct<n_units: long, form: string, prefix_chars: long, middle_chars: long>"
    cut = partial(_infilled, text_col=text_col, digest=name, percent=percent, suffix_first_percent=suffix_first_percent)
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.withColumn(name, digest).mapInArrow(cut, f"{own}, {described}")


def restored_text(text: Column, form: Column) -> Column:
    """The text as it was before it took ``form``."""
    parts = F.split(text, "<[PSM]>")
    first, second = F.when(form == "psm", F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2))), F.get(parts, F.lit(3))
    last = F.when(form == "psm", F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1)))
    return F.when(form == "plain", text).otherwise(F.concat(first, second, last))
