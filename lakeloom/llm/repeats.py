"""Remove long passages that stand more than once, byte for byte, anywhere in a collection.

Whether a string of ``length`` bytes starts at two places is a question of the
suffixes there, sorted to that depth. Suffixes are put into buckets by their
first bytes, and buckets with several members are refined by the identifiers of
the buckets at later offsets, level by level, until each string of full length is
known to be single or not.

Two savings keep the work small. Neighbouring suffixes move together: each string
has an anchor, the place in its first half whose next bytes hash lowest, and the
strings that share an anchor form a block, which is split only if its bucket holds
different blocks. And buckets are named by fingerprints of their bytes instead of
ranks, so that a task can name them without seeing the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.files import create_file, open_stream
from lakeloom.llm.storage import stored
from lakeloom.llm.words import mixed, slices, unused_name
from lakeloom.session import run_folder

SCALE = np.uint64(0x9E3779B97F4A7C15)
#: Places hashed at a time, and the bits that hold a place among them.
STRETCH, PLACE = 1 << 18, np.uint64((1 << 20) - 1)


class Blocks(NamedTuple):
    """Strings by the places where they start, from ``first`` to ``last``, and the anchor that they share."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray

    def pick(self, which: np.ndarray) -> Blocks:
        return Blocks(self.first[which], self.last[which], self.anchor[which])


def anchored_blocks(data: bytes, bounds: np.ndarray, length: int) -> Blocks:
    """All strings of ``length`` bytes in the texts that ``bounds`` part, in blocks that share an anchor."""
    reach, found = length // 2, []
    for start in range(0, len(data) - length + 1, STRETCH):
        size = min(STRETCH, len(data) - length + 1 - start) + reach - 1
        grams = np.ndarray(size, "<u8", data, start, (1,))
        lowest, width = (grams * SCALE) & ~PLACE | np.arange(size, dtype=np.uint64), 1
        while width < reach:
            step = min(width, reach - width)
            lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
        anchor = (lowest & PLACE).astype(np.int64) + start
        new = np.flatnonzero(np.diff(anchor, prepend=-1))
        found.append((new + start, anchor[new]))
    if not found:
        return Blocks(*np.zeros((3, 0), np.int64))
    first, anchor = (np.concatenate(x) for x in zip(*found, strict=True))
    new = np.diff(anchor, prepend=-1) != 0
    first, anchor = first[new], anchor[new]
    last = np.append(first[1:], len(data) - length + 1) - 1
    # Strings that run over the end of a text are none; an anchor lies in the text of its strings.
    text = np.searchsorted(bounds, anchor, "right") - 1
    blocks = Blocks(np.maximum(first, bounds[text]), np.minimum(last, bounds[text + 1] - length), anchor)
    return blocks.pick(blocks.first <= blocks.last)


def split_blocks(blocks: Blocks, size: int) -> Blocks:
    """Blocks cut where the distance to the anchor is a multiple of ``size``."""
    near, far = (blocks.anchor - blocks.last) // size, (blocks.anchor - blocks.first) // size
    n = far - near + 1
    each = np.repeat(np.arange(len(n)), n)
    part = near[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
    first, last, anchor = blocks.pick(each)
    return Blocks(np.maximum(first, anchor - (part + 1) * size + 1), np.minimum(last, anchor - part * size), anchor)


def bucket_names(data: bytes, start: np.ndarray, end: np.ndarray, q: int, salt: np.ndarray) -> np.ndarray:
    """Identifiers of strings of at least ``q`` bytes: that of the first ``q``, refined by those at later offsets."""
    eights = np.ndarray(max(len(data) - 7, 0), "<u8", data, 0, (1,))

    def of_q(places: np.ndarray) -> np.ndarray:
        names = np.zeros(len(places), np.uint64)
        for k in [*range(0, q - 8, 8), q - 8]:
            names = (names ^ eights[places + k]) * SCALE
            names ^= names >> np.uint64(32)
        return names

    names, at = of_q(start), start.copy()
    while len(more := np.flatnonzero(at + q < end)):
        at[more] = np.minimum(at[more] + q, end[more] - q)
        names[more] = mixed(names[more] * SCALE + of_q(at[more]))
    return mixed(names ^ mixed(salt.astype(np.uint64) * SCALE)).view(np.int64)


class Level(NamedTuple):
    """Blocks of one level of refinement, with their names."""

    blocks: Blocks
    size: int
    whole: np.ndarray

    @classmethod
    def of(cls, data: bytes, blocks: Blocks, size: int, length: int) -> Level:
        """Named by all bytes of a block's strings and by how these lie to the anchor."""
        first, last, anchor = blocks
        salt = (anchor - first) << 40 | (last - first) << 20 | size
        return cls(blocks, size, bucket_names(data, first, last + length, length - length // 2 + 1, salt))

    def shared(self, data: bytes, length: int) -> np.ndarray:
        """Names of the bytes that all strings of a block at that distance from an anchor share."""
        part = (self.blocks.anchor - self.blocks.last) // self.size
        start = self.blocks.anchor - part * self.size
        return bucket_names(data, start, start - self.size + 1 + length, length - length // 2 + 1, part << 20 | self.size)


def levels(data: bytes, bounds: np.ndarray, length: int, refined: np.ndarray) -> Iterator[Level]:
    """The blocks of each level; those named in ``refined`` are split for the next."""
    reach = length // 2
    blocks = anchored_blocks(data, bounds, length)
    for size in (reach, max(round(reach**0.5), 2), 1):
        level = Level.of(data, blocks if size == reach else split_blocks(blocks, size), size, length)
        yield level
        names, place = np.unique(level.whole, return_index=True)
        blocks = level.blocks.pick(np.sort(place[np.isin(names, refined)]))


def _write_parts(batches: Iterator[pa.RecordBatch], text_col: str, folder: str, part_bytes: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def flush() -> pa.RecordBatch:
        stream, path = create_file(folder, ".arrow")
        with stream, pa.ipc.new_stream(stream, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
            for batch in held:
                file.write_batch(batch)
        return pa.record_batch([pa.array([number]), pa.array([path])], ["part", "path"])

    for batch in slices(batches, text_col):
        held.append(batch)
        size += pc.sum(pc.binary_length(batch[text_col])).as_py() or 0
        if size >= part_bytes:
            yield flush()
            number, held, size = number + 1, [], 0
    if held:
        yield flush()


def _read_part(path: str, text_col: str) -> tuple[pa.Table, bytes, np.ndarray]:
    """Rows of a part, the bytes of all its texts, and the bounds of each text."""
    with open_stream(path) as stream:
        rows = pa.ipc.open_stream(stream).read_all().combine_chunks()
    texts = pc.fill_null(rows[text_col].cast(pa.large_binary()), b"")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return rows, b"".join(texts.to_pylist()), np.concatenate([[0], np.cumsum(sizes)])


def _names(known: pa.Table, text_col: str, length: int, depth: int) -> pa.Table:
    """What a part holds at one level of refinement, each distinct block once."""
    path, part = known["path"].drop_null()[0].as_py(), known["part"][0].as_py()
    refined = known["name"].filter(known["refine"]).to_numpy()
    if depth and not len(refined):
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.bool_())], ["part", "bucket", "name", "twice"])
    _, data, bounds = _read_part(path, text_col)
    for at, level in enumerate(levels(data, bounds, length, refined)):
        if at == depth:
            names, place, n = np.unique(level.whole, return_index=True, return_counts=True)
            distinct = level._replace(blocks=level.blocks.pick(place))
            columns = [np.full(len(names), part), distinct.shared(data, length), names, n > 1]
            return pa.table([pa.array(c) for c in columns], ["part", "bucket", "name", "twice"])
    raise ValueError(f"there is no level {depth}")


def _repeated_or_open(names: DataFrame) -> DataFrame:
    """Blocks that stand elsewhere too (``repeated``), and those that one part must ``refine``.

    A bucket that holds different blocks may hide equal strings in them. Of equal blocks, one is refined for all.
    """
    bucket, same = Window.partitionBy("bucket"), Window.partitionBy("bucket", "name")
    marked = names.select(
        "part", "name",
        (F.sum(F.when(F.col("twice"), 2).otherwise(1)).over(same) > 1).alias("repeated"),
        ((F.min("name").over(bucket) < F.max("name").over(bucket)) & (F.min("part").over(same) == F.col("part"))).alias("refine"),
    )
    return marked.where("repeated or refine")


def repeated_spans(blocks: list[Blocks], bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of each maximal run of bytes that strings of these blocks cover."""
    first, last = (np.concatenate([b[k] for b in blocks]) for k in (0, 1))
    order = np.argsort(first, kind="stable")
    start, end = first[order], last[order] + length
    text = np.searchsorted(bounds, start, "right") - 1
    reached = np.maximum.accumulate(end)
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (start > np.concatenate([[-1], reached[:-1]])))
    return text[new], start[new], np.maximum.reduceat(end, new) if len(new) else end


def _remaining(known: pa.Table, text_col: str, length: int, fields: list[str]) -> pa.Table:
    rows, data, bounds = _read_part(known["path"].drop_null()[0].as_py(), text_col)
    repeated, refined = (known["name"].filter(known[k]).to_numpy() for k in ("repeated", "refine"))
    found = [at.blocks.pick(np.isin(at.whole, repeated)) for at in levels(data, bounds, length, refined)] if len(repeated) else []
    text, start, end = repeated_spans(found or [Blocks(*np.zeros((3, 0), np.int64))], bounds, length)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start] += 1
    edges[end] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
    left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.frombuffer(data, np.uint8)[kept])])
    spans = pa.StructArray.from_arrays([pa.array(start - bounds[text]), pa.array(end - bounds[text])], ["start", "end"])
    of_text = np.searchsorted(text, np.arange(len(rows) + 1)).astype(np.int32)
    own = [rows[c] for c in rows.column_names if c != text_col]
    return pa.table([*own, left.cast(pa.binary()), pa.ListArray.from_arrays(of_text, spans)], fields)


def without_repeats(docs: DataFrame, text_col: str = "text", length: int = 200, part_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` without every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Texts are judged as UTF-8 and as they come in; strings never cross from one text to the next, may overlap, and
    count in the same text too, so that no copy of a passage remains. The text column gives way to two new last ones:
    ``kept``, the bytes that remain, and ``removed``, the (start, end) of each cut, in bytes. If ``docs`` has columns
    of these names, the new ones get a prime. A null text counts as empty. Rows with equal texts are copies of each
    other, whatever their ids. ``length`` is at least 16.
    """
    spark = docs.sparkSession
    write = partial(_write_parts, text_col=text_col, folder=run_folder(spark, "repeat-parts"), part_bytes=part_bytes)
    parts = stored(docs.mapInArrow(write, "part long, path string"), "repeat-part-list")
    # A part is some megabytes of text, so each can have a task of its own, up to a number that Spark schedules well.
    tasks = min(max(parts.count(), 1), 20_000)
    listed = parts.select("part", "path", F.lit(None).cast("long").alias("name"), F.lit(False).alias("repeated"), F.lit(False).alias("refine"))
    known = listed

    def names_at(depth: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: _names(group, text_col, length, depth)

    for depth in range(3):
        held = known.repartition(tasks, "part").groupBy("part").applyInArrow(names_at(depth), "part long, bucket long, name long, twice boolean")
        marked = stored(_repeated_or_open(held), "repeat-names").withColumn("path", F.lit(None).cast("string"))
        known = known.unionByName(marked)
    own = [f for f in docs.schema if f.name != text_col]
    fields = [f"c{k}" for k in range(len(own) + 2)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(fields, [*(f.dataType.simpleString() for f in own), "binary", "array<struct<start: long, end: long>>"], strict=True))
    left = known.repartition(tasks, "part").groupBy("part").applyInArrow(lambda group: _remaining(group, text_col, length, fields), schema)
    return left.toDF(*(f.name for f in own), unused_name(docs, "kept"), unused_name(docs, "removed"))
