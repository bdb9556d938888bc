"""Token ids in shard files that are wavelet matrices.

A shard keeps its ids as one bit-plane per bit of an id, with counts of ones
per block of bits. From the file alone it gives any token, counts a token in
any range and finds its occurrences, in as many steps as an id has bits.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.encoding import encoder
from lakeloom.llm.files import create_file, open_random
from lakeloom.llm.storage import stored
from lakeloom.llm.words import slices
from lakeloom.session import run_folder

MAGIC = b"WAVEMAT1"
BLOCK = 512


class WaveletMatrix:
    """Bit-planes of a sequence, most significant first; each plane is ordered by the bits above it."""

    def __init__(self, size: int, zeros: list[int], planes: np.ndarray, ones: np.ndarray):
        self.size, self.zeros, self.planes, self.ones = size, zeros, planes, ones

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        width = max(int(values.max()).bit_length(), 1) if len(values) else 1
        values = values.astype(np.uint16 if width <= 16 else np.uint32)
        blocks = len(values) // BLOCK + 1
        planes = np.zeros((width, blocks * BLOCK // 8), np.uint8)
        zeros = []
        for level in range(width):
            bit = (values >> (width - 1 - level)) & 1 == 1
            packed = np.packbits(bit)
            planes[level, : len(packed)] = packed
            low = values[~bit]
            zeros.append(len(low))
            values = np.concatenate([low, values[bit]])
        ones = np.bitwise_count(planes).reshape(width, blocks, BLOCK // 8).sum(axis=2, dtype=np.uint32)
        return cls(len(bit) if width else 0, zeros, planes, np.cumsum(ones, axis=1, dtype=np.uint32) - ones)

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block, byte = i // BLOCK, i // 8
        count = int(self.ones[level, block]) + int(np.bitwise_count(self.planes[level, block * BLOCK // 8 : byte]).sum())
        return count + (int(self.planes[level, byte]) >> (8 - i % 8)).bit_count() if i % 8 else count

    def _select(self, level: int, bit: int, k: int) -> int:
        """Place of the ``k``-th (from 0) bit of that value in a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            before = self._rank(level, i)
            bit = self._rank(level, i + 1) - before
            value = value * 2 + bit
            i = zeros + before if bit else i - before
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the copies of ``value`` from ``start`` to ``end`` stand below the last plane."""
        if value >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, end)
            bit = value >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if bit else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` from ``start`` up to ``end``."""
        a, b = self._range(value, start, self.size if end is None else end)
        return b - a

    def find(self, value: int, k: int) -> int:
        """Place of the ``k``-th (from 0) occurrence of ``value``."""
        a, b = self._range(value, 0, self.size)
        if not 0 <= k < b - a:
            raise IndexError(f"{value} occurs {b - a} times")
        place = a + k
        for level in range(len(self.zeros) - 1, -1, -1):
            bit = value >> (len(self.zeros) - 1 - level) & 1
            place = self._select(level, bit, place - self.zeros[level] if bit else place)
        return place

    def decode(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in range(len(self.zeros) - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.size).view(bool)
            values[self.zeros[level] :] |= values.dtype.type(1 << (len(self.zeros) - 1 - level))
            above = np.empty_like(values)
            above[~bit], above[bit] = values[: self.zeros[level]], values[self.zeros[level] :]
            values = above
        return values.astype(np.uint32)


def write_shard(folder: str, ids: np.ndarray, docs: pa.RecordBatch) -> str:
    """Write ids and their documents (id, n_tokens) to a new file in ``folder``; returns its path."""
    matrix = WaveletMatrix.build(ids)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema) as table:
        table.write_batch(docs)
    listed = sink.getvalue()
    head = json.dumps({"size": matrix.size, "zeros": matrix.zeros, "blocks": matrix.ones.shape[1], "docs": len(listed)}).encode()
    stream, path = create_file(folder, ".wavelet")
    with stream:
        for part in (MAGIC, len(head).to_bytes(4, "little"), head, listed, matrix.planes.tobytes(), matrix.ones.astype("<u4").tobytes()):
            stream.write(part)
    return path


def read_shard(path: str) -> tuple[pa.Table, WaveletMatrix]:
    """The documents of a shard file (id, n_tokens) and its ids."""
    with open_random(path) as file:
        if file.read(8) != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        head = json.loads(file.read(int.from_bytes(file.read(4), "little")))
        docs = pa.ipc.open_stream(file.read(head["docs"])).read_all()
        width, blocks = len(head["zeros"]), head["blocks"]
        planes = np.frombuffer(file.read(width * blocks * BLOCK // 8), np.uint8).reshape(width, -1)
        ones = np.frombuffer(file.read(width * blocks * 4), "<u4").reshape(width, blocks)
    return docs, WaveletMatrix(head["size"], head["zeros"], planes, ones)


def write_tokens(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = 2_000_000,
) -> DataFrame:
    """Encode all texts in the order of their ids into shard files; returns the list of files.

    One row per file: path, first_token (ids in all files before it), n_docs, n_tokens. ``end_id`` follows each
    document; a null text has no other id. Null ids come first; equal ids stand together in any order. A file holds
    at most ``shard_tokens`` ids beyond its last batch of texts.
    """
    folder = run_folder(docs.sparkSession, "token-shards")
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, ids, owners, counts, held = 0, [], [], [], 0

        def flush() -> pa.RecordBatch:
            listed = pa.record_batch([pa.chunked_array(owners).combine_chunks(), pa.array(np.concatenate(counts))], ["id", "n_tokens"])
            path = write_shard(folder, np.concatenate(ids), listed)
            row = {"part": TaskContext.get().partitionId(), "number": number, "path": path, "n_docs": listed.num_rows, "n_tokens": held}
            return pa.RecordBatch.from_pylist([row])

        for batch in slices(batches, "text"):
            own, n, _ = encoder(tokenizer).encode(batch["text"])
            ids.append(np.insert(own, np.cumsum(n), end_id))
            owners.append(batch["id"])
            counts.append(n + 1)
            held += len(ids[-1])
            if held >= shard_tokens:
                yield flush()
                number, ids, owners, counts, held = number + 1, [], [], [], 0
        if held:
            yield flush()

    files = stored(ordered.mapInArrow(write, "part long, number long, path string, n_docs long, n_tokens long"), "token-shard-list")
    # One row per file, so a window over all of them stays small.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"), "n_docs", "n_tokens")


def _documents(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            docs, matrix = read_shard(row["path"])
            ids = matrix.decode().astype("<u4")
            n = docs["n_tokens"].to_numpy()
            ends = np.cumsum(n)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - n, ends, strict=True)]
            columns = [docs["id"].combine_chunks(), pa.array(ends - n + row["first_token"]), docs["n_tokens"].combine_chunks(), pa.array(crc, pa.int64())]
            if with_ids:
                columns.append(pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), pa.array(ids.astype(np.int32))).cast(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])


def read_tokens(files: DataFrame, id_type: str = "long", with_ids: bool = False) -> DataFrame:
    """Documents of the listed shard files: id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before it.
    """
    schema = f"id {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    # A file fills a task well; beyond a number that Spark schedules well, tasks take several.
    spread = files.select("path", "first_token").repartition(min(max(files.count(), 1), 20_000))
    return spread.mapInArrow(partial(_documents, with_ids=with_ids), schema)
