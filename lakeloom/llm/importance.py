"""Draw the documents that read most like a target collection.

Runs of one to three words are hashed into a fixed number of buckets. A bucket
is worth how much more common it is in the target than in the collection, and a
document's weight is the sum over its runs. Random noise turns the highest
scores into a weighted draw without replacement. The lowest score still drawn is
found by weighted median of medians, so that only the documents drawn are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored
from lakeloom.llm.words import slices

#: Each byte as it counts in a word: A-Z in lower case, a blank for ASCII other than letters and digits.
WORD_BYTES = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)
#: What one more byte does to the lowest byte of a CRC-32.
CRC_STEP = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


@lru_cache(maxsize=4096)
def crc_shift(length: int) -> np.ndarray:
    """Table (4, 256) that carries each byte of a CRC-32 over ``length`` more bytes."""
    if length == 0:
        return np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    if length == 1:
        start = crc_shift(0)
        return CRC_STEP[start & 255] ^ (start >> 8)
    half, rest = crc_shift(length // 2), crc_shift(length - length // 2)
    return rest[0][half & 255] ^ rest[1][half >> 8 & 255] ^ rest[2][half >> 16 & 255] ^ rest[3][half >> 24]


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text and, for runs of 1 up to ``longest`` words, the bucket of every run and the bounds of each text's runs.

    A run's bucket is the CRC-32 of its words joined by one space. It is put together from those of its words, so
    that only distinct words are hashed byte by byte.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(WORD_BYTES[raw])])
    split = pc.split_pattern(plain, " ")
    coded = split.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    ends = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1]
    every = (distinct.buffers()[2] or b"") and distinct.buffers()[2].to_pybytes()
    first = np.fromiter((zlib.crc32(every[a:b]) for a, b in pairwise(ends.tolist())), np.uint32, len(distinct))
    lengths, kind = np.unique(np.diff(ends), return_inverse=True)

    def carried(crc: np.ndarray, tables: np.ndarray, table: np.ndarray) -> np.ndarray:
        parts = (tables[4 * table + k, crc >> 8 * k & 255] for k in range(4))
        return reduce(np.bitwise_xor, parts)

    def shifts(more: int) -> np.ndarray:
        return np.array([crc_shift(int(n) + more) for n in lengths], np.uint32).reshape(-1, 256)

    later, over_blank = carried(np.full(len(first), zlib.crc32(b" "), np.uint32), shifts(0), kind) ^ first, shifts(1)
    real = (ends[1:] > ends[:-1])[codes]
    codes = codes[real]
    split_at = np.asarray(split.offsets, dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(real)])[split_at - split_at[0]]
    n_words = np.diff(bounds)

    to_end = np.repeat(bounds[1:], n_words) - np.arange(len(codes))
    crc, found = first[codes], []
    for size in range(1, longest + 1):
        if size > 1:
            word = codes[size - 1 :]
            crc = carried(crc[: len(word)], over_blank, kind[word]) ^ later[word]
        runs = np.concatenate([[0], np.cumsum(np.maximum(n_words - size + 1, 0))])
        found.append(((crc % buckets)[to_end[: len(crc)] >= size], runs))
    return n_words, found


def _counts(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in slices(batches, "text"):
        for found, _ in feature_buckets(batch["text"], longest, buckets)[1]:
            total += np.bincount(found, minlength=buckets)
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 3, buckets: int = 10_000) -> list[int]:
    """How many runs of all texts fall into each bucket; ``buckets`` numbers, however large the table."""
    each = texts.select(F.col(text_col).alias("text")).mapInArrow(partial(_counts, longest=longest, buckets=buckets), "bucket long, n long")
    counts = dict(each.groupBy("bucket").agg(F.sum("n")).collect())
    return [counts.get(k, 0) for k in range(buckets)]


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, one added to each count."""
    n, all_source, all_target = len(source), sum(source) + len(source), sum(target) + len(target)
    ratios = ((t + 1) * all_source / ((s + 1) * all_target) for s, t in zip(source, target, strict=True))
    return np.fromiter((math.floor(1000 * math.log(r)) for r in ratios), np.int64, n)


def _weights(batches: Iterator[pa.RecordBatch], gains: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        n_words, runs = feature_buckets(batch["text"], longest, len(gains))
        n_features, weight = np.zeros_like(n_words), np.zeros_like(n_words)
        for found, bounds in runs:
            n_features += np.diff(bounds)
            weight += np.diff(np.concatenate([[0], np.cumsum(gains[found])])[bounds])
        yield pa.record_batch([batch["id"], pa.array(n_words), pa.array(n_features), pa.array(weight)], ["id", "n_words", "n_features", "weight"])


def draw_noise(id_: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by ``seed`` and the id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def _halves(batches: Iterator[pa.RecordBatch], pivot: int | None) -> Iterator[pa.RecordBatch]:
    """One partition's number and median of values above and below the pivot, and its number of equal ones."""
    values = np.concatenate([np.empty(0, np.int64), *(b.column(0).to_numpy() for b in batches)])
    above, below = (values[:0], values) if pivot is None else (values[values > pivot], values[values < pivot])
    row = {"equal": len(values) - len(above) - len(below)}
    for name, part in (("above", above), ("below", below)):
        row |= {f"n_{name}": len(part), name: int(np.partition(part, len(part) // 2)[len(part) // 2]) if len(part) else None}
    yield pa.RecordBatch.from_pylist([row], pa.schema([(k, pa.int64()) for k in ("n_above", "above", "equal", "n_below", "below")]))


def kth_largest(values: DataFrame, k: int) -> int:
    """The ``k``-th largest (from 1) of a stored column of whole numbers, without sorting it.

    Every pass splits what is left at the median of the partitions' medians, each weighted by its partition's size;
    at least a quarter of it drops out, wherever the wanted value lies. The driver sees one row per partition.
    """
    name = values.columns[0]
    left, pivot = values, None
    while True:
        parts = left.mapInArrow(partial(_halves, pivot=pivot), "n_above long, above long, equal long, n_below long, below long").collect()
        above, equal = sum(p["n_above"] for p in parts), sum(p["equal"] for p in parts)
        if above < k <= above + equal:
            return pivot
        side = "above" if k <= above else "below"
        if pivot is not None:
            left = left.where(F.col(name) > pivot if side == "above" else F.col(name) < pivot)
        k -= 0 if side == "above" else above + equal
        medians = sorted((p[side], p[f"n_{side}"]) for p in parts if p[f"n_{side}"])
        half, pivot = sum(n for _, n in medians) / 2, None
        if k < 1 or not medians:
            raise ValueError("there are fewer values than that")
        for median, n in medians:
            half -= n
            if half <= 0:
                pivot = median
                break


def ranked(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``rows`` numbered from 1 in an order over all of them, each range of the order in a task of its own."""
    laid = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "draw-ranges")
    # One row per range, so a window over all of them stays small.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = laid.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return laid.withColumn("place", place).join(sizes, "range").withColumn(name, F.col("before") + F.col("place")).drop("range", "place", "before")


def importance_draw(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    percent: int = 5, least_words: int = 20, seed: int = 42, longest: int = 3, buckets: int = 10_000,
) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank those drawn.

    Columns: id, n_words, n_features, weight, score, rank. Of the documents with ``least_words`` words, ``percent``
    per cent are drawn (rounded down), those with the highest scores; ties go to the smaller id, null ids last. The
    others have a null rank. A null or empty text has no features and weight 0. Rows that share an id have the same
    noise but are drawn one by one. An empty target weighs common words down and rare ones up.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    weighed = texts.mapInArrow(partial(_weights, gains=gains, longest=longest), f"id {id_type}, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + draw_noise(F.col("id"), seed)), "draw-scores")
    eligible = F.col("n_words") >= least_words
    drawn = percent * scored.where(eligible).count() // 100
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    wins = eligible & (F.col("score") >= kth_largest(scored.where(eligible).select("score"), drawn))
    # Ties at the lowest score drawn can be more than there is room for; their ranks tell.
    winners = ranked(scored.where(wins), [F.desc("score"), F.asc_nulls_last("id")])
    winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return winners.unionByName(scored.where(~wins).withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_draw` draws, with all their columns; rows that share an id come together."""
    drawn = importance_draw(docs, target, id_col, **options).where("rank is not null").select(F.col("id").alias("drawn id"))
    return docs.join(drawn, docs[id_col].eqNullSafe(drawn["drawn id"]), "left_semi")
