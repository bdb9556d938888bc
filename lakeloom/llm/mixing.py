"""Mix sources to target weights by systematic sampling.

Each source gets a target in words. Documents of a source are laid end to end,
each as long as its expected number of copies, and a document is emitted once
for every whole number its stretch crosses, counted from one random offset. Laying
them out by size spreads the draw over short and long documents alike, so the
words taken come close to the target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from lakeloom.llm.storage import stored
from lakeloom.llm.words import word_count


def shared_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its size, the excess is shared again.

    Sources without size get 0. If every source reaches its bound, less than ``total`` is shared.
    """
    targets = [0.0] * len(sizes)
    open_ = [k for k, size in enumerate(sizes) if size > 0]
    left = float(total)
    while open_:
        unit = left / sum(weights[k] for k in open_)
        over = [k for k in open_ if weights[k] * unit > most * sizes[k]]
        for k in over or open_:
            targets[k] = most * sizes[k] if over else weights[k] * unit
        if not over:
            break
        left -= sum(targets[k] for k in over)
        open_ = [k for k in open_ if k not in set(over)]
    return targets


def source_targets(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``sources`` (source, source_size) with ``target``; weights repeat over sources by code point, null last.

    There is one row per source, so the list is small enough for the driver.
    """
    rows = [(r[0], int(r[1])) for r in sources.collect()]
    rows.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [size for _, size in rows]
    targets = shared_targets(sizes, [weights[k % len(weights)] for k in range(len(rows))], sum(sizes), most)
    values = [(name, size, target) for (name, size), target in zip(rows, targets, strict=True)]
    return sources.sparkSession.createDataFrame(values, "source string, source_size long, target double")


def crossed(first: Column, last: Column, rate: Column, seed: int) -> Column:
    """Whole numbers that rows ``first`` to ``last`` of a source cross, each ``rate`` long, from the seed's offset."""
    offset = random.Random(seed).random()
    return (F.floor(last * rate + offset) - F.floor(first * rate + offset)).cast("long")


def planned_copies(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document: id, source, size, n_rows, source_size, target, before, rate, copies.

    Size is the number of words. Rows that share id, source and size are one entry: ``n_rows`` of them, after
    ``before`` other rows of their source, taken ``copies`` times in all; :func:`crossed` says how often each one is.
    ``seed`` fixes the one random offset; the same seed gives the same mix. A null text has size 0; a null source is
    a source of its own.
    """
    entry = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"))
    entry = entry.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("n_rows"))
    # Ranges of (source, size, id) cut a large source into many parts; part numbers follow the order.
    laid = stored(entry, "mix-sizes").repartitionByRange("source", "size", "id").withColumn("part", F.spark_partition_id())
    laid = stored(laid, "mix-ranges")
    parts = laid.groupBy("source", "part").agg(F.sum("n_rows").alias("rows"), F.sum(F.col("size") * F.col("n_rows")).alias("words"))
    parts = stored(parts, "mix-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)

    def rows_before(window: WindowSpec, column: str) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = parts.withColumn("earlier", rows_before(Window.partitionBy("source").orderBy("part"), "rows")).drop("rows", "words")
    parts = parts.join(targets, parts.source.eqNullSafe(targets.source)).select(parts["*"], "source_size", "target")
    laid = laid.withColumn("place", rows_before(Window.partitionBy("source", "part").orderBy("size", "id"), "n_rows"))
    joined = laid.join(parts, laid.source.eqNullSafe(parts.source) & (laid.part == parts.part))
    joined = joined.select(laid["*"], "source_size", "target", (F.col("earlier") + F.col("place")).alias("before"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    joined = joined.withColumn("rate", rate)
    copies = crossed(F.col("before"), F.col("before") + F.col("n_rows"), F.col("rate"), seed)
    return joined.select("id", "source", "size", "n_rows", "source_size", "target", "before", "rate", copies.alias("copies"))


def row_copies(plan: DataFrame, seed: int = 1, block: int = 10_000) -> DataFrame:
    """``plan`` with one row for each row of the documents, and in ``copies`` how often that one is taken."""
    last = F.col("n_rows") - 1
    blocks = plan.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(block).cast("long"))))
    each = blocks.withColumn("at", F.explode(F.sequence("from", F.least(F.col("from") + (block - 1), last))))
    first = F.col("before") + F.col("at")
    return each.withColumn("copies", crossed(first, first + 1, F.col("rate"), seed)).select(*plan.columns)


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 1, **options,
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as planned, with its own columns.

    Of rows that share id, source and size, some can be taken once more than others.
    """
    plan = stored(planned_copies(docs, id_col, source_col, text_col, seed=seed, **options).where("copies > 0"), "mix-plan")
    plan = plan.select(F.col("id").alias("plan_id"), F.col("source").alias("plan_source"), F.col("size").alias("plan_size"), "n_rows", "before", "rate")
    rows = docs.select(F.struct("*").alias("row"))
    repeats = not plan.where("n_rows > 1").isEmpty()
    # Equal rows are counted where they stand, so many copies of one travel as one.
    rows = rows.groupBy("row").agg(F.count(F.lit(1)).alias("n")) if repeats else rows.withColumn("n", F.lit(1))
    row = F.col("row")
    rows = rows.select("row", "n", row[id_col].alias("own_id"), row[source_col].cast("string").alias("own_source"), word_count(row[text_col]).alias("own_size"))
    others = F.lit(0)
    if repeats:
        alike = Window.partitionBy("own_id", "own_source", "own_size").orderBy("row")
        others = F.coalesce(F.sum("n").over(alike.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("others", others)

    def same(a: str, b: str) -> Column:
        return F.col(a).eqNullSafe(F.col(b))

    taken = rows.join(plan, same("own_id", "plan_id") & same("own_source", "plan_source") & same("own_size", "plan_size"))
    first = F.col("before") + F.col("others")
    taken = taken.withColumn("copies", crossed(first, first + F.col("n"), F.col("rate"), seed)).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
