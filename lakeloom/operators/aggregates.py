"""Aggregations and reshaping: summaries, conditional counts, HAVING filters and pivots.

All aggregates here are decomposable, so Spark combines them map-side before
the shuffle and a hot key never ships its raw rows to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.session import stored


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    suffix: str = "_amount",
    decimal_scale: int | None = 10,
) -> DataFrame:
    """Sum, maximum, minimum and average of ``column`` per group; nulls ignored.

    With ``decimal_scale`` the sum is accumulated as a decimal, so money sums
    do not depend on the order rows arrive in; the average is that sum over
    the count of non-null values. A group with a value or a sum too large for
    the decimal is summed as doubles.
    """
    c = F.col(column)
    if decimal_scale is None:
        total, avg = F.sum(c), F.avg(c)
    else:
        exact = c.try_cast(f"decimal(38,{decimal_scale})")
        in_doubles = F.sum(c.cast("double"))
        total = F.when(F.count(exact) == F.count(c), F.coalesce(F.try_sum(exact).cast("double"), in_doubles)).otherwise(in_doubles)
        avg = F.try_divide(total, F.count(c))
    return df.groupBy(*keys).agg(
        total.alias(f"total{suffix}"),
        F.max(c).alias(f"max{suffix}"),
        F.min(c).alias(f"min{suffix}"),
        avg.alias(f"avg{suffix}"),
    )


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; a null condition does not count."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def aggregate_having(
    df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], count_name: str, min_rows: int
) -> DataFrame:
    """Aggregate per group, keeping groups with at least ``min_rows`` rows."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name), *aggs)
        .where(F.col(count_name) >= min_rows)
    )


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Mapping[str, str],
    value_col: str,
) -> DataFrame:
    """Long to wide: one column per listed pivot value holding the sum of ``value_col``.

    ``values`` maps each pivot value to its output column name; listing them
    avoids a discovery pass over the data. A missing cell is null. Rows whose
    pivot value is not listed are ignored.
    """
    listed = list(values)
    wide = df.where(F.col(pivot_col).isin(listed)).groupBy(*keys).pivot(pivot_col, listed).agg(
        F.sum(value_col)
    )
    return wide.withColumnsRenamed(dict(values))


def conditional_sums(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Mapping[str, str],
    value_col: str,
) -> DataFrame:
    """Same result as :func:`pivot_sum` but keeps groups that have no listed value
    (their cells are null); one pass, one aggregate per output column."""
    aggs = [
        F.sum(F.when(F.col(pivot_col) == F.lit(v), F.col(value_col))).alias(name)
        for v, name in values.items()
    ]
    return df.groupBy(*keys).agg(*aggs)


def narrowed(counts: DataFrame, rank: int, buckets: int = 64, most: int = 10_000) -> tuple[DataFrame, int]:
    """Cut ``counts`` (distinct ``value`` with its ``n`` rows) down to at most ``most`` values around a rank.

    Returns them with the number of rows whose value is smaller. Each pass splits
    the range left into ``buckets`` by sketch quantiles and keeps the one that
    holds the row at ``rank`` (from 0), so the work per pass shrinks and no
    task ever holds a fixed share of the values.
    """
    before, held = 0, counts
    while held.limit(most + 1).count() > most:
        bounds = sorted(set(held.approxQuantile("value", [k / buckets for k in range(1, buckets)], 0.2 / buckets)))
        bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col("value")))
        totals = sorted(held.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n")).collect())
        for number, n in totals:
            if rank < before + n:
                held = held.where(bucket == number)
                break
            before += n
        else:
            raise ValueError("rank outside the data")
    return held, before


def exact_median(df: DataFrame, column: str) -> float | None:
    """The exact median of the non-null values (mean of the two middle values for
    an even count), found without holding every distinct value in one task.

    Value counts are a partial aggregate, so a value held by many rows collapses
    map-side; the lower middle value is then selected by :func:`narrowed`.
    """
    filled = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("double").alias("value"))
    counts = stored(filled.agg(F.count(F.lit(1)).alias("n")), "value_counts")
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return None
    low, high = (total - 1) // 2, total // 2
    held, before = narrowed(counts, low)
    for value, n in held.orderBy("value").collect():
        before += n
        if before > low:
            break
    after = value if before > high else counts.where(F.col("value") > value).agg(F.min("value")).first()[0]
    return (value + after) / 2.0
