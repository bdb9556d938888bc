"""Cleaning operators: missing values, imputation, recoding, banding, de-duplication
and parsing of compound text fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.aggregates import exact_median

KEEP = object()  # recode: leave unmapped values as they are


def impute_group_mean(
    df: DataFrame,
    column: str,
    by: str | Sequence[str],
    out_type: str = "int",
) -> DataFrame:
    """Replace nulls in ``column`` with the group's mean of non-null values, rounded half up.

    The group means are a partial (map-side) aggregate, and only rows that need
    a value are joined to them, so a very large group is never gathered into
    one task and rows with a value are not shuffled; the means are already
    partitioned by key, so the join moves only the rows being filled. A group
    whose values are all null stays null.
    """
    keys = [by] if isinstance(by, str) else list(by)
    mean_col = f"__mean_{column}"
    means = df.groupBy(*keys).agg(F.avg(column).alias(mean_col)).where(F.col(mean_col).isNotNull())
    present = df.where(F.col(column).isNotNull()).withColumn(column, F.col(column).cast(out_type))
    missing = df.where(F.col(column).isNull())
    cond = [missing[k].eqNullSafe(means[k]) for k in keys]
    filled = (
        missing.join(means, cond, "left")
        .select(
            *[
                F.round(F.col(mean_col)).cast(out_type).alias(column) if c == column else missing[c]
                for c in df.columns
            ]
        )
    )
    return present.unionByName(filled)


def impute_median(df: DataFrame, column: str, approx_relative_error: float | None = None) -> DataFrame:
    """Replace nulls with the median of the non-null values, as a double.

    Exact by default (the mean of the two middle values for an even count),
    by a distributed selection (:func:`lakeloom.operators.aggregates.exact_median`);
    ``approx_relative_error`` uses a one-pass quantile sketch instead. Only the
    single median value reaches the driver.
    """
    if approx_relative_error is None:
        median = exact_median(df, column)
    else:
        accuracy = max(1, int(round(1.0 / approx_relative_error)))
        agg = F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy)
        median = df.agg(agg.cast("double").alias("m")).first()["m"]
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), F.lit(median).cast("double")))


def impute_mode(df: DataFrame, column: str) -> DataFrame:
    """Replace nulls with the most frequent non-null value, the smallest one on a tie.

    Values are counted in parallel (combined map-side), then the winner is a
    ``min_by`` over (-count, value) that each task reduces to one row.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    mode = counts.agg(F.min_by(F.col(column), F.struct(-F.col("__n"), F.col(column))).alias("m")).first()["m"]
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(mode)))


def recode(c: Column | str, mapping: Mapping[object, object], default: object = KEEP) -> Column:
    """Dictionary recode of a column.

    Unmapped (and null) values are kept with ``default=KEEP``, become null with
    ``default=None``, or take a constant otherwise.
    """
    col = F.col(c) if isinstance(c, str) else c
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    looked_up = F.try_element_at(F.create_map(*pairs), col)
    if default is KEEP:
        return F.coalesce(looked_up, col)
    if default is None:
        return looked_up
    return F.coalesce(looked_up, F.lit(default))


def bucketize(c: Column | str, bands: Sequence[tuple[float | None, str]], default: str | None) -> Column:
    """Label numeric ranges: ``bands`` is ``[(upper_bound_exclusive, label), ...]`` in
    ascending order; the first band whose bound exceeds the value wins. Values
    at or above the last bound take ``default``; null takes ``default`` too.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for upper, label in bands:
        cond = col < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key: an arbitrary survivor, or the row with the smallest
    ``order_by`` values (ascending, nulls first) when given.

    The ordered form is a ``min_by`` aggregate, which each task combines before
    the shuffle, so a key held by many rows is never sorted inside one task.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    others = [c for c in df.columns if c not in keys]
    survivor = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(*keys).agg(survivor.alias("__row")).select(*keys, "__row.*").select(*df.columns)


def parse_person_name(c: Column | str) -> tuple[Column, Column]:
    """Split ``"Surname, Title. Given Names (Other)"`` into (full name, title).

    Title: the text after the first comma up to the first dot, trimmed. Full
    name: the text after the first comma up to ``(``, trimmed, without its first
    word (the title) and without double quotes. Text without a comma gives nulls.
    """
    col = F.col(c) if isinstance(c, str) else c
    rest = F.when(F.instr(col, ",") > 0, F.regexp_extract(col, r"^[^,]*,(.*)$", 1))
    title = F.trim(F.substring_index(rest, ".", 1))
    before_paren = F.trim(F.substring_index(rest, "(", 1))
    words = F.split(before_paren, " ")
    tail = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    full_name = F.regexp_replace(F.array_join(tail, " "), '"', "")
    return full_name, title


def parse_range(c: Column | str, sep: str = "-") -> tuple[Column, Column]:
    """``'50000 - 70000'`` -> (50000, 70000) as ints; a missing part is null."""
    col = F.col(c) if isinstance(c, str) else c
    parts = F.split(col, sep)
    return (
        F.trim(F.get(parts, 0)).try_cast("int"),
        F.trim(F.get(parts, 1)).try_cast("int"),
    )
