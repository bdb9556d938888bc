"""Data-quality operators: null counts, duplicate keys, column profiles, load checks,
stage reconciliation and constraint violations.

Each profile is one or two passes over the data regardless of the column
count; results are one row per column or per key, never the rows themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def _unpivot_row(df: DataFrame, columns: Sequence[str], prefix_to_field: Mapping[str, str]) -> DataFrame:
    """Turn a one-row wide aggregate (``<prefix><i>`` per column) into one row per column."""
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"`{prefix}{i}`").alias(field) for prefix, field in prefix_to_field.items()],
        )
        for i, c in enumerate(columns)
    ]
    return df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column in one pass: ``column_name``, ``null_count``.

    Empty text and NaN are values, not nulls.
    """
    columns = df.columns
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return _unpivot_row(wide, columns, {"n": "null_count"})


def nan_counts(df: DataFrame) -> DataFrame:
    """NaN values per floating-point column."""
    columns = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "float")]
    wide = df.agg(*[F.count_if(F.isnan(F.col(f"`{c}`"))).alias(f"n{i}") for i, c in enumerate(columns)])
    return _unpivot_row(wide, columns, {"n": "nan_count"})


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values held by two or more rows, with how many; null keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def profile(df: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Per-column profile: counts, exact distinct count, range, mean, spread, quartiles, top value.

    Pass 1 (one aggregate over the wide table): count, nulls, min, max, mean,
    sample standard deviation and approximate quartiles of numeric columns.
    Pass 2 (long form): value frequencies per (column, value), combined
    map-side, give the exact distinct count and the most frequent value
    (smallest text on a tie). min/max compare numbers as numbers.
    Quartiles use a sketch whose rank error is at most ``relative_error``.
    """
    fields = df.schema.fields
    columns = [f.name for f in fields]
    numeric = {f.name for f in fields if isinstance(f.dataType, NumericType)}
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs: list[Column] = [F.count(F.lit(1)).alias("row_count")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count_if(c.isNull()).alias(f"nulls{i}"),
            F.min(c).cast("string").alias(f"min{i}"),
            F.max(c).cast("string").alias(f"max{i}"),
        ]
        if f.name in numeric:
            d = c.cast("double")
            aggs += [
                F.avg(d).alias(f"mean{i}"),
                F.stddev_samp(d).alias(f"sd{i}"),
                F.percentile_approx(d, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
            ]
        else:
            aggs += [
                F.lit(None).cast("double").alias(f"mean{i}"),
                F.lit(None).cast("double").alias(f"sd{i}"),
                F.lit(None).cast("array<double>").alias(f"q{i}"),
            ]
    wide = df.agg(*aggs)
    per_column = _unpivot_row(
        wide.select("*", *[F.col("row_count").alias(f"rc{i}") for i in range(len(columns))]),
        columns,
        {"rc": "row_count", "nulls": "null_count", "min": "min_value", "max": "max_value",
         "mean": "mean", "sd": "stddev", "q": "quartiles"},
    )
    # Long form: one (column, value) pair per cell; numeric values also keep
    # their number so ties on frequency break numerically.
    pairs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}`").cast("string").alias("value"),
            (F.col(f"`{c}`").cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"),
        )
        for c in columns
    ]
    long = df.select(F.explode(F.array(*pairs)).alias("s")).select("s.*").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value", "num").agg(F.count(F.lit(1)).alias("n"))
    # Highest frequency per column (a hash aggregate); only the tied values then
    # meet the smallest-value pick.
    best = freq.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"), F.max("n").alias("best_n")
    )
    tied = freq.join(best, "column_name").where(F.col("n") == F.col("best_n"))
    tops = tied.groupBy("column_name", "distinct_count").agg(
        F.min_by(F.col("value"), F.struct(F.col("num"), F.col("value"))).alias("top_value")
    )
    return (
        per_column.join(tops, "column_name", "left")
        .select(
            "column_name",
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("null_count").cast("bigint").alias("null_count"),
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
            "min_value",
            "max_value",
            "mean",
            "stddev",
            F.get(F.col("quartiles"), 0).alias("q1"),
            F.get(F.col("quartiles"), 1).alias("median"),
            F.get(F.col("quartiles"), 2).alias("q3"),
            "top_value",
        )
    )


def check_loaded(count: int, what: str = "load") -> int:
    """Fail unless a load produced rows; returns the count."""
    if count <= 0:
        raise RuntimeError(f"{what} inserted no rows")
    return count


def stage_counts(stages: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Row counts per (table, stage), side by side in one small table.

    Each stage is counted by its own aggregate; the union of single-row results
    is tiny.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(stage).alias("stage"), "row_count"
        )
        for (table, stage), df in stages.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violations(df: DataFrame, not_null: Sequence[str] = (), max_length: Mapping[str, int] | None = None) -> Column:
    """A boolean column: true for rows a table with these constraints would reject."""
    cond = F.lit(False)
    for c in not_null:
        cond = cond | F.col(c).isNull()
    for c, n in (max_length or {}).items():
        cond = cond | (F.length(F.col(c)) > n)
    return cond
