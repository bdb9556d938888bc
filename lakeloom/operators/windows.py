"""Ranking operators: ranks within groups, top-n per group and a global dense rank
that does not gather the table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.operators.joins import salted_join
from lakeloom.session import shared_root


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank with gaps inside each group (ties share a rank).

    Each group is ordered inside one task, so use it on bounded groups (for
    example after aggregation, as season standings are); for the best rows of
    large groups use :func:`top_n_per_group`.
    """
    return df.withColumn(name, F.rank().over(Window.partitionBy(*by).orderBy(*order)))


def dense_rank_within(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "dense_rank"
) -> DataFrame:
    """Rank without gaps inside each group (bounded groups; see :func:`rank_within`)."""
    return df.withColumn(name, F.dense_rank().over(Window.partitionBy(*by).orderBy(*order)))


def group_average(df: DataFrame, column: str, by: Sequence[str], name: str) -> DataFrame:
    """The average of ``column`` over each group, on every row of the group.

    Computed as a partial aggregate joined back on the group key (null-safe),
    so a very large group is never sorted inside one task as a window would.
    """
    means = df.groupBy(*by).agg(F.avg(column).alias(name))
    renamed = means.select(*[F.col(k).alias(f"__g_{k}") for k in by], name)
    cond = [F.col(k).eqNullSafe(F.col(f"__g_{k}")) for k in by]
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"__g_{k}" for k in by])


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Rows holding the ``n`` best distinct values of the ordering per group; ties are all kept.

    The filter on the rank lets Spark plan a group limit before the shuffle, so
    each task forwards at most the rows that can still qualify, even for a hot group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("__dr", F.dense_rank().over(w)).where(F.col("__dr") <= n).drop("__dr")


def dense_rank_global(
    df: DataFrame,
    column: str,
    name: str = "dense_rank",
    values_per_partition: int = 1_000_000,
) -> DataFrame:
    """Ascending dense rank of ``column`` over the whole table, nulls first (rank 1).

    A window with no partition would move every row into one task. Instead:
    1. the distinct values are computed (partial aggregation, so a value held
       by a third of the rows collapses map-side) and checkpointed;
    2. distinct values are unique, so their dense rank is their position, which
       :func:`row_number_global` numbers per range partition with offsets, using
       about one partition per ``values_per_partition`` values;
    3. rows are joined back to their value's rank; rows that share a frequent
       value are spread over several tasks.
    """
    value = F.col(column)
    shared_root(df.sparkSession)  # reliable checkpoints go to the shared folder
    every_value = df.select(value.alias("__v")).distinct().checkpoint()
    has_null = every_value.where(F.col("__v").isNull()).limit(1).count() > 0
    distinct_values = every_value.where(F.col("__v").isNotNull())
    n_values = distinct_values.count()
    if n_values == 0:
        return df.withColumn(name, F.lit(1))
    partitions = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_values // values_per_partition))
    positions = row_number_global(distinct_values, [F.asc("__v")], "__pos", partitions)
    ranked = positions.select("__v", (F.col("__pos") + F.lit(1 if has_null else 0)).cast("int").alias("__rank"))
    # Null values match nothing and take rank 1.
    joined = salted_join(df, ranked, column, "__v", "left")
    return joined.withColumn(name, F.coalesce(F.col("__rank"), F.lit(1))).drop("__v", "__rank")


def row_number_global(
    df: DataFrame, order: Sequence[Column], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """1-based position of every row in an order over the whole table, without a
    single-task window.

    Rows are range-partitioned on the ordering and checkpointed, which fixes the
    partition of every row; each partition numbers its own rows, and the
    partition sizes (one number per partition reaches the driver) give the
    offsets. Rows tied on the whole ordering get distinct, arbitrary positions.
    Equal ordering values share a range partition, so apply it to distinct
    values or aggregated groups (as the global dense rank and the dominance
    rankings do), not to raw rows where one value may hold a third of the table.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["__part"]):
        offsets += [F.lit(row["__part"]), F.lit(running)]
        running += row["n"]
    if not offsets:
        return ranged.drop("__part").withColumn(name, F.lit(None).cast("int"))
    local = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    position = (local + F.element_at(F.create_map(*offsets), F.col("__part"))).cast("int")
    return ranged.withColumn(name, position).drop("__part")
