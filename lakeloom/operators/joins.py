"""Join helpers: star enrichment, lookups that never fan out, and joins on hot keys.

Spark picks the kind of join by the size of each side; no helper forces a
broadcast. Where a side is too large to be sent to every task, the rows of a hot
key are spread over the tasks by a salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sent_to_all(df: DataFrame) -> bool:
    """True when Spark's own size estimate lets it send ``df`` to every task of a join; runs no job."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= limit


def hot_keys(df: DataFrame, key: str, share: float, fraction: float = 0.01, seed: int = 17) -> list:
    """Key values estimated to hold at least ``share`` of the rows (at most ``1 / share``).

    The estimate comes from a seeded sample of the key column, combined
    map-side; with ``fraction >= 1`` the count is exact. Callers use the list
    only to move work, so an estimate never changes a result.
    """
    keys = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1:
        keys = keys.sample(fraction=fraction, seed=seed)
    total = keys.count()
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return [r[0] for r in counts.where(F.col("__n") >= F.lit(share * total)).select(key).collect()]


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    spread_by: str | None = None,
    hot_share: float = 0.01,
    sample_fraction: float = 0.01,
) -> DataFrame:
    """Join a fact to a dimension on one key (``inner`` or ``left``), although a few keys may hold most of the facts.

    A dimension that Spark sends to every task needs no care. Otherwise the
    facts of each key with at least ``hot_share`` of the rows are dealt over as
    many salts as there are shuffle partitions, and the dimension rows of these
    keys are repeated once per salt, so no task gets all facts of a key.
    ``spread_by`` names a whole-number column that differs between the rows of a
    key; without it, rows are dealt by a hash of their values.
    """
    hot = [] if sent_to_all(dim) else hot_keys(fact, fact_key, hot_share, sample_fraction)
    if not hot:
        return fact.join(dim, fact[fact_key] == dim[dim_key], how)
    salts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A stored value, never a random one: a task that runs again must deal its rows as before.
    deal = F.col(spread_by) if spread_by else F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns])
    salted = fact.withColumn("__salt", F.when(F.col(fact_key).isin(hot), F.pmod(deal, F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    copies = F.when(F.col(dim_key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    repeated = dim.withColumn("__copy", F.explode(copies))
    on = (salted[fact_key] == repeated[dim_key]) & (F.col("__salt") == F.col("__copy"))
    return salted.join(repeated, on, how).drop("__salt", "__copy")


def enrich(
    fact: DataFrame,
    dimensions: Sequence[tuple[DataFrame, Column | str | Sequence[str], str]],
) -> DataFrame:
    """Join a fact to several dimensions in turn (star or snowflake).

    Each entry is ``(dimension, condition, how)``; dimensions should be projected
    to the columns needed before they are passed in.
    """
    out = fact
    for dim, on, how in dimensions:
        out = out.join(dim, on, how)
    return out


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add lookup columns to a stream of rows without dropping or multiplying them.

    The dimension is reduced to one row per key first, so a repeated key cannot
    fan rows out; of rows that differ, the one with the largest lookup columns, in
    their order, counts. Unmatched rows keep null lookup columns. Lookup columns
    that clash with existing names replace them. A single-key lookup spreads hot
    keys over several tasks (:func:`salted_join`).
    """
    keys = [on] if isinstance(on, str) else list(on)
    ref = dim.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("__found")).select(*keys, "__found.*")
    base = df.drop(*[c for c in columns if c in df.columns and c not in keys])
    if len(keys) == 1:
        ref = ref.withColumnRenamed(keys[0], "__lookup_key")
        joined = salted_join(base, ref, keys[0], "__lookup_key", "left")
        return joined.drop("__lookup_key")
    return base.join(ref, keys, "left")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (``NOT EXISTS``)."""
    return df.join(other.select(*keys), list(keys), "left_anti")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other``, never duplicated."""
    return df.join(other.select(*keys), list(keys), "left_semi")
