"""Load strategies for lake tables: full refresh, append, partition replacement,
dated snapshots and insert-only loads.

Partition replacement uses dynamic partition overwrite: only the partitions
present in the batch are replaced, in one write, so a rerun of the same batch
leaves the table unchanged. Plain Parquet has no transactions, so one writer
per table is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.quality import check_loaded
from lakeloom.session import date_column, session_conf, shared_root
from lakeloom.sources.files import has_files


def spread_partitions(df: DataFrame, partition_by: Sequence[str], count: int | None = None) -> DataFrame:
    """Deal the table partitions of ``df`` over all shuffle partitions, or ``count`` if that is less, each to one task.

    For tables of many small partitions, where creating files takes longer than
    writing rows: a rebalance goes by bytes and leaves them all to a single task.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks if count is None else max(1, min(count, tasks)), *partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (creating the table on first use).

    The write option applies to path-based tables; catalog tables use
    :func:`overwrite_table_partitions`, because ``insertInto`` ignores the
    option and would replace every partition.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def overwrite_table_partitions(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Dynamic partition overwrite of a catalog table, created on the first load.

    ``insertInto`` binds by position, so the batch is first ordered like the table.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.mode("overwrite").partitionBy(*partition_by).format("parquet").saveAsTable(table)
        return
    ordered = df.select(*spark.table(table).columns)
    with session_conf(spark, **{"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        ordered.write.insertInto(table, overwrite=True)


def empty_partitions(spark: SparkSession, table: str, columns: Sequence[str], values: Iterable[Sequence]) -> None:
    """Remove every row of the catalog table's partitions at ``values``; the other partitions and the definition stay.

    ``columns`` are all partition columns, and each of ``values`` has one value per column.
    Dynamic partition overwrite never touches a partition that a batch brings no rows for.
    """
    others = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name not in columns)
    for partition in values:
        keys = ", ".join(f"`{c}` = " + ("NULL" if v is None else f"'{v}'") for c, v in zip(columns, partition, strict=True))
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({keys}) SELECT {others} WHERE false")


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append a batch; rerunning it stores its rows again."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_snapshot(df: DataFrame, path: str, delivery_date: dt.date | str, column: str = "delivery_date") -> None:
    """Append a whole result under a date partition (a dated history of snapshots)."""
    append(df.withColumn(column, date_column(delivery_date)), path, [column])


def unseen_rows(load: DataFrame, held: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct rows of ``load`` whose key ``held`` lacks; null keys are equal."""
    known = held.select(*[F.col(k).alias(f"__known_{k}") for k in keys]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"__known_{k}")) for k in keys]
    return load.distinct().join(known, cond, "left_anti")


def insert_only(
    load: DataFrame, target_path: str, keys: str | Sequence[str], require_rows: bool = True
) -> int:
    """Insert the distinct load rows whose key the target lacks; never update.

    Keys compare null-safely. The delta is computed from the target itself, so
    it is materialised (a reliable checkpoint in the shared folder) before the
    append; otherwise the append would change its own input. A missing target
    is created. Returns the number of inserted rows and, with ``require_rows``,
    fails when there are none.
    """
    spark = load.sparkSession
    shared_root(spark)
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = load.distinct()
    if has_files(spark, target_path):
        rows = unseen_rows(load, spark.read.schema(load.schema).parquet(target_path), keys)
    delta = rows.checkpoint()
    n = delta.count()
    if require_rows:
        check_loaded(n, f"insert into {target_path}")
    if n or not has_files(spark, target_path):
        delta.write.mode("append").parquet(target_path)
    return n
