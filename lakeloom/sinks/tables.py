"""Catalog table writers: managed tables, inserts that bind by name, CTAS and JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeloom.operators.columns import conform
from lakeloom.session import few_listing_tasks, session_conf
from lakeloom.sources.files import has_files


def define_table(spark: SparkSession, name: str, schema: StructType, location: str, partition_by: Sequence[str] = ()) -> None:
    """Create a Parquet table at ``location`` unless the catalog holds it; loads then keep its definition.

    Partitions that the folder already has, from an earlier session, belong to the table.
    """
    if spark.catalog.tableExists(name):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    partitions = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partitions} LOCATION '{location}'")
    if partition_by and has_files(spark, location):
        with few_listing_tasks(spark):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def save_table(
    df: DataFrame,
    name: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Write a managed table of a layer database (replacing or appending)."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def insert_into(
    df: DataFrame,
    table: str,
    mapping: Mapping[str, str] | None = None,
    overwrite: bool = False,
) -> None:
    """Append (or with ``overwrite`` fully refresh) an existing table, binding columns by name.

    ``mapping`` renames source columns to target names first. Target columns
    the source lacks are null; values that do not fit the target type become
    null rather than failing the load. The table keeps its definition.
    """
    spark = df.sparkSession
    if mapping:
        df = df.withColumnsRenamed(dict(mapping))
    target = spark.table(table).schema
    aligned = conform(df, target)
    with session_conf(spark, **{"spark.sql.sources.partitionOverwriteMode": "static"}):
        aligned.write.insertInto(table, overwrite=overwrite)


def full_refresh(df: DataFrame, table: str) -> None:
    """Empty and reload a table, keeping its definition (columns, partitioning, location)."""
    insert_into(df, table, overwrite=True)


def create_table_as(
    spark: SparkSession, name: str, df: DataFrame, location: str | None = None
) -> DataFrame:
    """Materialise a query as a managed, or with ``location`` an external, Parquet table."""
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int = 8,
) -> None:
    """Load rows into a relational table with a bounded number of parallel connections.

    ``mode='overwrite'`` truncates and reloads the table, keeping its definition.
    """
    writer = (
        df.write.mode(mode)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(num_partitions))
    )
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=dict(properties or {}))
