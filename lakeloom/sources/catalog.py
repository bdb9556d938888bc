"""Catalog helpers: layer databases bound to folders, and tables over files in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_layer(spark: SparkSession, database: str, location: str) -> str:
    """Create a lake layer: a database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def keep_registered(spark: SparkSession, name: str, path: str, fmt: str) -> None:
    """Register files in place under ``name``, or bring an existing table up to date with its files."""
    if not spark.catalog.tableExists(name):
        register_external(spark, name, path, fmt)
        return
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def register_external(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """A catalog table over files in place (CSV, JSON, Parquet, ...); the files stay where they are.

    Partition folders (``key=value``) become catalog partitions.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    table = spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return table
