"""Relational tables read over JDBC, split into parallel range reads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a relational table, split into parallel range reads when a numeric column is given."""
    if partition_column and bounds:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=num_partitions,
            properties=dict(properties or {}),
        )
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
