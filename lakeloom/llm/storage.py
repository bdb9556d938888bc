"""Tables and files that a job keeps in the shared folder while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeloom.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared root and read it back.

    Later steps then neither recompute it nor depend on any single executor.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
