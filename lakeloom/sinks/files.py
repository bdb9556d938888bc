"""File writers: Parquet, Avro, fixed-count exports, single report files and format conversion.

Writers fail when the target exists unless the caller asks to replace or
append (``mode``), so a full refresh is always an explicit choice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.files import AVRO_FORMAT

# Without these, Spark's CSV writer trims the text it writes.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Snappy Parquet, optionally partitioned by columns whose values come from the data.

    Partitioned writes are rebalanced on the partition columns first, so each
    task writes few folders and a hot value is split over several files.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def write_avro(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
    avro_schema: str | None = None,
) -> None:
    """Avro files (Snappy by default); partition columns live in folder names, not in the records.

    ``avro_schema`` (JSON text, as in an ``.avsc`` file) fixes the record schema
    written, for example nullable unions and a record name shared with readers.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(AVRO_FORMAT).mode(mode).option("compression", compression)
    if avro_schema is not None:
        writer = writer.option("avroSchema", avro_schema)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def export(
    df: DataFrame,
    path: str,
    fmt: str,
    n_files: int,
    compression: str | None = None,
    header: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write exactly ``n_files`` files (for small report outputs consumed outside Spark).

    ``repartition`` rather than ``coalesce`` keeps the upstream stage parallel.
    """
    writer = df.repartition(n_files).write.mode(mode).format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        writer = writer.option("header", str(header).lower()).options(**KEEP_SPACES)
    writer.save(path)


def write_single_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] = (),
    mode: str = "errorifexists",
    file_name: str | None = None,
) -> None:
    """One CSV file with a header in folder ``path``, rows in the given order, under ``file_name`` if given.

    For report-sized results: the sort runs in parallel and one task writes.
    """
    if order_by:
        df = df.orderBy(*order_by)
    df.coalesce(1).write.mode(mode).option("header", "true").options(**KEEP_SPACES).csv(path)
    if file_name:
        session = df.sparkSession
        Path = session._jvm.org.apache.hadoop.fs.Path
        store = Path(path).getFileSystem(session._jsc.hadoopConfiguration())
        (written,) = store.globStatus(Path(f"{path}/part-*"))
        if not store.rename(written.getPath(), Path(path, file_name)):
            raise OSError(f"{written.getPath()} cannot be renamed to {file_name}")


def convert(
    spark: SparkSession,
    src: str | Sequence[str],
    dst: str,
    from_format: str,
    to_format: str,
    read_options: dict[str, str] | None = None,
    write_options: dict[str, str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Copy files from one format to another (CSV to JSON Lines, gzip TSV to plain TSV, ...)."""
    reader = spark.read.format(from_format)
    for key, value in (read_options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(src if isinstance(src, str) else list(src))
    writer = df.write.mode(mode).format(to_format)
    for key, value in ((KEEP_SPACES if to_format == "csv" else {}) | (write_options or {})).items():
        writer = writer.option(key, value)
    writer.save(dst)


def text_copy_column(column: str) -> str:
    """Name of the column that keeps a partition key's exact text."""
    return f"{column}_text"


def write_partitioned_text_key(
    df: DataFrame, path: str, column: str, fmt: str = "parquet", mode: str = "errorifexists"
) -> None:
    """Partition a table by a text column without losing the exact text.

    Folder partitioning turns both null and empty text into the default
    partition, so the exact value is also kept in the files as
    ``<column>_text``; :func:`read_partitioned_text_key` restores it.
    """
    out = df.withColumn(text_copy_column(column), F.col(column)).hint("rebalance", column)
    writer = out.write.mode(mode).format(AVRO_FORMAT if fmt == "avro" else fmt).partitionBy(column)
    if fmt == "avro":
        writer = writer.option("compression", "snappy")
    writer.save(path)


def read_partitioned_text_key(
    spark: SparkSession, path: str, column: str, columns: Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """Read a table written by :func:`write_partitioned_text_key`, columns in the given order.

    The exact text comes from the kept copy, so neither the default partition
    nor partition discovery's typing of folder names changes a value.
    """
    reader = spark.read.format(AVRO_FORMAT if fmt == "avro" else fmt)
    df = reader.load(path)
    copy = text_copy_column(column)
    return df.select([F.col(copy).alias(c) if c == column else F.col(c) for c in columns])
