"""File readers: delimited text, CSV, JSON, Parquet, Avro, and folder-level helpers.

Every reader takes a declared schema where the caller has one, so no job pays a
discovery scan; inference is opt-in.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from fnmatch import fnmatch
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeloom.operators.sets import union_drifting

# Spark's Avro data source, addressed by class name so it also resolves where the
# short name "avro" is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def string_schema(columns: Sequence[str]) -> StructType:
    """A schema of nullable text columns, as landed text tables are typed."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = "|"
) -> DataFrame:
    """Delimited text as all-string columns, with no quoting.

    A header line is not skipped: it stays a data row, as in text tables landed
    without header handling. An empty field stays an empty string and only
    ``\\N`` reads as null. Lines are split on the separator, so a line with
    fewer fields gives nulls for the missing ones.
    """
    parts = F.split(F.col("value"), re.escape(sep), -1)
    cols = []
    for i, name in enumerate(columns):
        piece = F.get(parts, i)
        cols.append(F.when(piece != F.lit("\\N"), piece).alias(name))
    return spark.read.text(path).select(cols)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    infer: bool = False,
    sep: str = ",",
    **options: str,
) -> DataFrame:
    """CSV (also tab-separated or gzip, by suffix) with a declared or inferred schema.

    Columns of a declared schema bind by position, so callers with a named
    subset select it afterwards.
    """
    reader = spark.read.option("header", str(header).lower()).option("sep", sep)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path if isinstance(path, str) else list(path))


def read_json(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    *,
    multiline: bool = False,
    **options: str,
) -> DataFrame:
    """JSON Lines, or with ``multiline`` a top-level array per file (one row per element).

    Multi-line files cannot be split, so large inputs should be repartitioned
    after reading.
    """
    reader = spark.read.option("multiLine", str(multiline).lower())
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path if isinstance(path, str) else list(path))


def read_avro(
    spark: SparkSession, path: str, avro_schema: str | None = None
) -> DataFrame:
    """Avro files or a partitioned Avro folder, optionally read through an external schema."""
    reader = spark.read.format(AVRO_FORMAT)
    if avro_schema is not None:
        reader = reader.option("avroSchema", avro_schema)
    return reader.load(path)


def list_files(spark: SparkSession, folder: str, pattern: str | None = None) -> list[str]:
    """Paths of the files under a folder (recursively), optionally matching a glob.

    Only the file listing reaches the driver; file contents are not read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return sorted(r.path for r in reader.load(folder).select("path").collect())


def has_files(spark: SparkSession, path: str, pattern: str | None = None) -> bool:
    """True when ``path`` exists and holds at least one (matching) file; looks no further than the first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return False
    found = store.listFiles(folder, True)
    while found.hasNext():
        name = found.next().getPath().getName()
        if not name.startswith(("_", ".")) and fnmatch(name, pattern or "*"):
            return True
    return False


def read_auto(spark: SparkSession, folder: str, **csv_options: str) -> DataFrame:
    """Read a folder as Parquet when it holds Parquet files, else as CSV with header.

    Partition columns in folder names are kept. Raises ``FileNotFoundError``
    when the folder holds neither.
    """
    paths = list_files(spark, folder)
    single = len(paths) == 1 and paths[0].endswith("/" + urlsplit(folder).path.strip("/"))
    base = {} if single else {"basePath": folder}  # a single file has no partition folders
    if any(p.endswith(".parquet") for p in paths):
        return spark.read.options(**base).parquet(*[p for p in paths if p.endswith(".parquet")])
    csv_paths = [p for p in paths if p.endswith((".csv", ".csv.gz", ".csv.bz2"))]
    if csv_paths:
        return read_csv(spark, csv_paths, infer=True, **base, **csv_options)
    raise FileNotFoundError(f"no Parquet or CSV files under {folder}")


def read_glob(
    spark: SparkSession,
    folder: str,
    pattern: str,
    fmt: str = "csv",
    file_column: str | None = "source_file",
    **options: str,
) -> DataFrame:
    """Read the files of a folder that match a glob, tagging each row with its file name.

    File names in the metadata column are URL-encoded (a space arrives as %20),
    so they are decoded.
    """
    reader = spark.read.format(fmt).option("pathGlobFilter", pattern)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load(folder)
    if file_column:
        df = df.withColumn(file_column, F.try_url_decode(F.col("_metadata.file_name")))
    return df


def listed_files(
    spark: SparkSession, manifest: DataFrame, name_col: str, base: str
) -> tuple[list[str], list[str]]:
    """Names in a manifest, each once and in order: those of files below ``base``, and those that it lacks.

    Only the manifest and the listing of the folder reach the driver.
    """
    names = sorted({r[0].lstrip("/") for r in manifest.select(name_col).where(F.col(name_col).isNotNull()).collect()})
    root = spark._jvm.org.apache.hadoop.fs.Path(base)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/")
    held = {unquote(urlsplit(path).path).removeprefix(f"{root}/") for path in list_files(spark, base)}
    return [n for n in names if n in held], [n for n in names if n not in held]


def read_manifest(
    spark: SparkSession, manifest: DataFrame, name_col: str, base: str, read: Callable[[list[str]], DataFrame]
) -> tuple[DataFrame, list[str]]:
    """The files below ``base`` that a manifest lists, as one DataFrame, and the names of those that are not there.

    ``read`` gets the paths of the files that exist, each once.
    """
    found, missing = listed_files(spark, manifest, name_col, base)
    if not found:
        raise FileNotFoundError(f"no file that the manifest lists is in {base}")
    return read([f"{base.rstrip('/')}/{n}" for n in found]), missing


def read_drifting_csv(spark: SparkSession, paths: Sequence[str], aliases: Mapping[str, str] | None = None) -> DataFrame:
    """CSV files whose headers differ in order, case, spacing and spelling, as one DataFrame of text.

    Files with the same header are read together, so there are as many reads as
    headers, not files. Columns are combined by normalised name, after
    ``aliases``; ``source_file`` holds each row's file name.
    """
    header = F.regexp_extract("value", r"^\uFEFF?([^\r\n]*)", 1)
    first_lines = spark.read.text(list(paths), wholetext=True).select(header.alias("header"), "_metadata.file_path")
    alike = first_lines.groupBy("header").agg(F.collect_list("file_path").alias("paths")).orderBy("header").collect()
    name = F.try_url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("source_file")
    return union_drifting([read_csv(spark, [unquote(p) for p in group["paths"]]).select("*", name) for group in alike], aliases)


def read_source_table(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """A delivered table stored as ``<folder>/<name>.parquet``, with the declared schema if one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def query_file(
    spark: SparkSession,
    path: str | Sequence[str],
    sql: str,
    view: str = "raw_file",
    header: bool = True,
    sep: str = ",",
    columns: Sequence[str] | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ad-hoc SQL over raw CSV files where they lie: ``sql`` sees them as the temporary view ``view``.

    One path is read with or without its header, with any delimiter, and can be
    given other ``columns`` (names may hold spaces). Several paths are read as
    :func:`read_drifting_csv` does.
    """
    df = read_csv(spark, path, header=header, sep=sep) if isinstance(path, str) else read_drifting_csv(spark, path, aliases)
    if columns:
        df = df.toDF(*columns)
    df.createOrReplaceTempView(view)
    return spark.sql(sql)
