"""Activity files: hourly CSV files land in a folder, are routed into year/month/day
folders by the date in their file name, and are streamed into a bronze Parquet
table partitioned the same way; counts are batch queries over bronze.

Both steps are file streams with their own checkpoints, so a later run picks up
only files it has not seen. The bronze stream takes at most a few files per
micro-batch, bounding each batch however much has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.schemas import schema
from lakeloom.session import date_column
from lakeloom.sinks.files import KEEP_SPACES
from lakeloom.streaming.sinks import run_to_end, write_file_stream
from lakeloom.streaming.sources import read_file_stream

ACTIVITY_SCHEMA = schema(
    "nombre string, apellido string, edad int, ciudad string, trabajo string, telefono string, fecha string"
)
ROUTED_SCHEMA = schema(
    "nombre string, apellido string, edad int, ciudad string, trabajo string, telefono string, fecha string, "
    "anio int, mes int, dia int"
)
# A blank field is null and a quoted empty one is empty text, as written; no text reads as this marker.
EXACT_TEXT = {"header": "true", "nullValue": "\0"}
# Hourly file names: YYYY-MM-DD-H.csv
FILE_NAME_PATTERN = r"(\d{4})-(\d{2})-(\d{2})-(\d+)\.csv"
PARTITIONS = ["anio", "mes", "dia"]


def date_from_file_name(path_col) -> dict:
    """Year, month and day (ints) from the last ``YYYY-MM-DD-H.csv`` name in a path."""
    last = F.regexp_extract(path_col, r".*" + FILE_NAME_PATTERN, 0)
    return {
        name: F.regexp_extract(last, FILE_NAME_PATTERN, i).try_cast("int")
        for i, name in ((1, "anio"), (2, "mes"), (3, "dia"))
    }


def route(spark: SparkSession, landing: str, routed: str, checkpoint: str, trigger: str | None = None):
    """Stream new landing files into ``anio=/mes=/dia=`` folders chosen by file name
    (not by row content); rows keep their text as delivered."""
    rows = read_file_stream(spark, landing, ACTIVITY_SCHEMA, "csv", recursiveFileLookup="true", **EXACT_TEXT)
    rows = rows.withColumns(date_from_file_name(F.col("_metadata.file_path")))
    return write_file_stream(
        rows, routed, checkpoint, fmt="csv", partition_by=PARTITIONS, trigger=trigger,
        options={"header": "true", **KEEP_SPACES},
    )


def to_bronze(
    spark: SparkSession,
    routed: str,
    bronze: str,
    checkpoint: str,
    max_files_per_trigger: int = 3,
    trigger: str | None = None,
    clean_source: str | None = None,
    archive_dir: str | None = None,
):
    """Stream routed files (declared schema, a few files per batch) into bronze Parquet
    partitioned by anio, mes, dia; optionally delete or archive consumed files."""
    rows = read_file_stream(
        spark, routed, ROUTED_SCHEMA, "csv", max_files_per_trigger=max_files_per_trigger,
        clean_source=clean_source, archive_dir=archive_dir, **EXACT_TEXT,
    )
    return write_file_stream(rows, bronze, checkpoint, fmt="parquet", partition_by=PARTITIONS, trigger=trigger)


def ingest(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Route, then stream to bronze, both draining what is there; returns bronze.

    Rerunning with the same ``root`` (same checkpoints) adds only unseen files.
    """
    run_to_end(route(spark, landing, f"{root}/routed", f"{root}/checkpoints/route"))
    run_to_end(to_bronze(spark, f"{root}/routed", f"{root}/bronze", f"{root}/checkpoints/bronze"))
    return read_bronze(spark, f"{root}/bronze")


def load_arrivals(spark: SparkSession, landing: str, root: str, load_date: str) -> None:
    """Append the files that arrived since the last run to the daily bronze table, and archive them.

    Every run continues the same stream. Once a batch is committed, its files
    move from the landing folder to ``<root>/archive``, under their old path.
    """
    rows = read_file_stream(
        spark, landing, ACTIVITY_SCHEMA, "csv", clean_source="archive", archive_dir=f"{root}/archive",
        recursiveFileLookup="true", **EXACT_TEXT,
    )
    path = F.col("_metadata.file_path")
    tagged = rows.withColumns(date_from_file_name(path) | {"source_file": path, "load_date": date_column(load_date)})
    run_to_end(write_file_stream(tagged, f"{root}/daily_bronze", f"{root}/checkpoints/daily_bronze", partition_by=PARTITIONS))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows that each load brought to the daily bronze table, and the rows it held afterwards."""
    loads = spark.read.parquet(f"{root}/daily_bronze").groupBy("load_date").agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("new_rows")
    )
    # One row per load, so a window over all of them stays small.
    return loads.withColumn("total_rows", F.sum("new_rows").over(Window.orderBy("load_date")))


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """The bronze activity rows with their partition columns, in schema order."""
    return spark.read.schema(ROUTED_SCHEMA).parquet(bronze).select(*ROUTED_SCHEMA.fieldNames())


def counts(bronze: DataFrame, city: str = "Madrid", job: str = "Ingeniero") -> DataFrame:
    """Row counts overall, per city, per day, and of one job in one city overall and per day."""
    known = F.col("anio").isNotNull() & F.col("mes").isNotNull() & F.col("dia").isNotNull()
    day = F.when(known, F.format_string("%04d-%02d-%02d", "anio", "mes", "dia"))
    focus = (F.col("ciudad") == city) & (F.col("trabajo") == job)
    tagged = bronze.select(
        F.col("ciudad"),
        day.alias("day"),
        F.coalesce(focus, F.lit(False)).alias("focus"),
    )
    metrics = F.array(
        F.struct(F.lit("all").alias("metric"), F.lit(None).cast("string").alias("group_value")),
        F.struct(F.lit("city").alias("metric"), F.col("ciudad").alias("group_value")),
        F.struct(F.lit("day").alias("metric"), F.col("day").alias("group_value")),
        F.when(F.col("focus"), F.struct(F.lit("madrid_engineers").alias("metric"),
                                        F.lit(None).cast("string").alias("group_value"))),
        F.when(F.col("focus"), F.struct(F.lit("madrid_engineers_day").alias("metric"),
                                        F.col("day").alias("group_value"))),
    )
    exploded = tagged.select(F.explode(F.filter(metrics, lambda m: m.isNotNull())).alias("m")).select("m.*")
    return exploded.groupBy("metric", "group_value").agg(F.count(F.lit(1)).alias("row_count"))
