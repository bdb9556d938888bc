"""Product messages: rows keyed by brand are encoded as JSON messages, streamed into
raw staging one micro-batch per folder, then decoded into typed columns and
appended to the product table.

Every value travels as text; decoding strips thousands separators and reads
numbers with ``try_cast``, so an absent or malformed field becomes null instead
of failing the batch. Both tables are keyed by batch id and replaced on replay,
so a restart after a failure does not add a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import strip_thousands
from lakeloom.schemas import schema
from lakeloom.sinks.loads import overwrite_partitions
from lakeloom.streaming.sinks import run_to_end, stage_batches
from lakeloom.streaming.sources import read_topic_files

FIELDS = [
    "BrandName", "DeviceType", "ModelName", "Color", "SellingPrice", "OriginalPrice", "Display", "Rating",
    "StrapMaterial", "AverageBatteryLifeInDays", "Reviews",
]
TEXT_MESSAGE = schema(", ".join(f"{f} string" for f in FIELDS))
PRODUCT_SCHEMA = schema(
    "BrandName string, DeviceType string, ModelName string, Color string, SellingPrice decimal(12,2), "
    "OriginalPrice decimal(12,2), Display string, Rating double, StrapMaterial string, "
    "AverageBatteryLifeInDays int, Reviews int"
)


def to_messages(rows: DataFrame, key_col: str, topic: str, partitions: int = 4) -> DataFrame:
    """Rows as keyed messages: UTF-8 key, JSON object value with every field as text.

    The partition is chosen from the key, as a producer's default partitioner does.
    """
    value = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in rows.columns]))
    return rows.select(
        F.col(key_col).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.hash(F.col(key_col)), F.lit(partitions)).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def decode(staged: DataFrame) -> DataFrame:
    """Typed product rows from staged message values (a ``batch_id`` column is kept)."""
    keep = ["batch_id"] if "batch_id" in staged.columns else []
    fields = staged.select(
        F.from_json(F.col("value").cast("string"), TEXT_MESSAGE).alias("m"), *keep
    ).select("m.*", *keep)
    cols = []
    for field in PRODUCT_SCHEMA.fields:
        text = F.col(field.name)
        kind = field.dataType.simpleString()
        if kind == "string":
            cols.append(text.alias(field.name))
        elif kind.startswith("decimal"):
            cols.append(F.trim(strip_thousands(text)).try_cast(kind).alias(field.name))
        else:
            cols.append(F.trim(text).try_cast(kind).alias(field.name))
    return fields.select(*cols, *keep)


def ingest(spark: SparkSession, topic_files: str, root: str) -> DataFrame:
    """Stage the topic's new messages per micro-batch, decode each batch once it is
    staged and add it to the product table; returns the product table.

    Both tables are keyed by batch, so a batch that is replayed replaces its
    rows, and a later run reads and decodes only the messages that are new.
    """

    def add(staged: DataFrame) -> None:
        overwrite_partitions(decode(staged), f"{root}/products", ["batch_id"])

    messages = read_topic_files(spark, topic_files, "*.parquet")
    run_to_end(stage_batches(messages, f"{root}/staging", f"{root}/checkpoints/staging", then=add))
    return spark.read.schema(PRODUCT_SCHEMA).parquet(f"{root}/products").select(*PRODUCT_SCHEMA.fieldNames())
