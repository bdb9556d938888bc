"""Exchange rates: per base currency, keep the requested pairs of each daily payload,
flatten them to one column per currency (0 when missing) and insert only the
(base, date) rows the rates table does not hold yet.

The pairs table is tiny and broadcast; payloads are stored once, replacing a
re-fetched (base, date) rather than appending it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.maps import select_keys, split_list
from lakeloom.schemas import schema
from lakeloom.session import stored
from lakeloom.sinks.loads import overwrite_partitions, unseen_rows
from lakeloom.sinks.tables import define_table, insert_into
from lakeloom.sources.catalog import create_layer
from lakeloom.sources.files import read_csv

# Currency columns of the rates table, in order.
CURRENCIES = ["eur", "usd", "nzd", "gbp", "jpy", "cad"]
RATES_COLUMNS = ["base", "last_update", *CURRENCIES]
# The rates table: day first, and its own names for base and date.
RATES_TABLE = schema("rate_date date, base_currency string, " + ", ".join(f"{c} double" for c in CURRENCIES))
TABLE_NAMES = {"base": "base_currency", "last_update": "rate_date"}
PAYLOAD_SCHEMA = schema("base string, date string, rates map<string, double>")


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Requested pairs from a semicolon-separated file with header: base;with_pairs."""
    return read_csv(spark, path, "base string, with_pairs string", sep=";")


def parse_payloads(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Rate payload texts (``{"base": ..., "date": ..., "rates": {...}}``) as
    base, last_update and a rates map; see :func:`rejected_payloads` for the others."""
    base, day, rates = _payload(body_col)
    return bodies.select(base.alias("base"), day.alias("last_update"), rates.alias("rates")).where("base IS NOT NULL AND last_update IS NOT NULL")


def rejected_payloads(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """The rows whose payload text has no base or no date that can be read, unchanged."""
    base, day, _ = _payload(body_col)
    return bodies.where(base.isNull() | day.isNull())


def _payload(body_col: str) -> tuple[Column, Column, Column]:
    payload = F.from_json(F.col(body_col), PAYLOAD_SCHEMA)
    return payload["base"], F.try_to_date(payload["date"], "yyyy-MM-dd"), payload["rates"]


def flatten_rates(payloads: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per (base, last_update) with the requested rates as columns, 0 when missing.

    ``payloads``: base, last_update (date), rates map<string,double>.
    ``pairs``: base, with_pairs (space-separated currency codes).
    """
    wanted = pairs.select("base", split_list("with_pairs").alias("wanted"))
    kept = payloads.join(wanted, "base").select(
        "base", "last_update", select_keys(F.col("rates"), F.col("wanted")).alias("rates")
    )
    flat = kept.select(
        "base",
        "last_update",
        *[F.coalesce(F.try_element_at("rates", F.lit(c.upper())), F.lit(0.0)).alias(c) for c in CURRENCIES],
    )
    return flat.dropDuplicates(["base", "last_update"])


def store_payloads(payloads: DataFrame, path: str) -> None:
    """Keep each payload once: a re-fetched (base, day) replaces its partition."""
    overwrite_partitions(payloads, path, ["base", "last_update"])


def load_rates(spark: SparkSession, payloads: DataFrame, pairs: DataFrame, root: str, database: str = "rates") -> DataFrame:
    """Store new payloads, then insert their unseen (base, date) rows into the rates table; returns the table's rows.

    Only the new payloads are read. The table has names of its own for base and date.
    """
    fetched = stored(payloads, "fetched_rates")
    store_payloads(fetched, f"{root}/payloads")
    table = f"{create_layer(spark, database, root)}.daily_rates"
    define_table(spark, table, RATES_TABLE, f"{root}/rates")
    held = spark.table(table).withColumnsRenamed({name: c for c, name in TABLE_NAMES.items()}).select(*RATES_COLUMNS)
    unseen = stored(unseen_rows(flatten_rates(fetched, pairs), held, ["base", "last_update"]), "unseen_rates")
    insert_into(unseen, table, mapping=TABLE_NAMES)
    return spark.table(table).select(*(F.col(TABLE_NAMES.get(c, c)).alias(c) for c in RATES_COLUMNS))
