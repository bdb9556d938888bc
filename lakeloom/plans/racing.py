"""Motor-racing lake: dated deliveries -> processed tables -> presentation tables.

Each delivery (a ``file_date``) brings full dimension tables and fact rows for
some races; a race may arrive again later, corrected. The processed layer keeps
for every race the rows of its latest delivery: full loads pick them with one
small per-race aggregate that is broadcast back (no shuffle of the facts), and
incremental loads replace only the race partitions a delivery holds through
dynamic partition overwrite. A race has few rows, so a partition holds a block
of neighbouring races; the other races of a block keep their rows. Presentation tables (race results, driver and
team standings) follow; incremental standings are recomputed only for the
seasons a delivery touches.

Dimensions (circuits, constructors, drivers, races) are bounded by the sport
itself, so they are broadcast after a row-count check; facts never shuffle to
meet them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeloom.operators.aggregates import aggregate_having, count_when
from lakeloom.operators.columns import add_audit, snake_case
from lakeloom.operators.windows import row_number_global
from lakeloom.schemas import schema
from lakeloom.session import at_once, clock_column, date_column, few_listing_tasks, run_folder, stored
from lakeloom.sinks.loads import empty_partitions, overwrite_table_partitions, spread_partitions
from lakeloom.sinks.tables import define_table, full_refresh
from lakeloom.sources.catalog import create_layer, register_external
from lakeloom.sources.files import has_files, list_files, read_csv, read_json, read_source_table

# Declared schemas of the raw delivery files (column order is the file order).
CIRCUITS_SCHEMA = (
    "circuitId bigint, circuitRef string, name string, location string, country string, "
    "lat double, lng double, alt int, url string"
)
RACES_SCHEMA = "raceId bigint, year int, round int, circuitId bigint, name string, date date, time string, url string"
CONSTRUCTORS_SCHEMA = "constructorId bigint, constructorRef string, name string, nationality string, url string"
DRIVERS_SCHEMA = (
    "driverId bigint, driverRef string, number int, code string, "
    "name struct<forename: string, surname: string>, dob date, nationality string, url string"
)
RESULTS_SCHEMA = (
    "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, grid int, "
    "position int, positionText string, positionOrder int, points float, laps int, time string, "
    "milliseconds int, fastestLap int, rank int, fastestLapTime string, fastestLapSpeed float, statusId string"
)
LAP_TIMES_SCHEMA = "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int"
PIT_STOPS_SCHEMA = "raceId bigint, driverId bigint, stop string, lap int, time string, duration string, milliseconds int"
QUALIFYING_SCHEMA = (
    "qualifyId bigint, raceId bigint, driverId bigint, constructorId bigint, number int, "
    "position int, q1 string, q2 string, q3 string"
)

# Schemas of the processed and presentation tables (read back with these types).
PROCESSED_RESULTS = schema(
    "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, number int, grid int, "
    "position int, position_text string, position_order int, points float, laps int, time string, "
    "milliseconds int, fastest_lap int, rank int, fastest_lap_time string, fastest_lap_speed float, "
    "data_source string, file_date date, ingestion_date timestamp"
)
PROCESSED_LAP_TIMES = schema(
    "race_id bigint, driver_id bigint, lap int, position int, time string, milliseconds int, "
    "data_source string, file_date date, ingestion_date timestamp"
)
PROCESSED_PIT_STOPS = schema(
    "race_id bigint, driver_id bigint, stop string, lap int, time string, duration string, milliseconds int, "
    "data_source string, file_date date, ingestion_date timestamp"
)
PROCESSED_QUALIFYING = schema(
    "qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, number int, position int, "
    "q1 string, q2 string, q3 string, data_source string, file_date date, ingestion_date timestamp"
)
RACE_RESULTS = schema(
    "race_year int, race_name string, race_date timestamp, circuit_location string, driver_name string, "
    "driver_number int, driver_nationality string, team string, grid int, fastest_lap int, race_time string, "
    "points float, position int, created_date timestamp"
)
RACE_RESULTS_INCREMENTAL = schema(
    "race_id bigint, race_year int, race_name string, race_date timestamp, circuit_location string, "
    "driver_name string, driver_number int, driver_nationality string, team string, grid int, fastest_lap int, "
    "race_time string, points float, position int, file_date date, created_date timestamp"
)
DRIVER_STANDINGS = schema(
    "race_year int, driver_name string, driver_nationality string, team string, total_points double, "
    "wins bigint, rank int"
)
RACE_PACE = schema(
    "race_id bigint, driver_id bigint, race_year int, race_name string, driver_name string, laps bigint, "
    "laps_led bigint, fastest_lap_ms int, pit_stops bigint, clean_lap_ms double"
)
TEAM_STANDINGS = schema("race_year int, team string, total_points double, wins bigint, rank int")

# Facts are partitioned by blocks of neighbouring race ids: with a file per race, creating and listing
# files takes far longer than writing their few rows.
RACE_BLOCK = "race_block"
RACES_PER_BLOCK = 16
# Season first, so that standings read only the seasons that they need.
RACE_RESULTS_PARTITIONS = ["race_year", RACE_BLOCK]
# What writes that run side by side set: only the partitions of a batch are replaced, or the whole table.
REPLACING = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
REFRESHING = {"spark.sql.sources.partitionOverwriteMode": "static"}

PROCESSED_DIMENSIONS = {
    "circuits": schema(
        "circuit_id bigint, circuit_ref string, name string, location string, country string, latitude double, "
        "longitude double, altitude int, data_source string, file_date date, ingestion_date timestamp"
    ),
    "races": schema(
        "race_id bigint, race_year int, round int, circuit_id bigint, name string, race_timestamp timestamp, "
        "ingestion_date timestamp"
    ),
    "constructors": schema(
        "constructor_id bigint, constructor_ref string, name string, nationality string, data_source string, "
        "file_date date, ingestion_date timestamp"
    ),
    "drivers": schema(
        "driver_id bigint, driver_ref string, number int, code string, name string, dob date, nationality string, "
        "data_source string, file_date date, ingestion_date timestamp"
    ),
}

DEFAULT_SOURCE = "racing_deliveries"


# --- raw delivery files ------------------------------------------------------


def read_circuits_file(spark: SparkSession, path: str) -> DataFrame:
    """Circuits CSV with header, declared schema."""
    return read_csv(spark, path, CIRCUITS_SCHEMA)


def read_races_file(spark: SparkSession, path: str) -> DataFrame:
    """Races CSV with header, declared schema."""
    return read_csv(spark, path, RACES_SCHEMA)


def read_constructors_file(spark: SparkSession, path: str) -> DataFrame:
    """Constructors JSON Lines, declared schema."""
    return read_json(spark, path, CONSTRUCTORS_SCHEMA)


def read_drivers_file(spark: SparkSession, path: str) -> DataFrame:
    """Drivers JSON Lines with a nested name, declared schema."""
    return read_json(spark, path, DRIVERS_SCHEMA)


def read_results_file(spark: SparkSession, path: str) -> DataFrame:
    """Results JSON Lines, declared schema; ``\\N`` in a number field reads as null."""
    return read_json(spark, path, RESULTS_SCHEMA)


def read_lap_times_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of headerless split CSV files, one table."""
    return read_csv(spark, folder, LAP_TIMES_SCHEMA, header=False)


def read_pit_stops(spark: SparkSession, path: str) -> DataFrame:
    """Multi-line JSON array file(s) of one delivery. Each file is one unsplittable
    task, so rows are spread over tasks after reading."""
    df = read_json(spark, path, PIT_STOPS_SCHEMA, multiline=True, recursiveFileLookup="true")
    return df.repartition(spark.sparkContext.defaultParallelism)


def read_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of multi-line JSON array files of one delivery."""
    df = read_json(spark, folder, QUALIFYING_SCHEMA, multiline=True, recursiveFileLookup="true")
    return df.repartition(spark.sparkContext.defaultParallelism)


# --- processed layer -----------------------------------------------------------


def _snake(df: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    return df.select([F.col(c).alias(snake_case(c)) for c in df.columns if c not in drop])


def race_timestamp(date: Column, time: Column) -> Column:
    """The race start as a UTC instant from a date and an ``HH:mm:ss`` text; null if either is bad."""
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time, F.lit(" Z"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss X"))


def ingest_circuits(raw: DataFrame, data_source: str, file_date, clock=None) -> DataFrame:
    """Processed circuits: snake_case names, no url, audit columns."""
    out = raw.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name",
        "location",
        "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    )
    return add_audit(out, data_source, file_date, clock)


def ingest_races(raw: DataFrame, clock=None) -> DataFrame:
    """Processed races: snake_case names, a UTC start timestamp, the load time."""
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        race_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"),
        clock_column(clock).alias("ingestion_date"),
    )


def ingest_constructors(raw: DataFrame, data_source: str, file_date, clock=None) -> DataFrame:
    """Processed constructors: snake_case names, no url, audit columns."""
    out = raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name",
        "nationality",
    )
    return add_audit(out, data_source, file_date, clock)


def driver_full_name(name: Column) -> Column:
    """Forename, one space, surname; null when either part (or the struct) is null."""
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def ingest_drivers(raw: DataFrame, data_source: str, file_date, clock=None) -> DataFrame:
    """Processed drivers: one name column, no url, audit columns."""
    out = raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        driver_full_name(F.col("name")).alias("name"),
        "dob",
        "nationality",
    )
    return add_audit(out, data_source, file_date, clock)


def ingest_results(raw: DataFrame, data_source: str, file_date: Column | str | dt.date, clock=None) -> DataFrame:
    """Results renamed to snake_case without ``statusId``, stamped with the delivery date.

    ``file_date`` may be a column (the delivery date of each row) or one date.
    """
    fd = file_date if isinstance(file_date, Column) else date_column(file_date)
    renamed = [F.col(c).alias(snake_case(c)) for c in raw.columns if c not in ("statusId", "file_date")]
    audit = [F.lit(data_source).alias("data_source"), fd.alias("file_date"), clock_column(clock).alias("ingestion_date")]
    return raw.select(*renamed, *audit).select(*PROCESSED_RESULTS.fieldNames())


def ingest_lap_times(raw: DataFrame, data_source: str, file_date: Column | str | dt.date, clock=None) -> DataFrame:
    """Processed lap times: snake_case names and audit columns."""
    fd = file_date if isinstance(file_date, Column) else date_column(file_date)
    renamed = [F.col(c).alias(snake_case(c)) for c in raw.columns if c != "file_date"]
    audit = [F.lit(data_source).alias("data_source"), fd.alias("file_date"), clock_column(clock).alias("ingestion_date")]
    return raw.select(*renamed, *audit).select(*PROCESSED_LAP_TIMES.fieldNames())


def ingest_pit_stops(raw: DataFrame, data_source: str, file_date, clock=None) -> DataFrame:
    """Processed pit stops: snake_case names and audit columns."""
    return add_audit(_snake(raw), data_source, file_date, clock).select(*PROCESSED_PIT_STOPS.fieldNames())


def ingest_qualifying(raw: DataFrame, data_source: str, file_date, clock=None) -> DataFrame:
    """Processed qualifying: snake_case names and audit columns."""
    return add_audit(_snake(raw), data_source, file_date, clock).select(*PROCESSED_QUALIFYING.fieldNames())


def delivery(raw: DataFrame, file_date: str) -> DataFrame:
    """The rows of one delivery of a fact table that carries ``file_date`` text."""
    return raw.where(F.col("file_date") == F.lit(file_date))


def up_to(raw: DataFrame, cutoff: str | None) -> DataFrame:
    """Rows of deliveries up to ``cutoff`` (all rows without one)."""
    return raw if cutoff is None else raw.where(F.col("file_date") <= F.lit(cutoff))


def latest_per_race(raw: DataFrame, race_col: str = "raceId", cutoff: str | None = None) -> DataFrame:
    """For each race, the rows of its latest delivery (up to ``cutoff``).

    The latest date of each race is a partial aggregate, stored first: its size
    then tells Spark whether to send it to every task, so that fact rows are
    filtered where they are read.
    """
    rows = up_to(raw, cutoff)
    delivered = F.try_to_date(F.col("file_date"), "yyyy-MM-dd")
    # A date (not text) maximum lets Spark combine it in a hash aggregate, without sorting fact rows.
    latest = stored(rows.groupBy(F.col(race_col).alias("__race")).agg(F.max(delivered).alias("__latest")), "latest_deliveries")
    cond = (F.col(race_col) == F.col("__race")) & (delivered == F.col("__latest"))
    return rows.join(latest, cond, "left_semi")


def delivery_dates(spark: SparkSession, *tables: DataFrame, cutoff: str | None = None) -> list[str]:
    """Sorted distinct delivery dates of the fact tables, up to ``cutoff`` (a short list)."""
    dates: set[str] = set()
    for t in tables:
        dates |= {r[0] for r in up_to(t, cutoff).select("file_date").distinct().collect() if r[0] is not None}
    return sorted(dates)


# --- presentation layer ----------------------------------------------------------


def race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    clock=None,
    keep_keys: bool = False,
) -> DataFrame:
    """Each processed result joined (inner) to its race, the race's circuit, its driver and team."""
    race = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                        F.col("race_timestamp").alias("race_date"), "circuit_id")
    circuit = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
                            F.col("nationality").alias("driver_nationality"))
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    fact = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                          F.col("time").alias("race_time"), "points", "position", "file_date")
    joined = (
        fact.join(race, "race_id")
        .join(circuit, "circuit_id")
        .join(driver, "driver_id")
        .join(team, "constructor_id")
        .withColumn("created_date", clock_column(clock))
    )
    if keep_keys:
        return joined.select(*RACE_RESULTS_INCREMENTAL.fieldNames())
    return joined.select(*RACE_RESULTS.fieldNames())


def _standings(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = df.groupBy(*keys).agg(
        F.sum("points").cast("double").alias("total_points"),
        count_when(F.col("position") == 1).alias("wins"),
    )
    order = Window.partitionBy("race_year").orderBy(F.desc_nulls_last("total_points"), F.desc_nulls_last("wins"))
    return totals.withColumn("rank", F.rank().over(order))


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Points and wins per season, driver name, nationality and team, ranked within the season."""
    return _standings(race_results_df, ["race_year", "driver_name", "driver_nationality", "team"])


def team_standings(race_results_df: DataFrame) -> DataFrame:
    """Points and wins per season and team, ranked within the season."""
    return _standings(race_results_df, ["race_year", "team"])


def race_pace(laps: DataFrame, stops: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per race and driver: laps, laps led, fastest lap, stops, and the mean time of laps without a stop.

    Processed laps and stops are combined per lap in one aggregate, so a row or
    stop delivered twice counts once. Drivers without laps are left out.
    """
    driven = laps.select("race_id", "driver_id", "lap", "position", "milliseconds", F.lit(False).alias("stop"))
    stopped = stops.where("lap IS NOT NULL").select(
        "race_id", "driver_id", "lap", F.lit(None).cast("int").alias("position"), F.lit(None).cast("int").alias("milliseconds"), F.lit(True).alias("stop"))
    each = driven.unionByName(stopped).groupBy("race_id", "driver_id", "lap").agg(
        F.min("position").alias("position"), F.min("milliseconds").alias("milliseconds"),
        F.bool_or("stop").alias("stop"), F.bool_or(~F.col("stop")).alias("driven"),
    )
    pace = each.groupBy("race_id", "driver_id").agg(
        F.count_if("driven").alias("laps"), F.count_if(F.col("position") == 1).alias("laps_led"),
        F.min("milliseconds").alias("fastest_lap_ms"), F.count_if("stop").alias("pit_stops"),
        F.avg(F.when(~F.col("stop"), F.col("milliseconds"))).alias("clean_lap_ms"),
    ).where("laps > 0")
    race = races.select("race_id", "race_year", F.col("name").alias("race_name"))
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return pace.join(race, "race_id", "left").join(driver, "driver_id", "left").select(*RACE_PACE.fieldNames())


def normalized_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Top-ten finishes with era-neutral points (11 - position)."""
    race = races.select("race_id", "race_year")
    driver = drivers.select("driver_id", F.col("name").alias("driver_name"))
    team = constructors.select("constructor_id", F.col("name").alias("team_name"))
    return (
        results.where(F.col("position").between(1, 10))
        .select("race_id", "driver_id", "constructor_id", "position", "points")
        .join(race, "race_id")
        .join(driver, "driver_id")
        .join(team, "constructor_id")
        .select("race_year", "team_name", "driver_name", "position", "points",
                (F.lit(11) - F.col("position")).alias("calculated_points"))
    )


def dominant(
    normalized: DataFrame,
    key: str,
    min_races: int,
    from_year: int | None = None,
    to_year: int | None = None,
) -> DataFrame:
    """Best average normalized points per ``key`` over a span of seasons, for keys with
    at least ``min_races`` top-ten finishes, with their position in that order.

    Rows are aggregated in parallel; the position is numbered per range
    partition with offsets, never in one task.
    """
    rows = normalized
    if from_year is not None:
        rows = rows.where(F.col("race_year") >= from_year)
    if to_year is not None:
        rows = rows.where(F.col("race_year") <= to_year)
    groups = aggregate_having(
        rows,
        [key],
        [F.sum("calculated_points").cast("bigint").alias("total_points"),
         F.avg("calculated_points").alias("avg_points")],
        "total_races",
        min_races,
    )
    ordered = row_number_global(groups, [F.desc("avg_points"), F.asc_nulls_first(key)], "order_pos")
    return ordered.select(key, "total_races", "total_points", "avg_points", "order_pos")


def redelivered_results(results: DataFrame) -> DataFrame:
    """Result ids delivered more than once: how often, first and last date, and whether the rows changed.

    Rows are first grouped by result id and content (everything but the
    delivery date), so each distinct version is one row; a result changed when
    it has more than one version. Both steps are hash aggregates.
    """
    content = [c for c in results.columns if c != "file_date"]
    delivered = F.try_to_date(F.col("file_date"), "yyyy-MM-dd")
    versions = results.groupBy(*content).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min(delivered).alias("__first"),
        F.max(delivered).alias("__last"),
    )
    return (
        versions.groupBy("resultId")
        .agg(
            F.max("raceId").alias("race_id"),
            F.sum("__rows").alias("deliveries"),
            F.min("__first").alias("first_file_date"),
            F.max("__last").alias("last_file_date"),
            (F.count(F.lit(1)) > 1).alias("changed"),
        )
        .where(F.col("deliveries") > 1)
        .select(F.col("resultId").alias("result_id"), "race_id", "deliveries",
                "first_file_date", "last_file_date", "changed")
    )


# --- the lake ----------------------------------------------------------------------


@dataclass
class RacingLake:
    """Processed and presentation tables of the racing lake under one root folder.

    Tables are Parquet folders; facts are partitioned by blocks of races (race results
    also by season) and standings by season so that incremental loads read and replace
    only what a delivery touches.
    """

    spark: SparkSession
    root: str
    data_source: str = DEFAULT_SOURCE
    clock: dt.datetime | str | None = None
    namespace: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, **kwargs) -> "RacingLake":
        folder = run_folder(spark, "racing")
        return cls(spark, folder, namespace=f"racing_{folder.rsplit('-', 1)[-1]}", **kwargs)

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def create_layers(self, raw_tables: dict[str, str] | None = None) -> None:
        """Databases raw, processed and presentation bound to folders; raw tables
        are registered in place over the delivered files."""
        ns = self.namespace or "racing"
        for layer in ("raw", "processed", "presentation"):
            create_layer(self.spark, f"{ns}_{layer}", f"{self.root}/{layer}")
        for name, path in (raw_tables or {}).items():
            register_external(self.spark, f"{ns}_raw.{name}", path, "parquet")

    # writes
    def overwrite(self, layer: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        if partition_by:
            full_refresh(spread_partitions(df, partition_by), self.defined(layer, table, df.schema, partition_by))
        else:
            df.write.mode("overwrite").parquet(self.path(layer, table))

    def replace(self, layer: str, table: str, df: DataFrame, partition_by: Sequence[str], count: int | None = None) -> None:
        """Replace the partitions that ``df`` has rows for; ``count`` is their number, if known."""
        name = self.defined(layer, table, df.schema, partition_by)
        overwrite_table_partitions(spread_partitions(df, partition_by, count), name, partition_by)

    def replace_races(self, table: str, rows: DataFrame, file_date: str | None = None) -> DataFrame:
        """Replace all rows of the races that ``rows`` holds in a processed fact table; returns the rows that it took.

        With ``file_date``, the date of the delivery, races that a newer delivery
        has already replaced are left out. Only the blocks of the delivered races
        are read and written.
        """
        rows, write = self.race_replacement(table, rows, file_date)
        write()
        return rows

    def race_replacement(self, table: str, rows: DataFrame, file_date: str | None = None) -> tuple[DataFrame, Callable[[], None]]:
        """The rows that :meth:`replace_races` takes, and the step that writes them."""
        if not self.has("processed", table):
            return rows, partial(self.replace, "processed", table, with_race_block(rows), [RACE_BLOCK])
        name = self.defined("processed", table, with_race_block(rows).schema, [RACE_BLOCK])
        with few_listing_tasks(self.spark):
            races, blocks = races_of(rows)
            held = self.spark.table(name).where(is_among(RACE_BLOCK, blocks))
            if file_date is not None:
                newer, _ = races_of(held.where(is_among("race_id", races) & (F.col("file_date") > F.lit(file_date).cast("date"))))
                newer.discard(None)
                rows = rows.where(~is_among("race_id", newer)) if newer else rows
                races -= newer
            others = held.where(~is_among("race_id", races))
        return rows, partial(self.replace, "processed", table, with_race_block(rows).unionByName(others), [RACE_BLOCK], len(blocks))

    def defined(self, layer: str, table: str, schema: StructType, partition_by: Sequence[str]) -> str:
        """Name of the catalog table over a table folder, which is defined first if need be."""
        database = create_layer(self.spark, f"{self.namespace or 'racing'}_{layer}", f"{self.root}/{layer}")
        define_table(self.spark, f"{database}.{table}", schema, self.path(layer, table), partition_by)
        return f"{database}.{table}"

    def read(self, layer: str, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        with few_listing_tasks(self.spark):
            df = reader.parquet(self.path(layer, table))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def read_races(self, layer: str, table: str, schema: StructType) -> DataFrame:
        """A fact table without its block column.

        The filter holds for every row. It tells Spark which block a race is in, so
        that a query for one race opens no other block.
        """
        df = self.read(layer, table, StructType([*schema.fields, StructField(RACE_BLOCK, LongType())]))
        return df.where(F.col(RACE_BLOCK).eqNullSafe(race_block(F.col("race_id")))).select(*schema.fieldNames())

    # dimension loads (full, every delivery)
    def load_dimensions(self, raw: dict[str, DataFrame], file_date: str) -> None:
        ds, clock = self.data_source, self.clock
        at_once(
            self.spark,
            lambda: self.overwrite("processed", "circuits", ingest_circuits(raw["circuits"], ds, file_date, clock)),
            lambda: self.overwrite("processed", "races", ingest_races(raw["races"], clock), ["race_year"]),
            lambda: self.overwrite("processed", "constructors", ingest_constructors(raw["constructors"], ds, file_date, clock)),
            lambda: self.overwrite("processed", "drivers", ingest_drivers(raw["drivers"], ds, file_date, clock)),
        )

    def dimension(self, table: str) -> DataFrame:
        return self.read("processed", table, PROCESSED_DIMENSIONS[table])

    # fact loads
    def load_results_full(self, raw_results: DataFrame, cutoff: str | None = None) -> None:
        latest = latest_per_race(raw_results, cutoff=cutoff)
        rows = ingest_results(latest, self.data_source, F.col("file_date").cast("date"), self.clock)
        self.overwrite("processed", "results", with_race_block(rows), [RACE_BLOCK])

    def load_lap_times_full(self, raw_laps: DataFrame, cutoff: str | None = None) -> None:
        latest = latest_per_race(raw_laps, cutoff=cutoff)
        rows = ingest_lap_times(latest, self.data_source, F.col("file_date").cast("date"), self.clock)
        self.overwrite("processed", "lap_times", with_race_block(rows), [RACE_BLOCK])

    def apply_results_delivery(self, raw_results: DataFrame, file_date: str) -> DataFrame:
        """Replace the races of one delivery; returns the delivered rows as processed."""
        return self.replace_races("results", self.delivered_results(raw_results, file_date), file_date)

    def delivered_results(self, raw_results: DataFrame, file_date: str) -> DataFrame:
        """The results of one delivery as processed."""
        return ingest_results(delivery(raw_results, file_date), self.data_source, file_date, self.clock)

    def apply_lap_times_delivery(self, raw_laps: DataFrame, file_date: str) -> None:
        rows = ingest_lap_times(delivery(raw_laps, file_date), self.data_source, file_date, self.clock)
        self.replace_races("lap_times", rows, file_date)

    def apply_delivery(self, raw_results: DataFrame, raw_laps: DataFrame | None, file_date: str) -> None:
        """Replace the races of one delivery in results and lap times, and refresh the presentation tables.

        Race results follow from the delivered rows, so all tables are written side by side.
        """
        rows, write = self.race_replacement("results", self.delivered_results(raw_results, file_date), file_date)
        steps = [write]
        if raw_laps is not None:
            steps.append(lambda: self.apply_lap_times_delivery(raw_laps, file_date))
        built = self.has("presentation", "race_results")
        if built:
            steps.append(lambda: self.refresh_presentation(rows))
        at_once(self.spark, *steps, **REPLACING)
        if not built:
            self.build_presentation()

    def results(self) -> DataFrame:
        return self.read_races("processed", "results", PROCESSED_RESULTS)

    def lap_times(self) -> DataFrame:
        return self.read_races("processed", "lap_times", PROCESSED_LAP_TIMES)

    # presentation
    def _race_results_from(self, results: DataFrame, keep_keys: bool) -> DataFrame:
        return race_results(
            results, self.dimension("races"), self.dimension("circuits"), self.dimension("drivers"),
            self.dimension("constructors"), self.clock, keep_keys=keep_keys,
        )

    def build_presentation(self) -> None:
        # Stored once: the standings need not join everything again.
        rr = stored(self._race_results_from(self.results(), keep_keys=True), "all_race_results")
        at_once(
            self.spark,
            lambda: self.overwrite("presentation", "race_results", with_race_block(rr), RACE_RESULTS_PARTITIONS),
            lambda: self.overwrite("presentation", "driver_standings", driver_standings(rr), ["race_year"]),
            lambda: self.overwrite("presentation", "constructor_standings", team_standings(rr), ["race_year"]),
            **REFRESHING,
        )

    def refresh_presentation(self, delivered: DataFrame) -> None:
        """Replace the race_results rows of the delivered races, then the standings of their seasons.

        A race whose season was corrected touches the season it leaves as well.
        Only the partitions of these races and seasons are read.
        """
        with few_listing_tasks(self.spark):
            (races, blocks), rr = at_once(
                self.spark,
                lambda: races_of(delivered),
                lambda: stored(with_race_block(self._race_results_from(delivered, keep_keys=True)), "delivered_race_results"),
            )
            table = self.defined("presentation", "race_results", rr.schema, RACE_RESULTS_PARTITIONS)
            held = self.spark.table(table).where(is_among(RACE_BLOCK, blocks))
            before, after = at_once(
                self.spark,
                lambda: partitions_of(held.where(is_among("race_id", races)), RACE_RESULTS_PARTITIONS),
                lambda: partitions_of(rr, RACE_RESULTS_PARTITIONS),
            )
            seasons = {year for year, _ in before | after}
            others = held.where(is_among("race_year", seasons) & ~is_among("race_id", races))
            left = before - after
            emptied = left - partitions_of(others, RACE_RESULTS_PARTITIONS) if left else left
            self.replace("presentation", "race_results", rr.unionByName(others), RACE_RESULTS_PARTITIONS, len(before | after))
            empty_partitions(self.spark, table, RACE_RESULTS_PARTITIONS, emptied)

            def refresh(name: str, compute: Callable[[DataFrame], DataFrame], columns: StructType) -> None:
                standings = self.defined("presentation", name, columns, ["race_year"])
                refresh_affected(self.spark.table(table), seasons, "race_year", compute, standings, {year for year, _ in after})

            at_once(
                self.spark,
                lambda: refresh("driver_standings", driver_standings, DRIVER_STANDINGS),
                lambda: refresh("constructor_standings", team_standings, TEAM_STANDINGS),
                **REPLACING,
            )

    def race_results(self) -> DataFrame:
        return self.read_races("presentation", "race_results", RACE_RESULTS_INCREMENTAL)

    def driver_standings(self) -> DataFrame:
        return self.read("presentation", "driver_standings", DRIVER_STANDINGS)

    def team_standings(self) -> DataFrame:
        return self.read("presentation", "constructor_standings", TEAM_STANDINGS)

    # delivery bookkeeping
    def applied_deliveries(self) -> set[str]:
        if not self.has("control", "applied"):
            return set()
        return {r[0] for r in self.spark.read.parquet(self.path("control", "applied")).collect()}

    def has(self, layer: str, table: str) -> bool:
        """True when the table folder holds data files."""
        return has_files(self.spark, self.path(layer, table), "*.parquet")

    def record_delivery(self, file_date: str) -> None:
        self.spark.range(0, 1, 1, 1).select(F.lit(file_date).alias("file_date")).write.mode("append").parquet(
            self.path("control", "applied")
        )

    def register_tables(self) -> None:
        """Name every written table in its layer database (tables over the folders in place).

        Partitioned tables keep the definition that their loads maintain.
        """
        ns = self.namespace or "racing"
        layers = {
            "processed": ("circuits", "races", "constructors", "drivers", "results", "lap_times"),
            "presentation": ("race_results", "driver_standings", "constructor_standings"),
        }
        for layer, tables in layers.items():
            for table in tables:
                name = f"{ns}_{layer}.{table}"
                if self.has(layer, table) and not (self.spark.catalog.tableExists(name) and self.spark.catalog.listColumns(name)[-1].isPartition):
                    with few_listing_tasks(self.spark):
                        register_external(self.spark, name, self.path(layer, table), "parquet")

    def table_counts(self) -> DataFrame:
        tables = {n: partial(self.dimension, n) for n in ("circuits", "races", "constructors", "drivers")} | {
            "results": self.results,
            "lap_times": self.lap_times,
            "race_results": self.race_results,
            "driver_standings": self.driver_standings,
            "constructor_standings": self.team_standings,
        }
        counts = at_once(self.spark, *(lambda read=read: read().count() for read in tables.values()))
        return self.spark.createDataFrame(list(zip(tables, counts, strict=True)), "table_name string, row_count bigint")


def race_block(race_id: Column) -> Column:
    """The block of neighbouring races that a race belongs to."""
    return F.floor(race_id / RACES_PER_BLOCK)


def with_race_block(rows: DataFrame) -> DataFrame:
    """``rows`` with the block of their race, by which fact tables are partitioned."""
    return rows.withColumn(RACE_BLOCK, race_block(F.col("race_id")))


def races_of(rows: DataFrame) -> tuple[set[int | None], set[int | None]]:
    """The distinct races of one delivery, a short list by which partitions are picked, and their blocks."""
    found = rows.select("race_id", race_block(F.col("race_id"))).distinct().collect()
    return {r[0] for r in found}, {r[1] for r in found}


def is_among(column: str, values: Collection) -> Column:
    """True where ``column`` has one of ``values``, which may include null; never null itself."""
    known = F.col(column).isNotNull() & F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def partitions_of(rows: DataFrame, partition_by: Sequence[str]) -> set[tuple]:
    """The distinct partition values that ``rows`` of one delivery have."""
    return {tuple(r) for r in rows.select(*partition_by).distinct().collect()}


def refresh_affected(
    source: DataFrame, touched: Collection, column: str, compute: Callable[[DataFrame], DataFrame], table: str,
    filled: Collection = (),
) -> None:
    """Recompute the partitions of ``table`` for the ``touched`` values of ``column`` from all their source rows.

    Valid when ``column`` partitions the table and is part of every grouping and
    window key of ``compute``. Values that have no rows any more lose their
    partition; those in ``filled`` are known to have some. The touched values (the
    seasons of one delivery) are a short list.
    """
    if not touched:
        return
    overwrite_table_partitions(compute(source.where(is_among(column, touched))), table, [column])
    doubtful = set(touched) - set(filled)
    if doubtful:
        doubtful -= {r[0] for r in source.where(is_among(column, doubtful)).select(column).distinct().collect()}
        empty_partitions(source.sparkSession, table, [column], [[v] for v in doubtful])


# --- entry points (take the folder holding the delivered tables) ----------------

# Fixed load clock of the entry points, so reruns produce identical tables.
ENTRY_CLOCK = "2024-12-31 00:00:00"


# Declared schemas of the delivered tables; facts carry their delivery date.
DELIVERED = {
    "circuits": CIRCUITS_SCHEMA,
    "races": RACES_SCHEMA,
    "constructors": CONSTRUCTORS_SCHEMA,
    "drivers": DRIVERS_SCHEMA,
    "results": f"{RESULTS_SCHEMA}, file_date string",
    "lap_times": f"{LAP_TIMES_SCHEMA}, file_date string",
}


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source_table(spark, source_dir, name, DELIVERED[name])


def _raw_dimensions(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: _raw(spark, source_dir, t) for t in ("circuits", "races", "constructors", "drivers")}


def _last_delivery(spark: SparkSession, source_dir: str) -> str:
    return _raw(spark, source_dir, "results").agg(F.max("file_date")).first()[0]


def _first_delivery(spark: SparkSession, source_dir: str) -> str:
    return _raw(spark, source_dir, "results").agg(F.min("file_date")).first()[0]


def _dimension_job(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    lake = RacingLake.fresh(spark, clock=ENTRY_CLOCK)
    lake.load_dimensions(_raw_dimensions(spark, source_dir), _last_delivery(spark, source_dir))
    return lake.dimension(table)


def circuits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed circuits (overwritten) from the circuits delivery."""
    return _dimension_job(spark, source_dir, "circuits")


def races_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed races with their start timestamp, partitioned by season."""
    return _dimension_job(spark, source_dir, "races")


def constructors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed constructors (overwritten) from the constructors delivery."""
    return _dimension_job(spark, source_dir, "constructors")


def drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed drivers (overwritten) from the drivers delivery."""
    return _dimension_job(spark, source_dir, "drivers")


def results_full_job(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    """Full load of one results delivery (by default the first), replacing the table."""
    file_date = file_date or _first_delivery(spark, source_dir)
    lake = RacingLake.fresh(spark, clock=ENTRY_CLOCK)
    rows = ingest_results(delivery(_raw(spark, source_dir, "results"), file_date), lake.data_source, file_date, lake.clock)
    lake.overwrite("processed", "results", with_race_block(rows), [RACE_BLOCK])
    return lake.results()


def results_append_job(spark: SparkSession, source_dir: str, dates: Sequence[str] | None = None) -> DataFrame:
    """Append each listed delivery in turn (by default every delivery once, in date order)."""
    raw = _raw(spark, source_dir, "results")
    dates = list(dates) if dates is not None else delivery_dates(spark, raw)
    lake = RacingLake.fresh(spark, clock=ENTRY_CLOCK)
    for d in dates:
        rows = with_race_block(ingest_results(delivery(raw, d), lake.data_source, d, lake.clock))
        spread_partitions(rows, [RACE_BLOCK]).write.mode("append").partitionBy(RACE_BLOCK).parquet(lake.path("processed", "results"))
    return lake.results()


def results_incremental_job(spark: SparkSession, source_dir: str, cutoff: str | None = None) -> DataFrame:
    """Apply results deliveries up to ``cutoff`` in date order, replacing only delivered races."""
    raw = _raw(spark, source_dir, "results")
    lake = RacingLake.fresh(spark, clock=ENTRY_CLOCK)
    for d in delivery_dates(spark, raw, cutoff=cutoff):
        lake.apply_results_delivery(raw, d)
    return lake.results()


def race_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The presentation race_results table, overwritten from each race's latest delivery.

    Built as one plan over the delivered tables (processed shapes are lazy), so
    only the presentation table is written.
    """
    p = processed_frames(spark, source_dir)
    lake = RacingLake.fresh(spark, clock=ENTRY_CLOCK)
    rr = race_results(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"], ENTRY_CLOCK)
    lake.overwrite("presentation", "race_results", rr)
    return lake.read("presentation", "race_results", RACE_RESULTS)


def _incremental_lake(spark: SparkSession, source_dir: str, cutoff: str | None) -> RacingLake:
    lake = RacingLake.fresh(spark, clock=ENTRY_CLOCK)
    run_incremental(lake, spark, source_dir, cutoff, include_laps=False, dimensions_per_delivery=False)
    return lake


def race_results_incremental_job(spark: SparkSession, source_dir: str, cutoff: str | None = None) -> DataFrame:
    """race_results kept current delivery by delivery up to ``cutoff``."""
    return _incremental_lake(spark, source_dir, cutoff).race_results()


def driver_standings_incremental_job(spark: SparkSession, source_dir: str, cutoff: str | None = None) -> DataFrame:
    """Driver standings refreshed per touched season, delivery by delivery."""
    return _incremental_lake(spark, source_dir, cutoff).driver_standings()


def team_standings_incremental_job(spark: SparkSession, source_dir: str, cutoff: str | None = None) -> DataFrame:
    """Team standings refreshed per touched season, delivery by delivery."""
    return _incremental_lake(spark, source_dir, cutoff).team_standings()


def processed_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Processed tables as lazy plans over the delivered tables (latest delivery per race)."""
    raw = _raw_dimensions(spark, source_dir)
    fd = "1970-01-01"
    return {
        "results": ingest_results(latest_per_race(_raw(spark, source_dir, "results")), DEFAULT_SOURCE,
                                  F.col("file_date").cast("date"), ENTRY_CLOCK),
        "races": ingest_races(raw["races"], ENTRY_CLOCK),
        "circuits": ingest_circuits(raw["circuits"], DEFAULT_SOURCE, fd, ENTRY_CLOCK),
        "drivers": ingest_drivers(raw["drivers"], DEFAULT_SOURCE, fd, ENTRY_CLOCK),
        "constructors": ingest_constructors(raw["constructors"], DEFAULT_SOURCE, fd, ENTRY_CLOCK),
    }


def driver_standings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver standings over the race results, written as the presentation table."""
    p = processed_frames(spark, source_dir)
    rr = race_results(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"], ENTRY_CLOCK)
    lake = RacingLake.fresh(spark, clock=ENTRY_CLOCK)
    lake.overwrite("presentation", "driver_standings", driver_standings(rr), ["race_year"])
    return lake.driver_standings()


def team_standings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team standings over the race results, written as the presentation table."""
    p = processed_frames(spark, source_dir)
    rr = race_results(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"], ENTRY_CLOCK)
    lake = RacingLake.fresh(spark, clock=ENTRY_CLOCK)
    lake.overwrite("presentation", "constructor_standings", team_standings(rr), ["race_year"])
    return lake.team_standings()


def normalized_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-ten finishes with era-neutral points, materialised as a presentation table."""
    p = processed_frames(spark, source_dir)
    lake = RacingLake.fresh(spark, clock=ENTRY_CLOCK)
    lake.overwrite("presentation", "normalized_results",
                   normalized_results(p["results"], p["races"], p["drivers"], p["constructors"]))
    return lake.read("presentation", "normalized_results")


def _normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    p = processed_frames(spark, source_dir)
    return normalized_results(p["results"], p["races"], p["drivers"], p["constructors"])


def dominant_drivers_job(spark: SparkSession, source_dir: str, from_year: int | None = None,
                         to_year: int | None = None, min_races: int = 50) -> DataFrame:
    """Drivers by average normalized points, for those with at least ``min_races`` finishes."""
    return dominant(_normalized(spark, source_dir), "driver_name", min_races, from_year, to_year)


def dominant_teams_job(spark: SparkSession, source_dir: str, from_year: int | None = None,
                       to_year: int | None = None, min_races: int = 100) -> DataFrame:
    """Teams by average normalized points, for those with at least ``min_races`` finishes."""
    return dominant(_normalized(spark, source_dir), "team_name", min_races, from_year, to_year)


def race_pace_report(lake: RacingLake, source_dir: str) -> DataFrame:
    """Overwrite the pace report from each race's latest lap delivery and the lake's pit stops."""
    spark = lake.spark
    raw = _raw_dimensions(spark, source_dir)
    laps = ingest_lap_times(latest_per_race(_raw(spark, source_dir, "lap_times")), lake.data_source, F.col("file_date").cast("date"), lake.clock)
    stops = lake.read_races("processed", "pit_stops", PROCESSED_PIT_STOPS)
    drivers = ingest_drivers(raw["drivers"], lake.data_source, "1970-01-01", lake.clock)
    lake.overwrite("presentation", "race_pace", race_pace(laps, stops, ingest_races(raw["races"], lake.clock), drivers))
    return lake.read("presentation", "race_pace", RACE_PACE)


def redelivered_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result ids delivered more than once."""
    return redelivered_results(_raw(spark, source_dir, "results"))


def delivery_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct races per delivery of each fact table, to reconcile what arrived."""
    parts = [
        df.groupBy("file_date").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("raceId").alias("races")
        ).select(F.lit(name).alias("table_name"), F.col("file_date").cast("date").alias("file_date"),
                 "row_count", "races")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def delivery_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and races per delivery of results and lap times."""
    return delivery_counts({t: _raw(spark, source_dir, t) for t in ("results", "lap_times")})


def full_load(spark: SparkSession, source_dir: str, lake: RacingLake | None = None) -> DataFrame:
    """Full load: every processed table from the deliveries, then the presentation tables.

    Stages run in order; an exception stops the load at the failing stage.
    """
    lake = lake or RacingLake.fresh(spark, clock=ENTRY_CLOCK)
    names = ("circuits", "races", "constructors", "drivers", "results", "lap_times")
    lake.create_layers({n: f"{source_dir.rstrip('/')}/{n}.parquet" for n in names})
    raw = {n: _raw(spark, source_dir, n) for n in names}
    lake.load_dimensions(raw, _last_delivery(spark, source_dir))
    lake.load_results_full(raw["results"])
    lake.load_lap_times_full(raw["lap_times"])
    lake.build_presentation()
    lake.register_tables()
    return lake.table_counts()


def run_incremental(
    lake: RacingLake,
    spark: SparkSession,
    source_dir: str,
    cutoff: str | None,
    include_laps: bool = True,
    dimensions_per_delivery: bool = True,
) -> None:
    """Apply every delivery up to ``cutoff`` not yet recorded as applied, in date order.

    Per delivery: dimensions in full, delivered races replaced in results (and
    lap times), race_results refreshed for those races and standings for their
    seasons, then the delivery is recorded. A stopped run resumes after the
    last recorded delivery; re-applying a delivery changes nothing. With
    ``dimensions_per_delivery=False`` the dimensions are loaded once, from the
    last pending delivery, for callers that only need the fact and
    presentation tables.
    """
    raw_results = _raw(spark, source_dir, "results")
    raw_laps = _raw(spark, source_dir, "lap_times") if include_laps else None
    dims = _raw_dimensions(spark, source_dir)
    facts = [raw_results] + ([raw_laps] if raw_laps is not None else [])
    done = lake.applied_deliveries()
    pending = [d for d in delivery_dates(spark, *facts, cutoff=cutoff) if d not in done]
    if pending and not dimensions_per_delivery:
        lake.load_dimensions(dims, pending[-1])
    for d in pending:
        if dimensions_per_delivery:
            lake.load_dimensions(dims, d)
        lake.apply_delivery(raw_results, raw_laps, d)
        lake.record_delivery(d)


def incremental_load(spark: SparkSession, source_dir: str, cutoff: str | None = None,
                     lake: RacingLake | None = None) -> DataFrame:
    """Incremental load up to ``cutoff`` (resumable); returns the row count of every table."""
    lake = lake or RacingLake.fresh(spark, clock=ENTRY_CLOCK)
    names = ("circuits", "races", "constructors", "drivers", "results", "lap_times")
    lake.create_layers({n: f"{source_dir.rstrip('/')}/{n}.parquet" for n in names})
    run_incremental(lake, spark, source_dir, cutoff)
    lake.register_tables()
    return lake.table_counts()


def delivery_folders(spark: SparkSession, root: str, table: str, pattern: str | None) -> list[str]:
    """Dates of the ``<root>/<file_date>/<table>/`` delivery folders holding matching files."""
    dates = set()
    for path in list_files(spark, root, pattern):
        parts = path.split("/")
        if table in parts:
            dates.add(parts[parts.index(table) - 1])
    return sorted(dates)


def load_delivery_folders(
    lake: RacingLake,
    deliveries_root: str,
    table: str,
    cutoff: str | None = None,
) -> DataFrame:
    """Apply raw deliveries stored as ``<root>/<file_date>/<table>/`` in date order,
    replacing only the races each delivery holds; returns the processed table.

    ``lap_times`` folders hold headerless split CSV files; ``pit_stops`` and
    ``qualifying`` folders hold multi-line JSON array files.
    """
    spark = lake.spark
    readers = {
        "lap_times": (read_lap_times_folder, ingest_lap_times, "*.csv", PROCESSED_LAP_TIMES),
        "pit_stops": (read_pit_stops, ingest_pit_stops, None, PROCESSED_PIT_STOPS),
        "qualifying": (read_qualifying, ingest_qualifying, None, PROCESSED_QUALIFYING),
    }
    read, ingest, pattern, target_schema = readers[table]
    for d in delivery_folders(spark, deliveries_root, table, pattern):
        if cutoff is not None and d > cutoff:
            continue
        rows = ingest(read(spark, f"{deliveries_root.rstrip('/')}/{d}/{table}"), lake.data_source, d, lake.clock)
        lake.replace_races(table, rows)
    return lake.read_races("processed", table, target_schema)


# --- expected-result SQL (DuckDB dialect, tables registered under their names) -------

RACING_CTE = """
WITH lr AS (
  SELECT r.* FROM results r
  JOIN (SELECT raceId, MAX(file_date) AS fd FROM results GROUP BY raceId) m
    ON r.raceId = m.raceId AND r.file_date = m.fd),
rr AS (
  SELECT lr.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
         try_strptime(strftime(ra.date, '%Y-%m-%d') || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS race_date,
         c.location AS circuit_location,
         struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
         lr.grid, lr.fastestLap AS fastest_lap, lr.time AS race_time, lr.points, lr.position,
         CAST(lr.file_date AS DATE) AS file_date, TIMESTAMP '2024-12-31 00:00:00' AS created_date
  FROM lr JOIN races ra ON lr.raceId = ra.raceId JOIN circuits c ON ra.circuitId = c.circuitId
  JOIN drivers d ON lr.driverId = d.driverId JOIN constructors k ON lr.constructorId = k.constructorId),
nr AS (
  SELECT ra.year AS race_year, k.name AS team_name,
         struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
         lr.position, lr.points, 11 - lr.position AS calculated_points
  FROM lr JOIN races ra ON lr.raceId = ra.raceId JOIN drivers d ON lr.driverId = d.driverId
  JOIN constructors k ON lr.constructorId = k.constructorId
  WHERE lr.position BETWEEN 1 AND 10),
ds AS (
  SELECT race_year, driver_name, driver_nationality, team, CAST(SUM(points) AS DOUBLE) AS total_points,
         COUNT(*) FILTER (WHERE position = 1) AS wins
  FROM rr GROUP BY race_year, driver_name, driver_nationality, team),
ts AS (
  SELECT race_year, team, CAST(SUM(points) AS DOUBLE) AS total_points, COUNT(*) FILTER (WHERE position = 1) AS wins
  FROM rr GROUP BY race_year, team)
"""

_PROCESSED_RESULT_COLUMNS = """resultId AS result_id, raceId AS race_id, driverId AS driver_id,
  constructorId AS constructor_id, number, grid, position, positionText AS position_text,
  positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap, rank,
  fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, 'racing_deliveries' AS data_source,
  CAST(file_date AS DATE) AS file_date, TIMESTAMP '2024-12-31 00:00:00' AS ingestion_date"""

PROCESSED_CIRCUITS_SQL = """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
       lng AS longitude, alt AS altitude, 'racing_deliveries' AS data_source,
       CAST((SELECT MAX(file_date) FROM results) AS DATE) AS file_date, TIMESTAMP '2024-12-31 00:00:00' AS ingestion_date
FROM circuits
"""
PROCESSED_RACES_SQL = """
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp,
       TIMESTAMP '2024-12-31 00:00:00' AS ingestion_date
FROM races
"""
PROCESSED_CONSTRUCTORS_SQL = """
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       'racing_deliveries' AS data_source, CAST((SELECT MAX(file_date) FROM results) AS DATE) AS file_date,
       TIMESTAMP '2024-12-31 00:00:00' AS ingestion_date
FROM constructors
"""
PROCESSED_DRIVERS_SQL = """
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
       struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS name, dob, nationality,
       'racing_deliveries' AS data_source, CAST((SELECT MAX(file_date) FROM results) AS DATE) AS file_date,
       TIMESTAMP '2024-12-31 00:00:00' AS ingestion_date
FROM drivers
"""
FIRST_RESULTS_DELIVERY_SQL = (
    f"SELECT {_PROCESSED_RESULT_COLUMNS} FROM results WHERE file_date = (SELECT MIN(file_date) FROM results)"
)
ALL_RESULTS_DELIVERIES_SQL = f"SELECT {_PROCESSED_RESULT_COLUMNS} FROM results"
LATEST_RESULTS_PER_RACE_SQL = RACING_CTE + f"SELECT {_PROCESSED_RESULT_COLUMNS} FROM lr"
LATEST_LAP_TIMES_PER_RACE_SQL = """
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.position, l.time, l.milliseconds,
       'racing_deliveries' AS data_source, CAST(l.file_date AS DATE) AS file_date,
       TIMESTAMP '2024-12-31 00:00:00' AS ingestion_date
FROM lap_times l JOIN (SELECT raceId, MAX(file_date) AS fd FROM lap_times GROUP BY raceId) m
  ON l.raceId = m.raceId AND l.file_date = m.fd
"""
RACE_RESULTS_SQL = RACING_CTE + """
SELECT race_year, race_name, race_date, circuit_location, driver_name, driver_number, driver_nationality, team,
       grid, fastest_lap, race_time, points, position, created_date FROM rr
"""
RACE_RESULTS_WITH_KEYS_SQL = RACING_CTE + """
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number, driver_nationality,
       team, grid, fastest_lap, race_time, points, position, file_date, created_date FROM rr
"""
DRIVER_STANDINGS_SQL = RACING_CTE + """
SELECT *, CAST(RANK() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC NULLS LAST)
            AS INTEGER) AS rank
FROM ds
"""
TEAM_STANDINGS_SQL = RACING_CTE + """
SELECT *, CAST(RANK() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC NULLS LAST)
            AS INTEGER) AS rank
FROM ts
"""
NORMALIZED_RESULTS_SQL = RACING_CTE + "SELECT * FROM nr"
DOMINANT_DRIVERS_ALL_SEASONS_SQL = RACING_CTE + """
SELECT driver_name, COUNT(*) AS total_races, CAST(SUM(calculated_points) AS BIGINT) AS total_points,
       AVG(calculated_points) AS avg_points,
       CAST(ROW_NUMBER() OVER (ORDER BY AVG(calculated_points) DESC, driver_name ASC NULLS FIRST) AS INTEGER)
         AS order_pos
FROM nr GROUP BY driver_name HAVING COUNT(*) >= 50
"""
DOMINANT_TEAMS_ALL_SEASONS_SQL = RACING_CTE + """
SELECT team_name, COUNT(*) AS total_races, CAST(SUM(calculated_points) AS BIGINT) AS total_points,
       AVG(calculated_points) AS avg_points,
       CAST(ROW_NUMBER() OVER (ORDER BY AVG(calculated_points) DESC, team_name ASC NULLS FIRST) AS INTEGER)
         AS order_pos
FROM nr GROUP BY team_name HAVING COUNT(*) >= 100
"""
REDELIVERED_RESULTS_SQL = """
SELECT resultId AS result_id, MAX(raceId) AS race_id, COUNT(*) AS deliveries,
       CAST(MIN(file_date) AS DATE) AS first_file_date, CAST(MAX(file_date) AS DATE) AS last_file_date,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM results x WHERE x.resultId = r.resultId)) > 1
         AS changed
FROM results r GROUP BY resultId HAVING COUNT(*) > 1
"""
RACING_TABLE_COUNTS_SQL = RACING_CTE + """
SELECT 'circuits' AS table_name, (SELECT COUNT(*) FROM circuits) AS row_count
UNION ALL SELECT 'races', (SELECT COUNT(*) FROM races)
UNION ALL SELECT 'constructors', (SELECT COUNT(*) FROM constructors)
UNION ALL SELECT 'drivers', (SELECT COUNT(*) FROM drivers)
UNION ALL SELECT 'results', (SELECT COUNT(*) FROM lr)
UNION ALL SELECT 'lap_times', (SELECT COUNT(*) FROM lap_times l
  JOIN (SELECT raceId, MAX(file_date) AS fd FROM lap_times GROUP BY raceId) m ON l.raceId = m.raceId AND l.file_date = m.fd)
UNION ALL SELECT 'race_results', (SELECT COUNT(*) FROM rr)
UNION ALL SELECT 'driver_standings', (SELECT COUNT(*) FROM ds)
UNION ALL SELECT 'constructor_standings', (SELECT COUNT(*) FROM ts)
"""
DELIVERY_COUNTS_SQL = """
SELECT 'results' AS table_name, CAST(file_date AS DATE) AS file_date, COUNT(*) AS row_count,
       COUNT(DISTINCT raceId) AS races
FROM results GROUP BY file_date
UNION ALL
SELECT 'lap_times', CAST(file_date AS DATE), COUNT(*), COUNT(DISTINCT raceId) FROM lap_times GROUP BY file_date
"""
