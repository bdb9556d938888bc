"""Prescriber reports: clean a city dimension and a prescription extract, then build a
per-city report and the top prescription lines per state, export and persist them.

Scale notes: the city report aggregates the facts to one row per (state, city)
and streams that aggregate past the broadcast city dimension, so the join never
sees fact rows and the aggregate is not shuffled again. Missing
claim counts are filled from per-prescriber means joined only to the rows that
need them. The top-n per state filters on a dense rank, which Spark turns into
a group limit applied before the shuffle, so a large state does not ship all
its rows to one task.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import first_number, token_count
from lakeloom.operators.cleaning import impute_group_mean
from lakeloom.operators.quality import null_counts, profile, stage_counts
from lakeloom.operators.windows import top_n_per_group
from lakeloom.session import run_folder
from lakeloom.sinks.files import export
from lakeloom.sinks.loads import append_snapshot
from lakeloom.sinks.tables import write_jdbc
from lakeloom.sources.files import read_auto, read_source_table

log = logging.getLogger(__name__)

# Columns of the yearly claims extract, in file order.
PRESCRIPTION_COLUMNS = [
    "npi", "nppes_provider_last_org_name", "nppes_provider_first_name", "nppes_provider_city",
    "nppes_provider_state", "specialty_description", "description_flag", "drug_name", "generic_name",
    "bene_count", "total_claim_count", "total_30_day_fill_count", "total_day_supply", "total_drug_cost",
    "bene_count_ge65", "bene_count_ge65_suppress_flag", "total_claim_count_ge65", "ge65_suppress_flag",
    "total_30_day_fill_count_ge65", "total_day_supply_ge65", "total_drug_cost_ge65", "year_exp",
]


def clean_cities(cities: DataFrame) -> DataFrame:
    """Six columns; city, state and county names upper-cased (no trimming)."""
    return cities.select(
        F.upper("city").alias("city"),
        "state_id",
        F.upper("state_name").alias("state_name"),
        F.upper("county_name").alias("county_name"),
        "population",
        "zips",
    )


def clean_prescriptions(facts: DataFrame) -> DataFrame:
    """Renamed facts with experience as a number, full name, required ids and
    missing claim counts imputed per prescriber (rounded mean)."""
    kept = facts.where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull())
    shaped = kept.select(
        F.col("npi").alias("presc_id"),
        F.col("nppes_provider_city").alias("presc_city"),
        F.col("nppes_provider_state").alias("presc_state"),
        F.col("specialty_description").alias("presc_spclt"),
        first_number(F.col("year_exp")).alias("year_exp"),
        "drug_name",
        F.col("total_claim_count").alias("trx_cnt"),
        "total_day_supply",
        "total_drug_cost",
        F.lit("USA").alias("country_name"),
        F.concat_ws(" ", "nppes_provider_first_name", "nppes_provider_last_org_name").alias("presc_fullname"),
    )
    return impute_group_mean(shaped, "trx_cnt", "presc_id", "int")


def city_report(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Per city: population, zip count, total claims and distinct prescribers.

    Only cities with prescribers appear; a city listed twice in a state gets
    two rows with the same counts.
    """
    per_city = facts.groupBy("presc_state", "presc_city").agg(
        F.count_distinct("presc_id").alias("presc_counts"),
        F.sum("trx_cnt").alias("trx_counts"),
    )
    joined = per_city.join(
        cities, (cities["state_id"] == per_city["presc_state"]) & (cities["city"] == per_city["presc_city"])
    )
    return joined.select(
        "city",
        "state_name",
        "county_name",
        "population",
        token_count("zips").alias("zip_counts"),
        F.col("trx_counts").cast("bigint").alias("trx_counts"),
        F.col("presc_counts").cast("bigint").alias("presc_counts"),
    )


def top_prescribers(facts: DataFrame, n: int = 5, min_years: int = 20, max_years: int = 50) -> DataFrame:
    """Per state, the prescription lines with the ``n`` highest claim counts among
    prescribers with ``min_years``..``max_years`` of experience; ties all kept."""
    eligible = facts.where(F.col("year_exp").between(min_years, max_years))
    top = top_n_per_group(eligible, ["presc_state"], [F.desc_nulls_last("trx_cnt")], n)
    return top.select(
        "presc_id", "presc_fullname", "presc_state", "country_name", "year_exp", "trx_cnt",
        "total_day_supply", "total_drug_cost",
    )


def prescriber_reports(
    spark: SparkSession,
    cities_path: str,
    facts_path: str,
    output_root: str,
    delivery_date: dt.date | str,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """The prescriber job: detect formats, validate, clean, build both reports,
    export them with fixed file counts, append dated snapshots to history
    tables and (when a URL is given) to relational tables.

    Returns one row per written report: name, row count and delivery date.
    """
    cities_raw = read_auto(spark, cities_path)
    facts_raw = read_auto(spark, facts_path)
    log.info("cities rows before cleaning: %d", cities_raw.count())
    log.info("prescription rows before cleaning: %d", facts_raw.count())
    cities = clean_cities(cities_raw)
    run = run_folder(spark, "prescriber_run")
    clean_prescriptions(facts_raw).write.parquet(f"{run}/facts")
    facts = spark.read.parquet(f"{run}/facts")
    log.info("prescription rows after cleaning: %d", facts.count())
    reports = {"city_report": city_report(cities, facts), "top_prescribers": top_prescribers(facts)}
    counts = [
        (name, publish(df, name, output_root, delivery_date, jdbc_url, jdbc_properties).count())
        for name, df in reports.items()
    ]
    return spark.createDataFrame(
        [(n, c, dt.date.fromisoformat(str(delivery_date))) for n, c in counts],
        "output_name string, row_count bigint, delivery_date date",
    )


#: Format, number of files and compression of each report's export.
EXPORTS = {"city_report": ("json", 1, "bzip2"), "top_prescribers": ("orc", 2, "snappy")}


def publish(
    report: DataFrame, name: str, output_root: str, delivery_date: dt.date | str,
    jdbc_url: str | None = None, jdbc_properties: dict | None = None,
) -> DataFrame:
    """Export a report, append it to its dated history and, with ``jdbc_url``, to its relational table.

    Returns the rows of this run alone, also where the history already holds a snapshot of the same date.
    """
    spark = report.sparkSession
    path = run_folder(spark, name)
    report.write.parquet(path)
    rows = spark.read.schema(report.schema).parquet(path)
    fmt, n_files, compression = EXPORTS[name]
    export(rows, f"{output_root}/export/{name}", fmt, n_files, compression=compression, mode="overwrite")
    append_snapshot(rows, f"{output_root}/history/{name}", delivery_date)
    if jdbc_url:
        write_jdbc(rows, jdbc_url, name, mode="append", properties=jdbc_properties)
    return rows


# --- entry points (take the folder holding the delivered tables) -------------

ENTRY_DELIVERY_DATE = "2024-12-31"


def clean_cities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned city dimension."""
    return clean_cities(read_source_table(spark, source_dir, "cities"))


def clean_prescriptions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned prescription facts."""
    return clean_prescriptions(read_source_table(spark, source_dir, "prescriptions"))


def city_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-city report over the cleaned extracts, exported and added to a history."""
    report = city_report(
        clean_cities(read_source_table(spark, source_dir, "cities")),
        clean_prescriptions(read_source_table(spark, source_dir, "prescriptions")),
    )
    return publish(report, "city_report", run_folder(spark, "prescriber_reports"), ENTRY_DELIVERY_DATE)


def top_prescribers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top prescription lines per state over the cleaned facts, exported and added to a history."""
    report = top_prescribers(clean_prescriptions(read_source_table(spark, source_dir, "prescriptions")))
    return publish(report, "top_prescribers", run_folder(spark, "prescriber_reports"), ENTRY_DELIVERY_DATE)


def prescriber_reports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole prescriber job on the delivered extracts, writing into a fresh folder."""
    base = source_dir.rstrip("/")
    return prescriber_reports(
        spark, f"{base}/cities.parquet", f"{base}/prescriptions.parquet",
        run_folder(spark, "prescriber_reports"), ENTRY_DELIVERY_DATE,
    )


def prescription_null_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of the prescription extract, before cleaning."""
    return null_counts(read_source_table(spark, source_dir, "prescriptions"))


def prescription_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the prescription extract."""
    return profile(read_source_table(spark, source_dir, "prescriptions"))


def stage_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of both extracts before and after cleaning, and of both reports.

    Each extract is read once for its raw and cleaned counts (cleaning keeps a
    row exactly when its prescriber id and drug are present; cities keep every
    row); each report is counted from its own plan.
    """
    cities_raw = read_source_table(spark, source_dir, "cities")
    facts_raw = read_source_table(spark, source_dir, "prescriptions")
    kept = F.col("npi").isNotNull() & F.col("drug_name").isNotNull()
    fact_counts = facts_raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(kept).alias("clean"))
    city_counts = cities_raw.agg(F.count(F.lit(1)).alias("raw"), F.count(F.lit(1)).alias("clean"))
    parts = []
    for table, counts in (("cities", city_counts), ("prescriptions", fact_counts)):
        stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("row_count")) for s in ("raw", "clean")])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.explode(stages).alias("s"))
                     .select("table_name", "s.stage", "s.row_count"))
    cities, facts = clean_cities(cities_raw), clean_prescriptions(facts_raw)
    parts.append(stage_counts({
        ("city_report", "report"): city_report(cities, facts),
        ("top_prescribers", "report"): top_prescribers(facts),
    }))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- expected-result SQL (DuckDB dialect, tables registered under their names) ------

CLEAN_PRESCRIPTIONS_CTE = """
WITH k AS (
  SELECT npi AS presc_id, nppes_provider_city AS presc_city, nppes_provider_state AS presc_state,
         specialty_description AS presc_spclt, TRY_CAST(regexp_extract(year_exp, '\\d+', 0) AS INTEGER) AS year_exp,
         drug_name, total_claim_count, total_day_supply, total_drug_cost, 'USA' AS country_name,
         concat_ws(' ', nppes_provider_first_name, nppes_provider_last_org_name) AS presc_fullname
  FROM prescriptions WHERE npi IS NOT NULL AND drug_name IS NOT NULL),
m AS (SELECT presc_id, AVG(total_claim_count) AS mean_cnt FROM k GROUP BY presc_id),
cp AS (
  SELECT k.presc_id, presc_city, presc_state, presc_spclt, year_exp, drug_name,
         COALESCE(total_claim_count, CAST(round(m.mean_cnt) AS INTEGER)) AS trx_cnt,
         total_day_supply, total_drug_cost, country_name, presc_fullname
  FROM k LEFT JOIN m ON k.presc_id = m.presc_id),
cc AS (SELECT upper(city) AS city, state_id, upper(state_name) AS state_name, upper(county_name) AS county_name,
              population, zips FROM cities)
"""
CLEAN_CITIES_SQL = CLEAN_PRESCRIPTIONS_CTE + "SELECT * FROM cc"
CLEAN_PRESCRIPTIONS_SQL = CLEAN_PRESCRIPTIONS_CTE + "SELECT * FROM cp"
CITY_REPORT_SQL = CLEAN_PRESCRIPTIONS_CTE + """
SELECT cc.city, cc.state_name, cc.county_name, cc.population,
       CASE WHEN zips IS NULL THEN NULL ELSE CAST(len(string_split(zips, ' ')) AS INTEGER) END AS zip_counts,
       g.trx_counts, g.presc_counts
FROM cc JOIN (SELECT presc_state, presc_city, CAST(SUM(trx_cnt) AS BIGINT) AS trx_counts,
                     COUNT(DISTINCT presc_id) AS presc_counts
              FROM cp GROUP BY presc_state, presc_city) g
  ON cc.state_id = g.presc_state AND cc.city = g.presc_city
"""
TOP_PRESCRIBERS_SQL = CLEAN_PRESCRIPTIONS_CTE + """
SELECT presc_id, presc_fullname, presc_state, country_name, year_exp, trx_cnt, total_day_supply, total_drug_cost
FROM (SELECT *, DENSE_RANK() OVER (PARTITION BY presc_state ORDER BY trx_cnt DESC NULLS LAST) AS dr
      FROM cp WHERE year_exp BETWEEN 20 AND 50)
WHERE dr <= 5
"""
PRESCRIBER_REPORT_COUNTS_SQL = f"""
SELECT 'city_report' AS output_name, (SELECT COUNT(*) FROM ({CITY_REPORT_SQL})) AS row_count,
       DATE '{ENTRY_DELIVERY_DATE}' AS delivery_date
UNION ALL
SELECT 'top_prescribers', (SELECT COUNT(*) FROM ({TOP_PRESCRIBERS_SQL})), DATE '{ENTRY_DELIVERY_DATE}'
"""
PRESCRIPTION_NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM prescriptions"
    for c in PRESCRIPTION_COLUMNS
)
PRESCRIBER_STAGE_COUNTS_SQL = f"""
SELECT 'cities' AS table_name, 'raw' AS stage, (SELECT COUNT(*) FROM cities) AS row_count
UNION ALL SELECT 'cities', 'clean', (SELECT COUNT(*) FROM cities)
UNION ALL SELECT 'prescriptions', 'raw', (SELECT COUNT(*) FROM prescriptions)
UNION ALL SELECT 'prescriptions', 'clean', (SELECT COUNT(*) FROM prescriptions WHERE npi IS NOT NULL AND drug_name IS NOT NULL)
UNION ALL SELECT 'city_report', 'report', (SELECT COUNT(*) FROM ({CITY_REPORT_SQL}))
UNION ALL SELECT 'top_prescribers', 'report', (SELECT COUNT(*) FROM ({TOP_PRESCRIBERS_SQL}))
"""
