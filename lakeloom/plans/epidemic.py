"""Epidemic indicators: daily cases and deaths, and weekly and daily hospital
admissions, pivoted per country and enriched with country codes and week bounds.

Long indicator rows are reduced with conditional sums (one pass, map-side
combined); country and calendar lookups are small and broadcast after a size
check. Results are report-sized and written as one sorted CSV file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import iso_week_year, year_week
from lakeloom.operators.aggregates import conditional_sums
from lakeloom.operators.columns import split_rows
from lakeloom.operators.joins import lookup
from lakeloom.sinks.files import write_single_csv
from lakeloom.sinks.tables import write_jdbc

# Indicator names of the feeds.
CONFIRMED_CASES = "confirmed cases"
DEATHS = "deaths"
WEEKLY_HOSPITAL = "Weekly new hospital admissions per 100k"
WEEKLY_ICU = "Weekly new ICU admissions per 100k"
DAILY_HOSPITAL = "Daily hospital occupancy"
DAILY_ICU = "Daily ICU occupancy"


def week_calendar(dates: DataFrame, column: str) -> DataFrame:
    """Every date from the earliest to the latest of ``column``, with ISO week-year,
    ISO week number and the ``YYYY-Www`` key."""
    span = dates.agg(F.min(F.to_date(column)).alias("lo"), F.max(F.to_date(column)).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        "date",
        iso_week_year("date").alias("year"),
        F.weekofyear("date").alias("week_of_year"),
    ).withColumn("year_week", year_week("year", "week_of_year"))


def cases_and_deaths(long_rows: DataFrame, countries: DataFrame, continent: str = "EUROPE") -> DataFrame:
    """Daily confirmed cases and deaths per country of a continent, with two- and
    three-letter codes (looked up by the three-letter code)."""
    kept = long_rows.where((F.col("continent") == continent) & F.col("country_code").isNotNull())
    wide = conditional_sums(
        kept,
        ["country", "country_code", "population", "source", "date"],
        "indicator",
        {CONFIRMED_CASES: "confirmed_cases_count", DEATHS: "deaths_count"},
        "daily_count",
    )
    codes = countries.select(
        F.col("country_code_3_digit").alias("country_code"), "country_code_2_digit"
    )
    out = lookup(wide, codes, "country_code", ["country_code_2_digit"])
    return out.select(
        "country",
        "country_code_2_digit",
        F.col("country_code").alias("country_code_3_digit"),
        F.col("population").cast("bigint").alias("population"),
        F.col("confirmed_cases_count").cast("bigint").alias("confirmed_cases_count"),
        F.col("deaths_count").cast("bigint").alias("deaths_count"),
        F.col("date").alias("reported_date"),
        "source",
    )


def split_admissions(rows: DataFrame, countries: DataFrame) -> dict[str, DataFrame]:
    """Country lookup by name (unmatched rows kept), then weekly and daily branches;
    rows with no indicator go to neither."""
    enriched = lookup(
        rows, countries, "country", ["country_code_2_digit", "country_code_3_digit", "population"]
    )
    return split_rows(
        enriched,
        {"weekly": F.col("indicator").startswith("Weekly"), "daily": F.col("indicator").startswith("Daily")},
        default="other",
    )


def weekly_admissions(rows: DataFrame, countries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly hospital and ICU admissions per country and ISO week, with week bounds."""
    weekly = split_admissions(rows, countries)["weekly"]
    bounds = calendar.groupBy("year_week").agg(
        F.min("date").alias("reported_week_start_date"), F.max("date").alias("reported_week_end_date")
    )
    weeks = calendar.select("date", "year_week").join(bounds, "year_week")
    dated = weekly.join(weeks, "date")
    wide = conditional_sums(
        dated,
        ["country", "country_code_2_digit", "country_code_3_digit", "population", "year_week",
         "reported_week_start_date", "reported_week_end_date", "source"],
        "indicator",
        {WEEKLY_HOSPITAL: "new_hospital_occupancy_count", WEEKLY_ICU: "new_icu_occupancy_count"},
        "value",
    )
    return wide.select(
        "country", "country_code_2_digit", "country_code_3_digit",
        F.col("population").cast("bigint").alias("population"),
        F.col("year_week").alias("reported_year_week"),
        "reported_week_start_date", "reported_week_end_date",
        "new_hospital_occupancy_count", "new_icu_occupancy_count", "source",
    )


def daily_admissions(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Daily hospital and ICU occupancy per country and date."""
    daily = split_admissions(rows, countries)["daily"]
    wide = conditional_sums(
        daily,
        ["country", "country_code_2_digit", "country_code_3_digit", "population", "date", "source"],
        "indicator",
        {DAILY_HOSPITAL: "hospital_occupancy_count", DAILY_ICU: "icu_occupancy_count"},
        "value",
    )
    return wide.select(
        "country", "country_code_2_digit", "country_code_3_digit",
        F.col("population").cast("bigint").alias("population"),
        F.col("date").alias("reported_date"),
        "hospital_occupancy_count", "icu_occupancy_count", "source",
    )


def publish(report: DataFrame, path: str, order_by, file_name: str = "report.csv", jdbc_url: str | None = None, jdbc_table: str | None = None) -> DataFrame:
    """Fully refresh the report's lake table, export it as one sorted CSV file with header and, with ``jdbc_url``,
    refresh its relational table too; returns the stored table.

    The report is computed once: the export and the relational table are written from the lake table.
    """
    report.write.mode("overwrite").parquet(f"{path}/table")
    table = report.sparkSession.read.schema(report.schema).parquet(f"{path}/table")
    write_single_csv(table, f"{path}/csv", order_by, mode="overwrite", file_name=file_name)
    if jdbc_url:
        write_jdbc(table, jdbc_url, jdbc_table or file_name.removesuffix(".csv"), mode="overwrite")
    return table


def publish_reports(spark: SparkSession, reports: Mapping[str, tuple[DataFrame, Sequence]], folder: str, jdbc_url: str | None = None) -> DataFrame:
    """Publish (report, order) under each name in turn, stopping at the first failure; returns the rows of each.

    Each report has its own folder below ``folder``, so a rerun with the same folder replaces files and tables.
    """
    counts = [
        (name, publish(report, f"{folder}/{name}", order_by, f"{name}.csv", jdbc_url).count())
        for name, (report, order_by) in reports.items()
    ]
    return spark.createDataFrame(counts, "report_name string, row_count bigint")
