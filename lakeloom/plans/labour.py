"""Labour-force data: unemployment rate, a dense rank of every record by rate over
the whole table, and a cleaned mart joined to expected salary bands.

The global rank never gathers the table into one task: distinct rates are
ranked in fixed range buckets with cumulative offsets (see
:func:`lakeloom.operators.windows.dense_rank_global`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import parse_date
from lakeloom.operators.cleaning import KEEP, parse_range, recode
from lakeloom.operators.columns import conform, rename
from lakeloom.operators.windows import dense_rank_global
from lakeloom.schemas import schema
from lakeloom.sources.files import read_source_table

# Education levels after capitalisation, recoded to the names the salary bands use.
EDUCATION_RECODE = {
    "Bachelor's": "Bachelor's Degree",
    "Some College": "College",
    "Master's": "Master's Degree",
    "Associate's": "Associate's Degree",
    "Associate": "Associate's Degree",
}
# Columns kept from the raw extract.
RAW_COLUMNS = [
    "Line Number", "Year", "Month", "State", "Labor Force", "Employed", "Unemployed", "Unemployment Rate",
    "Industry", "Gender", "Education Level", "Date Inserted", "Aggregation Level", "Data Accuracy",
]
MART_SCHEMA = schema(
    "Education_Level string, Line_Number int, Year int, Month string, State string, Labor_Force int, "
    "Employed int, Unemployed int, Industry string, Gender string, Date_Inserted date, "
    "UnEmployed_Rate_Percentage float, Min_Salary_USD int, Max_Salary_USD int, dense_rank int"
)


def unemployment_rate(unemployed, labour_force):
    """Unemployed over labour force, times 100; null when the labour force is 0 or null."""
    return F.try_divide(unemployed.cast("double"), labour_force.cast("double")) * F.lit(100.0)


def rank_by_rate(df: DataFrame, rate_col: str, name: str = "rate_rank") -> DataFrame:
    """Dense rank of every row by rate, ascending, nulls first."""
    return dense_rank_global(df, rate_col, name)


def inserted_date(c):
    """``M/d/yyyy`` or ``M/d/yy`` text as a date, chosen by the length of the year."""
    year_part = F.regexp_extract(c, r"/(\d+)$", 1)
    return F.when(F.length(year_part) == 4, parse_date(c, ["M/d/yyyy"])).otherwise(parse_date(c, ["M/d/yy"]))


def unemployment_mart(raw: DataFrame, salary_bands: DataFrame) -> DataFrame:
    """Keep 14 columns, drop all-null rows, fill text with ``unknown``, compute the
    rate, capitalise and recode education, join salary bands (inner) and split
    them, rank by rate, parse the insert date, conform to 15 columns."""
    kept = raw.select(*[F.col(f"`{c}`") for c in RAW_COLUMNS]).dropna(how="all")
    filled = kept.fillna("unknown")  # text columns only; an unknown insert date parses to null
    rated = filled.withColumn(
        "UnEmployed_Rate_Percentage", unemployment_rate(F.col("Unemployed"), F.col("`Labor Force`"))
    ).drop("Unemployment Rate")
    educated = rated.withColumn(
        "Education Level", recode(F.initcap(F.col("`Education Level`")), EDUCATION_RECODE, KEEP)
    )
    renamed = rename(educated, rule=lambda c: c.replace(" ", "_"))
    low, high = parse_range(F.col("Expected_Salary_Range_in_USD"))
    bands = salary_bands.select(
        F.col("Education_Level"), low.alias("Min_Salary_USD"), high.alias("Max_Salary_USD")
    )
    joined = renamed.join(bands, "Education_Level")
    ranked = rank_by_rate(joined, "UnEmployed_Rate_Percentage", "dense_rank")
    dated = ranked.withColumn("Date_Inserted", inserted_date(F.col("Date_Inserted")))
    return conform(dated.drop("Aggregation_Level", "Data_Accuracy"), MART_SCHEMA)


# --- entry points (take the folder holding the delivered tables) ----------------

def unemployment_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart of the delivered labour-force file and salary bands."""
    raw = read_source_table(spark, source_dir, "labour_force")
    raw = raw.select(*(F.col(c.replace(" ", "_")).alias(c) for c in RAW_COLUMNS))
    return unemployment_mart(raw, read_source_table(spark, source_dir, "salary_bands"))


def unemployment_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employment totals and unemployment rate per state and year, by SQL on the delivered file itself.

    State names that differ only in case are one state; rows without any value are left out.
    """
    path = f"{source_dir.rstrip('/')}/labour_force.parquet".replace("`", "``")
    empty = " AND ".join(f"{c.replace(' ', '_')} IS NULL" for c in RAW_COLUMNS)
    return spark.sql(f"""
        SELECT lower(state COLLATE UTF8_BINARY) AS state, year, records, labor_force, employed, unemployed,
               try_divide(CAST(unemployed AS DOUBLE), CAST(labor_force AS DOUBLE)) * 100 AS unemployment_rate
        FROM (
          SELECT State COLLATE UTF8_LCASE AS state, Year AS year, count(*) AS records, sum(Labor_Force) AS labor_force,
                 sum(Employed) AS employed, sum(Unemployed) AS unemployed
          FROM parquet.`{path}` WHERE NOT ({empty})
          GROUP BY 1, 2)
    """)


# --- expected-result SQL (DuckDB dialect, tables registered under their names) ---------

UNEMPLOYMENT_BY_STATE_SQL = """
WITH s AS (
  SELECT lower(State) AS state, Year AS year, COUNT(*) AS records, CAST(SUM(Labor_Force) AS BIGINT) AS labor_force,
         CAST(SUM(Employed) AS BIGINT) AS employed, CAST(SUM(Unemployed) AS BIGINT) AS unemployed
  FROM labour_force
  WHERE COALESCE(CAST(Line_Number AS VARCHAR), CAST(Year AS VARCHAR), Month, State, CAST(Labor_Force AS VARCHAR),
                 CAST(Employed AS VARCHAR), CAST(Unemployed AS VARCHAR), CAST(Unemployment_Rate AS VARCHAR), Industry,
                 Gender, Education_Level, Date_Inserted, Aggregation_Level, Data_Accuracy) IS NOT NULL
  GROUP BY ALL)
SELECT *, CASE WHEN labor_force <> 0 THEN CAST(unemployed AS DOUBLE) / labor_force * 100 END AS unemployment_rate FROM s
"""
UNEMPLOYMENT_MART_SQL = """
WITH x AS (
  SELECT * REPLACE (COALESCE(Month, 'unknown') AS Month, COALESCE(State, 'unknown') AS State, COALESCE(Industry, 'unknown') AS Industry,
                    COALESCE(Gender, 'unknown') AS Gender,
                    array_to_string(list_transform(string_split(COALESCE(Education_Level, 'unknown'), ' '),
                                                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS Education_Level)
  FROM labour_force
  WHERE COALESCE(CAST(Line_Number AS VARCHAR), CAST(Year AS VARCHAR), Month, State, CAST(Labor_Force AS VARCHAR),
                 CAST(Employed AS VARCHAR), CAST(Unemployed AS VARCHAR), CAST(Unemployment_Rate AS VARCHAR), Industry,
                 Gender, Education_Level, Date_Inserted, Aggregation_Level, Data_Accuracy) IS NOT NULL),
r AS (
  SELECT * REPLACE (CASE Education_Level WHEN 'Bachelor''s' THEN 'Bachelor''s Degree' WHEN 'Some College' THEN 'College'
                         WHEN 'Master''s' THEN 'Master''s Degree' WHEN 'Associate''s' THEN 'Associate''s Degree'
                         WHEN 'Associate' THEN 'Associate''s Degree' ELSE Education_Level END AS Education_Level),
         CASE WHEN Labor_Force <> 0 THEN CAST(Unemployed AS DOUBLE) / Labor_Force * 100 END AS rate
  FROM x)
SELECT Education_Level, Line_Number, Year, Month, State, Labor_Force, Employed, Unemployed, Industry, Gender,
       CAST(CASE WHEN regexp_matches(Date_Inserted, '/[0-9]{4}$') THEN try_strptime(Date_Inserted, '%m/%d/%Y')
                 ELSE try_strptime(Date_Inserted, '%m/%d/%y') END AS DATE) AS Date_Inserted,
       CAST(rate AS FLOAT) AS UnEmployed_Rate_Percentage,
       TRY_CAST(trim(string_split(Expected_Salary_Range_in_USD, '-')[1]) AS INTEGER) AS Min_Salary_USD,
       TRY_CAST(trim(string_split(Expected_Salary_Range_in_USD, '-')[2]) AS INTEGER) AS Max_Salary_USD,
       CAST(DENSE_RANK() OVER (ORDER BY rate ASC NULLS FIRST) AS INTEGER) AS dense_rank
FROM r JOIN salary_bands USING (Education_Level)
"""
