"""Passenger records: profile, curate (impute, parse names, fold titles) and load
an insert-only master table of labelled text columns.

Imputation values (median age, most frequent port) are single aggregates over
the whole table; only those two values reach the driver. The master load adds
the distinct rows whose id the master lacks, checks that it inserted rows, and
never updates an existing row, so a rerun adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.cleaning import KEEP, bucketize, impute_median, impute_mode, parse_person_name, recode
from lakeloom.operators.quality import null_counts
from lakeloom.session import clock_column
from lakeloom.sinks.loads import insert_only

# Titles folded into groups; titles not listed keep their own text.
TITLE_GROUPS = {
    "Capt": "Officer",
    "Col": "Officer",
    "Major": "Officer",
    "Jonkheer": "Royalty",
    "Don": "Royalty",
    "Sir": "Royalty",
    "Dr": "Officer",
    "Rev": "Officer",
    "the Countess": "Royalty",
    "Mme": "Mrs",
    "Mlle": "Miss",
    "Ms": "Mrs",
    "Mr": "Mr",
    "Mrs": "Mrs",
    "Miss": "Miss",
    "Master": "Master",
    "Lady": "Royalty",
}

# Master-table labels.
SURVIVED_LABEL = "SOBREVIVIENTE"
NOT_SURVIVED_LABEL = "NO SOBREVIVIENTE"
GENERATION_BANDS = [(18, "Generación Z"), (40, "Millennials"), (60, "Generación X"), (80, "Baby Boomers")]
GENERATION_OLDEST = "Mayores de 80 años"
SEX_LABELS = {"male": "MASCULINO"}
SEX_OTHER_LABEL = "FEMENINO"
PORTS = {"C": "Cherbourg", "Q": "Queenstown", "S": "Southampton"}

CURATED_COLUMNS = [
    "PassengerId", "full_name", "title", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked",
]
MASTER_COLUMNS = [
    "id", "full_name", "title", "survived", "age", "generacion", "genero", "herm_cony", "padr_hij", "prec_bol",
    "pto_e", "load_date", "load_datetime",
]


def missing_profile(passengers: DataFrame) -> DataFrame:
    """Missing values per column, taken before curation."""
    return null_counts(passengers)


def curate(passengers: DataFrame) -> DataFrame:
    """Drop ticket and cabin, fill age (exact median) and port (most frequent), parse
    the name into full name and title, and fold titles into groups."""
    full_name, title = parse_person_name(F.col("Name"))
    shaped = passengers.drop("Ticket", "Cabin").withColumns(
        {"full_name": F.regexp_replace(full_name, "'", ""), "title": recode(title, TITLE_GROUPS, KEEP)}
    )
    shaped = impute_median(shaped, "Age")
    shaped = impute_mode(shaped, "Embarked")
    return shaped.select(*CURATED_COLUMNS)


def label(curated: DataFrame, load_date: dt.date | str, clock=None) -> DataFrame:
    """Master rows: labels for survival, generation, sex and port; everything as text."""
    age = F.col("Age")
    return curated.select(
        F.col("PassengerId").cast("string").alias("id"),
        "full_name",
        "title",
        F.when(F.col("Survived") == 1, F.lit(SURVIVED_LABEL)).otherwise(F.lit(NOT_SURVIVED_LABEL)).alias("survived"),
        age.cast("string").alias("age"),
        bucketize(age, GENERATION_BANDS, GENERATION_OLDEST).alias("generacion"),
        recode(F.col("Sex"), SEX_LABELS, SEX_OTHER_LABEL).alias("genero"),
        F.col("SibSp").cast("string").alias("herm_cony"),
        F.col("Parch").cast("string").alias("padr_hij"),
        F.col("Fare").cast("string").alias("prec_bol"),
        recode(F.col("Embarked"), PORTS, None).alias("pto_e"),
        F.lit(str(load_date)).alias("load_date"),
        clock_column(clock).alias("load_datetime"),
    )


def load_master(spark: SparkSession, curated: DataFrame, master_path: str, load_date, clock=None) -> DataFrame:
    """Insert the labelled rows whose id the master lacks; fails if none were inserted."""
    insert_only(label(curated, load_date, clock), master_path, "id", require_rows=True)
    return spark.read.parquet(master_path).select(*MASTER_COLUMNS)
