"""Prescriber reports: queries against expected-result SQL, and edge cases on invented rows."""

from __future__ import annotations

import pytest

from lakeloom.plans import prescribers as pr
from lakeloom.operators.quality import profile
from tests.sql_check import assert_matches, duckdb_rows

CASES = [
    (pr.clean_cities_job, pr.CLEAN_CITIES_SQL),
    (pr.clean_prescriptions_job, pr.CLEAN_PRESCRIPTIONS_SQL),
    (pr.city_report_job, pr.CITY_REPORT_SQL),
    (pr.top_prescribers_job, pr.TOP_PRESCRIBERS_SQL),
    (pr.prescription_null_counts_job, pr.PRESCRIPTION_NULL_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, odd, query, sql):
    assert_matches(query(spark, odd), odd, sql)


def test_reports_job(spark, small):
    assert_matches(pr.prescriber_reports_job(spark, small), small, pr.PRESCRIBER_REPORT_COUNTS_SQL)


def test_imputation_rounding_and_all_null_group(spark):
    # Made-up prescription lines: a mean ending in .5, an all-null prescriber,
    # experience text without digits, and null name parts.
    facts = spark.createDataFrame(
        [(1, "L", "F", "C", "S", "x", "d1", 1, 10, 1.0, "= 12.0"),
         (1, "L", "F", "C", "S", "x", "d2", 2, 10, 1.0, "n/a"),
         (1, "L", "F", "C", "S", "x", "d3", None, 10, 1.0, None),
         (2, "M", None, "C", "S", "x", "d1", None, 10, 1.0, "= 30.0"),
         (3, None, None, "C", "S", "x", None, 5, 10, 1.0, "= 30.0")],
        "npi long, nppes_provider_last_org_name string, nppes_provider_first_name string, "
        "nppes_provider_city string, nppes_provider_state string, specialty_description string, "
        "drug_name string, total_claim_count int, total_day_supply int, total_drug_cost double, year_exp string",
    )
    out = {(x.presc_id, x.drug_name): x for x in pr.clean_prescriptions(facts).collect()}
    assert len(out) == 4
    assert out[(1, "d3")].trx_cnt == 2
    assert out[(2, "d1")].trx_cnt is None
    assert out[(1, "d1")].year_exp == 12 and out[(1, "d2")].year_exp is None
    assert out[(2, "d1")].presc_fullname == "M"


def test_zip_counts(spark):
    cities = spark.createDataFrame(
        [("A", "S1", "n", "c", 1, "11111 22222"), ("B", "S1", "n", "c", 1, ""), ("C", "S1", "n", "c", 1, None),
         ("D", "S1", "n", "c", 1, "1  2")],
        "city string, state_id string, state_name string, county_name string, population int, zips string",
    )
    facts = spark.createDataFrame(
        [(c, "S1", 1, 3) for c in "ABCD"], "presc_city string, presc_state string, presc_id long, trx_cnt int"
    )
    got = {x.city: x.zip_counts for x in pr.city_report(cities, facts).collect()}
    assert got == {"A": 2, "B": 1, "C": None, "D": 3}


def test_top_n_keeps_ties_at_the_cut(spark):
    facts = spark.createDataFrame(
        [(i, "S", 25, c) for i, c in enumerate([9, 9, 8, 7, 6, 5, 5, 4, None])],
        "presc_id long, presc_state string, year_exp int, trx_cnt int",
    )
    for c in ["presc_fullname", "country_name", "total_day_supply", "total_drug_cost"]:
        facts = facts.withColumn(c, facts.presc_id.cast("string"))
    got = sorted(x.trx_cnt for x in pr.top_prescribers(facts).collect())
    assert got == [5, 5, 6, 7, 8, 9, 9]


def test_profile_exact_parts_and_quartile_bounds(spark, odd):
    df = spark.read.parquet(f"{odd}/prescriptions.parquet")
    prof = {x.column_name: x for x in profile(df).collect()}
    assert set(prof) == set(df.columns)
    for col in ["npi", "total_claim_count", "drug_name", "year_exp"]:
        _, rows = duckdb_rows(odd, f'SELECT COUNT(*), COUNT(*) FILTER (WHERE "{col}" IS NULL), '
                                   f'COUNT(DISTINCT "{col}") FROM prescriptions')
        assert (prof[col].row_count, prof[col].null_count, prof[col].distinct_count) == rows[0]
    _, values = duckdb_rows(odd, "SELECT total_claim_count FROM prescriptions WHERE total_claim_count IS NOT NULL")
    ordered = sorted(v[0] for v in values)
    n = len(ordered)
    for q, got in [(0.25, prof["total_claim_count"].q1), (0.5, prof["total_claim_count"].median),
                   (0.75, prof["total_claim_count"].q3)]:
        ranks = [i for i, v in enumerate(ordered) if v == got]
        assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= 0.01 * n + 1
    _, top = duckdb_rows(odd, "SELECT drug_name, COUNT(*) c FROM prescriptions WHERE drug_name IS NOT NULL "
                              "GROUP BY 1 ORDER BY c DESC, drug_name LIMIT 1")
    assert prof["drug_name"].top_value == top[0][0]


def test_reports_job_exports_fixed_file_counts_and_appends_snapshots(spark, small, scratch):
    import glob

    base = small.rstrip("/")
    args = (spark, f"{base}/cities.parquet", f"{base}/prescriptions.parquet", scratch, "2024-01-31")
    first = {r.output_name: r.row_count for r in pr.prescriber_reports(*args).collect()}
    assert len(glob.glob(f"{scratch}/export/city_report/*.json.bz2")) == 1
    assert len(glob.glob(f"{scratch}/export/top_prescribers/*.orc")) == 2
    again = {r.output_name: r.row_count for r in pr.prescriber_reports(*args).collect()}
    assert again == first
    assert spark.read.json(f"{scratch}/export/city_report").count() == first["city_report"]
    history = spark.read.parquet(f"{scratch}/history/city_report")
    assert history.count() == 2 * first["city_report"]


def test_reports_job_fails_without_parquet_or_csv(spark, scratch):
    import os

    os.makedirs(f"{scratch}/empty")
    with open(f"{scratch}/empty/notes.txt", "w") as f:
        f.write("no data")
    with pytest.raises(FileNotFoundError):
        pr.prescriber_reports(spark, f"{scratch}/empty", f"{scratch}/empty", f"{scratch}/out", "2024-01-31")
