"""Labour-force mart and state totals."""

from __future__ import annotations

from lakeloom.plans import labour
from tests.sql_check import assert_matches


def test_mart_and_state_totals_match_expected_sql(spark, small):
    assert_matches(labour.unemployment_mart_job(spark, small), small, labour.UNEMPLOYMENT_MART_SQL)
    assert_matches(labour.unemployment_by_state_job(spark, small), small, labour.UNEMPLOYMENT_BY_STATE_SQL)


def test_state_totals_ignore_case_and_empty_rows(spark, scratch):
    # Made-up labour rows: one state in two cases, a row without any value, a labour force of 0.
    names = [c.replace(" ", "_") for c in labour.RAW_COLUMNS]
    numbers = {"Line_Number", "Year", "Labor_Force", "Employed", "Unemployed"}
    rows = [
        {"Line_Number": 1, "Year": 2020, "State": "Norte", "Labor_Force": 100, "Employed": 90, "Unemployed": 10},
        {"Line_Number": 2, "Year": 2020, "State": "NORTE", "Labor_Force": 300, "Employed": 270},
        {"Line_Number": 3, "Year": 2020, "State": "Sur", "Labor_Force": 0},
        {},
    ]
    schema = ", ".join(f"{c} {'int' if c in numbers else 'string'}" for c in names)
    spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema).write.parquet(f"{scratch}/labour_force.parquet")
    got = {tuple(r) for r in labour.unemployment_by_state_job(spark, scratch).collect()}
    assert got == {("norte", 2020, 2, 400, 360, 10, 2.5), ("sur", 2020, 1, 0, None, None, None)}
