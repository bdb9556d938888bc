"""Payments lake: queries against expected-result SQL, and edge cases on invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeloom.plans import payments as p
from lakeloom.session import session_conf
from tests.sql_check import assert_matches

CASES = [
    (p.promote_persons_job, p.PROMOTED_PERSONS_SQL),
    (p.promote_payments_job, p.PROMOTED_PAYMENTS_SQL),
    (p.enriched_payments_job, p.ENRICHED_PAYMENTS_SQL),
    (p.payments_older_than_report, p.PAYMENTS_OLDER_THAN_50_SQL),
    (p.payments_by_initial_report, p.PAYMENTS_BY_INITIAL_A_SQL),
    (p.large_for_salary_report, p.LARGE_FOR_SALARY_SQL),
    (p.spent_at_employer_report, p.SPENT_AT_EMPLOYER_SQL),
    (p.spend_by_person_report, p.SPEND_BY_PERSON_SQL),
    (p.reconcile_layers, p.RECONCILE_PAYMENT_LAYERS_SQL),
    (p.duplicate_lines, p.DUPLICATE_PAYMENT_LINES_SQL),
    (p.duplicate_person_ids, p.DUPLICATE_PERSON_IDS_SQL),
    (p.impute_age, p.IMPUTED_PERSON_AGE_SQL),
    (p.insert_new_persons_load, p.PERSON_MASTER_AFTER_LOAD_SQL),
    (p.rejected_payments_job, p.REJECTED_PAYMENTS_SQL),
    (p.promote_companies_job, p.PROMOTED_COMPANIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd, query, sql):
    assert_matches(query(spark, odd), odd, sql)


def test_lake_job_counts(spark, small):
    assert_matches(p.payments_lake(spark, small), small, p.PAYMENTS_LAKE_STEP_COUNTS_SQL)


def _frames(spark):
    # Made-up rows for the test: header lines, a null id, an unknown person and
    # company, two people sharing one name, an age of exactly 50 and a payment
    # of exactly a quarter of the salary.
    persons = spark.createDataFrame(
        [
            ("ID", "NOMBRE", "TELEFONO", "CORREO", "FECHA_INGRESO", "EDAD", "SALARIO", "ID_EMPRESA"),
            (None, "Nadie", None, None, None, "40", "100", "1"),
            ("1", "Ana Paz", "1", None, "2010-01-01", "50", "1000.00", "1"),
            ("2", "ana Ruiz", "2", None, "", " 51 ", "400", "2"),
            ("3", "Ana Paz", "3", None, "2020-01-01", "", "abc", "1"),
        ],
        ",".join(f"{c} string" for c in p.PERSON_COLUMNS),
    )
    companies = spark.createDataFrame([("ID", "NOMBRE"), ("1", "Acme"), ("2", "Beta")], "id string, nombre string")
    payments = spark.createDataFrame(
        [
            ("ID_PERSONA", "ID_EMPRESA", "MONTO", "FECHA"),
            ("1", "1", "250.00", "2024-01-01"),
            ("2", "1", "100", "2024-01-02"),
            ("3", "2", "-5.5", ""),
            ("9", "1", "1", "2024-01-03"),
            ("1", "7", "1", "2024-01-03"),
        ],
        "id_persona string, id_empresa string, monto string, fecha string",
    )
    return persons, companies, payments


def test_promotion_and_enrichment_edge_cases(spark):
    persons, companies, payments = _frames(spark)
    people = p.promote_persons(persons)
    assert sorted(r.id for r in people.collect()) == ["1", "2", "3"]
    ages = {r.id: (r.edad, r.salario) for r in people.collect()}
    assert ages == {"1": (50, 1000.0), "2": (51, 400.0), "3": (None, None)}
    enriched = p.enrich_payments(people, p.promote_companies(companies), p.promote_payments(payments))
    rows = {(r.id_persona, r.empresa_transaccion) for r in enriched.collect()}
    assert rows == {("1", "Acme"), ("2", "Acme"), ("3", "Beta")}
    assert p.older_than(enriched, 50).count() == 1
    large = {r.id_persona for r in p.large_for_salary(enriched, 0.25).collect()}
    assert large == {"1", "2"}
    at_employer = {r.id_persona for r in p.spent_at_employer(enriched).collect()}
    assert at_employer == {"1"}
    by_name = {r.nombre_persona: r.total_amount for r in p.spend_by_person(enriched).collect()}
    assert by_name == {"Ana Paz": 244.5, "ana Ruiz": 100.0}
    initial = {r.id_persona for r in p.by_initial(enriched, "a", 25).collect()}
    assert initial == {"1", "2"}


def test_payment_dates_keep_empty_text_through_partitioned_layers(spark, small):
    promoted = p.promote_payments_job(spark, small)
    assert promoted.where("fecha = ''").count() == p.promote_payments(
        spark.read.parquet(f"{small}/payments.parquet")
    ).where("fecha = ''").count()


def test_insert_only_rerun_adds_nothing(spark, scratch):
    from lakeloom.sinks.loads import insert_only

    rows = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "b")], "id string, v string")
    rows.limit(0).write.parquet(f"{scratch}/master")
    assert insert_only(rows, f"{scratch}/master", "id") == 2
    with pytest.raises(RuntimeError):
        insert_only(rows, f"{scratch}/master", "id")
    assert spark.read.parquet(f"{scratch}/master").count() == 2


def test_busy_payers_and_merchants_are_spread_over_tasks(spark, small):
    # Made-up payments: one payer and one merchant have half of them, all repeats of one line.
    people = spark.createDataFrame([(str(k), str(k % 40)) for k in range(500)], "id string, id_empresa string")
    persons = people.selectExpr("id", "concat('n', id) AS nombre", "30 AS edad", "1D AS salario", "id_empresa")
    companies = spark.createDataFrame([(str(k), f"c{k}") for k in range(40)], "id string, nombre string")
    rows = [("7", "3", 1.0, "2024-01-01")] * 4000 + [(str(k % 500), str(k % 40), float(k), None) for k in range(4000)]
    payments = spark.createDataFrame(rows, p.PAYMENT_SCHEMA)
    with session_conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        enriched = p.enrich_payments(persons, companies, payments)
        tasks = sorted(r["count"] for r in enriched.groupBy(F.spark_partition_id()).count().collect())
        assert sum(tasks) == 8000 and len(tasks) == 8 and tasks[-1] < 2 * tasks[4]
        raw = p.raw_tables(spark, small)
        enriched = p.enrich_payments(p.promote_persons(raw["persons"]), p.promote_companies(raw["companies"]), p.promote_payments(raw["payments"]))
        assert_matches(enriched, small, p.ENRICHED_PAYMENTS_SQL)


def test_rerun_on_a_standing_lake_keeps_counts_and_the_table_definition(spark, small, scratch):
    lake = p.PaymentsLake(spark, f"{scratch}/lake", "standing_lake")
    first = sorted(p.payments_lake(spark, small, lake=lake).collect())
    spark.sql(f"ALTER TABLE {lake.enriched_table} SET TBLPROPERTIES ('team' = 'finance')")
    definition = spark.sql(f"SHOW CREATE TABLE {lake.enriched_table}").first()[0]
    assert "PARTITIONED BY (fecha_transaccion)" in definition and "finance" in definition
    assert sorted(p.payments_lake(spark, small, lake=lake).collect()) == first
    assert spark.sql(f"SHOW CREATE TABLE {lake.enriched_table}").first()[0] == definition
    for table in ("universal.payments", "reports.spend_by_person"):
        assert spark.table(f"standing_lake_{table}").count() == dict(first)["promote_payments" if "payments" in table else "spend_by_person"]


def test_lake_job_registers_layer_tables(spark, small):
    counts = {x.step_name: x.row_count for x in p.payments_lake(spark, small).collect()}
    names = [t.name for db in spark.catalog.listDatabases() if db.name.endswith("_reports")
             for t in spark.catalog.listTables(db.name)]
    assert "spend_by_person" in names and "enriched_payments" in names
    db = [d.name for d in spark.catalog.listDatabases() if d.name.endswith("_universal")][-1]
    assert spark.table(f"{db}.persons").count() == counts["promote_persons"]


def test_pipe_text_delivery_through_the_layers(spark, scratch):
    # Made-up pipe-delimited deliveries, header lines included as delivered.
    files = {
        "persons": "ID|NOMBRE|TELEFONO|CORREO|FECHA_INGRESO|EDAD|SALARIO|ID_EMPRESA\n"
                   "1|Ana Paz|1||2010-01-01|50|1000.00|1\n2| ana Ruiz |2|\\N||x|400|2\n",
        "companies": "ID|NOMBRE\n1|Acme\n2|Beta\n",
        "payments": "ID_PERSONA|ID_EMPRESA|MONTO|FECHA\n1|2|250.00|2024-01-01\n2|1|-5.50|\n",
    }
    lake = p.PaymentsLake(spark, f"{scratch}/lake", "text_lake")
    for table, text in files.items():
        with open(f"{scratch}/{table}.data", "w") as f:
            f.write(text)
        lake.land_text(table, f"{scratch}/{table}.data")
        lake.promote(table)
    people = {r.id: (r.nombre, r.correo, r.edad) for r in lake.universal("persons").collect()}
    assert people == {"1": ("Ana Paz", "", 50), "2": (" ana Ruiz ", None, None)}
    lake.enrich()
    rows = {(r.id_persona, r.empresa_transaccion, r.fecha_transaccion) for r in lake.enriched().collect()}
    assert rows == {("1", "Beta", "2024-01-01"), ("2", "Acme", "")}


def test_approximate_median_age_is_within_one_percent_of_the_middle_rank(spark, odd):
    exact = {r.id: r.edad for r in p.impute_age(spark, odd).collect()}
    approx_rows = p.impute_age_approx(spark, odd).collect()
    typed = p.promote_persons(spark.read.parquet(f"{odd}/persons.parquet"))
    ages = sorted(r.edad for r in typed.collect() if r.edad is not None)
    missing = {(t.id, t.nombre) for t in typed.collect() if t.edad is None}
    present = {(t.id, t.nombre) for t in typed.collect() if t.edad is not None}
    filled = {r.edad for r in approx_rows if (r.id, r.nombre) in missing - present}
    assert len(filled) == 1
    m = filled.pop()
    middle = (len(ages) - 1) / 2
    ranks = [i for i, a in enumerate(ages) if a == m]
    assert ranks and min(abs(i - middle) for i in ranks) <= 0.01 * len(ages) + 1
    assert len(exact) == len({r.id for r in approx_rows})
