"""Payments lake: landed pipe text -> string Avro -> typed Parquet -> enriched table -> reports.

Layers
------
* landing: the delivered text as string-typed Avro (payments partitioned by date);
* universal: typed Parquet without the header lines the text carried;
* reports: the enriched payments table and five reports built on it.

The transforms are pure ``DataFrame -> DataFrame`` functions; :class:`PaymentsLake`
writes them layer by layer. Each payment is joined to its payer and to two
companies in two roles (employer of the payer, merchant of the payment). A few
payers and merchants hold a large share of the payments; their rows are spread
over several tasks where a join has to shuffle. Payments that find no partner
are kept in a table of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from lakeloom.operators.aggregates import summarize
from lakeloom.operators.columns import conform, drop_header_rows
from lakeloom.operators.joins import salted_join, sent_to_all
from lakeloom.operators.quality import check_loaded, duplicate_keys, stage_counts
from lakeloom.operators.cleaning import impute_median
from lakeloom.session import run_folder
from lakeloom.sinks.files import (
    read_partitioned_text_key,
    text_copy_column,
    write_avro,
    write_partitioned_text_key,
)
from lakeloom.sinks.tables import define_table, full_refresh
from lakeloom.sources.catalog import create_layer, keep_registered
from lakeloom.sources.files import AVRO_FORMAT, read_delimited, read_source_table

PERSON_COLUMNS = ["id", "nombre", "telefono", "correo", "fecha_ingreso", "edad", "salario", "id_empresa"]
COMPANY_COLUMNS = ["id", "nombre"]
PAYMENT_COLUMNS = ["id_persona", "id_empresa", "monto", "fecha"]

PERSON_SCHEMA = StructType(
    [StructField(c, StringType()) for c in PERSON_COLUMNS[:5]]
    + [
        StructField("edad", IntegerType()),
        StructField("salario", DoubleType()),
        StructField("id_empresa", StringType()),
    ]
)
COMPANY_SCHEMA = StructType([StructField(c, StringType()) for c in COMPANY_COLUMNS])
PAYMENT_SCHEMA = StructType(
    [
        StructField("id_persona", StringType()),
        StructField("id_empresa", StringType()),
        StructField("monto", DoubleType()),
        StructField("fecha", StringType()),
    ]
)
ENRICHED_COLUMNS = [
    "id_persona",
    "nombre_persona",
    "edad_persona",
    "salario_persona",
    "trabajo_persona",
    "monto_transaccion",
    "empresa_transaccion",
    "fecha_transaccion",
]

# Header text of each landed table's key column (the header line is a data row).
HEADER_KEYS = {"persons": ("id", "ID"), "companies": ("id", "ID"), "payments": ("id_persona", "ID_PERSONA")}


# --- transforms -----------------------------------------------------------


def promote_persons(raw: DataFrame) -> DataFrame:
    """Typed persons: header lines dropped, ``edad`` int and ``salario`` double, text untouched."""
    return conform(drop_header_rows(raw, "id", "ID"), PERSON_SCHEMA)


def promote_companies(raw: DataFrame) -> DataFrame:
    """Companies without their header line; text unchanged."""
    return conform(drop_header_rows(raw, "id", "ID"), COMPANY_SCHEMA)


def promote_payments(raw: DataFrame) -> DataFrame:
    """Typed payments: header lines dropped, ``monto`` double (refunds kept negative)."""
    return conform(drop_header_rows(raw, "id_persona", "ID_PERSONA"), PAYMENT_SCHEMA)


def enrich_payments(persons: DataFrame, companies: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per payment x matching person row x employer x merchant (inner joins on exact text).

    Where the persons or companies are too many to be sent to every task, the
    payments of busy payers and merchants are spread over several.
    """
    payers = persons.select(
        F.col("id").alias("payer_id"),
        F.col("nombre").alias("nombre_persona"),
        F.col("edad").alias("edad_persona"),
        F.col("salario").alias("salario_persona"),
        F.col("id_empresa").alias("employer_id"),
    )
    employer = companies.select(F.col("id").alias("employer"), F.col("nombre").alias("trabajo_persona"))
    merchant = companies.select(F.col("id").alias("merchant"), F.col("nombre").alias("empresa_transaccion"))
    row = None
    if not (sent_to_all(payers) and sent_to_all(merchant)):
        # Numbered where they are read, so that even repeated payments are dealt apart, and alike on a retry.
        row = "__row"
        payments = payments.withColumn(row, F.monotonically_increasing_id())
    paid = salted_join(payments, merchant, "id_empresa", "merchant", spread_by=row).drop("id_empresa")
    known = salted_join(paid, payers, "id_persona", "payer_id", spread_by=row)
    return salted_join(known, employer, "employer_id", "employer", spread_by=row).select(
        "id_persona",
        "nombre_persona",
        "edad_persona",
        "salario_persona",
        "trabajo_persona",
        F.col("monto").alias("monto_transaccion"),
        "empresa_transaccion",
        F.col("fecha").alias("fecha_transaccion"),
    )


def rejected_payments(persons: DataFrame, companies: DataFrame, payments: DataFrame) -> DataFrame:
    """The payments that :func:`enrich_payments` leaves out, and which of payer, employer and merchant is unknown.

    Every payment is in exactly one of the two results. A person or company
    stored twice counts once; the employer of an unknown payer is unknown too.
    """
    known = companies.select(F.col("id").alias("company")).distinct()
    employed = persons.where(F.col("id").isNotNull()).join(known, F.col("id_empresa") == F.col("company"), "left")
    payers = employed.groupBy(F.col("id").alias("payer_id")).agg(F.bool_or(F.col("company").isNotNull()).alias("employer_found"))
    met = salted_join(payments, payers, "id_persona", "payer_id", "left").withColumn("payer_found", F.col("payer_id").isNotNull())
    met = salted_join(met, known, "id_empresa", "company", "left")
    flags = {"employer_found": F.coalesce("employer_found", F.lit(False)), "merchant_found": F.col("company").isNotNull()}
    judged = met.withColumns(flags).where(~(F.col("payer_found") & F.col("employer_found") & F.col("merchant_found")))
    return judged.select(*PAYMENT_COLUMNS, "payer_found", "employer_found", "merchant_found")


def older_than(enriched: DataFrame, age: int = 50) -> DataFrame:
    """Enriched payments of people strictly older than ``age``."""
    return enriched.where(F.col("edad_persona") > age)


def by_initial(enriched: DataFrame, letter: str = "A", age: int = 25) -> DataFrame:
    """Payments of people above ``age`` whose stored name starts with ``letter`` in either case."""
    first = F.upper(F.substring(F.col("nombre_persona"), 1, 1))
    return enriched.where((F.col("edad_persona") > age) & (first == F.lit(letter.upper())))


def large_for_salary(enriched: DataFrame, ratio: float = 0.25) -> DataFrame:
    """Payments of at least ``ratio`` times the payer's salary."""
    return enriched.where(F.col("monto_transaccion") >= F.col("salario_persona") * F.lit(ratio))


def spent_at_employer(enriched: DataFrame) -> DataFrame:
    """Payments made at a company whose name equals the payer's employer's name."""
    return enriched.where(F.col("trabajo_persona") == F.col("empresa_transaccion"))


def spend_by_person(enriched: DataFrame) -> DataFrame:
    """Total, largest, smallest and average payment per person name (a null name is one group)."""
    return summarize(enriched, ["nombre_persona"], "monto_transaccion")


def insert_new(master: DataFrame, load: DataFrame, key: str = "id") -> DataFrame:
    """The rows an insert-only load adds: distinct load rows whose key the master lacks.

    The key comparison is null-safe, so a rerun never inserts a row twice.
    """
    known = master.select(F.col(key).alias("__known")).distinct()
    return load.distinct().join(known, F.col(key).eqNullSafe(F.col("__known")), "left_anti")


# --- the lake --------------------------------------------------------------


@dataclass
class PaymentsLake:
    """The payments lake under one root folder, with a catalog database per layer."""

    spark: SparkSession
    root: str
    namespace: str = "payments"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "payments") -> "PaymentsLake":
        """A lake in a new folder under the shared root, with its own database names."""
        folder = run_folder(spark, name)
        return cls(spark, folder, f"{name}_{folder.rsplit('-', 1)[-1]}")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def register_tables(self, reports: list[str]) -> None:
        """Name the written tables in their layer databases (tables over the folders in place)."""
        for table in ("persons", "companies", "payments"):
            keep_registered(self.spark, f"{self.namespace}_landing.{table}", self.path("landing", table), AVRO_FORMAT)
            keep_registered(self.spark, f"{self.namespace}_universal.{table}", self.path("universal", table), "parquet")
        for name in reports:
            keep_registered(self.spark, f"{self.namespace}_reports.{name}", self.path("reports", name), "parquet")

    def create_layers(self) -> None:
        """Create the landing, universal and reports databases bound to their folders."""
        for layer in ("landing", "universal", "reports"):
            create_layer(self.spark, f"{self.namespace}_{layer}", f"{self.root}/{layer}")

    # landing: string-typed Avro
    def land(self, table: str, raw: DataFrame) -> None:
        if table == "payments":
            write_partitioned_text_key(raw, self.path("landing", table), "fecha", fmt="avro", mode="overwrite")
        else:
            write_avro(raw, self.path("landing", table), mode="overwrite")

    def land_text(self, table: str, path: str, sep: str = "|") -> None:
        """Land a pipe-delimited text delivery (header line included) as string Avro."""
        columns = {"persons": PERSON_COLUMNS, "companies": COMPANY_COLUMNS, "payments": PAYMENT_COLUMNS}[table]
        self.land(table, read_delimited(self.spark, path, columns, sep))

    def landed(self, table: str) -> DataFrame:
        if table == "payments":
            return read_partitioned_text_key(
                self.spark, self.path("landing", table), "fecha", PAYMENT_COLUMNS, fmt="avro"
            )
        return self.spark.read.format(AVRO_FORMAT).load(self.path("landing", table))

    # universal: typed Parquet
    def promote(self, table: str) -> None:
        promote = {"persons": promote_persons, "companies": promote_companies, "payments": promote_payments}
        typed = promote[table](self.landed(table))
        if table == "payments":
            write_partitioned_text_key(typed, self.path("universal", table), "fecha", mode="overwrite")
        else:
            typed.write.mode("overwrite").parquet(self.path("universal", table))

    def universal(self, table: str) -> DataFrame:
        if table == "payments":
            return read_partitioned_text_key(self.spark, self.path("universal", table), "fecha", PAYMENT_COLUMNS)
        return self.spark.read.parquet(self.path("universal", table))

    # reports
    def enrich(self) -> None:
        """Fully refresh the enriched table: all rows are replaced, the table's definition stays.

        It is partitioned by payment date; a copy of the date's text tells empty from null.
        """
        enriched = enrich_payments(self.universal("persons"), self.universal("companies"), self.universal("payments"))
        day = "fecha_transaccion"
        rows = enriched.select("*", F.col(day).alias(text_copy_column(day)))
        self.create_layers()
        define_table(self.spark, self.enriched_table, rows.schema, self.path("reports", "enriched_payments"), [day])
        full_refresh(rows.hint("rebalance", day), self.enriched_table)

    @property
    def enriched_table(self) -> str:
        return f"{self.namespace}_reports.enriched_payments"

    def enriched(self) -> DataFrame:
        copy = F.col(text_copy_column("fecha_transaccion")).alias("fecha_transaccion")
        return self.spark.table(self.enriched_table).select(*ENRICHED_COLUMNS[:-1], copy)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path("reports", name))
        return self.spark.read.parquet(self.path("reports", name))


# --- entry points (take the folder holding the delivered tables) -----------


def raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three delivered text tables of the payments lake."""
    return {t: read_source_table(spark, source_dir, t) for t in ("persons", "companies", "payments")}


def enriched_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched payments as one lazy plan over the delivered tables."""
    raw = raw_tables(spark, source_dir)
    return enrich_payments(
        promote_persons(raw["persons"]), promote_companies(raw["companies"]), promote_payments(raw["payments"])
    )


def run_promotion(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Land one delivered table as Avro, promote it to typed Parquet, return the promoted table."""
    lake = PaymentsLake.fresh(spark)
    lake.land(table, read_source_table(spark, source_dir, table))
    lake.promote(table)
    return lake.universal(table)


def promote_persons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land persons as Avro, promote them to typed Parquet, return the promoted table."""
    return run_promotion(spark, source_dir, "persons")


def promote_companies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land companies as Avro, promote them to Parquet, return the promoted table."""
    return run_promotion(spark, source_dir, "companies")


def promote_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land payments as date-partitioned Avro, promote them to date-partitioned Parquet."""
    return run_promotion(spark, source_dir, "payments")


def enriched_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and promote all three tables, then fully refresh the enriched table."""
    lake = PaymentsLake.fresh(spark)
    for table, raw in raw_tables(spark, source_dir).items():
        lake.land(table, raw)
        lake.promote(table)
    lake.enrich()
    return lake.enriched()


def rejected_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the payments that the enriched table leaves out to a table of their own."""
    raw = raw_tables(spark, source_dir)
    rejected = rejected_payments(
        promote_persons(raw["persons"]), promote_companies(raw["companies"]), promote_payments(raw["payments"])
    )
    return PaymentsLake.fresh(spark).write_report("rejected_payments", rejected)


def payments_older_than_report(spark: SparkSession, source_dir: str, age: int = 50) -> DataFrame:
    """Enriched payments of people older than ``age``."""
    return older_than(enriched_from(spark, source_dir), age)


def payments_by_initial_report(spark: SparkSession, source_dir: str, letter: str = "A", age: int = 25) -> DataFrame:
    """Enriched payments of people above ``age`` whose name starts with ``letter``."""
    return by_initial(enriched_from(spark, source_dir), letter, age)


def large_for_salary_report(spark: SparkSession, source_dir: str, ratio: float = 0.25) -> DataFrame:
    """Enriched payments of at least ``ratio`` times the payer's salary."""
    return large_for_salary(enriched_from(spark, source_dir), ratio)


def spent_at_employer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched payments made at the payer's own employer (by name)."""
    return spent_at_employer(enriched_from(spark, source_dir))


def spend_by_person_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, largest, smallest and average payment per person name."""
    return spend_by_person(enriched_from(spark, source_dir))


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per table at the raw, header and universal stages, plus the enriched table.

    Each raw table is read once: one aggregate counts all rows, the header rows
    and the rows the promotion keeps.
    """
    raw = raw_tables(spark, source_dir)
    parts = []
    for table in ("persons", "companies", "payments"):
        key, text = HEADER_KEYS[table]
        is_header = F.col(key).isNull() | (F.col(key) == F.lit(text))
        counts = raw[table].agg(
            F.count(F.lit(1)).alias("raw"),
            F.count_if(is_header).alias("header"),
            F.count_if(~is_header).alias("universal"),
        )
        stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("row_count"))
                           for s in ("raw", "header", "universal")])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.explode(stages).alias("s"))
                     .select("table_name", "s.stage", "s.row_count"))
    enriched = enrich_payments(
        promote_persons(raw["persons"]), promote_companies(raw["companies"]), promote_payments(raw["payments"])
    )
    parts.append(stage_counts({("enriched_payments", "universal"): enriched}))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def payments_lake(
    spark: SparkSession,
    source_dir: str,
    age: int = 50,
    letter: str = "A",
    initial_age: int = 25,
    ratio: float = 0.25,
    lake: PaymentsLake | None = None,
) -> DataFrame:
    """Run the whole lake: layers, landing, promotion, enrichment and the five reports.

    Returns one row per step with the row count of what it wrote. A run on a
    ``lake`` that stands already replaces the rows of every table.
    """
    lake = lake or PaymentsLake.fresh(spark)
    lake.create_layers()
    counts: dict[str, int] = {}
    for table, raw in raw_tables(spark, source_dir).items():
        lake.land(table, raw)
    for table in ("persons", "companies", "payments"):
        lake.promote(table)
        counts[f"promote_{table}"] = lake.universal(table).count()
    lake.enrich()
    enriched = lake.enriched()
    counts["enriched_payments"] = enriched.count()
    reports = {
        "payments_older_than": older_than(enriched, age),
        "payments_by_initial": by_initial(enriched, letter, initial_age),
        "large_for_salary": large_for_salary(enriched, ratio),
        "spent_at_employer": spent_at_employer(enriched),
        "spend_by_person": spend_by_person(enriched),
    }
    for name, df in reports.items():
        counts[name] = lake.write_report(name, df).count()
    lake.register_tables(list(reports))
    rows = [(k, int(v)) for k, v in counts.items()]
    return spark.createDataFrame(rows, "step_name string, row_count bigint")


def duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment lines delivered two or more times, exactly repeated (header line included)."""
    raw = read_source_table(spark, source_dir, "payments").select(*PAYMENT_COLUMNS)
    return duplicate_keys(raw, PAYMENT_COLUMNS)


def duplicate_person_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person ids held by two or more typed person rows."""
    return duplicate_keys(promote_persons(read_source_table(spark, source_dir, "persons")), ["id"])


def impute_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing ages filled with the exact median age of all person rows."""
    persons = promote_persons(read_source_table(spark, source_dir, "persons")).select("id", "nombre", "edad")
    return impute_median(persons, "edad")


def impute_age_approx(spark: SparkSession, source_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Missing ages filled with an approximate median (bounded memory for wide domains)."""
    persons = promote_persons(read_source_table(spark, source_dir, "persons")).select("id", "nombre", "edad")
    return impute_median(persons, "edad", approx_relative_error=relative_error)


def insert_new_persons_load(spark: SparkSession, source_dir: str, cutoff: str = "2015-01-01") -> DataFrame:
    """Insert-only master load of persons.

    The existing master is the distinct person rows hired (text date) before
    ``cutoff``; the load is every person row. Rows whose id the master lacks are
    inserted once; existing rows never change. The delta is materialised before
    the append, since it is computed from the table being appended to.
    """
    persons = promote_persons(read_source_table(spark, source_dir, "persons"))
    folder = run_folder(spark, "person_master")
    master_path = f"{folder}/master"
    hired = F.col("fecha_ingreso")
    persons.where(hired.isNotNull() & (hired != "") & (hired < cutoff)).distinct().write.parquet(master_path)
    master = spark.read.parquet(master_path)
    delta = insert_new(master, persons).checkpoint()
    check_loaded(delta.count(), "person master load")
    delta.write.mode("append").parquet(master_path)
    return spark.read.parquet(master_path)


# --- expected-result SQL (DuckDB dialect, tables registered under their names) ----

PROMOTED_PAYMENTS_CTE = """
WITH p AS (
  SELECT id, nombre, telefono, correo, fecha_ingreso,
         TRY_CAST(trim(edad) AS INTEGER) AS edad, TRY_CAST(trim(salario) AS DOUBLE) AS salario, id_empresa
  FROM persons WHERE id IS NOT NULL AND id <> 'ID'),
c AS (SELECT id, nombre FROM companies WHERE id IS NOT NULL AND id <> 'ID'),
t AS (
  SELECT id_persona, id_empresa, TRY_CAST(trim(monto) AS DOUBLE) AS monto, fecha
  FROM payments WHERE id_persona IS NOT NULL AND id_persona <> 'ID_PERSONA'),
e AS (
  SELECT t.id_persona, p.nombre AS nombre_persona, p.edad AS edad_persona, p.salario AS salario_persona,
         w.nombre AS trabajo_persona, t.monto AS monto_transaccion, m.nombre AS empresa_transaccion,
         t.fecha AS fecha_transaccion
  FROM t JOIN p ON t.id_persona = p.id JOIN c w ON p.id_empresa = w.id JOIN c m ON t.id_empresa = m.id)
"""

PROMOTED_PERSONS_SQL = PROMOTED_PAYMENTS_CTE + "SELECT * FROM p"
PROMOTED_COMPANIES_SQL = PROMOTED_PAYMENTS_CTE + "SELECT * FROM c"
PROMOTED_PAYMENTS_SQL = PROMOTED_PAYMENTS_CTE + "SELECT * FROM t"
ENRICHED_PAYMENTS_SQL = PROMOTED_PAYMENTS_CTE + "SELECT * FROM e"
PAYMENTS_OLDER_THAN_50_SQL = PROMOTED_PAYMENTS_CTE + "SELECT * FROM e WHERE edad_persona > 50"
PAYMENTS_BY_INITIAL_A_SQL = (
    PROMOTED_PAYMENTS_CTE + "SELECT * FROM e WHERE edad_persona > 25 AND upper(substr(nombre_persona, 1, 1)) = 'A'"
)
LARGE_FOR_SALARY_SQL = PROMOTED_PAYMENTS_CTE + "SELECT * FROM e WHERE monto_transaccion >= salario_persona * 0.25"
SPENT_AT_EMPLOYER_SQL = PROMOTED_PAYMENTS_CTE + "SELECT * FROM e WHERE trabajo_persona = empresa_transaccion"
SPEND_BY_PERSON_SQL = PROMOTED_PAYMENTS_CTE + """
SELECT nombre_persona,
       CAST(SUM(CAST(monto_transaccion AS DECIMAL(38,10))) AS DOUBLE) AS total_amount,
       MAX(monto_transaccion) AS max_amount, MIN(monto_transaccion) AS min_amount,
       CAST(SUM(CAST(monto_transaccion AS DECIMAL(38,10))) AS DOUBLE) / COUNT(monto_transaccion) AS avg_amount
FROM e GROUP BY nombre_persona
"""
REJECTED_PAYMENTS_SQL = PROMOTED_PAYMENTS_CTE + """,
r AS (
  SELECT t.*, EXISTS (SELECT 1 FROM p WHERE p.id = t.id_persona) AS payer_found,
         EXISTS (SELECT 1 FROM p JOIN c ON p.id_empresa = c.id WHERE p.id = t.id_persona) AS employer_found,
         EXISTS (SELECT 1 FROM c WHERE c.id = t.id_empresa) AS merchant_found
  FROM t)
SELECT * FROM r WHERE NOT (payer_found AND employer_found AND merchant_found)
"""
RECONCILE_PAYMENT_LAYERS_SQL = PROMOTED_PAYMENTS_CTE + """
SELECT 'persons' AS table_name, 'raw' AS stage, (SELECT COUNT(*) FROM persons) AS row_count
UNION ALL SELECT 'persons', 'header', (SELECT COUNT(*) FROM persons WHERE id IS NULL OR id = 'ID')
UNION ALL SELECT 'persons', 'universal', (SELECT COUNT(*) FROM p)
UNION ALL SELECT 'companies', 'raw', (SELECT COUNT(*) FROM companies)
UNION ALL SELECT 'companies', 'header', (SELECT COUNT(*) FROM companies WHERE id IS NULL OR id = 'ID')
UNION ALL SELECT 'companies', 'universal', (SELECT COUNT(*) FROM c)
UNION ALL SELECT 'payments', 'raw', (SELECT COUNT(*) FROM payments)
UNION ALL SELECT 'payments', 'header', (SELECT COUNT(*) FROM payments WHERE id_persona IS NULL OR id_persona = 'ID_PERSONA')
UNION ALL SELECT 'payments', 'universal', (SELECT COUNT(*) FROM t)
UNION ALL SELECT 'enriched_payments', 'universal', (SELECT COUNT(*) FROM e)
"""
PAYMENTS_LAKE_STEP_COUNTS_SQL = PROMOTED_PAYMENTS_CTE + """
SELECT 'promote_persons' AS step_name, (SELECT COUNT(*) FROM p) AS row_count
UNION ALL SELECT 'promote_companies', (SELECT COUNT(*) FROM c)
UNION ALL SELECT 'promote_payments', (SELECT COUNT(*) FROM t)
UNION ALL SELECT 'enriched_payments', (SELECT COUNT(*) FROM e)
UNION ALL SELECT 'payments_older_than', (SELECT COUNT(*) FROM e WHERE edad_persona > 50)
UNION ALL SELECT 'payments_by_initial',
  (SELECT COUNT(*) FROM e WHERE edad_persona > 25 AND upper(substr(nombre_persona, 1, 1)) = 'A')
UNION ALL SELECT 'large_for_salary', (SELECT COUNT(*) FROM e WHERE monto_transaccion >= salario_persona * 0.25)
UNION ALL SELECT 'spent_at_employer', (SELECT COUNT(*) FROM e WHERE trabajo_persona = empresa_transaccion)
UNION ALL SELECT 'spend_by_person', (SELECT COUNT(*) FROM (SELECT DISTINCT nombre_persona FROM e))
"""
DUPLICATE_PAYMENT_LINES_SQL = """
SELECT id_persona, id_empresa, monto, fecha, COUNT(*) AS row_count
FROM payments GROUP BY id_persona, id_empresa, monto, fecha HAVING COUNT(*) > 1
"""
DUPLICATE_PERSON_IDS_SQL = PROMOTED_PAYMENTS_CTE + "SELECT id, COUNT(*) AS row_count FROM p GROUP BY id HAVING COUNT(*) > 1"
IMPUTED_PERSON_AGE_SQL = PROMOTED_PAYMENTS_CTE + """
SELECT id, nombre, COALESCE(CAST(edad AS DOUBLE), (SELECT CAST(quantile_cont(edad, 0.5) AS DOUBLE) FROM p)) AS edad FROM p
"""
PERSON_MASTER_AFTER_LOAD_SQL = PROMOTED_PAYMENTS_CTE + """,
m AS (SELECT DISTINCT * FROM p WHERE fecha_ingreso IS NOT NULL AND fecha_ingreso <> '' AND fecha_ingreso < '2015-01-01')
SELECT * FROM m
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM p) n WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.id IS NOT DISTINCT FROM n.id)
"""
