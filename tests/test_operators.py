"""Operators on small invented rows, checked against brute-force or exact round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeloom.operators import cleaning, columns, sets, windows
from lakeloom.operators.aggregates import conditional_sums, pivot_sum
from lakeloom.operators.joins import lookup
from lakeloom.operators.quality import duplicate_keys, null_counts
from lakeloom.schemas import schema
from lakeloom.sinks.files import write_avro
from lakeloom.sources.files import read_auto, read_avro, read_csv, read_delimited, read_glob
from lakeloom.functions.maps import select_keys


def test_global_dense_rank_matches_brute_force(spark):
    values = [None, 3.5, 1.0, 1.0, None, 7.25, 3.5, 2.0] + [float(i % 37) for i in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r.rk for r in windows.dense_rank_global(df, "v", "rk", values_per_partition=7).collect()}
    brute = df.withColumn("rk", F.dense_rank().over(Window.orderBy(F.asc_nulls_first("v"))))
    want = {r.id: r.rk for r in brute.collect()}
    assert got == want


def test_global_dense_rank_without_nulls_and_empty(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 1.0)], "id int, v double")
    assert {r.id: r.rk for r in windows.dense_rank_global(df, "v", "rk").collect()} == {1: 2, 2: 2, 3: 1}
    empty = spark.createDataFrame([(1, None)], "id int, v double")
    assert [r.rk for r in windows.dense_rank_global(empty, "v", "rk").collect()] == [1]


def test_conform_casts_by_name_and_nulls_bad_values(spark):
    df = spark.createDataFrame([(" 7 ", "x", "1.5")], "B string, a string, c string")
    out = columns.conform(df, schema("a string, b int, c int, d double")).collect()[0]
    assert (out.a, out.b, out.c, out.d) == ("x", 7, None, None)


def test_split_rows_sends_null_conditions_to_default(spark):
    df = spark.createDataFrame([("Weekly a",), ("Daily b",), (None,), ("Other",)], "ind string")
    parts = columns.split_rows(
        df, {"weekly": F.col("ind").startswith("Weekly"), "daily": F.col("ind").startswith("Daily")}
    )
    assert parts["weekly"].count() == 1 and parts["daily"].count() == 1 and parts["default"].count() == 2


def test_snake_case_and_drifting_union(spark):
    assert columns.snake_case("fastestLapSpeed") == "fastest_lap_speed"
    assert columns.snake_case(" Labor Force ") == "labor_force"
    a = spark.createDataFrame([(1, "x")], "`Match ID` int, `Venue ` string")
    b = spark.createDataFrame([("y", 2)], "venue string, match_id int")
    c = spark.createDataFrame([(3, "z")], "`Match Id` int, Veneu string")
    out = sets.union_drifting([a, b, c], {"veneu": "venue"})
    assert sorted(out.columns) == ["match_id", "venue"]
    assert sorted((r.match_id, r.venue) for r in out.collect()) == [(1, "x"), (2, "y"), (3, "z")]


def test_person_name_parsing(spark):
    df = spark.createDataFrame(
        [('Braund, Mr. Owen "Harris" (Extra)',), ("Rothes, the Countess. of (Lucy)",), ("NoComma",)], "n string"
    )
    full, title = cleaning.parse_person_name(F.col("n"))
    got = [(r.f, r.t) for r in df.select(full.alias("f"), title.alias("t")).collect()]
    assert got == [("Owen Harris", "Mr"), ("Countess. of", "the Countess"), (None, None)]


def test_recode_bucketize_and_modes(spark):
    df = spark.createDataFrame([(17.5,), (39.5,), (79.5,), (80.0,), (None,)], "age double")
    labels = [r.g for r in df.select(
        cleaning.bucketize("age", [(18, "z"), (40, "m"), (60, "x"), (80, "b")], "old").alias("g")).collect()]
    assert labels == ["z", "m", "b", "old", "old"]
    ports = spark.createDataFrame([("S",), ("C",), ("C",), ("S",), (None,)], "p string")
    assert [r.p for r in cleaning.impute_mode(ports, "p").collect()][-1] == "C"
    mapped = ports.select(cleaning.recode("p", {"C": "Cherbourg"}, default=None).alias("x"))
    assert [r.x for r in mapped.collect()] == [None, "Cherbourg", "Cherbourg", None, None]


def test_exact_and_approximate_median(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    assert [r.v for r in cleaning.impute_median(df, "v").collect()][-1] == 2.5
    approx = [r.v for r in cleaning.impute_median(df, "v", approx_relative_error=0.01).collect()][-1]
    assert approx in (2.0, 3.0)


def test_group_mean_imputation_keeps_every_row(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, None), (2, None), (None, None), (None, 4)], "k int, v int")
    got = sorted(((r.k, r.v) for r in cleaning.impute_group_mean(df, "v", "k").collect()), key=str)
    assert got == sorted([(1, 1), (1, 2), (1, 2), (2, None), (None, 4), (None, 4)], key=str)


def test_lookup_never_fans_out(spark):
    facts = spark.createDataFrame([("a", 1), ("b", 2), ("z", 3)], "k string, v int")
    dim = spark.createDataFrame([("a", "A1"), ("a", "A2"), ("b", "B")], "k string, name string")
    out = lookup(facts, dim, "k", ["name"])
    assert out.count() == 3 and out.where("name IS NULL").count() == 1


def test_pivots(spark):
    df = spark.createDataFrame([("x", "c", 1), ("x", "d", 2), ("x", "c", 3), ("y", "e", 1)], "k string, i string, v int")
    wide = {r.k: (r.cases, r.deaths) for r in pivot_sum(df, ["k"], "i", {"c": "cases", "d": "deaths"}, "v").collect()}
    assert wide == {"x": (4, 2)}
    every = {r.k: (r.cases, r.deaths) for r in conditional_sums(df, ["k"], "i", {"c": "cases", "d": "deaths"}, "v").collect()}
    assert every == {"x": (4, 2), "y": (None, None)}


def test_quality_counts(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (None, "x"), (None, "x")], "a int, b string")
    assert {r.column_name: r.null_count for r in null_counts(df).collect()} == {"a": 2, "b": 1}
    assert {(r.a, r.row_count) for r in duplicate_keys(df, ["a"]).collect()} == {(1, 2), (None, 2)}


def test_delimited_text_keeps_header_row_and_empty_fields(spark, scratch):
    # Made-up pipe-delimited lines, header included as delivered.
    path = f"{scratch}/people.data"
    with open(path, "w") as f:
        f.write("ID|NOMBRE|EDAD\n1|Ana||\n2|\\N|30\n")
    rows = read_delimited(spark, path, ["id", "nombre", "edad"]).collect()
    assert [tuple(r) for r in rows] == [("ID", "NOMBRE", "EDAD"), ("1", "Ana", ""), ("2", None, "30")]


def test_avro_round_trip_partitioned(spark, scratch):
    df = spark.createDataFrame([("a", "2024-01-01"), ("b", "2024-01-02")], "x string, fecha string")
    write_avro(df, f"{scratch}/av", partition_by=["fecha"])
    back = read_avro(spark, f"{scratch}/av").select("x", F.col("fecha").cast("string"))
    assert sorted(tuple(r) for r in back.collect()) == [("a", "2024-01-01"), ("b", "2024-01-02")]


def test_read_auto_prefers_parquet_and_fails_on_neither(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    df.write.parquet(f"{scratch}/both/p")
    df.write.option("header", "true").csv(f"{scratch}/both/c")
    assert read_auto(spark, f"{scratch}/both").count() == 1
    df.write.option("header", "true").csv(f"{scratch}/csv_only")
    assert read_auto(spark, f"{scratch}/csv_only").count() == 1
    import os

    os.makedirs(f"{scratch}/empty/sub")
    with open(f"{scratch}/empty/sub/readme.txt", "w") as f:
        f.write("nothing")
    try:
        read_auto(spark, f"{scratch}/empty")
        raise AssertionError("expected a failure")
    except FileNotFoundError:
        pass


def test_glob_read_tags_decoded_file_names(spark, scratch):
    import os

    os.makedirs(f"{scratch}/g")
    for name in ["ipl 2008.csv", "ipl 2009.csv", "other.txt"]:
        with open(f"{scratch}/g/{name}", "w") as f:
            f.write("a\n1\n")
    df = read_glob(spark, f"{scratch}/g", "ipl*.csv", "csv", header="true")
    assert sorted(r.source_file for r in df.collect()) == ["ipl 2008.csv", "ipl 2009.csv"]


def test_select_keys(spark):
    df = spark.createDataFrame([({"USD": 1.0, "EUR": 2.0, "XXX": 3.0},)], "m map<string,double>")
    assert df.select(select_keys("m", ["EUR", "GBP"]).alias("k")).first().k == {"EUR": 2.0}


def test_array_lookup_with_null_index_is_null(spark):
    # Array lookups in this library use get(), which yields null for a null index.
    df = spark.createDataFrame([(None,), (1,)], "i int")
    got = [r.x for r in df.select(F.get(F.array(F.lit("a"), F.lit("b")), F.col("i")).alias("x")).collect()]
    assert got == [None, "b"]


def test_global_row_number_matches_brute_force(spark):
    df = spark.createDataFrame([(f"k{i}", float(i % 7)) for i in range(200)] + [(None, 3.0)], "k string, v double")
    order = [F.desc("v"), F.asc_nulls_first("k")]
    got = {r.k: r.pos for r in windows.row_number_global(df, order, "pos", partitions=5).collect()}
    want = {r.k: r.pos for r in df.withColumn("pos", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    from lakeloom.operators.joins import salted_join
    from lakeloom.session import session_conf

    # Made-up facts where one key holds most rows, and a dimension with a repeated key.
    facts = spark.createDataFrame([("hot", i) for i in range(300)] + [(f"c{i}", i) for i in range(50)] + [(None, 0)],
                                  "k string, v int")
    dim = spark.createDataFrame([("hot", "H"), ("hot", "H2")] + [(f"c{i}", f"C{i}") for i in range(40)],
                                "dk string, name string")
    plain = facts.join(dim, facts.k == dim.dk, how)
    with session_conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted = salted_join(facts, dim, "k", "dk", how, hot_share=0.1, sample_fraction=1.0)
        assert "sequence" in salted._jdf.queryExecution().toString()
        assert sorted(salted.select("k", "v", "name").collect(), key=str) == sorted(plain.select("k", "v", "name").collect(), key=str)


def test_token_count_udf_matches_builtin(spark):
    from lakeloom.functions.text import token_count, token_count_udf

    df = spark.createDataFrame([("a b",), ("",), (None,), ("a  b",), ("x",)], "z string")
    out = df.select(token_count("z").alias("a"), token_count_udf("z").alias("b")).collect()
    assert all(r.a == r.b for r in out) and [r.a for r in out] == [2, 1, None, 3, 1]


def test_group_average_and_case_insensitive_grouping(spark):
    from lakeloom.functions.text import case_insensitive

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0), ("b", None)], "k string, v double")
    got = sorted(((r.k, r.v, r.m) for r in windows.group_average(df, "v", ["k"], "m").collect()), key=str)
    assert got == sorted([("a", 1.0, 2.0), ("a", 3.0, 2.0), (None, 5.0, 5.0), ("b", None, None)], key=str)
    names = spark.createDataFrame([("Ana",), ("ANA",), ("Ána",)], "n string")
    assert names.groupBy(case_insensitive("n")).count().count() == 2


def test_query_file_over_raw_csv(spark, scratch):
    from lakeloom.sources.files import query_file

    # Made-up CSV with a header line and column names holding spaces.
    with open(f"{scratch}/labour.csv", "w") as f:
        f.write("Line Number,Labor Force\n1,100\n2,\n")
    out = query_file(spark, f"{scratch}/labour.csv", "SELECT `Line Number` FROM raw_file WHERE `Labor Force` IS NULL",
                     columns=["Line Number", "Labor Force"])
    assert [r[0] for r in out.collect()] == ["2"]


def test_global_dense_rank_with_hot_value_and_no_broadcast(spark):
    # A value held by most rows, ranked with the broadcast disabled.
    values = [2.0] * 300 + [1.0, 3.0, None, 3.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r.rk for r in windows.dense_rank_global(df, "v", "rk", values_per_partition=2).collect()}
    brute = df.withColumn("rk", F.dense_rank().over(Window.orderBy(F.asc_nulls_first("v"))))
    assert got == {r.id: r.rk for r in brute.collect()}


def test_lookup_beyond_broadcast_bound_keeps_every_row(spark):
    facts = spark.createDataFrame([("a", i) for i in range(100)] + [("b", 1), (None, 2)], "k string, v int")
    dim = spark.createDataFrame([("a", "A1"), ("a", "A2"), ("b", "B")], "k string, name string")
    out = lookup(facts, dim, "k", ["name"])
    assert out.count() == 102 and out.where("name IS NULL").count() == 1 and sorted(out.columns) == ["k", "name", "v"]


def test_enrich_anti_join_routes_and_group_ranks(spark):
    from lakeloom.operators.columns import routes
    from lakeloom.operators.joins import anti_join, enrich, semi_join

    facts = spark.createDataFrame([(1, "x", 10), (2, "y", 20), (3, "z", 20)], "id int, c string, v int")
    dim_a = spark.createDataFrame([("x", "X"), ("y", "Y")], "c string, cname string")
    dim_b = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "id int, idname string")
    star = enrich(facts, [(dim_a, "c", "inner"), (dim_b, "id", "inner")])
    assert sorted((r.id, r.cname, r.idname) for r in star.collect()) == [(1, "X", "one"), (2, "Y", "two")]
    assert [r.id for r in anti_join(facts, dim_a, ["c"]).collect()] == [3]
    assert sorted(r.id for r in semi_join(facts, dim_a, ["c"]).collect()) == [1, 2]
    routed = facts.select("id", routes([("big", F.col("v") >= 20), ("x", F.col("c") == "x")]).alias("r"))
    assert sorted((r.id, r.r) for r in routed.collect()) == [(1, "x"), (2, "big"), (3, "big")]
    ranked = windows.rank_within(facts.withColumn("g", F.lit(1)), ["g"], [F.desc("v")], "rk")
    assert sorted((r.id, r.rk) for r in ranked.collect()) == [(1, 3), (2, 1), (3, 1)]
    dense = windows.dense_rank_within(facts.withColumn("g", F.lit(1)), ["g"], [F.desc("v")], "rk")
    assert sorted((r.id, r.rk) for r in dense.collect()) == [(1, 2), (2, 1), (3, 1)]


def test_avro_read_through_external_schema(spark, scratch):
    df = spark.createDataFrame([("1", "Ana", "30")], "id string, nombre string, edad string")
    write_avro(df, f"{scratch}/people")
    # An external reader schema that keeps two fields and adds a defaulted one.
    avsc = ('{"type": "record", "name": "persona", "fields": ['
            '{"name": "id", "type": ["string", "null"]}, {"name": "edad", "type": ["string", "null"]}, '
            '{"name": "correo", "type": ["null", "string"], "default": null}]}')
    back = read_avro(spark, f"{scratch}/people", avsc)
    assert back.columns == ["id", "edad", "correo"] and tuple(back.first()) == ("1", "30", None)


def test_exact_median_matches_brute_force(spark):
    import statistics

    from lakeloom.operators.aggregates import exact_median

    cases = [
        [5.0],
        [1.0, 2.0],
        [3.0, 1.0, 2.0, 2.0, 2.0, 9.0],
        [float(i % 13) for i in range(1001)] + [None] * 5,
        [7.0] * 500 + [1.0, 100.0, 3.5],
    ]
    for values in cases:
        df = spark.createDataFrame([(v,) for v in values], "v double")
        want = statistics.median([v for v in values if v is not None])
        assert exact_median(df, "v") == want
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_median(empty, "v") is None


def test_median_of_millions_of_values_sorts_only_a_few(spark):
    from lakeloom.operators.aggregates import exact_median, narrowed

    values = spark.range(2_000_001).select((F.pmod(F.col("id") * 7919, F.lit(2_000_003)) * 1.5).alias("v"))
    exact = values.agg(F.expr("percentile(v, 0.5)")).first()[0]
    assert exact_median(values, "v") == exact
    counts = values.select(F.col("v").alias("value"), F.lit(1).alias("n"))
    held, before = narrowed(counts, 1_000_000, most=500)
    found = sorted(r.value for r in held.collect())
    assert len(found) <= 500 and found[1_000_000 - before] == exact
    assert before == values.where(F.col("v") < found[0]).count()


def test_convert_gzip_tsv_to_plain_and_read_manifest(spark, scratch):
    from lakeloom.sinks.files import convert
    from lakeloom.sources.files import list_files, read_manifest

    df = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    df.write.option("sep", "\t").option("header", "true").option("compression", "gzip").csv(f"{scratch}/gz")
    assert all(p.endswith(".csv.gz") for p in list_files(spark, f"{scratch}/gz", "*.csv*"))
    tsv = {"sep": "\t", "header": "true"}
    convert(spark, f"{scratch}/gz", f"{scratch}/plain", "csv", "csv", read_options=tsv, write_options=tsv)
    plain = list_files(spark, f"{scratch}/plain", "*.csv")
    assert plain and not any(p.endswith(".gz") for p in plain)
    names = [p.rsplit("/", 1)[-1] for p in plain] + ["lost file.csv", "lost file.csv", None]
    manifest = spark.createDataFrame([(n,) for n in names], "name string")
    back, missing = read_manifest(spark, manifest, "name", f"{scratch}/plain", lambda paths: read_csv(spark, paths, sep="\t"))
    assert sorted(tuple(r) for r in back.collect()) == [("a", "1"), ("b", "2")] and missing == ["lost file.csv"]


def test_avro_write_with_declared_schema(spark, scratch):
    avsc = ('{"type": "record", "name": "empresa", "fields": ['
            '{"name": "id", "type": ["string", "null"]}, {"name": "nombre", "type": ["string", "null"]}]}')
    df = spark.createDataFrame([("1", "Acme"), ("2", None), ("3", "Beta")], "id string, nombre string")
    write_avro(df.withColumn("part", F.lit("a")), f"{scratch}/emp", partition_by=["part"], avro_schema=avsc)
    back = read_avro(spark, f"{scratch}/emp", avsc)
    assert back.columns == ["id", "nombre", "part"]
    assert sorted(tuple(r)[:2] for r in back.collect()) == [("1", "Acme"), ("2", None), ("3", "Beta")]


def test_dedupe_keeps_the_first_row_by_order(spark):
    df = spark.createDataFrame(
        [("a", 3, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", None, "n"), ("b", 5, "m"), (None, 1, "q")],
        "k string, o int, v string",
    )
    got = {(r.k, r.o, r.v) for r in cleaning.dedupe(df, ["k"], ["o"]).collect()}
    assert got == {("a", 1, "y"), ("b", None, "n"), (None, 1, "q")}
    assert cleaning.dedupe(df, ["k"]).count() == 3
