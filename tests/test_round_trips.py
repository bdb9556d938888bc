"""Values that must survive reading, writing, casting and summing unchanged."""

from __future__ import annotations

from lakeloom.operators.aggregates import summarize
from lakeloom.operators.columns import safe_cast
from lakeloom.operators.joins import lookup
from lakeloom.sinks.files import write_single_csv
from lakeloom.sources.files import has_files, read_auto


def test_auto_read_keeps_partition_columns(spark, scratch):
    spark.createDataFrame([(1, "a"), (2, "b")], "v int, st string").write.partitionBy("st").parquet(f"{scratch}/t")
    assert sorted(map(tuple, read_auto(spark, f"{scratch}/t").select("v", "st").collect())) == [(1, "a"), (2, "b")]
    assert has_files(spark, f"{scratch}/t") and not has_files(spark, f"{scratch}/none")


def test_single_csv_keeps_outer_spaces(spark, scratch):
    write_single_csv(spark.createDataFrame([(" pad ", "x ")], "a string, b string"), f"{scratch}/c")
    assert tuple(spark.read.option("header", "true").csv(f"{scratch}/c").first()) == (" pad ", "x ")


def test_only_plain_numbers_are_numbers(spark):
    texts = ["12.5", " -3 ", "1e3", ".5", "7.", "NaN", "Infinity", "12d", "1f", "", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").orderBy("k")
    assert [r[0] for r in df.select(safe_cast(df.t, "double")).collect()] == [12.5, -3.0, 1000.0, 0.5, 7.0] + [None] * 6


def test_huge_amounts_are_summed_as_doubles(spark):
    df = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", 0.1), ("b", 0.2), ("c", None)], "k string, v double")
    found = {r["k"]: r["total_amount"] for r in summarize(df, ["k"], "v").collect()}
    assert found == {"a": 1e30, "b": 0.3, "c": None}


def test_lookup_picks_the_same_row_each_time(spark):
    dim = spark.createDataFrame([(1, "x", 5), (1, "y", 1), (1, None, 9)], "k int, a string, b int")
    assert lookup(spark.createDataFrame([(1,), (2,)], "k int"), dim, "k", ["a", "b"]).orderBy("k").collect() == [(1, "y", 1), (2, None, None)]
