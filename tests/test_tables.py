"""Catalog tables: layer databases, inserts by name, full refresh and partition replacement."""

from __future__ import annotations

import uuid

from lakeloom.sinks.loads import overwrite_partitions, overwrite_table_partitions
from lakeloom.sinks.tables import create_table_as, full_refresh, insert_into, save_table
from lakeloom.sources.catalog import create_layer, register_external


def test_layer_tables_insert_by_name_and_refresh(spark, scratch):
    db = create_layer(spark, f"layer_{uuid.uuid4().hex[:8]}", f"{scratch}/layer")
    first = spark.createDataFrame([(1, "a", "2024-01-01")], "id int, name string, day string")
    save_table(first, f"{db}.t", mode="overwrite", partition_by=["day"])
    # Columns arrive shuffled and one is missing; values that do not fit become null.
    batch = spark.createDataFrame([("b", "x", "2024-01-02")], "name string, id string, day string")
    insert_into(batch, f"{db}.t")
    rows = {tuple(r) for r in spark.table(f"{db}.t").select("id", "name", "day").collect()}
    assert rows == {(None, "b", "2024-01-02"), (1, "a", "2024-01-01")}
    full_refresh(spark.createDataFrame([(3, "c", "2024-01-03")], "id int, name string, day string"), f"{db}.t")
    assert [tuple(r) for r in spark.table(f"{db}.t").select("id", "name", "day").collect()] == [(3, "c", "2024-01-03")]
    assert [c.name for c in spark.catalog.listColumns(f"{db}.t") if c.isPartition] == ["day"]
    ctas = create_table_as(spark, f"{db}.report", spark.table(f"{db}.t").where("id = 3"), f"{scratch}/report")
    assert ctas.count() == 1


def test_dynamic_partition_replacement_on_tables_and_paths(spark, scratch):
    db = create_layer(spark, f"layer_{uuid.uuid4().hex[:8]}", f"{scratch}/layer2")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "race_id int, v string")
    second = spark.createDataFrame([(2, "c")], "race_id int, v string")
    overwrite_table_partitions(first, f"{db}.results", ["race_id"])
    overwrite_table_partitions(second.select("v", "race_id"), f"{db}.results", ["race_id"])
    assert sorted(tuple(r) for r in spark.table(f"{db}.results").select("race_id", "v").collect()) == [(1, "a"), (2, "c")]
    overwrite_partitions(first, f"{scratch}/path_results", ["race_id"])
    overwrite_partitions(second, f"{scratch}/path_results", ["race_id"])
    overwrite_partitions(second, f"{scratch}/path_results", ["race_id"])
    back = spark.read.parquet(f"{scratch}/path_results").select("race_id", "v")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, "c")]
    register_external(spark, f"{db}.path_results", f"{scratch}/path_results", "parquet")
    assert spark.table(f"{db}.path_results").count() == 2
