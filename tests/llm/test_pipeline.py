"""The corpus pipeline end to end, on rows made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.helpers import documents, prose


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    item = prose(500, 60)
    rows = [(k, prose(k, 120)) for k in range(20)]
    rows += [(100 + k, prose(k, 120)) for k in range(5)]  # copies
    rows += [(200, prose(300, 80) + " " + item), (201, "too short"), (202, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    assert kept == [[*range(20), *range(100, 105), 200], [*range(20), 200], [*range(20)]]
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} <= set(range(20)) and len(found) == 20
    ordered = sorted(found, key=lambda r: r["start"])
    assert [r["doc_id"] for r in ordered] == sorted(r["doc_id"] for r in found)
