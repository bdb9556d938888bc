"""Prepare a document collection for language-model training, from raw documents to token files.

Each stage takes what the one before it kept. ``run`` writes every stage's
result to the shared folder and reads it back, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.llm.decontaminate import without_leaks
from lakeloom.llm.encoding import tokenizer_file
from lakeloom.llm.mixing import mixed_documents
from lakeloom.llm.neardup import without_near_duplicates
from lakeloom.llm.quality import keep_good_documents
from lakeloom.llm.storage import stored
from lakeloom.llm.wavelet import read_tokens, write_tokens


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    return without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights; a document can come several times, or not at all."""
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids in shard files; lists what the files hold."""
    files = write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_tokens(files).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
