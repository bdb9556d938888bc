"""Jobs over a folder of delivered tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import chat, decontaminate, importance, infill, language, mixing, neardup, quality, repeats, tokens, urls, warc, wavelet
from lakeloom.llm.encoding import tokenizer_file

#: Host and path rules of the page filter; the longest that fits decides.
PAGE_RULES = [
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in each line of every document."""
    return tokens.section_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, repeated payloads as revisits, and read the archives back."""
    pages = table(spark, folder, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    records = warc.read_archives(warc.write_archives(warc.with_revisits(pages)), payloads=False)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "error",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.quality_verdicts(table(spark, folder, "documents").select("doc_id", "text"))
    measures = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", "quality.n_words", *(f"quality.{m}" for m in measures), "base_failed", "kept")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes."""
    each = mixing.row_copies(mixing.planned_copies(table(spark, folder, "documents")))
    return each.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return chat.rotated_dialogues(table(spark, folder, "conversations")).withColumnRenamed("dialogue", "conv_id")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return urls.judged_urls(table(spark, folder, "pages").select("page_id", "url"), PAGE_RULES).drop("url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one in five, by id, is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return language.identified(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token shards and describe what the shards hold."""
    files = wavelet.write_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return wavelet.read_tokens(files).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by two-word shingles."""
    return neardup.duplicate_groups(table(spark, folder, "documents"), shingle_words=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how similar the passage is."""
    found = decontaminate.with_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    each = found.select("doc_id", F.explode("leaks").alias("leak"))
    return each.select("doc_id", F.col("leak.item").alias("item_id"), "leak.similarity", "leak.first_word")


def target_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Weight every document by its likeness to the benchmark texts and rank the one in twenty that are drawn."""
    drawn = importance.importance_draw(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that stand elsewhere too."""
    left = repeats.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, cut: total + cut["end"] - cut["start"])
    return left.select(
        "doc_id", (F.length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder half of the documents for filling in a middle, with digests of the output and of the text rebuilt from it."""
    docs = infill.infilled_documents(table(spark, folder, "documents").select("doc_id", "text"))
    restored = infill.restored_text(F.col("text"), F.col("infill.form"))
    return docs.select(
        "doc_id", F.col("infill.n_units").alias("n"), "infill.form", "infill.prefix_chars", "infill.middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
