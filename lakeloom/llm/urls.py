"""Judge URLs by rules for hosts and paths, and by boosted trees where no rule fits.

The trees are trained on the URLs that the rules decide, from lexical features
alone: lengths, depth, digit share, character entropy, parameters and how often
URLs with the same host ending were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored
from lakeloom.llm.words import let


class UrlRule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


FEATURES = ["url_chars", "host_chars", "path_depth", "host_depth", "digit_share", "entropy", "params", "hyphens", "words_in_path", "ending_rate"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null URL or one without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    host = F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    column = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        column = F.when(fits, found).otherwise(column)
    return column


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Features of a URL's characters, without those of its host ending's record."""
    url = F.coalesce(url, F.lit(""))
    size = F.char_length(url)

    def entropy(text: Column) -> Column:
        letters = F.array_distinct(F.split(text, ""))
        shares = F.transform(F.filter(letters, lambda c: c != ""), lambda c: (F.char_length(text) - F.char_length(F.replace(text, c, F.lit("")))) / F.char_length(text))
        return F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))

    return {
        "url_chars": size, "host_chars": F.char_length(host),
        "path_depth": F.size(F.split(path, "/")), "host_depth": F.size(F.split(host, r"\.")),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(size, F.lit(1)),
        "entropy": let(url, entropy), "params": F.regexp_count(url, F.lit("[?&][^=&#]*=")),
        "hyphens": F.regexp_count(host, F.lit("-")), "words_in_path": F.regexp_count(path, F.lit("[A-Za-z]+")),
    }


def ending_rates(sample: DataFrame) -> tuple[DataFrame, Column]:
    """Share of blocked URLs per host ending, for each fold of ``sample`` (url, ending, label, fold).

    Folds 0 and 1 get the record of each other's URLs, so that no URL is judged by its own label; fold 2, for new
    URLs, gets that of all. An ending seen with one label only says more about the rules than about its URLs: it and
    unknown endings get the usual share of the others, in the array that comes second. The sample bounds all sizes.
    """
    shown = sample.select("ending", "label", F.explode(F.array(1 - F.col("fold"), F.lit(2))).alias("fold"))
    counts = shown.groupBy("fold", "ending").agg(F.sum("label").alias("blocked"), F.count(F.lit(1)).alias("n"))
    counts = stored(counts.where("blocked > 0 AND blocked < n"), "url-endings")
    rate = (F.sum("blocked") + 1) / (F.sum("n") + 2)
    usual = {r["fold"]: r["rate"] for r in counts.groupBy("fold").agg(rate.alias("rate")).collect()}
    rates = counts.groupBy("fold", "ending").agg(rate.alias("ending_rate"))
    return F.broadcast(rates), F.array(*(F.lit(usual.get(k, 0.5)) for k in range(3)))


def judged_urls(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", training_rows: int = 50_000,
    trees: int = 20, depth: int = 4, seed: int = 5,
) -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block: the rule's, else the trees').

    The trees learn from at most about ``training_rows`` rule-decided URLs, drawn by the URL's hash. A null URL and
    one without ``://`` have an empty host and path and are judged like others. If the rules decide no URL, or all
    alike, the rest is allowed, or gets that one verdict. Repeated rows get equal verdicts.
    """
    host, path = host_and_path(F.col(url_col))
    named = pages.select(F.struct("*").alias("row"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    named = named.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    counts = {r["verdict"]: r["count"] for r in named.where("fit IS NOT NULL").groupBy(F.col("fit.verdict").alias("verdict")).count().collect()}
    ending = F.element_at(F.split("host", r"\."), -1)
    featured = named.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")) | {"ending": ending})
    if len(counts) == 2:
        share = min(1.0, training_rows / sum(counts.values()))
        drawn = F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))
        fold = F.pmod(F.xxhash64("url", F.lit(seed + 1)), F.lit(2)).cast("int")
        sample = featured.where(F.col("fit").isNotNull() & drawn).withColumn("label", (F.col("fit.verdict") == "block").cast("double"))
        sample = stored(sample.drop("row", "fit", "path").withColumn("fold", fold), "url-sample")
        rates, usual = ending_rates(sample)

        def with_record(rows: DataFrame) -> DataFrame:
            return rows.join(rates, ["fold", "ending"], "left").withColumn("ending_rate", F.coalesce("ending_rate", F.get(usual, "fold")))

        vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(vector.transform(with_record(sample)))
        judged = PipelineModel([vector, model]).transform(with_record(featured.withColumn("fold", F.lit(2))))
        learned = F.when(F.col("prediction") == 1, F.lit("block")).otherwise(F.lit("allow"))
    else:
        judged, learned = featured, F.lit(next(iter(counts), "allow"))
    added = {
        "host": F.col("host"), "path": F.col("path"), "rule": F.col("fit.rule"),
        "verdict": F.coalesce(F.col("fit.verdict"), learned),
    }
    own = [F.col("row")[c].alias(c) for c in pages.columns if c not in added]
    return judged.select(*own, *(c.alias(name) for name, c in added.items()))
