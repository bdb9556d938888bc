"""Quality rules over whole texts, run as a short-circuit cascade.

Each rule's cost and the share of texts it rejects are measured on a sample;
rules then run in the order of rejection per cost, and a text that one rule
rejects meets no further rule. The order changes the work, never the verdict.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored
from lakeloom.llm.words import let, words

#: Characters that prose seldom holds.
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def repeated_words(w: Column, window: int = 3) -> Column:
    """Words covered by ``window``-word runs that occur at least twice in the word array ``w``.

    Runs are compared by 64-bit hashes, sorted so that equal ones are neighbours.
    """
    runs = F.slice(
        F.transform(w, lambda x, i: F.struct(
            F.xxhash64(x, *(F.get(w, i + k) for k in range(1, window))).alias("h"), i.alias("i")
        )),
        F.lit(1), F.greatest(F.size(w) - (window - 1), F.lit(0)),
    )

    def again(s: Column) -> Column:
        return F.filter(s, lambda x, i: (
            F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))
        ))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    places = let(F.sort_array(runs), lambda s: F.sort_array(F.transform(again(s), lambda x: x["i"])))
    return let(places, covered)


def repeated_lines(text: Column) -> Column:
    """Lines with a word and how many of them equal an earlier line; characters in the former and in the latter."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    both = let(lines, lambda x: F.struct(x.alias("every"), F.array_distinct(x).alias("new")))

    def chars(x: Column) -> Column:
        return F.char_length(F.array_join(x, ""))

    return let(both, lambda x: F.struct(
        F.size(x["every"]).alias("lines"), (F.size(x["every"]) - F.size(x["new"])).alias("again"),
        chars(x["every"]).alias("chars"), (chars(x["every"]) - chars(x["new"])).alias("chars_again"),
    ))


def measured_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality`` of text measures.

    n_words, word_chars (code points in words), n_symbols, n_lines and n_dup_lines (lines with a
    word), line_chars and dup_line_chars (characters in them), n_repeat_words (words in three-word runs found
    twice or more). A null text measures as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = let(F.struct(words(text).alias("w"), repeated_lines(text).alias("l")), lambda x: F.struct(
        F.size(x["w"]).cast("long").alias("n_words"),
        F.char_length(F.regexp_replace(text, r"[ \t-\r]+", "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        x["l"]["lines"].cast("long").alias("n_lines"),
        x["l"]["again"].cast("long").alias("n_dup_lines"),
        x["l"]["chars"].cast("long").alias("line_chars"),
        x["l"]["chars_again"].cast("long").alias("dup_line_chars"),
        repeated_words(x["w"]).cast("long").alias("n_repeat_words"),
    ))
    return docs.withColumn("quality", parts)


def base_failed(q: Column) -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])


def prose_rules(q: Column, text: Column) -> dict[str, Column]:
    """Rules beyond the base ones; each is true for a text it rejects.

    Repeated lines count by their characters, so that a short line said twice does not condemn a text of few lines.
    """
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, r"\p{Lu}", ""))
    return {
        "symbols": 10 * q["n_symbols"] > q["n_words"],
        "word length": (q["word_chars"] < 2 * q["n_words"]) | (q["word_chars"] > 20 * q["n_words"]),
        "repeated lines": 10 * q["dup_line_chars"] > 3 * q["line_chars"],
        "capitals": 2 * capitals > q["word_chars"],
    }


@dataclass(frozen=True)
class RuleCost:
    """Seconds a rule took over the sample, and the share of rows it rejected."""

    name: str
    seconds: float
    rejected: float


def measure_rules(sample: DataFrame, rules: dict[str, Column], repeats: int = 20) -> list[RuleCost]:
    """Time each rule over ``sample``, each row ``repeats`` times so that the rule outweighs the job's start."""
    rows = sample.withColumn("repeat_no", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    found = []
    for name, rejects in [("", F.lit(False)), ("", F.lit(False)), *rules.items()]:
        began = time.perf_counter()
        hits, total = rows.agg(F.count_if(rejects & (F.col("repeat_no") > 0)), F.count(F.lit(1))).first()
        found.append(RuleCost(name, time.perf_counter() - began, hits / total if total else 0.0))
    idle = found[1].seconds
    return [RuleCost(r.name, max(r.seconds - idle, 1e-3), r.rejected) for r in found[2:]]


def cascade_order(costs: list[RuleCost]) -> list[str]:
    """Rule names by rejection per cost, best first; ties by lower cost, then name."""
    return [r.name for r in sorted(costs, key=lambda r: (-r.rejected / r.seconds, r.seconds, r.name))]


def rejected_by(rules: dict[str, Column], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects the row, null if none does; later rules are not evaluated."""
    column = None
    for name in order:
        hit = F.coalesce(rules[name], F.lit(False))
        column = F.when(hit, F.lit(name)) if column is None else column.when(hit, F.lit(name))
    return F.lit(None).cast("string") if column is None else column


def quality_verdicts(docs: DataFrame, text_col: str = "text", sample_rows: int = 1000, seed: int = 7) -> DataFrame:
    """``docs`` with ``quality`` (see :func:`measured_texts`), ``base_failed`` and ``kept``.

    About ``sample_rows`` rows, drawn from all of the table, serve to order the rules. Null, empty
    and very short texts fail; repeated rows each get the same verdict; an empty table stays empty.
    Input columns named like the three added ones are replaced.
    """
    measured = measured_texts(docs, text_col)
    q, text = F.col("quality"), F.coalesce(F.col(text_col), F.lit(""))
    rules = prose_rules(q, text)
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(measured_texts(docs.select(text_col).sample(share, seed), text_col), "quality-sample")
    order = cascade_order(measure_rules(sample, rules))
    failed = base_failed(q)
    return measured.withColumns({
        "base_failed": failed,
        "kept": F.when(failed, F.lit(False)).otherwise(rejected_by(rules, order).isNull()),
    })


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that every rule accepts, with their own columns."""
    judged = quality_verdicts(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text_to_judge")), "text_to_judge")
    return judged.where("kept").select("row.*")
