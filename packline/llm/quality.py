"""Line-first cleaning: judge every line, drop the failures, then judge the document.

A line fails when it is navigation (many separator words), boilerplate
(cookie notices, log-in prompts and the like) or badly punctuated (a long line
without any sentence mark, or symbol runs glued to its words).  A document is
rejected when the failed lines held too large a share of it, or when the
whole text is too short or too repetitive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.columns import bind, words

# Marks that separate menu entries.
SEPARATORS = "[|»›•·]"
# Two or more symbols in a row, as spam glues to its words.
SYMBOL_RUNS = r"[#*$%&!?=~^<>_]{2,}"
SENTENCE_MARKS = "[.!?…:;。！？]"
SYMBOLS = "[#*$%&|<>]"
BOILERPLATE = (
    "accept cookies", "accept all cookies", "cookie policy", "privacy policy", "terms of use",
    "terms of service", "all rights reserved", "enable javascript", "javascript is disabled",
    "javascript is required", "lorem ipsum", "subscribe to our", "log in to your", "click here to",
    "skip to content", "back to top",
)
# Up to this many repeated windows are looked up one by one; more are found by sorting.
FEW_WINDOWS = 32


@dataclass(frozen=True)
class LineRules:
    """Limits of the cleaning; shares are of a line's words or a document's characters."""

    separator_share: float = 0.2
    symbol_run_share: float = 0.2
    unpunctuated_words: int = 25
    boilerplate_words: int = 30
    lost_share: float = 0.3
    least_words: int = 50
    repeat_percent: int = 50


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice."""
    hashes = F.slice(F.transform(tokens, lambda w, i: F.xxhash64(
        w, F.get(tokens, i + 1), F.get(tokens, i + 2))), F.lit(1), F.size(tokens) - 2)

    def covered(windows: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(
            F.transform(windows, lambda i: F.array(i, i + 1, i + 2)))))

    def looked_up(h: Column, twice: Column) -> Column:
        return covered(F.filter(F.transform(
            h, lambda x, i: F.when(F.array_contains(twice, x), i)), lambda i: i.isNotNull()))

    def sorted_out(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return bind(ranked, lambda r: covered(F.transform(F.filter(r, lambda x, k: (
            F.coalesce(x["h"] == F.get(r, k - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(r, k + 1)["h"], F.lit(False)))), lambda x: x["i"])))

    def counted(h: Column) -> Column:
        twice = bind(F.sort_array(h), lambda r: F.array_distinct(
            F.filter(r, lambda x, k: (k > 0) & (x == F.get(r, k - 1)))))
        return bind(twice, lambda t: F.when(
            F.size(t) <= FEW_WINDOWS, looked_up(h, t)).otherwise(sorted_out(h)))

    return F.when(F.size(tokens) < 4, F.lit(0)).otherwise(bind(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
        .otherwise(counted(h))))


def line_fails(line: Column, rules: LineRules) -> Column:
    """True for a line that is navigation, boilerplate or badly punctuated."""
    def marked(n: Column) -> Column:
        separators = F.regexp_count(line, F.lit(SEPARATORS))
        runs = F.regexp_count(line, F.lit(SYMBOL_RUNS))
        return (bind(separators, lambda k: (k >= 2) & (k >= n * rules.separator_share))
                | bind(runs, lambda k: (k >= 2) & (k >= n * rules.symbol_run_share)))

    def boilerplate(low: Column) -> Column:
        return reduce(or_, [F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE])

    return bind(F.size(F.split(line, " ")), lambda n: (
        (line.rlike(f"{SEPARATORS}|{SYMBOL_RUNS}") & marked(n))
        | ((n >= rules.unpunctuated_words) & ~line.rlike(SENTENCE_MARKS))
        | ((n <= rules.boilerplate_words) & bind(F.lower(line), boilerplate))))


def judge_text(text: Column, rules: LineRules = LineRules()) -> Column:
    """A struct with the measures of a text, its cleaned text and the verdict.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words describe the
    whole text; clean_text is the text without its failed lines; base_failed
    tells that it is too short or too repetitive; kept is the verdict.  A null
    or empty text has no words and is rejected.
    """
    def measures(tokens: Column, lines: Column) -> Column:
        good = F.filter(lines, lambda line: ~line_fails(line, rules))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bind(F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                 lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.length(text).alias("n_chars"),
            F.array_join(good, "\n").alias("clean_text"))

    def verdict(m: Column) -> Column:
        base_failed = ((m["n_words"] < rules.least_words)
                       | (100 * m["n_repeat_words"] > rules.repeat_percent * m["n_words"]))
        return F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words", "clean_text")],
            base_failed.alias("base_failed"),
            (~base_failed & (F.length(m["clean_text"])
                              >= (1 - rules.lost_share) * m["n_chars"])).alias("kept"))

    text = F.coalesce(text, F.lit(""))
    return bind(bind(words(text), lambda tokens: bind(
        F.split(text, "\n"), lambda lines: measures(tokens, lines))), verdict)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The kept documents with cleaned text and all their columns; the others go."""
    # Exploding what is kept, at most one row, judges every text once; a filter would do it twice.
    kept = F.filter(F.array(judge_text(docs["text"], rules)), lambda q: q["kept"])
    judged = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.explode(kept).alias("q"))
    return judged.select(*[
        (F.col("q.clean_text") if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = docs.select("doc_id", judge_text(docs["text"]).alias("q"))
    return judged.select("doc_id", *[F.col("q")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")])
