"""Column helpers shared by the corpus operators.

Words are maximal runs of characters other than ASCII white space
(space and U+0009 to U+000D); case folding touches A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value computed once per row, however often use names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    for mark in "\t\n\v\f\r":
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def id_and_text(docs: DataFrame) -> DataFrame:
    """doc_id and text alone, so that further columns cannot clash; null text is empty."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def row_key(docs: DataFrame) -> Column:
    """A key that only equal (doc_id, text) rows share; defined for nulls too."""
    ident = F.coalesce(docs["doc_id"].cast("string"), F.lit("-"))
    return F.unhex(F.md5(F.concat_ws("\n", ident, docs["text"])))


def few_texts(docs: DataFrame, n: int) -> DataFrame:
    """At most n different texts of docs, those of the lowest hash.

    A share drawn by hash goes before the sort, so what is sorted does not grow with the corpus.
    """
    different = docs.agg(F.approx_count_distinct("text")).first()[0]
    place = F.xxhash64("text") / F.lit(2.0**64) + 0.5
    drawn = docs.select("text").where(place < 2 * n / max(1, different))
    return drawn.distinct().orderBy(F.xxhash64("text"), "text").limit(n)
