"""URL filtering by rules first and by a tree of path templates for the rest.

Per host, the segments of the paths form a tree.  A segment that varies
(numbers, long codes, rare names) becomes the wildcard `*`, and so does a branch
whose share of bad labelled pages does not differ significantly from that of all
branches beside it.  What is left are a few templates per host; one is rejected
when its share of bad labelled pages, smoothed towards its host's, is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.columns import ascii_lower
from packline.session import materialize

# (action, host and path prefix); a rule holds for its host and all subdomains.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
VARYING = r"[0-9]|^.{24,}$"


@dataclass(frozen=True)
class TreeSettings:
    """depth: levels of the tree, what lies deeper is not told apart; least_pages: a
    rarer segment becomes a wildcard; z: how many standard errors a branch must differ
    by; weight: labelled pages that a host's and the overall share count for."""

    depth: int = 3
    least_pages: int = 5
    z: float = 2.0
    weight: float = 10.0
    bad_share: float = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null or a text without `://`."""
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, URL, 1)), F.regexp_extract(url, URL, 2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]], pick: int) -> Column:
    """Action (pick 0) or text (pick 1) of the longest rule that fits, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule[1].partition("/")
        of_host = (host == name) | F.endswith(host, F.lit(f".{name}"))
        fits.append(F.when(of_host & F.startswith(path, F.lit(slash + rest)), F.lit(rule[pick])))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def template_tree(pages: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """(host, shape) with its template and the template's smoothed bad share.

    pages: host, shape (array of segments) and bad (1, 0, or null without a label).
    """
    tree = pages.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("bad").alias("labelled"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).withColumn("template", F.col("shape"))
    for level in range(settings.depth):
        tree = materialize(tree.withColumn("above", F.slice("template", 1, level))
                           .withColumn("segment", F.get("template", F.lit(level))))
        branch = tree.where("segment is not null").groupBy("host", "above", "segment").agg(
            F.sum("n").alias("own_n"), F.sum("labelled").alias("own_labelled"),
            F.sum("bad").alias("own_bad"))
        beside = branch.groupBy("host", "above").agg(
            F.sum("own_labelled").alias("all_labelled"), F.sum("own_bad").alias("all_bad"))
        pooled = F.try_divide(F.col("all_bad"), F.col("all_labelled"))
        error = F.sqrt(pooled * (1 - pooled) * (
            F.try_divide(F.lit(1.0), F.col("own_labelled"))))
        differs = F.abs(F.try_divide(F.col("own_bad"), F.col("own_labelled")) - pooled) \
            > settings.z * error
        stays = (F.col("own_n") >= settings.least_pages) & F.coalesce(differs, F.lit(False))
        branch = branch.join(beside, ["host", "above"]).select(
            "host", "above", "segment", stays.alias("stays"))
        tree = tree.join(branch, ["host", "above", "segment"], "left").select(
            "host", "shape", "n", "labelled", "bad",
            F.when(F.col("segment").isNull() | F.col("stays"), F.col("template")).otherwise(
                F.concat("above", F.array(F.lit("*")),
                         F.slice("template", level + 2, settings.depth))).alias("template"))
    tree = materialize(tree)
    per_template = tree.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    per_host = per_template.groupBy("host").agg(
        F.sum("labelled").alias("host_labelled"), F.sum("bad").alias("host_bad"))
    overall = F.broadcast(per_host.agg(  # one row
        F.coalesce(F.try_divide(F.sum("host_bad"), F.sum("host_labelled")), F.lit(0.0)).alias("prior")))
    w = settings.weight
    host_share = (F.col("host_bad") + w * F.col("prior")) / (F.col("host_labelled") + w)
    shares = per_template.join(per_host, "host").join(overall).select(
        "host", "template", ((F.col("bad") + w * host_share) / (F.col("labelled") + w)).alias("bad_share"))
    return tree.select("host", "shape", "template").join(shares, ["host", "template"])


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               settings: TreeSettings = TreeSettings()) -> DataFrame:
    """page_id, host, path, the rule that fits (or null), verdict, template and its bad share.

    labels: page_id and bad (0 or 1), any number of rows for a page; the worst counts.
    Pages without a usable URL share the template of host '' and are judged like others;
    repeated page rows are judged each, and a null page_id has no label.
    """
    host, path = host_and_path(pages["url"])
    shaped = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "shape", F.transform(F.slice(F.array_remove(F.split("path", "/"), ""), 1, settings.depth),
                             lambda s: F.when(s.rlike(VARYING), F.lit("*")).otherwise(s)))
    worst = labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    tree = template_tree(shaped.join(worst, "page_id", "left"), settings)
    rule, action = (rule_for(F.col("host"), F.col("path"), rules, k) for k in (1, 0))
    learned = F.when(F.col("bad_share") > settings.bad_share, "block").otherwise("allow")
    return shaped.join(tree, ["host", "shape"], "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(action, learned).alias("verdict"),
        F.concat_ws("/", F.col("host"), F.array_join("template", "/")).alias("template"), "bad_share")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL.

    The number that ends a path names the document shown on the page; a page counts as
    bad when that document is labelled toxic or of low quality.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", F.greatest(F.col("toxic"), 1 - F.col("quality")).alias("bad"))
    shown = pages.select("page_id", F.expr(
        r"try_cast(regexp_extract(url, '/([0-9]+)(?:[.]html)?/?(?:[?#]|$)', 1) as bigint)").alias("doc_id"))
    return judge_urls(pages, shown.join(labels, "doc_id").select("page_id", "bad"))
