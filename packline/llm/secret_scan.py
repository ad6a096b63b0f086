"""Secret scanning: find long codes, then let a random forest remove the false alarms.

Candidates are runs of at least 20 characters that keys are written with.  A forest
over their length, character transitions, dictionary coverage, path and neighbouring
words, trained on labelled findings, keeps those that look like real secrets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.columns import ascii_lower, id_and_text, words
from packline.session import materialize

CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
KEY_WORDS = "(?i)(?:token|secret|passw(?:or)?d|pwd|api.?key|access.?key|private.?key|credential|auth)"
ASSIGNED = r"""[=:]\s*["'`]?$"""
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your|xxxx|0000|1234567|(.)\1{5}"
TEST_PATH = r"(?i)(?:^|[/._-])(?:tests?|examples?|docs?|samples?|mocks?|fixtures?)(?:$|[/._-])"
FEATURES = ("length", "digits", "uppers", "marks", "transitions", "distinct", "coverage",
            "key_word_before", "assigned", "quoted", "placeholder", "test_path", "path_depth")
# A dictionary word holds at least this share of all words, so there are at most 2,000.
DICTIONARY_SHARE = 0.0005
MAX_TRAINING_ROWS = 20_000


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate: doc_id, path, start, end, value and the text around it.

    Offsets are code points, the end is exclusive.  Null and empty texts have none;
    repeated rows give repeated findings.
    """
    where = F.col(path).cast("string") if path in docs.columns else F.lit(None).cast("string")
    found = docs.select("doc_id", F.coalesce(where, F.lit("")).alias("path"), "text").where(
        F.col("text").rlike(CANDIDATE)).select(
        "doc_id", "path", F.split("text", CANDIDATE, -1).alias("around"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"))
    ends = F.aggregate(
        F.arrays_zip(F.slice("around", 1, F.size("values")).alias("a"), F.col("values").alias("v")),
        F.array(F.lit(0)), lambda seen, x: F.concat(seen, F.array(
            F.element_at(seen, -1) + F.length(x["a"]) + F.length(x["v"]))))
    rows = found.withColumn("ends", ends).select(
        "doc_id", "path", "around", "ends", F.posexplode("values").alias("k", "value"))
    end = F.get("ends", F.col("k") + 1)
    return rows.select(
        "doc_id", "path", (end - F.length("value")).alias("start"), end.alias("end"), "value",
        F.substring(F.get("around", F.col("k")), -60, 60).alias("before"),
        F.substring(F.get("around", F.col("k") + 1), 1, 40).alias("after"))


def frequent_words(docs: DataFrame, share: float = DICTIONARY_SHARE) -> list[str]:
    """Words of three letters or more that make up at least the given share of all words."""
    counts = id_and_text(docs).select(F.explode(words(F.col("text"))).alias("word")).groupBy(
        "word").count()
    counts = materialize(counts.where("count > 1"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    rows = counts.where(F.col("count") >= share * total).select(ascii_lower(F.col("word")).alias("word"))
    return sorted({r.word for r in rows.where("word rlike '^[a-z]{3,12}$'").collect()})


def with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Findings with one numeric column per name in FEATURES."""
    value, n = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / n

    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w)))
    left = F.length(F.regexp_replace(ascii_lower(value), known, "")) if known else n
    columns = {
        "length": n, "digits": share("[0-9]"), "uppers": share("[A-Z]"), "marks": share("[+/_=-]"),
        "transitions": share("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / n, "coverage": 1 - left / n,
        "key_word_before": F.col("before").rlike(KEY_WORDS), "assigned": F.col("before").rlike(ASSIGNED),
        "quoted": F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]"),
        "placeholder": value.rlike(PLACEHOLDER), "test_path": F.col("path").rlike(TEST_PATH),
        "path_depth": F.size(F.split("path", "/")),
    }
    return findings.withColumns({k: c.cast("double") for k, c in columns.items()})


def rule_labels(findings: DataFrame) -> DataFrame:
    """Findings whose nature is plain, labelled by rule: 1 for mixed codes given to a key word,
    0 for placeholders, plain words and plain numbers.  Findings in between get no label."""
    value, before = F.col("value"), F.col("before")
    plain = ~value.rlike("[0-9]") | ~value.rlike("[A-Za-z]")
    code = value.rlike("[0-9].*[A-Za-z].*[0-9].*[A-Za-z]") & before.rlike(KEY_WORDS) & before.rlike(ASSIGNED)
    label = F.when(value.rlike(PLACEHOLDER) | plain, 0.0).when(code, 1.0)
    return findings.withColumn("label", label).where("label is not null")


def train_filter(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 7) -> PipelineModel | None:
    """A forest fitted on labelled findings (features and label), at most about max_rows of
    them drawn by the value's hash.  None when the labels do not hold both classes."""
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    keep = reduce(lambda c, x: c.when(F.col("label") == x[0], max_rows / 2 / x[1]), counts.items(),
                  F.when(F.lit(False), 0.0))
    draw = F.pmod(F.xxhash64("value"), F.lit(1_000_000)) / 1e6
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed, subsamplingRate=0.7),
    ]).fit(labelled.where(draw < keep))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """The findings that the forest takes for real secrets: doc_id, start, end, value, score.

    labelled: findings (as find_candidates returns them) with a label of 0 or 1; by default
    the findings of docs that rule_labels can tell.  Without labels of both classes every
    finding is returned, with a null score.
    """
    findings = find_candidates(docs)
    dictionary = frequent_words(docs)
    findings = materialize(with_features(findings, dictionary))
    labelled = rule_labels(findings) if labelled is None else with_features(labelled, dictionary)
    model = train_filter(labelled)
    columns = ["doc_id", "start", "end", "value"]
    if model is None:
        return findings.select(*columns, F.lit(None).cast("double").alias("score"))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(findings).select(*columns, score.alias("score")).where(F.col("score") >= threshold)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
