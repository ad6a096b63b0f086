"""Turns raw documents into packed training sequences, stage by stage.

Every stage reads what the one before kept and is written as Parquet before the next starts,
so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.decontamination import find_contamination
from packline.llm.near_duplicates import Matching, near_duplicates
from packline.llm.packing import cut_documents, pack
from packline.llm.personal_data import mask_personal_data
from packline.llm.quality import clean_documents
from packline.session import new_output_dir


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return clean_documents(docs)


def row_hash(docs: DataFrame) -> Column:
    """Names a row by its id and text, so that repeated and missing ids tell rows apart too."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest doc_id of each group linked by a similarity of 0.8 or more.

    Texts without words stay; of rows alike in doc_id and text one stays.
    """
    groups = near_duplicates(docs.select(row_hash(docs).alias("doc_id"), "text"), Matching(percent=80))
    ids = docs.select(row_hash(docs).alias("doc_id"), F.struct(F.col("doc_id").isNull(), "doc_id", row_hash(docs).alias("row")).alias("place"))
    kept = groups.join(ids, "doc_id").groupBy("component_id").agg(F.min("place")["row"].alias("_row"))
    return docs.withColumn("_row", row_hash(docs)).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    key = row_hash(docs)
    found = find_contamination(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = found.select("doc_id").distinct()
    return docs.join(found, key == found["doc_id"], "left_anti")


def mask(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of at most 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(cut_documents(docs, vocabulary, keep_ids=True))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", clean),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in folder; each is written below the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
