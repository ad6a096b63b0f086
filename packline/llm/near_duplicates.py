"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Banded signatures propose pairs.  Their signatures are compared batch by batch, and a pair
is dropped as soon as the posterior probability of reaching the wanted similarity falls
below the chosen miss probability.  Survivors are verified on the full shingle sets.
Documents with equal sets form one class, so exact copies never meet in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.columns import id_and_text
from packline.llm.graph import components
from packline.llm.word_hashes import hash_words, plain_words, shingles
from packline.session import join_side_table, materialize


@dataclass(frozen=True)
class Matching:
    """percent: least similarity of a link; bands x rows hashes make a signature, compared
    in batches of batch; miss: posterior probability below which a pair is dropped;
    partners: pairs of one set that are verified in one task, about."""

    percent: int = 85
    shingle: int = 5
    bands: int = 25
    rows: int = 5
    batch: int = 25
    miss: float = 1e-6
    partners: int = 500


def least_matches(compared: int, settings: Matching) -> int:
    """Fewest equal hashes among those compared that leave a pair in the race.

    With a uniform prior, the posterior probability of a similarity of t or more after m
    equal hashes of n is that of at most m successes in n + 1 trials of probability t.
    """
    t, total = settings.percent / 100, 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if total >= settings.miss:
            return m
    return compared


def signature(items: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the items."""
    low = np.full(len(multipliers), 2**64 - 1, np.uint64)
    for start in range(0, len(items), 512):
        np.minimum(low, (items[start:start + 512, None] * multipliers).min(axis=0), out=low)
    return low >> np.uint64(32)


def describe(docs: DataFrame, settings: Matching = Matching()) -> DataFrame:
    """Per document: doc_id, n_shingles, hash of its text, node (a key of its shingle set), signature and bands."""
    n = settings.bands * settings.rows
    multipliers = np.random.default_rng(1).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, place in zip(batch["doc_id"], batch["text"], batch["hash"]):
                items = shingles(hash_words(plain_words(text)), settings.shingle)
                if not len(items):
                    rows.append((doc_id, 0, place, None, None, None))
                    continue
                low = signature(items, multipliers)
                bands = [int.from_bytes(hashlib.blake2b(part.tobytes() + bytes([k]), digest_size=8).digest(), "little", signed=True)
                         for k, part in enumerate(low.reshape(settings.bands, settings.rows))]
                rows.append((doc_id, len(items), place, node_of(items), low.astype("<u2").tobytes(), bands))
            frame = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "hash", "node", "signature", "bands"])
            yield frame.astype({"doc_id": "Int64", "node": "Int64"})

    return id_and_text(docs).withColumn("hash", F.xxhash64("text")).mapInPandas(
        run, "doc_id long, n_shingles long, hash long, node long, signature binary, bands array<long>")


def node_of(items: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(items.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingle_sets(docs: DataFrame, wanted: DataFrame, settings: Matching) -> DataFrame:
    """node and items (its shingle set) of the wanted classes (node, and the place of one member)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(node, shingles(hash_words(plain_words(text)), settings.shingle).view(np.int64))
                    for node, text in zip(batch["node"], batch["text"])]
            yield pd.DataFrame(rows, columns=["node", "items"])

    wanted = wanted.select("node", "place.*").toDF("node", "id", "hash")
    same_row = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))
    texts = join_side_table(id_and_text(docs), wanted, same_row).select("node", "text")
    return texts.mapInPandas(run, "node long, items array<long>").groupBy("node").agg(
        F.first("items").alias("items"))  # repeated rows give equal sets


def still_likely(settings: Matching):
    """A column function of two signatures: false once the pair can be dropped."""
    n = settings.bands * settings.rows
    steps = [(k, least_matches(k, settings)) for k in range(settings.batch, n + 1, settings.batch)]

    @F.pandas_udf("boolean")
    def likely(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), "<u2").reshape(-1, n) for x in (left, right))
        alive, equal, done = np.arange(len(a)), np.zeros(len(a), np.int64), 0
        for upto, least in steps:
            equal[alive] += (a[alive, done:upto] == b[alive, done:upto]).sum(axis=1)
            alive, done = alive[equal[alive] >= least], upto
        out = np.zeros(len(a), bool)
        out[alive] = True
        return pd.Series(out)

    return likely


def similar_pairs(pairs: DataFrame, classes: DataFrame, sets: DataFrame, settings: Matching) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose shingle sets are similar enough."""
    likely = still_likely(settings)
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(
            F.col("node").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    pairs = materialize(pairs.where(likely("signature_a", "signature_b")).select("a", "b"))
    # A node with many partners is dealt over several tasks, each with a copy of its set.
    copies = pairs.groupBy("b").agg(F.ceil(F.count("*") / settings.partners).alias("copies"))
    pairs = pairs.join(copies, "b").withColumn("copy", F.pmod(F.xxhash64("a"), "copies")).drop("copies")
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("items_b")).join(copies, "b").select(
        "b", "items_b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
    pairs = pairs.join(left, "a").join(right, ["b", "copy"])
    shared = F.size(F.array_intersect("items_a", "items_b"))
    union = F.size("items_a") + F.size("items_b") - shared
    return pairs.where(100 * shared >= settings.percent * union).select("a", "b")


def close_in_size(a: str, b: str, settings: Matching) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= settings.percent * F.greatest(a, b)


def hub_pairs(groups: DataFrame, settings: Matching) -> DataFrame:
    """At most one pair (a, b) for every node: with the greatest of the first members of its groups.

    First is the member with the smallest share of shingles to itself, where that is known:
    the text that the others of a group were made from.
    """
    hubs = groups.groupBy("key").agg(F.max(F.struct("shared", "node", "n", "component")).alias("hub")).select(
        "key", F.struct("hub.shared", "hub.node").alias("b"), F.col("hub.n").alias("hub_n"),
        F.col("hub.component").alias("hub_component"))
    return groups.join(hubs, "key").where(
        (F.col("component") != F.col("hub_component")) & close_in_size("n", "hub_n", settings)).groupBy(
        F.col("node").alias("a")).agg(F.max("b")["node"].alias("b"))


def rare_shingles(nodes: DataFrame, sets: DataFrame, settings: Matching) -> DataFrame:
    """Groups (key, node, n, component, shared, at) of the nodes that hold a shingle among their rarest.

    With the shingles of all sets in one order, two sets of the wanted similarity must share
    one of their first n - percent * n + 1.  The rarest come first, so sets that have a few
    shingles to themselves meet nobody.  shared: share of the set that others hold too; at: the shingle's place in it.
    """
    items = nodes.join(sets, "node").select("node", "component", F.size("items").alias("n"), F.explode("items").alias("key"))
    counts = items.groupBy("key").count().where("count > 1")
    shared = items.join(counts, "key").groupBy("node", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("count", "key"))).alias("shared"))  # no longer than a text
    alone = F.col("n") - F.size("shared")
    first = F.floor(F.col("n") * (100 - settings.percent) / 100).cast("int") + 1
    return shared.select("node", "component", "n", alone.alias("alone"), F.posexplode(
        F.slice("shared", 1, F.greatest(F.lit(0), first - alone)))).select(
        F.col("col.key").alias("key"), "node", "n", "component", (1 - F.col("alone") / F.col("n")).alias("shared"),
        (F.col("alone") + F.col("pos")).alias("at"))


def all_pairs(groups: DataFrame, settings: Matching) -> DataFrame:
    """The pairs (a, b) of nodes that share a rare shingle and may still be similar enough.

    What two sets can share is bounded by what follows their first common shingle.
    """
    left, right = (groups.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "component", "at")])
                   for side in ("a", "b"))
    most = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return left.join(right, "key").where(
        (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
        & close_in_size("n_a", "n_b", settings)
        & ((100 + settings.percent) * most >= settings.percent * (F.col("n_a") + F.col("n_b")))).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def open_groups(groups: DataFrame, tied: DataFrame) -> DataFrame:
    """The groups that span several components, with the component of each member."""
    groups = groups.drop("component").join(tied, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    split = groups.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    return materialize(groups.join(split, "key"))


def link_classes(docs: DataFrame, classes: DataFrame, settings: Matching) -> DataFrame:
    """node and component of every class that is linked with another.

    Members of a band's bucket are first compared with one of them, which ties large groups of
    near copies together.  Sets in buckets that still span several components are compared
    where they share one of their rarest shingles, again with one member first.
    """
    members = classes.select("node", F.col("n_shingles").alias("n"), F.col("node").alias("component"), F.lit(0.0).alias("shared"),
                             F.explode("bands").alias("key"))
    crowded = members.groupBy("key").count().where("count > 1").select("key")
    groups = materialize(members.join(crowded, "key"))
    sets = materialize(shingle_sets(docs, groups.select("node").distinct().join(classes, "node"), settings))
    links = tied = None
    for step in ("buckets", "shingles", "pairs"):
        if step == "shingles":
            groups = open_groups(rare_shingles(groups.select("node", "component").distinct(), sets, settings), tied)
        pairs = all_pairs(groups, settings) if step == "pairs" else hub_pairs(groups, settings)
        found = similar_pairs(pairs, classes, sets, settings)
        links = materialize(found if links is None else links.union(found))
        tied = components(links)
        if step == "pairs":
            break
        groups = open_groups(groups, tied)
        if groups.isEmpty():
            break
    return tied


def near_duplicates(docs: DataFrame, settings: Matching = Matching()) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    component_id is the smallest doc_id that links lead to, the document's own included;
    kept marks that document.  Texts without words are linked with nothing.  Rows that
    repeat a doc_id are judged each; a null doc_id is never the smallest.
    """
    described = materialize(describe(docs, settings))
    classes = materialize(described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max(F.struct("doc_id", "hash")).alias("place"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"), F.first("bands").alias("bands")))
    tied = link_classes(docs, classes, settings)
    named = classes.select("node", "doc_id").join(tied, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    out = described.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
