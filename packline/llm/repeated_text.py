"""Removal of long passages that occur more than once, by sparse prefix doubling.

A position's rank stands for the string that starts there; equal strings have equal ranks.
Ranks of half the wanted length come first, at positions that equal texts choose alike.
What is unique at that length is dropped.  The offset is then doubled: ranks of the halves
are paired into ranks of the full length, and positions whose pair is unique are dropped
too.  Stretches of positions are compared at once, then runs within them, and single
positions are ranked only in runs whose common part occurs elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.columns import id_and_text
from packline.llm.word_hashes import fingerprints, mix
from packline.session import materialize

LENGTH = 400
BLOCK = 1 << 19
RUN = 16


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every window of width values."""
    n = len(values) - width + 1
    rows = np.r_[values, np.full(-len(values) % width, 2**64 - 1, np.uint64)].reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of start positions whose strings hold their least rank at one place: start,
    number of positions, that rank and the rank of the whole stretch with what follows."""
    half = length // 2
    for start in range(0, len(text) - length + 1, BLOCK):
        part = text[start:start + BLOCK + length - 1]
        ranks = fingerprints(part, half)
        least = least_of_each(ranks, length - half + 1)
        passed = ranks[:len(least)] == least  # the place of the least rank is left behind
        first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | passed[:-1]])
        n = np.diff(np.r_[first, len(least)])
        whole = mix(fingerprints(part, n + length - 1, first) + n.astype(np.uint64))
        yield first + start, n, least[first].view(np.int64), whole.view(np.int64)


def run_ranks(piece: bytes, n: int, length: int) -> Iterator[tuple[int, int, int]]:
    """First and last position of each run in a stretch, and the rank of what all strings that
    start in such a run have in common.  Runs are counted from the place of the least rank,
    so that equal strings of different stretches lie in equal runs."""
    half = length // 2
    place = n - 1 + int(np.argmin(fingerprints(piece, half)[n - 1:length - half + 1]))
    runs = np.arange((place - n + 1) // RUN, place // RUN + 1)
    last = place - runs * RUN
    common = fingerprints(piece, length - RUN + 1, np.minimum(last, len(piece) - length + RUN - 1))
    ranks = mix(common + runs.astype(np.uint64)).view(np.int64)
    for end, rank in zip(last.tolist(), ranks.tolist()):
        yield max(0, end - RUN + 1), min(end, n - 1), rank


def doubled(piece: bytes, first: int, last: int, length: int) -> np.ndarray:
    """Ranks of the full length from first to last: those of both halves, paired."""
    half, n = length // 2, last - first + 1
    ranks = fingerprints(piece[first:last + length], half)
    return mix(ranks[:n] * np.uint64(0x9E3779B97F4A7C15) + ranks[length - half:length - half + n]).view(np.int64)


def _stretches_of(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, parts = [], []
            for key, text in zip(batch["key"], batch["text"]):
                for part in stretches(text.encode(), length):
                    keys.append(np.full(len(part[0]), key))
                    parts.append(part)
            if parts:
                yield pd.DataFrame({"key": np.concatenate(keys), **{
                    name: np.concatenate(column) for name, column in zip(("start", "n", "half", "whole"), zip(*parts))}})

    return docs.where(F.octet_length("text") >= length).mapInPandas(
        run, "key long, start long, n int, half long, whole long")


def _pieces_of(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of the wanted stretches (key, start, n, whole, open), once for each."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch["text"], batch["parts"]):
                data = text.encode()
                rows += [(p["whole"], p["open"], p["n"], data[p["start"]:p["start"] + p["n"] + length - 1]) for p in parts]
            yield pd.DataFrame(rows, columns=["whole", "open", "n", "piece"])

    parts = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "n", "whole", "open")).alias("parts"))
    return docs.join(parts, "key").mapInPandas(run, "whole long, open boolean, n int, piece binary")


def _runs_of(pieces: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(whole, *found) for whole, n, piece in zip(batch["whole"], batch["n"], batch["piece"])
                    for found in run_ranks(piece, n, length)]
            yield pd.DataFrame(rows, columns=["whole", "first", "last", "rank"])

    return pieces.select("whole", "n", "piece").mapInPandas(run, "whole long, first int, last int, rank long")


def _positions_of(pieces: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row in batch.itertuples():
                for part in row.runs:
                    ranks = doubled(row.piece, part["first"], part["last"], length)
                    parts.append((ranks, np.full(len(ranks), row.whole), np.arange(part["first"], part["last"] + 1),
                                  np.full(len(ranks), row.open)))
            if parts:
                yield pd.DataFrame({name: np.concatenate(column) for name, column in zip(
                    ("rank", "whole", "place", "open"), zip(*parts))})

    return pieces.mapInPandas(run, "rank long, whole long, place int, open boolean")


def repeated_positions(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """key and found: per text, stretches (start, n, places) whose positions start a string
    of the given length that starts elsewhere too; null places stand for all n."""
    every = _stretches_of(docs, length)  # cheaper to find twice than to store
    again = every.groupBy("half").count().where("count > 1").select("half")
    every = materialize(every.join(again, "half"))
    kinds = materialize(every.groupBy("half", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "start", "n")).alias("at")))
    mixed = kinds.groupBy("half").agg(F.count("*").alias("kinds"), F.min("times").alias("rarest")).where(
        "kinds > 1 and rarest = 1").select("half")
    pieces = _pieces_of(docs, kinds.join(mixed, "half").select(
        "at.*", "whole", (F.col("times") == 1).alias("open")), length)
    pieces = materialize(pieces.dropDuplicates(["whole"]))  # copies of a text give the same pieces
    runs = _runs_of(pieces, length)
    alike = runs.groupBy("rank").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a <> b").select("rank")
    runs = runs.join(alike, "rank").groupBy("whole").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    ranks = _positions_of(pieces.join(runs, "whole").select("whole", "open", "piece", "runs"), length)
    one = F.struct("whole", "place")
    twice = ranks.groupBy("rank").agg(F.min(one).alias("a"), F.max(one).alias("b")).where("a <> b").select("rank")
    places = ranks.where("open").join(twice, "rank").groupBy("whole").agg(
        F.collect_set("place").alias("places"))
    found = kinds.where("times > 1").select("half", "whole", F.lit(None).cast("array<int>").alias("places")).union(
        kinds.where("times = 1").join(places, "whole").select("half", "whole", "places"))
    return every.join(found, ["half", "whole"]).groupBy("key", "start").agg(
        F.first("n").alias("n"), F.first("places").alias("places")).groupBy("key").agg(
        F.collect_list(F.struct("start", "n", "places")).alias("found"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes left) of every document.

    Every byte goes that lies in a string of the given number of bytes that starts at
    another place too, in the same text or another.  Null and empty texts lose nothing;
    repeated rows are each other's copies, so long ones lose all.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["found"]):
                data, spans, removed = text.encode(), 0, 0
                kept = data
                if found is not None:
                    starts = np.zeros(len(data), bool)
                    for part in found:
                        if part["places"] is None:
                            starts[part["start"]:part["start"] + part["n"]] = True
                        else:
                            starts[part["start"] + np.asarray(part["places"])] = True
                    at = np.flatnonzero(starts)
                    edges = np.zeros(len(data) + 1, np.int32)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + length, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    removed, spans = int(gone.sum()), int((np.diff(np.r_[0, gone.astype(np.int8)]) == 1).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            frame = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            yield frame.astype({"doc_id": "Int64"})

    keyed = id_and_text(docs).withColumn("key", F.xxhash64("text"))
    return keyed.join(repeated_positions(keyed.select("key", "text"), length), "key", "left").select(
        "doc_id", "text", "found").mapInPandas(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages of 400 bytes or more that occur elsewhere too.

    text is what is left of it; a character of which only a part is left shows as U+FFFD.
    """
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
