"""Spelling variants: each rare word beside the frequent word one edit away from it.

Every edit of every vocabulary word is looked up in Bloom filters that all tasks hold, one
for each word length.  Only edits that the filters know are joined with the vocabulary,
which removes the filters' false alarms.  The filters' size is bounded; a larger
vocabulary causes more false alarms, but never another result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.llm.word_hashes import mix
from packline.session import materialize

ACCENTED = "".join(map(chr, range(0xC0, 0x100)))
LETTERS = "abcdefghijklmnopqrstuvwxyz" + ACCENTED  # A-Z are put in lower case, accented letters stay
RUN = re.compile(f"[A-Za-z{ACCENTED}]+")
PIECE = 1 << 20
CHUNK_BITS = 13  # filter blocks travel to the driver in chunks of 64 kB


@dataclass(frozen=True)
class Spelling:
    """Words have at least length letters and count occurrences; a form is at least ratio times
    as frequent as its variant.  filter_bits a word, but at most filter_bytes in all."""

    length: int = 6
    count: int = 5
    ratio: int = 5
    filter_bits: int = 24
    filter_bytes: int = 64 << 20


def pieces(text: str) -> Iterator[str]:
    """A long text in parts that cut no run of letters."""
    start = 0
    while start < len(text):
        end = min(start + PIECE, len(text))
        run = RUN.match(text, end)
        end = run.end() if run else end
        yield text[start:end]
        start = end


def vocabulary(docs: DataFrame, settings: Spelling = Spelling()) -> DataFrame:
    """word and n, its occurrences in all texts, for every word that is long and frequent enough."""
    long_run = re.compile(f"[{LETTERS}]{{{settings.length},}}")

    def counted(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for piece in pieces(text):
                    counts.update(long_run.findall(piece.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                    if len(counts) > 200_000:
                        yield counted(counts)
                        counts.clear()
        if counts:
            yield counted(counts)

    texts = docs.select("text").where("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= settings.count)


_BASE = 0x9E3779B97F4A7C15
_UNDO = np.uint64(pow(_BASE, -1, 2**64))


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.array(words, f"<U{length}").view(np.uint32).reshape(-1, length)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(length, _BASE, np.uint64)])


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's block of 64 bits and the five bits that it sets there; blocks is a power of 2."""
    mixed = mix(hashes)
    bits = np.zeros(mixed.shape, np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
    return (mixed >> np.uint64(32)) & np.uint64(blocks - 1), bits


def filter_sizes(lengths: dict[int, int], settings: Spelling) -> dict[int, int]:
    """Blocks of the filter for each word length, from the number of words of that length."""
    wanted = {k: n * settings.filter_bits / 64 for k, n in lengths.items()}
    shrink = max(1.0, 8 * sum(wanted.values()) / settings.filter_bytes)
    return {k: 2 ** max(0, int(log2(max(1.0, n / shrink)))) for k, n in wanted.items()}


def word_filters(words: DataFrame, settings: Spelling) -> dict[int, np.ndarray]:
    """One blocked Bloom filter for each word length, built by tasks and joined chunk by chunk."""
    by_length = words.groupBy(F.length("word").alias("length")).count().collect()
    sizes = filter_sizes({r["length"]: r["count"] for r in by_length}, settings)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len())["word"]:
                hashes = (_codes(list(group), length) * _powers(length)[:length]).sum(axis=1, dtype=np.uint64)
                block, bits = _place(hashes, sizes[length])
                yield pd.DataFrame({"length": length, "block": block.astype(np.int64), "bits": bits.view(np.int64)})

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        packed = np.zeros(1 << CHUNK_BITS, np.int64)
        packed[group["block"] & ((1 << CHUNK_BITS) - 1)] = group["bits"]
        length, block = int(group["length"].iloc[0]), int(group["block"].iloc[0])
        return pd.DataFrame({"length": [length], "chunk": [block >> CHUNK_BITS], "packed": [packed.tobytes()]})

    blocks = words.select("word").mapInPandas(place, "length int, block long, bits long").groupBy("length", "block").agg(
        F.expr("bit_or(bits)").alias("bits"))
    chunks = blocks.groupBy("length", F.shiftright("block", CHUNK_BITS)).applyInPandas(pack, "length int, chunk long, packed binary")
    filters = {k: np.zeros(max(n, 1 << CHUNK_BITS), np.uint64) for k, n in sizes.items()}
    for row in chunks.collect():
        start = row["chunk"] << CHUNK_BITS
        filters[row["length"]][start:start + (1 << CHUNK_BITS)] = np.frombuffer(row["packed"], np.uint64)
    return {k: f[:sizes[k]] for k, f in filters.items()}


def _known(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    block, bits = _place(hashes, len(bloom))
    return (bloom[block] & bits) == bits


def known_edits(words: list[str], length: int, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in words (all of one length) and edits of them that the filters know.

    Each pair of near words comes from one side only: the longer word loses a letter, or a
    letter is replaced by a later one.
    """
    codes, powers = _codes(words, length), _powers(length)
    sums = np.zeros((len(words), length + 1), np.uint64)
    np.cumsum(codes * powers[:length], axis=1, out=sums[:, 1:])
    whole, letters = sums[:, -1], np.array([ord(c) for c in LETTERS], np.uint32)
    for k in range(length):
        if length - 1 in filters:
            shorter = sums[:, k] + (whole - sums[:, k + 1]) * _UNDO
            known = _known(shorter, filters[length - 1])
            if k:  # of equal letters in a row, only the first is taken out
                known &= codes[:, k] != codes[:, k - 1]
            rows = np.flatnonzero(known)
            yield rows, np.delete(codes[rows], k, axis=1)
        later = letters > codes[:, k, None]
        step = letters.astype(np.uint64) - codes[:, k, None].astype(np.uint64)
        known = later & _known(whole[:, None] + step * powers[k], filters[length])
        rows, letter = np.nonzero(known)
        changed = codes[rows]
        changed[:, k] = letters[letter]
        yield rows, changed


def near_words(words: DataFrame, settings: Spelling = Spelling()) -> DataFrame:
    """word, other and other_n for every two words of (word, n) that one edit tells apart, both ways."""
    filters = words.sparkSession.sparkContext.broadcast(word_filters(words, settings))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                for start in range(0, len(group), 4096):
                    part = group.iloc[start:start + 4096]
                    for rows, edits in known_edits(list(part["word"]), length, filters.value):
                        if len(rows):
                            other = np.ascontiguousarray(edits).view(f"<U{edits.shape[1]}").ravel()
                            yield pd.DataFrame({"word": part["word"].to_numpy()[rows], "n": part["n"].to_numpy()[rows], "other": other})

    edits = words.mapInPandas(probe, "word string, n long, other string")
    pairs = edits.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    return pairs.select(F.inline(F.array(
        F.struct("word", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))))


def spelling_variants(docs: DataFrame, settings: Spelling = Spelling()) -> DataFrame:
    """Every word of the texts with its more frequent spelling, if there is one.

    A word is a run of Latin letters, A-Z in lower case.  form is the most frequent word one
    edit away (of equally frequent ones the first in code-point order) if it is ratio times as
    frequent, else null; root is where following forms ends, the word itself if it has none.
    Also n, n_near (words one edit away) and form_n.  Null and empty texts have no words;
    repeated rows count each time; other columns are ignored.
    """
    words = materialize(vocabulary(docs, settings))
    near = near_words(words, settings).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best"))
    best_n = -F.col("best.col1")
    has_form = best_n >= settings.ratio * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.other")).alias("form"), F.when(has_form, best_n).alias("form_n")))
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ratio times as frequent as the word before, which bounds the way to the root;
    # every pass doubles how far a word sees.
    most = formed.agg(F.max("n")).first()[0] or settings.count
    steps = max(1.0, log(most / settings.count, settings.ratio))
    for _ in range(ceil(log2(steps)) + 1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
