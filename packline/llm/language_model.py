"""Text scoring with a probabilistic suffix tree over characters.

The tree holds variable-length contexts: one is kept when its next-symbol distribution
differs enough from that of the context one symbol shorter.  A text's probability is the
product of its symbols' probabilities, each read at the longest kept suffix of what
precedes it.  The tree grows with the corpus, so no task holds it: blocks of texts ask for
the contexts that they hold, groups of contexts are judged together, and each block gets its
answers back.  A plain word-frequency score is given beside it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.columns import id_and_text
from packline.llm.word_hashes import hash_words, plain_words
from packline.session import stored

BEFORE, END = b"\xff", b"\xfe"  # bytes that no text in UTF-8 holds
END_WORD = -1
TOP = 2  # depth of the contexts that all groups share, of which there are at most 256**TOP
STEPS = 2.0**21  # of a logarithm, in answers
DEEPEST = 7  # a context and its next symbol share one 64-bit number


@dataclass(frozen=True)
class TreeSettings:
    """depth: longest context, above TOP and up to DEEPEST; least_gain: log-likelihood that a
    context must add; weight: of the shorter context's distribution in smoothing; frequent: words that hold
    1/frequent of all words or more are sent to every task, the others are joined; places: symbols
    of text in a block, about; group: positions whose contexts are judged together, about."""

    depth: int = 7
    least_gain: float = 10.0
    weight: float = 5.0
    frequent: int = 500_000
    places: int = 6_000_000
    group: int = 6_000_000


def held_out(doc_id: int | None) -> bool:
    """True for the documents that the model does not learn from."""
    return zlib.crc32(b"" if doc_id is None else str(int(doc_id)).encode()) % 7 == 2


def text_blocks(docs: DataFrame, places: int) -> DataFrame:
    """The words of all documents in blocks: learnt (else held out), doc_ids and texts.

    Each text follows DEEPEST times BEFORE and is followed by END.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, sizes = ([], []), ([], []), [0, 0]

        def block(learnt: int) -> pd.DataFrame:
            data = squeezed(b"".join(texts[learnt]))
            row = pd.DataFrame({"learnt": [bool(learnt)], "doc_ids": [list(ids[learnt])], "texts": [data]})
            ids[learnt].clear()
            texts[learnt].clear()
            sizes[learnt] = 0
            return row

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                learnt = int(not held_out(doc_id))
                ids[learnt].append(doc_id)
                texts[learnt].append(BEFORE * DEEPEST + plain_words(text) + END)
                sizes[learnt] += len(texts[learnt][-1])
                if sizes[learnt] >= places:
                    yield block(learnt)
        for learnt in (0, 1):
            if ids[learnt]:
                yield block(learnt)

    return id_and_text(docs).mapInPandas(run, "learnt boolean, doc_ids array<long>, texts binary")


def contexts(texts: bytes, depth: int) -> np.ndarray:
    """For each symbol of a block's texts and their ends, the depth symbols before it, the nearest
    highest, and itself as the lowest byte."""
    codes = np.ndarray(len(texts) - DEEPEST, "<u8", texts, strides=(1,))  # itself highest, then the nearest
    own = np.frombuffer(texts, np.uint8)[DEEPEST:]
    inside = own != BEFORE[0]
    codes, own = codes[inside], own[inside]
    codes <<= np.uint64(8)
    codes >>= np.uint64(8 * (8 - depth))
    codes <<= np.uint64(8)
    codes |= own
    return codes


def symbol_inside(codes: np.ndarray, depth: int) -> np.ndarray:
    """Contexts with the next symbol moved behind the TOP + 1 nearest ones: sorted so, equal chances lie side by side."""
    further = np.uint64(8 * (depth - TOP - 1))
    rest = codes >> np.uint64(8) & (np.uint64(1) << further) - np.uint64(1)
    return (codes >> further + np.uint64(8) << np.uint64(8) | codes & np.uint64(255)) << further | rest


def symbol_last(codes: np.ndarray, depth: int) -> np.ndarray:
    """The contexts that symbol_inside was given."""
    further = np.uint64(8 * (depth - TOP - 1))
    near = codes >> further + np.uint64(8) << further | codes & (np.uint64(1) << further) - np.uint64(1)
    return near << np.uint64(8) | codes >> further & np.uint64(255)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
    return values[starts], np.diff(np.r_[starts, len(values)])


def words_of(texts: bytes) -> list[np.ndarray]:
    """Hashes of the words of each text of a block, then END_WORD."""
    return [np.r_[hash_words(text[DEEPEST:]).view(np.int64), END_WORD] for text in texts.split(END)[:-1]]


def corpus_counts(blocks: DataFrame) -> DataFrame:
    """is_word (else a context of depth TOP and its next symbol), key and n over the documents to learn from.

    What only held-out documents hold is there too, with an n of 0, if it is no word.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for learnt, texts in zip(batch["learnt"], batch["texts"]):
                texts = restored(texts)
                parts = [(False, contexts(texts, TOP).astype(np.uint32))]
                if learnt:
                    parts.append((True, np.concatenate(words_of(texts))))
                for is_word, keys in parts:
                    keys, n = distinct(keys)
                    for start in range(0, len(keys), 1 << 20):
                        part = slice(start, start + (1 << 20))
                        yield pd.DataFrame({"is_word": is_word, "key": keys[part].astype(np.int64), "n": n[part] * int(learnt)})

    return blocks.select("learnt", "texts").mapInPandas(run, "is_word boolean, key long, n long").groupBy(
        "is_word", "key").agg(F.sum("n").alias("n"))


def judge_contexts(keys: np.ndarray, n: np.ndarray, depth: int, above: tuple[int, np.ndarray, np.ndarray, np.ndarray],
                   settings: TreeSettings) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the next symbol for distinct keys (contexts) of this depth: smoothed at
    the whole context, and read at its longest kept suffix.

    above: a depth, its sorted keys and both probabilities of each.  All symbols that follow a
    context of more than that depth must be among the keys.
    """
    levels = []
    for _ in range(depth - above[0]):
        shorter, at = np.unique(keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255), return_inverse=True)
        levels.append((keys, n, at))
        keys, n = shorter, np.bincount(at, n, len(shorter))
    at = np.searchsorted(above[1], keys)
    whole, read = above[2][at], above[3][at]
    for keys, n, at in reversed(levels):
        order = np.argsort(keys)
        context = keys[order] >> np.uint64(8)
        starts = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        n, shorter, read = n[order], whole[at][order], read[at][order]
        mine = (n + settings.weight * shorter) / (np.repeat(np.add.reduceat(n, starts), sizes) + settings.weight)
        gain = np.add.reduceat(n * np.log(mine / shorter), starts)
        read = np.where(np.repeat(gain >= settings.least_gain, sizes), mine, read)
        whole = np.empty_like(mine)
        whole[order], read[order] = mine, read.copy()
    return whole, read


def group_bounds(keys: np.ndarray, n: np.ndarray, settings: TreeSettings) -> np.ndarray:
    """Least keys of all groups but the first, from the contexts of depth TOP.

    Contexts that share their TOP + 1 nearest symbols stay in one group.
    """
    near = (keys & np.uint64(255)) << np.uint64(8 * TOP) | keys >> np.uint64(8)  # the symbol is the next one's nearest
    order = np.argsort(near)
    group = np.cumsum(n[order]) // settings.group
    return near[order][np.flatnonzero(np.diff(group, prepend=0))] << np.uint64(8 * (settings.depth - TOP))


def squeezed(data: bytes) -> bytes:
    """Compressed data after its length."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, which takes a third of their room where they are small or alike."""
    return squeezed(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(restored(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def packed_logs(logs: np.ndarray) -> tuple[bytes, bytes]:
    """Logarithms of probabilities in steps of 1/STEPS, about what 32-bit numbers tell apart: runs of equal ones and their lengths."""
    steps = np.rint(-logs * STEPS).astype(np.uint32)
    starts = np.flatnonzero(np.r_[True, steps[1:] != steps[:-1]])
    return packed(steps[starts]), packed(np.diff(np.r_[starts, len(steps)]).astype(np.uint32))


def unpacked_logs(steps: bytes, lengths: bytes) -> np.ndarray:
    return np.repeat((unpacked(steps, np.uint32) / -STEPS).astype(np.float32), unpacked(lengths, np.uint32))


def asked_contexts(blocks: DataFrame, bounds: Broadcast, depth: int) -> DataFrame:
    """Contexts with their next symbol that a block holds, and how often if it is learnt from, packed by group."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, learnt, texts in zip(batch["block"], batch["learnt"], batch["texts"]):
                keys, n = distinct(symbol_inside(contexts(restored(texts), depth), depth))
                steps, n = np.diff(keys, prepend=np.uint64(0)), (n * int(learnt)).astype(np.uint32)
                edges = np.r_[0, np.searchsorted(keys, bounds.value), len(keys)]
                groups = np.flatnonzero(np.diff(edges))
                for start in range(0, len(groups), 64):
                    part = groups[start:start + 64]
                    spans = [(edges[g], edges[g + 1]) for g in part]
                    yield pd.DataFrame({
                        "group": part, "block": block, "first": keys[[a for a, _ in spans]].view(np.int64),
                        "steps": [packed(steps[a + 1:b]) for a, b in spans], "n": [packed(n[a:b]) for a, b in spans]})

    return blocks.select("block", "learnt", "texts").mapInPandas(
        run, "group long, block long, first long, steps binary, n binary")


def context_logs(blocks: DataFrame, short: DataFrame, settings: TreeSettings) -> DataFrame:
    """For each block, answers: by group, the log10 probabilities of the symbols after its distinct contexts.

    short: key and n of the contexts of depth TOP.
    """
    rows = short.toArrow()  # at most 256 ** (TOP + 1) rows
    keys, n = rows["key"].to_numpy().astype(np.uint64), rows["n"].to_numpy().astype(float)
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    symbols = np.arange(256, dtype=np.uint64)
    root = (np.bincount((keys & np.uint64(255)).astype(np.int64), n, 256) + 1) / (n.sum() + 257)
    context = blocks.sparkSession.sparkContext
    top = context.broadcast(
        (TOP, keys, *(judge_contexts(keys, n, TOP, (0, symbols, root, root), settings) if len(keys) else (n, n))))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.cumsum(np.r_[np.uint64(first), unpacked(steps, np.uint64)], dtype=np.uint64)
                 for first, steps in zip(rows["first"].to_numpy().view(np.uint64), rows["steps"])]
        keys, at = np.unique(np.concatenate(parts), return_inverse=True)
        n = np.bincount(at, np.concatenate([unpacked(x, np.uint32) for x in rows["n"]]), len(keys))
        logs = np.log10(judge_contexts(symbol_last(keys, settings.depth), n, settings.depth, top.value, settings)[1])[at]
        ends = np.cumsum([len(part) for part in parts])
        steps, lengths = zip(*[packed_logs(part) for part in np.split(logs, ends[:-1])])
        return pd.DataFrame({"block": rows["block"], "group": rows["group"], "steps": steps, "lengths": lengths})

    bounds = context.broadcast(group_bounds(keys, n, settings))
    return asked_contexts(blocks, bounds, settings.depth).groupBy("group").applyInPandas(
        run, "block long, group long, steps binary, lengths binary").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("group", "steps", "lengths"))).alias("answers"))


def looked_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of every wanted key; all of them are among the distinct keys.

    Keys that share a place in the table go to a further one, with other places.
    """
    found, left, factor = np.empty(len(wanted), values.dtype), slice(None), 0x9E3779B97F4A7C15
    while len(keys):
        bits = max(10, (2 * len(keys)).bit_length())
        place, at = keys * np.uint64(factor), wanted[left] * np.uint64(factor)
        place >>= np.uint64(64 - bits)
        at >>= np.uint64(64 - bits)
        place, at = place.view(np.int64), at.view(np.int64)
        owner = np.empty(1 << bits, np.int32)
        owner[place] = np.arange(len(keys), dtype=np.int32)
        alone = owner[place] == np.arange(len(keys), dtype=np.int32)
        taken = np.zeros(1 << bits, bool)
        taken[place[~alone]] = True
        shared = taken[place]
        table = np.full(1 << bits, np.nan, values.dtype)
        table[place[~shared]] = values[~shared]
        found[left] = table[at]
        left = np.flatnonzero(np.isnan(found))
        keys, values = keys[shared], values[shared]
        factor = factor * 0x5851F42D4C957F2D % 2**64
    return found


def score_texts(docs: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Scores of all documents by a model of those that are not held out.

    base_score adds the log10 frequency, one added to each count, of every word and of the
    end.  n_tokens counts them, n_known those that the model saw, train_tokens all that it
    learnt from.  Null and empty texts are the end alone; repeated rows are scored each.
    """
    blocks = stored(text_blocks(docs, settings.places).withColumn("block", F.monotonically_increasing_id()), "texts")
    counts = stored(corpus_counts(blocks), "counts")
    words = counts.where("is_word").select(F.col("key").alias("word"), "n")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    limit = max(1.0, total / settings.frequent)
    frequent = words.where(F.col("n") >= limit).toArrow().to_pandas()  # at most settings.frequent rows
    model = docs.sparkSession.sparkContext.broadcast((
        frequent["word"].to_numpy(np.int64), np.log10(frequent["n"].to_numpy() + 1.0)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, logs = pd.Index(model.value[0]), np.r_[model.value[1], 0.0]  # the last one is for rare words
        for batch in batches:
            for learnt, doc_ids, texts, answers in zip(batch["learnt"], batch["doc_ids"], batch["texts"], batch["answers"]):
                texts = restored(texts)
                codes = contexts(texts, settings.depth)
                ends = np.flatnonzero(codes & np.uint64(255) == END[0])
                codes = symbol_inside(codes, settings.depth)
                symbols = looked_up(codes, distinct(codes)[0], np.concatenate(
                    [unpacked_logs(x["steps"], x["lengths"]) for x in answers]))
                tokens = words_of(texts)
                n_tokens = np.array([len(x) for x in tokens])
                starts, tokens = np.cumsum(n_tokens) - n_tokens, np.concatenate(tokens)
                found = known.get_indexer(tokens)
                n_known = np.add.reduceat((found >= 0).astype(np.int64), starts)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in doc_ids], "Int64"), "held_out": not learnt,
                    "n_tokens": n_tokens, "n_known": n_known, "logs": np.add.reduceat(logs[found], starts),
                    "rare": np.split(tokens[found < 0], np.cumsum(n_tokens - n_known)[:-1]),
                    "score": np.add.reduceat(symbols, np.r_[0, ends[:-1] + 1], dtype=np.float64)})

    answers = context_logs(blocks, counts.where("not is_word").select("key", "n"), settings)
    scored = blocks.join(answers, "block").select("learnt", "doc_ids", "texts", "answers").mapInPandas(run, (
        "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, rare array<long>, score double"))
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rest = scored.select("row", F.explode("rare").alias("word")).join(
        words.where(F.col("n") < limit), "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    zero = F.lit(0)
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", zero)
         - F.col("n_tokens") * float(np.log10(total + different + 1))).alias("base_score"),
        "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
