"""Document fingerprints by winnowing.

Every window of consecutive k-gram hashes gives up its smallest hash, the rightmost of equal
ones.  Two texts that share a passage of at least gram + window - 1 characters therefore share
a mark, and passages shorter than gram never count.  Marks keep their positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packline.llm.columns import id_and_text
from packline.llm.word_hashes import mix

BLOCK = 1 << 20
ROWS = 64
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Winnowing:
    """gram: characters hashed together; window: hashes of which one is kept."""

    gram: int = 12
    window: int = 25


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """The 32-bit hash of the gram characters from every position."""
    n = len(codes) - gram + 1
    total = np.zeros(n, np.uint64)
    for k in range(gram):
        total = total * _BASE + codes[k:k + n]
    return mix(total) >> np.uint64(32)


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of every window values in a row, from minima over doubled spans."""
    low, span = values, 1
    while 2 * span <= window:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    return np.minimum(low[:len(values) - window + 1], low[window - span:])


def winnow(text: str, settings: Winnowing = Winnowing()) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's marks, in text order.

    A text shorter than a gram is one gram, fewer hashes than a window are one window, and an
    empty text has no marks.  Long texts go through block by block, with the same result.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    gram = min(settings.gram, len(codes))
    window = min(settings.window, len(codes) - gram + 1)
    marks = []
    for start in range(0, len(codes) - gram - window + 2, BLOCK):
        hashes = gram_hashes(codes[start:start + BLOCK + window + gram - 2], gram)
        # The later of equal hashes is smaller, since it has fewer places after it.
        after = np.arange(len(hashes) - 1, -1, -1, dtype=np.uint64)
        low = window_minima(hashes << np.uint64(32) | after, window)
        low = low[np.r_[True, low[1:] != low[:-1]]]
        marks.append((start + len(hashes) - 1 - (low & np.uint64(2**32 - 1)).astype(np.int64), low >> np.uint64(32)))
    positions, first = np.unique(np.concatenate([m[0] for m in marks]), return_index=True)
    return positions, np.concatenate([m[1] for m in marks])[first].astype(np.uint32)


def mark_texts(rows: DataFrame, texts: list[str], settings: Winnowing = Winnowing()) -> DataFrame:
    """rows with each of the text columns replaced by its marks.

    Marks are a code (eight hex digits for each hash, in text order) and positions; a null text
    has none.  A few rows are worked on at a time, so that long texts do not add up in memory.
    """
    marks = "struct<code: string, positions: array<bigint>>"
    schema = ", ".join(f"`{f.name}` {marks if f.name in texts else f.dataType.simpleString()}" for f in rows.schema)

    def marked(column: pa.Array) -> pa.Array:
        found = [winnow(text or "", settings) for text in column.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([h.astype(">u4").tobytes().hex() for _, h in found], pa.string()),
             pa.array([p for p, _ in found], pa.list_(pa.int64()))], ["code", "positions"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays(
                    [marked(part[name]) if name in texts else part[name] for name in part.schema.names], part.schema.names)

    return rows.mapInArrow(run, schema)


def likeness(code: Column, other: Column) -> Column:
    """The share of two fingerprints' marks that both have, repeats counted; 1 for two empty ones."""
    @F.pandas_udf("double")
    def run(codes: pd.Series, others: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(codes, others):
            if a == b:
                out.append(1.0)
                continue
            (a, n), (b, m) = (np.unique(np.frombuffer(bytes.fromhex(x), np.uint32), return_counts=True) for x in (a, b))
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            both = np.minimum(n[i], m[j]).sum()
            out.append(both / (n.sum() + m.sum() - both))
        return pd.Series(out, dtype=float)

    return run(code, other)


def document_fingerprints(docs: DataFrame, settings: Winnowing = Winnowing()) -> DataFrame:
    """doc_id, n_chars, fingerprint and positions of every document's marks.

    Equal texts have equal fingerprints.  A null text counts as empty; rows that repeat a
    doc_id, or have none, are judged each; other columns are ignored.
    """
    rows = id_and_text(docs).select("doc_id", F.length("text").cast("long").alias("n_chars"), "text")
    return mark_texts(rows, ["text"], settings).select(
        "doc_id", "n_chars", F.col("text.code").alias("fingerprint"), F.col("text.positions").alias("positions"))
