"""Best-fit packing of tokenised documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths).  Pieces are placed longest first into the open sequence that
fits under every capacity and is left with the smallest weighted residual.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.llm.columns import id_and_text
from packline.session import materialize

END_OF_TEXT = 2
# A text is encoded in parts that begin at a single space between visible characters: no
# token of a byte-level vocabulary spans such a place, so each part encodes alike alone.
PART = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACE = re.compile(r"[^\S \n]")
KNOWN_PARTS = 300_000
ROWS = 256  # documents whose pieces are handed on together
# How a text is split before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Capacity:
    """What a sequence may hold, and the weight of each residual in choosing one.

    max_documents and max_attention default to limits that max_tokens already implies.
    """

    max_tokens: int = 1024
    max_documents: int | None = None
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.01)

    def vector(self) -> np.ndarray:
        n = self.max_tokens
        return np.array([n, self.max_documents or n, self.max_attention or n * n], dtype=np.int64)


class TextEncoder:
    """Token ids of a text as little-endian unsigned 32-bit bytes.

    Reads a byte-level vocabulary from a file of base64 tokens and their ids.  Parts that
    were encoded before are looked up.  The vocabulary's own mark for the end of a text gets
    the id after the last one, also where it is typed in a text.
    """

    MARK = "<|endoftext|>"

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}  # by the part without its space
        self.mark = array("I", [max(ranks.values()) + 1]).tobytes()

    def _ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def _parts(self, text: str) -> list[str]:
        plain = not ("  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " "
                     or OTHER_SPACE.search(text))
        return text.split(" ") if plain else PART.split(text)

    def encode(self, text: str) -> bytes:
        return self.mark.join(map(self._encode, text.split(self.MARK)))

    def _encode(self, text: str) -> bytes:
        known, (first, *parts) = self.known, self._parts(text)
        if len(known) > KNOWN_PARTS:
            known.clear()
        found = [known.get(part) for part in parts]
        if None in found:
            for k, ids in enumerate(found):
                if ids is None:
                    found[k] = known[parts[k]] = self._ids(" " + parts[k])
        return self._ids(first) + b"".join(found)


def cut_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024,
                  keep_ids: bool = False) -> DataFrame:
    """Tokenise every document, end it with the end-of-text id and cut what is too long.

    Only documents of more than max_tokens ids are cut, into full pieces but for the first.
    Returns doc_id, piece, start, length and ids_crc32 per piece, and with keep_ids the
    ids themselves.  A null or empty text is the end-of-text id alone; repeated rows are
    documents of their own.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer_path)
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = []
                for doc_id, text in batch[["doc_id", "text"]].iloc[start:start + ROWS].itertuples(index=False):
                    ids = encoder.encode(text) + end
                    n = len(ids) // 4
                    first = n % max_tokens or min(n, max_tokens)
                    edges = [0, *range(first, n + 1, max_tokens)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        part = ids[4 * a:4 * b]
                        rows.append((doc_id, k, a, b - a, zlib.crc32(part),
                                     *([np.frombuffer(part, "<u4").astype("int32")] if keep_ids else [])))
                frame = pd.DataFrame(rows, columns=names)
                frame["doc_id"] = frame["doc_id"].astype("Int64")
                yield frame

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return id_and_text(docs).mapInPandas(cut, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity()) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, placed longest first.

    A piece goes to the sequence with room under every capacity whose weighted residual
    norm after placing it is smallest, or to a new one.
    """
    full = capacity.vector()
    weights = np.array(capacity.weights) / full
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used, shortest = 0, int(lengths.min()) if len(lengths) else 0
    # Free capacity and number of the open sequences, which are the first n rows.
    room, names, n = np.empty((64, 3), np.int64), np.empty(64, np.int64), 0
    for i in order:
        size = int(lengths[i])
        need = np.array([size, 1, size * size])
        left = room[:n] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            k = fits[np.argmin(np.square(left[fits] * weights).sum(axis=1))]
        else:
            if n == len(room):
                room, names = np.vstack([room, np.empty_like(room)]), np.append(names, np.empty_like(names))
            k, n = n, n + 1
            room[k], names[k], used = full, used, used + 1
        sequence[i], offset[i] = names[k], full[0] - room[k, 0]
        room[k] -= need
        if room[k, 0] < shortest or room[k, 1] < 1:  # closed: the last open one takes its place
            n -= 1
            room[k], names[k] = room[n], names[n]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_size: int = 16_384) -> DataFrame:
    """Add sequence_id and offset to pieces (with doc_id, piece and length).

    Pieces are dealt at random to groups of about group_size, and each group is packed on
    its own; a group leaves at most a few sequences less than full.  Only lengths are
    dealt; all other columns, token ids among them, are joined afterwards.
    """
    pieces = materialize(pieces.withColumn("_piece", F.monotonically_increasing_id()))
    groups = max(1, round(pieces.count() / group_size))
    dealt = pieces.select("_piece", "length", F.pmod(F.xxhash64("_piece"), F.lit(groups)).cast("long").alias("_group"))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        number = int(group["_group"].iloc[0])
        return pd.DataFrame({"_piece": group["_piece"], "sequence_id": (number << 32) + sequence, "offset": offset})

    places = dealt.groupBy("_group").applyInPandas(place, "_piece long, sequence_id long, offset long")
    return pieces.join(places, "_piece").drop("_piece")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
