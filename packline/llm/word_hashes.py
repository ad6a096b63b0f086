"""Words of a text as 64-bit hashes, computed for whole texts at once."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20_240_614)
_OF_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(_BLOCK, _BASE, np.uint64)])
_UNDONE = np.cumprod(np.r_[np.uint64(1), np.full(_BLOCK, _UNDO, np.uint64)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; equal inputs stay equal."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def plain_words(text: str) -> bytes:
    """The words of a text, A-Z in lower case, joined by single spaces, in UTF-8."""
    return b" ".join(text.encode("utf-8", "surrogatepass").lower().split())


def hash_words(plain: bytes) -> np.ndarray:
    """A hash for every word of what plain_words returns."""
    out, start = [], 0
    while start < len(plain):
        end = len(plain) if len(plain) - start <= _BLOCK else plain.rfind(b" ", start, start + _BLOCK)
        if end < 0:  # a word longer than a block: its blocks are hashed, then joined
            end = plain.find(b" ", start)
            end = len(plain) if end < 0 else end
            parts = [_hash_block(plain[k:min(k + _BLOCK, end)])[0] for k in range(start, end, _BLOCK)]
            out.append(np.array([hash(tuple(map(int, parts))) & (2**64 - 1)], np.uint64))
        else:
            out.append(_hash_block(plain[start:end]))
        start = end + 1
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _hash_block(plain: bytes) -> np.ndarray:
    symbols = np.frombuffer(plain, np.uint8)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(_OF_BYTE[symbols] * _POWERS[:len(symbols)], out=sums[1:])
    edges = np.concatenate([[-1], np.flatnonzero(symbols == 32), [len(symbols)]])
    starts, ends = edges[:-1] + 1, edges[1:]
    return mix((sums[ends] - sums[starts]) * _UNDONE[starts])


def fingerprints(text: bytes, width: int | np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """A hash of the width bytes from every position (or from those in at) of up to a block."""
    symbols = np.frombuffer(text, np.uint8)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(_OF_BYTE[symbols] * _POWERS[:len(symbols)], out=sums[1:])
    if at is None:
        n = len(symbols) - width + 1
        return mix((sums[width:] - sums[:n]) * _UNDONE[:n])
    return mix((sums[at + width] - sums[at]) * _UNDONE[at])


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of size words; fewer words make one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return np.unique(mix(total))
