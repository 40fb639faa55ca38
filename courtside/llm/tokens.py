"""Vectorized word hashing: all words of a batch of texts at once, without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK_BYTES = 1 << 21
_tables: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_tables.get("up", ())) < n:
        size = max(n, _CHUNK_BYTES + 4096)
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _tables[key] = np.cumprod(steps, dtype=np.uint64)
    return _tables["up"][:n], _tables["down"][:n]


def byte_values(lower: bool = False) -> np.ndarray:
    """A random 64-bit value for every byte; A to Z share those of a to z if ``lower``."""
    values = np.random.default_rng(20260109).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of their bits can pick a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (h >> np.uint64(32))


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts as joined UTF-8 bytes of about two megabytes: the first text's index, bytes, text starts.

    ``starts`` has one more entry than there are texts; a space stands after every text.
    """
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        parts.append((text or "").encode("utf-8", "replace"))
        size += len(parts[-1]) + 1
        if size >= _CHUNK_BYTES or i + 1 == len(texts):
            starts = np.zeros(len(parts) + 1, dtype=np.int64)
            np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
            yield first, np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8), starts
            first, parts, size = i + 1, [], 0


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_VALUES = byte_values(lower=True)


class Words(NamedTuple):
    """A chunk's words in order: hashes of the whole words and of their first bytes, byte
    lengths, and where each text's words begin."""

    hashes: np.ndarray
    stems: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def word_hashes(data: np.ndarray, starts: np.ndarray, stem_bytes: int = 6) -> Words:
    """Hash the words of a chunk, A to Z read as a to z."""
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space.astype(np.int8), prepend=1))
    begin, end = edge[::2], edge[1::2]
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=total[1:])
    span = lambda to: mixed((total[to] - total[begin]) * down[begin])
    return Words(span(end), span(np.minimum(end, begin + stem_bytes)), end - begin, np.searchsorted(begin, starts))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; empty segments give zero."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=np.float64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0, dtype=np.float64)
    return out
