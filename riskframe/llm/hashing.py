"""Array hashing of words inside tasks: every word of a text is hashed by whole-array operations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS = {"base": np.ones(1, dtype=np.uint64), "inverse": np.ones(1, dtype=np.uint64)}


def _powers(kind: str, count: int) -> np.ndarray:
    if len(_POWERS[kind]) < count:
        steps = np.full(2 * count, _BASE if kind == "base" else _INVERSE, dtype=np.uint64)
        steps[0] = 1
        _POWERS[kind] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[kind][:count]


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values whose bits all depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_limits(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets where each word of a text's bytes starts and ends; words end at ASCII white space."""
    edges = np.diff(np.concatenate(([True], _SPACE[codes], [True])).astype(np.int8))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def range_hashes(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any ranges of a text's bytes, given by their starts and ends, without reading them again."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[codes] * _powers("base", len(codes)), out=sums[1:])
    inverse = _powers("inverse", len(codes))
    return lambda starts, ends: scramble((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_places(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_hashes`` of a text, with the offsets in its UTF-8 bytes where each word starts and ends."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    edges = np.diff(np.concatenate(([True], _SPACE[data], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers("base", len(data)), out=sums[1:])
    hashes = scramble((sums[ends] - sums[starts]) * _powers("inverse", len(data))[starts] + (ends - starts).astype(np.uint64))
    return hashes, starts, ends


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, in order, after lower-casing A to Z; words end at ASCII white space."""
    return word_places(text)[0]


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``width`` words; a shorter text is one run; no words give none."""
    words = word_hashes(text)
    count = max(1, len(words) - width + 1) if len(words) else 0
    mixed = np.zeros(count, dtype=np.uint64)
    for offset in range(min(width, len(words))):
        mixed = scramble(mixed * np.uint64(3) + words[offset : offset + count])
    return np.unique(mixed)
