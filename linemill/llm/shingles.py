"""Hashes of word shingles, for many texts at once in numpy."""

from __future__ import annotations

import numpy as np

#: Words per shingle.
WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2^64."""
    if len(_powers[base]) < count:
        steps = np.full(count, base)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: ``hashes, counts, starts``.

    Text ``i`` owns the entries from ``starts[i]`` to ``starts[i + 1]``, sorted
    by hash.  Words are what white space separates, lower-cased.  A text of one
    to four words is one shingle; one without words has none.
    """
    parts = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    blank = _BLANK[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    begins, ends = edges[::2], edges[1::2]
    first = np.searchsorted(begins, np.concatenate([[0], text_ends]))  # words before each text
    with np.errstate(over="ignore"):
        total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)))
        total = np.concatenate([np.zeros(1, np.uint64), total])
        words = mix((total[ends] - total[begins]) * powers(_INVERSE, len(data))[begins])
        words = np.concatenate([words, np.zeros(WORDS - 1, np.uint64)])
        count = len(begins)
        hashes = np.zeros(count, np.uint64)
        owner_end = np.repeat(first[1:], np.diff(first))
        for k in range(WORDS):
            # Words past the end of a short text count as none.
            inside = np.arange(count) + k < owner_end
            hashes = hashes * _BASE + np.where(inside, words[k:count + k], np.uint64(0))
        hashes = mix(hashes)
    sizes = np.diff(first)
    shingles = np.where(sizes > 0, np.maximum(sizes - WORDS + 1, 1), 0)
    kept = np.arange(count) - np.repeat(first[:-1], sizes) < np.repeat(shingles, sizes)
    hashes = hashes[kept]
    starts = np.concatenate([[0], np.cumsum(shingles)])
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[starts[:-1][shingles > 0]] = True
    places = np.flatnonzero(new)
    return hashes[places], np.diff(places, append=len(hashes)), np.searchsorted(places, starts)
