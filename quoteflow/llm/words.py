"""Fast word hashing with numpy, shared by the operators that compare texts.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return, with A-Z lower-cased; everything is done on the
UTF-8 bytes, so other letters keep their case.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Room for the powers that one text needs; longer texts extend the tables.
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all of its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(raw: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """One 64-bit hash per run of bytes that `inside` marks, in order."""
    inside = np.concatenate(([False], inside, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers_for(len(raw))
    # Prefix sums of a polynomial give every run's hash with one subtraction.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[raw] * up, dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of the text, in order; empty for null or blank texts."""
    raw = np.frombuffer((text or "").encode("utf-8").lower(), np.uint8)
    return hash_runs(raw, ~_IS_SPACE[raw])


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `words` words; a shorter text is one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    out = np.full(len(hashes) - width + 1, np.uint64(width))
    for i in range(width):
        out = mix(out * _BASE + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(out)
