"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Word hashes come from prefix sums of a polynomial over the bytes, so their cost
does not depend on how many words are distinct and no vocabulary is kept.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PIECE = 1 << 20

# Bytes that separate words: blank, tab to carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n + 1 powers of the base and of its inverse."""
    if len(_powers[0]) <= n:
        for k, step in enumerate((BASE, BACK)):
            steps = np.full(n + 1, step, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(data: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that ``gaps`` does not mark."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~gaps[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice of ``data``; equal bytes give equal hashes anywhere."""
    up, down = _power(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def pieces(data: bytes, gaps: np.ndarray) -> list[np.ndarray]:
    """Cut a text between words into pieces of about ``PIECE`` bytes.  A single
    word beyond that length stays whole."""
    whole, out = np.frombuffer(data, np.uint8), []
    while len(whole) > PIECE:
        cut = np.flatnonzero(gaps[whole[:PIECE]])
        if not len(cut):
            cut = PIECE + np.flatnonzero(gaps[whole[PIECE:]])
            if not len(cut):
                break
            cut = cut[:1]
        out.append(whole[:cut[-1] + 1])
        whole = whole[cut[-1] + 1:]
    return [*out, whole]
