"""Rolling hashes over numpy arrays: the hash of any span in constant time.

A sequence gets prefix sums of ``value * BASE**position`` modulo 2**64; the
difference of two of them, shifted back to position zero, hashes the span
between them. Equal spans have equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: A random odd 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i from 0 to n; kept for later calls in this process."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, 1 << 16)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def prefixes(values: np.ndarray) -> np.ndarray:
    """Prefix sums of a uint64 sequence, one longer than the sequence."""
    up, _ = _power_table(len(values))
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of the sequence behind ``sums``."""
    _, down = _power_table(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all spans of ``length`` values, by start."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, np.uint64)
    _, down = _power_table(len(sums))
    return mix((sums[length:] - sums[:n]) * down[:n])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits, so that low and high ones are equally good."""
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def repeated(hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether it occurs at least twice."""
    order = np.argsort(hashes)
    in_order = hashes[order]
    same = in_order[1:] == in_order[:-1]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``length`` that begins at one of ``starts``."""
    steps = np.zeros(n + 1, np.int32)
    steps[starts] += 1
    np.subtract.at(steps, np.minimum(starts + length, n), 1)
    return np.cumsum(steps[:n]) > 0
