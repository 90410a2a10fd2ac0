"""Winnowing: pick a few hashes of a sequence so that equal stretches pick equal hashes.

Of every ``window`` consecutive hashes the smallest is picked, the rightmost of equal ones. The
choice depends on the window's content alone. So two sequences that share ``window`` consecutive
hashes share a pick, at the same place of the shared stretch.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of each run of ``length`` consecutive items; none if there are fewer."""
    count = len(items) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, power = np.zeros(count, np.uint64), 0, items.astype(np.uint64)
    span = 1
    # Runs of 1, 2, 4, ... items are hashed from halves; those that make up `length` are joined.
    while True:
        if length & span:
            total = total * _factor(span) + power[done : done + count]
            done += span
        if done == length:
            return scrambled(total)
        power = power[:-span] * _factor(span) + power[span:]
        span *= 2


def _factor(span: int) -> np.uint64:
    return np.uint64(pow(int(_ODD), span, 1 << 64))


def picks(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``hashes`` the position of its smallest hash, the rightmost of equals.

    Hashes are compared by their upper half. With fewer hashes than ``window``, all form one window.
    """
    n = len(hashes)
    if n == 0:
        return np.empty(0, np.int64)
    window = min(window, n)
    packed = (hashes & ~_LOW) | (_LOW - np.arange(n, dtype=np.uint64))
    width = 1
    while 2 * width <= window:
        packed = np.minimum(packed[:-width], packed[width:])
        width *= 2
    count = n - window + 1
    smallest = np.minimum(packed[:count], packed[window - width : window - width + count])
    return (_LOW - (smallest & _LOW)).astype(np.int64)
