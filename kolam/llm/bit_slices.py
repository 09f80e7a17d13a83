"""Numbers of many rows kept by bit: one bitmap for each binary digit of each column.

Adding columns, weighing them and finding the largest sums are then a few bitwise
operations on whole bitmaps, 64 rows to a machine word.
"""

from __future__ import annotations

import numpy as np


def bitmap(marks: np.ndarray) -> np.ndarray:
    """Truth values along the last axis as 64-bit words, the first in the lowest bit; the last word is filled up with zeros."""
    packed = np.packbits(marks, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def marked(words: np.ndarray) -> np.ndarray:
    """The positions of a bitmap's ones."""
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))


def add_up(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The sum for every row, by digit, lowest first; ``columns[p]`` has stacks of bitmaps whose ones count 2**p each.

    Three bitmaps of one digit become one of that digit and one of the next, many triples at a time.
    """
    digits, at = [], 0
    while at < len(columns):
        pile, carried = np.concatenate(columns[at]), []
        while len(pile) > 1:
            n = max(len(pile) // 3, 1)
            a, b, rest = pile[:n], pile[n:2 * n], pile[2 * n:]
            half = a ^ b
            carried.append(a & b)
            if len(rest):
                carried[-1] |= half & rest[:n]
                half ^= rest[:n]
            pile = np.concatenate([half, rest[n:]]) if len(rest) > n else half
        digits.append(pile[0])
        at += 1
        if carried:
            columns[at:at + 1] = [[*(columns[at] if at < len(columns) else []), *carried]]
    return digits


def kth_largest(digits: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The ``k``-th largest number among ``rows``, of which there are at least so many."""
    value = 0
    for place in range(len(digits) - 1, -1, -1):
        ones = rows & digits[place]
        count = int(np.bitwise_count(ones).sum())
        if count >= k:
            rows, value = ones, value | 1 << place
        else:
            rows, k = rows & ~digits[place], k - count
    return value


def at_least(digits: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """Those of ``rows`` whose number is ``value`` or more."""
    if value <= 0 or value >> len(digits):
        return rows if value <= 0 else np.zeros_like(rows)
    above = np.zeros_like(rows)
    for place in range(len(digits) - 1, -1, -1):
        if value >> place & 1:
            rows = rows & digits[place]
        else:
            above |= rows & digits[place]
            rows = rows & ~digits[place]
    return above | rows
