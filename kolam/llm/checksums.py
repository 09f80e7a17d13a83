"""CRC-32 of any stretch of a byte string from two running values.

A CRC is linear over GF(2): the value of a stretch is that of everything up to
its end, less that of everything before it, shifted past the stretch's length.
One pass over the bytes therefore serves every stretch of them.
"""

from __future__ import annotations

from functools import cache

import numpy as np

POLYNOMIAL, ALL_ONES = np.uint32(0xEDB88320), np.uint32(0xFFFFFFFF)
#: Bytes that one row of the running pass covers.
ROW = 256


def _shifted(table: np.ndarray, crc: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
    """Running values moved on by the entry ``at`` of a table with 4 x 256 values an entry."""
    flat, at = table.reshape(-1), at * 1024
    return flat[at + (crc & 255)] ^ flat[at + (crc >> 8 & 255) + 256] ^ flat[at + (crc >> 16 & 255) + 512] ^ flat[at + (crc >> 24) + 768]


@cache
def next_byte() -> np.ndarray:
    """What the lowest byte of a running value becomes when one more byte is taken in."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ POLYNOMIAL, table >> 1)
    return table


@cache
def zero_runs() -> list[np.ndarray]:
    """For each base-256 digit of a length, the shifts past 0 to 256 times as many zero bytes."""
    same = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    step, out = next_byte()[same & 255] ^ same >> 8, []
    for _ in range(4):
        runs = [same]
        for _ in range(256):
            runs.append(_shifted(step, runs[-1]))
        step = runs[-1]
        out.append(np.stack(runs))
    return out


def after_zeros(crc: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Running values once ``zeros`` zero bytes have followed each."""
    for runs in zero_runs():
        crc, zeros = _shifted(runs, crc, zeros & 255), zeros >> 8
        if not zeros.any():
            break
    return crc


class RunningCrc:
    """The running values of a byte string, from which those of its stretches follow."""

    def __init__(self, data: np.ndarray) -> None:
        rows = -(-len(data) // ROW) or 1
        padded = np.zeros(rows * ROW, np.uint8)
        padded[:len(data)] = data
        columns, state = padded.reshape(rows, ROW).T.copy(), np.zeros(rows, np.uint32)
        self.in_row = np.empty((ROW + 1, rows), np.uint32)
        self.in_row[0] = 0
        for i, column in enumerate(columns):
            state = next_byte()[(state ^ column) & 255] ^ state >> 8
            self.in_row[i + 1] = state
        reach = 1
        while reach < rows:
            state = np.concatenate([state[:reach], state[reach:] ^ after_zeros(state[:-reach], np.full(rows - reach, ROW * reach))])
            reach *= 2
        self.before = np.concatenate([np.zeros(1, np.uint32), state[:-1]])

    def upto(self, ends: np.ndarray) -> np.ndarray:
        """The running value before each position."""
        row, place = np.divmod(ends, ROW)
        past = row == len(self.before)
        row, place = row - past, place + past * ROW
        return self.in_row[place, row] ^ _shifted(zero_runs()[0], self.before[row], place)

    @staticmethod
    def between(before: np.ndarray, upto: np.ndarray, length: np.ndarray) -> np.ndarray:
        """CRC-32 of the stretches of ``length`` bytes with these running values at their two ends."""
        return upto ^ after_zeros(before ^ ALL_ONES, length) ^ ALL_ONES
