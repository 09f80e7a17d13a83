"""Whole text columns as flat numpy arrays.

An Arrow text column is one run of UTF-8 bytes plus row offsets, so hashing
and word splitting can work on millions of characters per numpy call instead
of one Python object per word.  ASCII separators never occur inside a
multi-byte character, so byte positions are safe word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U64 = np.uint64
_C1, _C2, _C3 = _U64(0x9E3779B97F4A7C15), _U64(0xC2B2AE3D27D4EB4F), _U64(0x165667B19E3779F9)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text or binary column; a null row is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def row_slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer row stands alone, whole."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def in_pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or a single longer row."""
    for batch in batches:
        for first, last in row_slices(text_buffer(batch.column(text))[1], most):
            yield batch.slice(first, last - first)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> _U64(31))
    h = h * _C2
    h ^= h >> _U64(29)
    h *= _C3
    h ^= h >> _U64(32)
    return h


def lanes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer, wherever eight follow."""
    out = np.empty(max(len(data) - 7, 0), np.uint64)
    for shift in range(min(8, len(out))):
        target = out[shift::8]
        target[:] = data[shift:shift + 8 * len(target)].view(np.uint64)
    return out


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * _C1
    out ^= out >> _U64(32)
    out += right
    out *= _C2
    out ^= out >> _U64(29)
    return out


def run_hashes(base: np.ndarray, covers: int, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` neighbouring items from each position where they fit.

    ``base[i]`` stands for the ``covers`` items from ``i`` on; longer runs are
    hashed by joining two shorter ones, so the cost grows with log(length).
    """
    count = max(len(base) + covers - 1 - length + 1, 0)
    done = covers
    while done * 2 <= length:
        base = _join(base[:len(base) - done], base[done:]) if len(base) > done else base[:0]
        done *= 2
    if done < length:
        rest = length - done
        base = _join(base[:len(base) - rest], base[rest:]) if len(base) > rest else base[:0]
    return base[:count]


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` neighbours, by doubling."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the smallest of at least one run of ``width`` neighbours.

    Every run holds such a position, and which one depends on the run's content
    alone, so equal runs anywhere keep the same relative positions.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    low = sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, low, edge]), width, np.maximum) == hashes)


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry yes/no table of byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; every other byte stays."""
    return data + ((data >= 65) & (data <= 90)).view(np.uint8) * np.uint8(32)


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, row offsets) of the words between separator bytes; words never cross rows."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separator[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes: eight at a time, each word as often as its length asks."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    lane = lanes(padded)
    length = ends - starts
    out = length.astype(np.uint64) * _C3
    left, at, todo = length, starts, None
    while True:
        used = np.minimum(left, 8).astype(np.uint64) * _U64(8)
        value = lane[at] & (~_U64(0) >> (_U64(64) - used))
        if todo is None:
            out = _join(out, value)
        else:
            out[todo] = _join(out[todo], value)
        more = np.flatnonzero(left > 8)
        if not len(more):
            return mix(out)
        todo = more if todo is None else todo[more]
        left, at = left[more] - 8, at[more] + 8


def gather_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of many ranges of ``data`` put one after another."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    index = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return data[index], offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column of the ranges between ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack(**columns: np.ndarray | pa.Array) -> bytes:
    """Columns of equal length as one compressed block."""
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(blocks: list[bytes]) -> pa.Table:
    """The rows of blocks made by ``pack``, together."""
    return pa.concat_tables([pa.ipc.open_stream(b).read_all() for b in blocks])


def _separator_after(data: np.ndarray, at: int, end: int, separator: np.ndarray) -> int:
    """The first separator at or after ``at``, or ``end``."""
    while at < end:
        found = separator[data[at:min(at + 4096, end)]]
        if found.any():
            return at + int(found.argmax())
        at += 4096
    return end


@dataclass(frozen=True)
class Piece:
    """Some rows, or a part of a long one: bytes with row offsets, and words as ``word_spans`` gives them.

    ``seen_words`` words and ``seen_bytes`` bytes at the beginning belonged to the piece before.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    seen_words: int
    seen_bytes: int


def word_pieces(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, overlap: int, most: int = SLICE_BYTES) -> Iterator[Piece]:
    """The words of many rows, about ``most`` bytes at a time.

    A longer row comes in several pieces, cut between words; each begins with the
    last ``overlap`` words of the one before, or some bytes if it had none, so that runs
    of words and of bytes can be followed.
    """
    for first, last in row_slices(offsets, most):
        begin, cut, end, seen = int(offsets[first]), int(offsets[first]), int(offsets[last]), 0
        while cut < end:
            done, cut = cut - begin, _separator_after(data, cut + most, end, separator)
            part, cuts = data[begin:cut], np.clip(offsets[first:last + 1], begin, cut) - begin
            starts, ends, rows = word_spans(part, cuts, separator)
            yield Piece(first, last, part, cuts, starts, ends, rows, seen, done)
            seen = min(overlap, len(starts))
            begin = begin + int(starts[-seen]) if seen else max(begin, cut - 8)
