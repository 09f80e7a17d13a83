"""Removal of byte strings that an earlier document already holds.

The strings met in one part go into a family of suffix arrays whose sizes
double: each new batch, in order of document ids, is sorted into an array of
its own, matched against every array before it, and merged with those of its
size.  An array is ordered by a hash of each suffix's first bytes, as only
matches of at least that length count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from kolam.llm.repeats import RepeatSearch, groups, remove_repeats


class SuffixArrays:
    """Suffixes seen so far, each with the smallest id that has it."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Which suffixes of a new batch a smaller id has, in it or before it."""
        order = np.argsort(suffixes)
        starts, sizes = groups(suffixes[order])
        keys, first = suffixes[order][starts], np.minimum.reduceat(docs[order], starts)
        new = np.ones(len(keys), bool)
        for level, owners in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            same = level[at] == keys
            first = np.where(same, np.minimum(first, owners[at]), first)
            new &= ~same
        earlier = np.empty(len(suffixes), bool)
        earlier[order] = docs[order] > np.repeat(first, sizes)
        if new.any():
            self.levels.append((keys[new], first[new]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, b), (c, d) = self.levels.pop(), self.levels.pop()
            keys, owners = np.concatenate([c, a]), np.concatenate([d, b])
            order = np.argsort(keys, kind="stable")
            self.levels.append((keys[order], owners[order]))
        return earlier


def in_batches(hashes: list[np.ndarray], docs: np.ndarray, most: int = 1 << 20) -> np.ndarray:
    """Feed one part's suffixes to the arrays in order of document ids."""
    arrays, earlier = SuffixArrays(), np.zeros(len(docs), bool)
    order = np.argsort(docs, kind="stable") if len(docs) > most else np.arange(len(docs))
    for at in range(0, len(order), most):
        batch = order[at:at + most]
        earlier[batch] = arrays.add(hashes[-1][batch], docs[batch])
    return earlier


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50, keep_words: bool = False) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts in a
    document with a smaller id.

    Strings are judged on the texts as given and never cross documents.  Adds
    ``n_letters`` (bytes), ``n_removed``, ``n_spans`` (removed runs) and ``kept``
    (remaining bytes).  ``keep_words`` spares words of which some byte stays, so
    that ``kept`` is text without cut or joined words.  A null text counts as empty;
    a row without an id loses nothing and takes nothing from others; rows with
    the same id are never earlier than each other.  An empty table gives an
    empty result.
    """
    search = RepeatSearch(compare=in_batches, depths=(length,), gram=max(length * 2 // 5, 8))
    return remove_repeats(docs, search, doc_id, text, keep_words)
