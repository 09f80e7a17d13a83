"""Removal of word passages that an earlier document already holds.

Suffixes that begin with the same words meet in one part, sized for a task's
memory; a prefix that too many share is made longer.  Each part grows its
suffix tree from the root: a branch is followed only while several documents
share it, and a node as deep as the passage length is a repeated passage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from kolam.llm.repeats import RepeatSearch, remove_repeats, smallest_of_groups
from kolam.llm.text_arrays import byte_table

SPACES = b" \t\n\x0b\x0c\r"


def deep_nodes(prefixes: list[np.ndarray], docs: np.ndarray) -> np.ndarray:
    """Which suffixes lie below a deepest node that a smaller id reaches too.

    ``prefixes`` name, level by level, the tree node each suffix passes through.
    """
    alive = np.arange(len(docs))
    for level in prefixes:
        node, owner = level[alive], docs[alive]
        shared = smallest_of_groups(node, owner) != -smallest_of_groups(node, -owner)
        alive = alive[shared]
    earlier = np.zeros(len(docs), bool)
    earlier[alive] = docs[alive] > smallest_of_groups(prefixes[-1][alive], docs[alive])
    return earlier


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Remove each word covered by a passage of ``length`` words that also starts
    in a document with a smaller id.

    Words are runs without ASCII white space, compared unchanged; passages are
    judged on the texts as given.  Adds ``n_letters`` (words), ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (remaining words joined by one
    space).  A null text has no words; a row without an id loses nothing and
    takes nothing from others; rows with the same id are never earlier than each
    other.  An empty table gives an empty result.
    """
    search = RepeatSearch(compare=deep_nodes, depths=(length * 3 // 5, length), gram=max(length // 2, 1), separator=byte_table(SPACES))
    return remove_repeats(docs, search, doc_id, text)
