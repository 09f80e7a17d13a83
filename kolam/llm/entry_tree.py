"""Exact nearest entries of a codebook by a geometric near-neighbour access tree.

Each node has a few split points, entries far from each other; every other entry is
filed under the nearest of them.  The node keeps, for each pair of split points, the
range of distances from the one to all that is filed under the other.  Once a
vector's distance to a split point is known, a group whose range lies wholly beyond
the best distance found so far is left out, split point and all.

Distances for leaving out are rounded away from doing so; which entry is nearest is
decided by squared distances in whole numbers, ties to the lower index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: More than the rounding of a square root and a sum can amount to, relative to them.
SLACK = 1e-12


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


@dataclass(frozen=True)
class Node:
    """Split points (indices of entries), ranges of distances to each group, and the groups' own nodes."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    groups: list[Node | None]


def plant(entries: np.ndarray, members: np.ndarray, degree: int = 4) -> Node | None:
    """The tree over the entries with the indices ``members``."""
    if not len(members):
        return None
    splits, away = [members[0]], squared(entries[members], entries[members[0]])
    while len(splits) < min(degree, len(members)):
        away[np.isin(members, splits)] = -1
        splits.append(members[away.argmax()])
        away = np.minimum(away, squared(entries[members], entries[splits[-1]]))
    rest = members[~np.isin(members, splits)]
    from_splits = squared(entries[splits][:, None], entries[members])
    home = from_splits[:, np.isin(members, rest)].argmin(axis=0)
    groups = [np.concatenate([[split], rest[home == i]]) for i, split in enumerate(splits)]
    distances = [np.sqrt(from_splits[:, np.isin(members, group)]) for group in groups]
    return Node(np.array(splits), np.column_stack([d.min(axis=1) for d in distances]), np.column_stack([d.max(axis=1) for d in distances]),
                [plant(entries, group[1:], degree) for group in groups])


class EntryTree:
    """Finds the nearest of ``entries`` for many vectors at once; ``compared`` counts the distances it computed."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries, self.root, self.compared = entries, plant(entries, np.arange(len(entries))), 0

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, squared distance) of each vector's nearest entry."""
        best, index = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int64)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node is None or not len(rows):
                continue
            open_ = np.ones((len(node.splits), len(rows)), bool)
            for i, split in enumerate(node.splits):
                asked = np.flatnonzero(open_[i])
                at = rows[asked]
                distance = squared(vectors[at], self.entries[split])
                self.compared += len(at)
                better = (distance < best[at]) | ((distance == best[at]) & (split < index[at]))
                best[at[better]], index[at[better]] = distance[better], split
                root, reach = np.sqrt(distance), np.sqrt(best[at])
                slack = SLACK * (root + reach + node.farthest[i].max())
                open_[:, asked] &= (root - reach - slack <= node.farthest[i][:, None]) & (root + reach + slack >= node.nearest[i][:, None])
            todo += [(group, rows[open_[i]]) for i, group in enumerate(node.groups)]
        return index, best
