"""A prefix tree of sorted integer sets that answers Jaccard searches."""

from __future__ import annotations

import numpy as np

from retail_ledger.llm.words import mix

#: Consecutive set elements that a node holds below the root; each further level holds twice as many.
NODE = 16


class PrefixTree:
    """Sets stored along the paths of a tree, each node holding the next few elements.

    All sets are sorted in one global order, so sets that begin alike share nodes.  A
    search walks the tree level by level.  The overlap with a node's elements is counted
    once for all sets below it, and a subtree is left as soon as the elements that remain
    on either side can't bring the overlap to the required share.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(self.sizes) - self.sizes
        self.levels: list[tuple[np.ndarray, ...]] = []
        rows, node = np.arange(len(sets)), np.zeros(len(sets), np.int64)
        depth, width = 0, NODE
        while len(rows):
            at = starts[rows, None] + depth + np.arange(width)
            inside = depth + np.arange(width) < self.sizes[rows, None]
            held = np.where(inside, codes[np.minimum(at, len(codes) - 1)], len(self.elements))
            path = mix(mix(held.astype(np.uint64) + np.arange(width, dtype=np.uint64) * np.uint64(1 << 40)).sum(axis=1) + node.astype(np.uint64))
            keys, first, below = np.unique(path, return_index=True, return_inverse=True)
            size = self.sizes[rows]
            shortest, longest = np.full(len(keys), np.iinfo(np.int64).max), np.zeros(len(keys), np.int64)
            np.minimum.at(shortest, below, size)
            np.maximum.at(longest, below, size)
            last = np.where(inside[first], held[first], -1).max(axis=1)
            depth += width
            ended = size <= depth
            self.levels.append((depth, node[first], held[first], last, shortest, longest, rows[ended], below[ended]))
            rows, node, width = rows[~ended], below[~ended], 2 * width

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the sets with ``100 * intersection >= percent * union``."""
        at = np.minimum(np.searchsorted(self.elements, query), len(self.elements) - 1)
        at = at[self.elements[at] == query]
        member = np.zeros(len(self.elements) + 1, np.int64)
        member[at] = 1
        seen = np.searchsorted(query, self.elements, side="right")  # query elements up to each element
        found, overlap, alive = [], np.zeros(1, np.int64), np.ones(1, bool)
        for depth, parent, held, last, shortest, longest, rows, node in self.levels:
            live = np.flatnonzero(alive[parent])
            if not len(live):
                break
            total = np.zeros(len(parent), np.int64)
            total[live] = overlap[parent[live]] + member[held[live]].sum(axis=1)
            most = total[live] + np.minimum(len(query) - seen[last[live]], np.maximum(longest[live] - depth, 0))
            alive = np.zeros(len(parent), bool)
            alive[live] = (100 + percent) * most >= percent * (len(query) + shortest[live])
            hit = alive[node] & ((100 + percent) * total[node] >= percent * (len(query) + self.sizes[rows]))
            found.append(rows[hit])
            overlap = total
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it is linked with through similar sets, itself included."""
    tree, root = PrefixTree(sets), np.arange(len(sets))
    for i, query in enumerate(sets):
        tied = np.unique(root[tree.search(query, percent)])
        tied = tied[tied != root[i]]
        if len(tied):
            group = np.append(tied, root[i])
            root[np.isin(root, group)] = group.min()
    return root
