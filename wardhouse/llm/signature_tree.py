"""Search for similar sets with a signature tree.

A leaf holds a few sets. Every node knows a bitmap into which the elements below it are
hashed, combined by OR, and the range of their sizes. Two nodes are compared only if some
pair of sets below them could overlap enough for their bitmaps and sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

FAN_OUT = 8
BITMAP_BYTES = 64_000_000  # of all bitmaps of a tree's sets together, at most


class _Groups:
    """Union-find over the sets' numbers."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def find(self, k: int) -> int:
        up = self.up
        while up[k] != k:
            up[k] = up[up[k]]
            k = up[k]
        return k

    def union(self, a: int, b: int) -> None:
        self.up[self.find(b)] = self.find(a)


class SignatureTree:
    """Links sets whose Jaccard similarity is at least `percent` / 100."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        # By their least element: similar sets mostly have the same one, and so lie close together.
        self.order = sorted(range(len(sets)), key=lambda k: (sets[k][0], len(sets[k])))
        self.sets = [sets[k] for k in self.order]
        self.sizes = np.fromiter(map(len, self.sets), np.int64, len(self.sets))
        self.percent = percent
        # All elements in a row, as numbers from 0, and where each set begins.
        self.elements = np.unique(np.concatenate(self.sets), return_inverse=True)[1]
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))
        self.marks = np.zeros(int(self.elements.max()) + 1, np.uint8)  # one bit for each set of the marked leaf
        self.marked = -1
        self.levels: list[tuple[np.ndarray, ...]] = []
        if len(sets) > FAN_OUT:
            self._build()

    def _build(self) -> None:
        sizes = self.sizes
        bits = 512
        while bits < 8 * sizes.max() and 2 * bits * len(self.sets) <= 8 * BITMAP_BYTES:
            bits *= 2
        maps = np.zeros((len(self.sets), bits // 64), np.uint64)
        for k, s in enumerate(self.sets):
            row = np.zeros(bits, bool)
            row[(s % np.uint64(bits)).astype(np.int64)] = True
            maps[k] = np.packbits(row).view(np.uint64)
        # spare: elements that share their bit with another one of the same set
        level = (maps, sizes, sizes, sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64))
        while True:
            starts = np.arange(0, len(level[0]), FAN_OUT)
            level = (np.bitwise_or.reduceat(level[0], starts), np.minimum.reduceat(level[1], starts),
                     np.maximum.reduceat(level[2], starts), np.maximum.reduceat(level[3], starts))
            self.levels.append(level)
            if len(starts) == 1:
                break

    def _possible(self, depth: int, a: int, b: int) -> bool:
        maps, low, high, spare = self.levels[depth]
        p = self.percent
        if 100 * high[a] < p * low[b] or 100 * high[b] < p * low[a]:
            return False
        most = int(np.bitwise_count(maps[a] & maps[b]).sum(dtype=np.int64)) + min(spare[a], spare[b])
        return (100 + p) * min(most, high[a], high[b]) >= p * (low[a] + low[b])

    def _leaf(self, leaf: int) -> range:
        return range(leaf * FAN_OUT, min((leaf + 1) * FAN_OUT, len(self.sets)))

    def similar(self, a: int, b: int) -> list[tuple[int, int]]:
        """Pairs of similar sets, one of leaf `a` and one of leaf `b`."""
        x, y = self._leaf(a), self._leaf(b)
        if self.marked != a:
            if self.marked >= 0:
                old = self._leaf(self.marked)
                self.marks[self.elements[self.starts[old.start]:self.starts[old.stop]]] = 0
            for k in x:
                self.marks[self.elements[self.starts[k]:self.starts[k + 1]]] |= np.uint8(1 << k - x.start)
            self.marked = a
        begin = self.starts[y.start]
        marks = self.marks[self.elements[begin:self.starts[y.stop]]]
        hits = np.unpackbits(marks[:, None], axis=1, count=len(x), bitorder="little")
        both = np.add.reduceat(hits, self.starts[y.start:y.stop] - begin, axis=0, dtype=np.int64).T
        sizes = self.sizes[x.start:x.stop, None] + self.sizes[None, y.start:y.stop]
        return [(x.start + i, y.start + j) for i, j in np.argwhere((100 + self.percent) * both >= self.percent * sizes).tolist()]

    def links(self, known: Sequence = ()) -> list[tuple[int, int]]:
        """Links that connect all sets that any chain of similar pairs connects; pairs that are
        connected already are not compared. `known`: a label for each set, equal for sets
        that are known to be connected."""
        groups, found = _Groups(len(self.sets)), []
        first: dict = {}
        for k, at in enumerate(self.order if len(known) else ()):
            groups.union(first.setdefault(known[at], k), k)
        single: set[tuple[int, int]] = set()  # nodes whose sets are all connected

        def connected(depth: int, node: int) -> bool:
            if (depth, node) in single:
                return True
            if depth == 0:
                sets = range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.sets)))
                one = len({groups.find(k) for k in sets}) == 1
            else:
                below = range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[depth - 1][0])))
                one = all(connected(depth - 1, k) for k in below) and len(
                    {groups.find(k * FAN_OUT ** depth) for k in below}) == 1
            if one:
                single.add((depth, node))
            return one

        def compare(a: int, b: int) -> None:
            for i, j in self.similar(a, b):
                if groups.find(i) != groups.find(j):
                    groups.union(i, j)
                    found.append((self.order[i], self.order[j]))

        if not self.levels:
            compare(0, 0)
            return found
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            depth, a, b = stack.pop()
            if connected(depth, a) and (a == b or connected(depth, b) and groups.find(
                    a * FAN_OUT ** (depth + 1)) == groups.find(b * FAN_OUT ** (depth + 1))):
                continue
            if a != b and not self._possible(depth, a, b):
                continue
            if depth == 0:
                compare(a, b)
                continue
            n = len(self.levels[depth - 1][0])
            pairs = [(depth - 1, i, j) for i in range(a * FAN_OUT, min((a + 1) * FAN_OUT, n))
                     for j in range(max(i, b * FAN_OUT), min((b + 1) * FAN_OUT, n))]
            # Near pairs first: they connect most, which saves comparisons of the others.
            stack.extend(sorted(pairs, key=lambda x: x[1] - x[2]))
        return found
