"""Suffix trees of word sequences, and how far any two places agree.

A tree is built with Ukkonen's algorithm, one word at a time.  A tour of it
meets the leaves, one for each suffix, in sorted order; the lowest node between
two leaves is their common ancestor, and its depth is the number of words that
the two suffixes share.  Minima over spans of the tour, doubled in length, answer
that for any pair in constant time.
"""

from __future__ import annotations

import numpy as np


def ukkonen(text: list[int], width: int) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """The tree of ``text``, which must end with a number that occurs nowhere else; all are below ``width``.

    ``child[node * width + word]`` is the node below; the edge above a node is
    ``text[start:stop]``.  ``suffix`` is where the suffix of a leaf begins, -1 for inner nodes.
    """
    size = len(text)
    child: dict[int, int] = {}
    start, stop, suffix, link = [0], [0], [-1], [0]
    node = edge = depth = waiting = 0
    for i, word in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not depth:
                edge = i
            key = node * width + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                begin = start[below]
                span = stop[below] - begin
                if depth >= span:
                    node, edge, depth = below, edge + span, depth - span
                    continue
                if text[begin + depth] == word:
                    if unlinked:
                        link[unlinked] = node
                    depth += 1
                    break
                middle = len(start)
                child[key] = middle
                start.append(begin)
                stop.append(begin + depth)
                suffix.append(-1)
                link.append(0)
                start[below] = begin + depth
                child[middle * width + text[begin + depth]] = below
                child[middle * width + word] = middle + 1
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            start.append(i)
            stop.append(size)
            suffix.append(i - waiting + 1)
            link.append(0)
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
                edge = i - waiting + 1
    return child, start, stop, suffix


class CommonPrefixes:
    """How many words the suffixes at any two places of a sequence have in common."""

    def __init__(self, words: np.ndarray):
        """``words`` are numbers from 1 on."""
        width = int(words.max(initial=0)) + 1
        child, start, stop, suffix = ukkonen([*words.tolist(), 0], width)
        keys = np.fromiter(child, np.int64, len(child))
        below = np.fromiter(child.values(), np.int64, len(child))[np.argsort(keys)]
        keys.sort()
        first = np.searchsorted(keys, np.arange(len(start) + 1) * width).tolist()
        below = below.tolist()

        order, shared, low = [], [], 0
        # Nodes still to visit, with their depth and that of the node above; the latter only where the tour climbed.
        tour = [(0, 0, -1)]
        while tour:
            node, depth, above = tour.pop()
            if above >= 0:
                low = above
            if suffix[node] >= 0:
                order.append(suffix[node])
                shared.append(low)
                continue
            a, b = first[node], first[node + 1]
            for at in range(b - 1, a, -1):
                x = below[at]
                tour.append((x, depth + stop[x] - start[x], depth))
            x = below[a]
            tour.append((x, depth + stop[x] - start[x], -1))

        #: Place of each suffix in sorted order.
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self._least = [np.array(shared, np.int32)]
        while 2 << len(self._least) - 1 <= len(order):
            last, span = self._least[-1], 1 << len(self._least) - 1
            self._least.append(np.minimum(last[:-span], last[span:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words shared from ``a`` and from ``b`` on, which must differ; the end is a place, too."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            rows = np.flatnonzero(level == k)
            least = self._least[k]
            out[rows] = np.minimum(least[low[rows]], least[high[rows] - (1 << int(k))])
        return out
