"""Run-length grammars of sequences by recompression.

Recompression shortens a sequence in turns: equal neighbours become one block
symbol, then pairs of a "left" and a "right" symbol become one pair symbol.  As
every step treats equal stretches alike, apart from their edges, the common
extension of two positions can be read off by climbing while both agree and
descending where they part: a few comparisons a level, in exact symbols, without
hashes or suffix arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """A sequence, and how its symbols make up those of the next level."""

    symbols: np.ndarray
    #: Index of the symbol above each, and of the first one below each above.
    above: np.ndarray
    first: np.ndarray
    blocks: bool


def _named(keys: np.ndarray, start: int) -> np.ndarray:
    """Equal keys get equal numbers, from ``start`` on."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64) + start


class Grammar:
    """The grammar of a sequence of whole numbers from 0."""

    def __init__(self, sequence: np.ndarray):
        symbols = np.asarray(sequence, np.int64)
        self.levels: list[Level] = []
        self.size = len(symbols)
        rng, fresh = np.random.default_rng(5), int(symbols.max(initial=0)) + 1
        blocks = True
        while len(symbols) > 1:
            if blocks:
                starts = np.r_[True, symbols[1:] != symbols[:-1]]
            else:
                # Split the symbols at random, then turn the sides so that more pairs form.
                left = rng.integers(0, 2, fresh, dtype=np.int8)[symbols].astype(bool)
                pairs, other = left[:-1] & ~left[1:], ~left[:-1] & left[1:]
                starts = np.r_[True, ~(pairs if pairs.sum() >= other.sum() else other)]
            first = np.append(np.flatnonzero(starts), len(symbols))
            if len(first) <= len(symbols):
                self.levels.append(Level(np.append(symbols, -1), np.append(np.cumsum(starts) - 1, len(first) - 1),
                                         first, blocks))
                length = np.diff(first)
                new, joined = symbols[first[:-1]], length > 1
                # A block is named by symbol and length, a pair by its two symbols.
                second = length[joined] if blocks else symbols[first[:-1][joined] + 1]
                names = _named(new[joined] * (max(fresh, len(symbols)) + 1) + second, 0)
                new[joined] = names + fresh
                # Number the symbols in use anew, so that the numbers stay small.
                symbols = _named(new, 0)
                fresh = int(symbols.max()) + 1
            blocks = not blocks

    def _match(self, level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Step over equal symbols at ``a`` and ``b``, in place: in a block over
        as many as both still have.  Returns where they were equal and ended
        their upper symbols alike."""
        same = (level.symbols[a] == level.symbols[b]) & (level.symbols[b] >= 0)
        i, j = a[same], b[same]
        if level.blocks:
            left, right = level.first[level.above[i] + 1] - i, level.first[level.above[j] + 1] - j
            step = np.minimum(left, right)
            alike = same.copy()
            alike[same] = left == right
        else:
            step, alike = 1, same
        a[same], b[same] = i + step, j + step
        return alike

    def common_extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from ``i`` on equal those from ``j`` on; ``i < j``."""
        a, b = np.array(i, np.int64), np.array(j, np.int64)
        parted = np.full(len(a), len(self.levels))
        climbing = np.arange(len(a))
        for k, level in enumerate(self.levels):
            x, y = a[climbing], b[climbing]
            inside = (level.first[level.above[x]] != x) | (level.first[level.above[y]] != y)
            going = np.ones(len(climbing), bool)
            if inside.any():
                s, t = x[inside], y[inside]
                going[inside] = self._match(level, s, t)
                x[inside], y[inside] = s, t
            going &= level.symbols[y] >= 0
            a[climbing], b[climbing] = x, y
            parted[climbing[~going]] = k
            climbing = climbing[going]
            a[climbing], b[climbing] = level.above[a[climbing]], level.above[b[climbing]]
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            down = parted > k
            a[down], b[down] = level.first[a[down]], level.first[b[down]]
            rest = np.flatnonzero(parted >= k)
            while len(rest):
                s, t = a[rest], b[rest]
                same = (level.symbols[s] == level.symbols[t]) & (level.symbols[t] >= 0)
                self._match(level, s, t)
                a[rest], b[rest] = s, t
                rest = rest[same]
        return a - np.asarray(i)
