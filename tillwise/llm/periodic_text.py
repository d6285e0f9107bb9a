"""Texts that loop: stretches of words that repeat with a fixed period.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal), at least four periods and six words long, that no neighbouring word
extends.  Every run of period p contains four grid points p apart with equal
words, so only such points of the grids of all periods are looked at.  How far
the run around a point reaches is read off two run-length grammars, one of the
words and one of the words backwards (see :mod:`tillwise.llm.grammar`).

Words are separated by ASCII white space.  Null and blank texts have no words
and no runs; repeated rows are treated one by one; a text is always read whole.
Memory grows in proportion to the longest text, at about a hundred bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.grammar import Grammar
from tillwise.llm.hashing import slices

MIN_PERIODS, MIN_WORDS = 4, 6
RUN = "struct<start: bigint, length: bigint, period: bigint>"
_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _grid_points(words: np.ndarray, period: int) -> np.ndarray:
    """Multiples of ``period`` where four words, ``period`` apart, are equal."""
    grid = words[::period]
    same = grid[1:] == grid[:-1]
    return np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * period


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of each run, as rows in that order.

    ``longest`` bounds the length of a run.
    """
    found = np.zeros((0, 3), np.int64)
    # The period and the end of a known run around each word.
    period_at, end_at = np.ones(len(words), np.int64), np.zeros(len(words), np.int64)
    forward = backward = None
    low = 1
    while low <= longest // MIN_PERIODS:
        # Periods up to twice the last: longer multiples of known ones are skipped.
        high = min(2 * low, longest // MIN_PERIODS + 1)
        points = [_grid_points(words, p) for p in range(low, high)]
        at = np.concatenate(points)
        period = np.repeat(np.arange(low, high), [len(p) for p in points])
        if low == 1:
            first = np.diff(at, prepend=-2) > 1
            at, period = at[first], period[first]
        known = (period % period_at[at] == 0) & (at + 3 * period < end_at[at])
        at, period = at[~known], period[~known]
        low = high
        if not len(at):
            continue
        if forward is None:
            forward, backward = Grammar(words), Grammar(words[::-1])
        last = len(words) - 1
        end = at + period + forward.common_extension(at, at + period)
        start = at + 1 - backward.common_extension(last - at - period, last - at)
        long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        runs = np.column_stack([start, end - start, period])[long]
        runs = runs[np.lexsort(runs.T[::-1])]
        # Of equal stretches the first has the smallest period.
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        for start, length, period in runs[new]:
            period_at[start:start + length], end_at[start:start + length] = period, start + length
        found = np.concatenate([found, runs[new]])
    found = found[np.lexsort(found.T[::-1])]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[new]


def text_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each list of words, in order of start and period."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts], np.int64)
    coded = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
    # A word of its own after each text keeps runs apart.
    ends = np.cumsum(sizes)
    joined = np.insert(coded, ends, len(numbers) + np.arange(len(texts)))
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    # Most texts have no four equal words on any grid and so no run.
    some = np.zeros(len(texts), bool)
    for period in range(1, int(sizes.max(initial=0)) // MIN_PERIODS + 1):
        some[owner[_grid_points(joined, period)]] = True
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if some.any():
        left, which = joined[some[owner]], np.flatnonzero(some)
        starts = np.cumsum(np.r_[0, sizes[some] + 1])
        found = find_runs(left, int(sizes[some].max()))
        text = np.searchsorted(starts, found[:, 0], "right") - 1
        found[:, 0] -= starts[text]
        for k, run in zip(which[text].tolist(), found.tolist()):
            runs[k].append(tuple(run))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def _stronger(one: tuple[int, int, int], other: tuple[int, int, int]) -> int:
    """Order by length over period, greatest first, then start and period."""
    return (other[1] * one[2] - one[1] * other[2]) or one[0] - other[0] or one[2] - other[2]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def find_loops(docs: DataFrame) -> DataFrame:
    """``docs`` (at least a column ``text``) with three more columns in the
    struct ``loops``: all ``runs``, the ``strongest`` by length over period (null
    without a run), and the text ``collapsed`` to one period of each run."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")
    kind = packed.schema["doc"].dataType.simpleString()

    def looped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(t or b"").split() for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                runs = text_runs(texts)
                as_rows = lambda found: [dict(zip(("start", "length", "period"), r)) for r in found]
                loops = pa.StructArray.from_arrays([
                    pa.array([as_rows(r) for r in runs], pa.list_(_RUN_TYPE)),
                    pa.array([as_rows([min(r, key=cmp_to_key(_stronger))])[0] if r else None for r in runs], _RUN_TYPE),
                    pa.array(map(collapse, texts, runs), pa.binary()).cast(pa.string())],
                    ["runs", "strongest", "collapsed"])
                yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("text"), loops],
                                                 ["doc", "text", "loops"])

    return packed.mapInArrow(
        looped, f"doc {kind}, text string, loops struct<runs: array<{RUN}>, strongest: {RUN}, collapsed: string>"
    ).select("doc.*", "text", "loops")
