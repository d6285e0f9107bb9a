"""Looping texts against a search over all stretches and periods."""

import random

import numpy as np
import pytest

from tillwise.llm import periodic_text as P
from tillwise.llm.grammar import Grammar


def every_run(words):
    """All runs, by trying every start and period."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                runs.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in runs.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_common_extensions_equal_a_plain_comparison(letters):
    rng = np.random.default_rng(letters)
    for _ in range(60):
        words = rng.integers(0, letters, rng.integers(2, 50))
        i, j = np.triu_indices(len(words), 1)
        plain = [next((k for k in range(len(words) - b) if words[a + k] != words[b + k]), len(words) - b)
                 for a, b in zip(i, j)]
        assert Grammar(words).common_extension(i, j).tolist() == plain


def test_runs_equal_brute_force():
    rng = random.Random(3)
    texts = []
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))]
        at = rng.randint(0, len(words))
        texts.append(words[:at] + [rng.choice([b"a", b"b", b"d"]) for _ in range(rng.randint(1, 6))] * rng.randint(0, 9)
                     + words[at:])
    assert [sorted(r) for r in P.text_runs(texts)] == [every_run(t) for t in texts]


def test_loops(spark):
    line = "buy it now or never "
    rows = [(1, line * 5 + "done", "x"), (2, None, "x"), (3, " \n", None), (4, "no loop here", "x"),
            (4, "no loop here", "x"), (5, "so " * 6 + "it " * 7, "x"), (6, "word " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, loops string").drop("loops").withColumnRenamed("doc_id", "runs")
    found = {r["runs"]: r["loops"] for r in P.find_loops(docs).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 25, 5)]
    assert found[1]["collapsed"] == "buy it now or never done"
    assert found[2]["runs"] == found[3]["runs"] == found[4]["runs"] == []
    assert found[2]["collapsed"] == "" and found[4]["strongest"] is None
    assert [tuple(r) for r in found[5]["runs"]] == [(0, 6, 1), (6, 7, 1)]
    assert tuple(found[5]["strongest"]) == (6, 7, 1) and found[5]["collapsed"] == "so it"
    assert [tuple(r) for r in found[6]["runs"]] == [(0, 200_000, 1)] and found[6]["collapsed"] == "word"


def test_no_rows(spark):
    assert P.find_loops(spark.createDataFrame([], "doc_id long, text string")).count() == 0
