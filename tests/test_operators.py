"""Operators checked against brute-force versions on rows the tests build."""

import random

import numpy as np
import pytest

from tillwise.operators.latest import latest_per_key
from tillwise.operators.quantiles import approx_quantiles, exact_quantiles


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.gauss(100, 30)) for _ in range(6000)]
    rows += [(f"g{i}", rnd.uniform(0, 10)) for i in range(40) for _ in range(rnd.randint(1, 30))]
    rows += [("hot", None), ("one", 5.0), ("ties", 1.0), ("ties", 1.0), ("ties", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.25, 0.5, 0.75]
    out = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs, ["a", "b", "c"],
                                              num_partitions=7).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(out) == set(groups)
    for g, vals in groups.items():
        exp = np.quantile(np.array(vals), qs, method="linear")
        r = out[g]
        assert r["n"] == len(vals) and r["min"] == min(vals) and r["max"] == max(vals)
        assert [r["a"], r["b"], r["c"]] == pytest.approx(list(exp), rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_quantiles_of_mostly_equal_values(spark, reuse):
    values = [7.0] * 9000 + [float(i) for i in range(1000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double").repartition(5)
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        row = exact_quantiles(df, ["g"], "v", [0.005, 0.5, 0.95], ["a", "b", "c"]).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [row["a"], row["b"], row["c"]] == pytest.approx(list(np.quantile(values, [0.005, 0.5, 0.95])))


def test_approx_quantiles_rank_tolerance(spark):
    rnd = random.Random(5)
    rows = [("a", rnd.uniform(-20, 40)) for _ in range(5000)] + [("b", 1.0), ("b", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["g"]: r for r in approx_quantiles(df, ["g"], "v", [0.05, 0.5, 0.95],
                                               ["p05", "p50", "p95"]).collect()}
    for g in ("a", "b"):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        for q, name in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            got = out[g][name]
            assert got in vals
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, 5.0), (1, 2, 1.0), (1, 2, 3.0), (2, None, 7.0), (2, None, None)],
        "k int, t int, v double")
    out = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], ["t", "v"]).collect()}
    assert out == {1: (2, 3.0), 2: (None, 7.0)}


def test_cumulative_counts_of_a_group_with_mostly_equal_values(spark):
    from tillwise.operators.quantiles import cumulative_counts

    rows = [("a", 1.0)] * 18 + [("a", 2.0), ("a", 3.0), ("b", 5.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = cumulative_counts(df, ["g"], "v")
    assert sorted(tuple(r) for r in out.select("g", "v", "rows", "rows_upto", "n").collect()) == [
        ("a", 1.0, 18, 18, 20), ("a", 2.0, 1, 19, 20), ("a", 3.0, 1, 20, 20), ("b", 5.0, 1, 1, 1)]
