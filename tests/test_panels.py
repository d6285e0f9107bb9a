"""Repaired histories, seasonal adjustment, drift and stock transfers, with
values worked out by hand on small tables made up for the test."""

from collections import defaultdict
from datetime import date

import pytest

from tillwise.plans import panels, reports

STAGED = ("month date, state string, store_id bigint, category_445_sales double, category_448_sales double, "
          "data_quality_check string")


def test_gaps_lie_on_the_line_between_valid_months(spark):
    d = lambda m, y=2023: date(y, m, 1)
    rows = [(d(10), "TX", 1, -5.0, 1.0, "Invalid: negative sales"), (d(11), "TX", 1, 10.0, 0.0, "Valid"),
            (d(1, 2024), "TX", 1, 99.0, 99.0, "Invalid: share > 1"), (d(3, 2024), "TX", 1, 50.0, 4.0, "Valid"),
            (d(4, 2024), "TX", 1, -1.0, 4.0, "Invalid: negative sales"), (d(1), "ZZ", 2, 1.0, 1.0, "Valid"),
            (d(1), "CA", 1, -1.0, 1.0, "Invalid: negative sales"), (d(5), "CA", 3, 7.0, 8.0, "Valid")]
    out = panels.repaired_history_from(spark.createDataFrame(rows, STAGED),
                                       spark.createDataFrame([("TX",), ("CA",)], "state string"))
    assert sorted(map(tuple, out.collect())) == [
        (d(5), "CA", 3, 7.0, 8.0, "reported"), (d(11), "TX", 1, 10.0, 0.0, "reported"),
        (d(12), "TX", 1, 20.0, 1.0, "missing"), (d(1, 2024), "TX", 1, 30.0, 2.0, "invalid"),
        (d(2, 2024), "TX", 1, 40.0, 3.0, "missing"), (d(3, 2024), "TX", 1, 50.0, 4.0, "reported")]


def test_a_pure_yearly_pattern_is_removed(spark):
    # Level 100 with a pattern that averages one; a second state has too few months.
    pattern = [0.5, 0.7, 0.9, 1.0, 1.1, 1.2, 1.3, 1.2, 1.1, 1.0, 0.9, 1.1]
    months = [date(2020 + i // 12, i % 12 + 1, 1) for i in range(36)]
    rows = [(m, "TX", s, 50 * pattern[m.month - 1], 0.0, "reported") for m in months for s in (1, 2)]
    rows += [(m, "CA", 1, 5.0, 5.0, "reported") for m in months[:14]]
    history = spark.createDataFrame(rows, STAGED.replace("data_quality_check", "status"))
    found = {(r["state"], r["category_code"], r["month"]): r for r in panels.seasonally_adjusted_from(history).collect()}
    assert len(found) == 2 * (36 + 14)
    for m in months:
        row = found["TX", "445", m]
        assert row["sales"] == pytest.approx(100 * pattern[m.month - 1])
        assert row["seasonal_factor"] == pytest.approx(pattern[m.month - 1])
        assert row["adjusted_sales"] == pytest.approx(100)
        assert found["TX", "448", m]["seasonal_factor"] is None
    assert {r["seasonal_factor"] for k, r in found.items() if k[0] == "CA"} == {None}


def test_drift_is_the_largest_gap_between_distributions(spark):
    old, new = date(2023, 5, 1), date(2024, 1, 1)
    rows = [(old, 1.0, 0.0, None), (old, 2.0, -0.0, None), (old, 3.0, 1.0, 1.0), (old, None, 1.0, None),
            (new, 3.0, 0.0, None), (new, 9.0, 1.0, None)]
    features = spark.createDataFrame(rows, "month date, moved double, same double, old_only double")
    found = {r["feature"]: tuple(r)[1:] for r in panels.feature_drift_from(features, new).collect()}
    assert found["moved"] == (0.25, 0.0, pytest.approx(2 / 3))
    assert found["same"] == (0.0, 0.0, 0.0)
    assert found["old_only"] == (0.75, 1.0, None)


def test_transfers_move_the_smaller_of_surplus_and_need(spark):
    m = date(2024, 1, 1)
    # Balances: +5, +3, -2, -4 in TX; only surplus in CA; unknown stock in one store.
    rows = [(m, "TX", 1, "445", 5.0, 5.0, 15.0), (m, "TX", 2, "445", 1.0, 1.0, 5.0), (m, "TX", 3, "445", 5.0, 5.0, 8.0),
            (m, "TX", 4, "445", 5.0, 5.0, 6.0), (m, "TX", 5, "445", 5.0, 5.0, None), (m, "CA", 6, "445", 1.0, 1.0, 9.0)]
    plan = spark.createDataFrame(rows, "month date, state string, store_id bigint, category_code string, "
                                       "expected_sales double, safety_stock double, stock_on_hand double")
    moved = {(r["from_store"], r["to_store"]): r["value"] for r in reports.stock_transfers_from(plan).collect()}
    assert moved == {(1, 3): 2.0, (1, 4): 3.0, (2, 4): 1.0}


def test_transfers_keep_their_laws_on_many_stores(spark):
    plan = spark.range(400).selectExpr(
        "date'2024-01-01' as month", "if(id % 3 = 0, 'TX', 'CA') as state", "id as store_id", "'448' as category_code",
        "10.0D as expected_sales", "1.0D as safety_stock", "cast((id * 37) % 23 as double) + 0.1D as stock_on_hand")
    balance = {r["store_id"]: r["stock_on_hand"] - 11 for r in plan.collect()}
    out, into = defaultdict(float), defaultdict(float)
    rows = reports.stock_transfers_from(plan).collect()
    for r in rows:
        out[r["from_store"]] += r["value"]
        into[r["to_store"]] += r["value"]
    assert all(v <= balance[s] + 1e-6 for s, v in out.items()) and all(v <= -balance[s] + 1e-6 for s, v in into.items())
    for state in (0, 1):
        own = {s: b for s, b in balance.items() if (s % 3 == 0) == (state == 0)}
        total = min(sum(b for b in own.values() if b > 0), -sum(b for b in own.values() if b < 0))
        assert sum(v for s, v in out.items() if s in own) == pytest.approx(total)
        assert sum(r["from_store"] in own for r in rows) < len(own)
