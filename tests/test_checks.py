"""Data-quality operators on small rows built here (made up for the tests)."""

from datetime import datetime

from tillwise.operators import quality as Q
from tillwise.plans import checks


def test_freshness_bands_and_missing_source(spark):
    now = datetime(2025, 1, 2, 12, 0)
    rows = {
        "fresh": datetime(2025, 1, 2, 0, 0),    # 12 h old
        "stale": datetime(2025, 1, 1, 6, 0),    # 30 h old
        "dead": datetime(2024, 12, 30, 0, 0),   # 84 h old
        "empty": None,
    }
    out = {}
    for src, ts in rows.items():
        newest = spark.createDataFrame([(ts,)], "newest timestamp_ntz")
        r = Q.freshness(spark, src, newest, now, 24, 48).first()
        out[src] = (r["age_hours"], r["status"])
    assert out == {"fresh": (12.0, "pass"), "stale": (30.0, "warn"),
                   "dead": (84.0, "error"), "empty": (None, "error")}


def test_duplicate_keys_count_nulls_as_values(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c")],
                               "k int, v string")
    assert Q.duplicate_keys(df, "t", ["k"]).first()["failures"] == 2


def test_accepted_values_let_nulls_pass(spark):
    df = spark.createDataFrame([("01",), ("1",), (None,), ("12",)], "month string")
    r = Q.accepted_values(df, "t", "month", [f"{m:02d}" for m in range(1, 13)]).first()
    assert r["failures"] == 1


def test_orphans_count_distinct_child_keys(spark):
    child = spark.createDataFrame([("TX",), ("TX",), ("XX",), ("YY",)], "state string")
    parent = spark.createDataFrame([("TX",)], "state string")
    assert Q.orphans(child, parent, ["state"], "r").first()["orphans"] == 2


def test_failures_are_counted_while_a_table_is_written(spark, scratch):
    rows = [("2024-01-01", "TX", "Increase", "Maintain"), (None, "TX", "increase", None), (None, None, "Decrease", "?")]
    mart = spark.createDataFrame(
        rows, "month string, state string, stock_recommendation_445 string, stock_recommendation_448 string")
    counts = checks.FailureCounts()
    counts.watch("mart_inventory_planning", mart).write.parquet(f"{scratch}/mart")
    assert [r[1:] for r in counts.rows()] == [
        ("month", "not_null", 2), ("state", "not_null", 1),
        ("stock_recommendation_445", "accepted_values", 1), ("stock_recommendation_448", "accepted_values", 1)]
    none = checks.FailureCounts()
    none.watch("mart_inventory_planning", mart.filter("false")).write.parquet(f"{scratch}/empty")
    assert [r[3] for r in none.rows()] == [0, 0, 0, 0]
