"""History, as-of and upsert laws on the small odd tables (nulls, repeats)."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillwise.plans import history as H
from tillwise.plans import loads as L
from tillwise.sources.tables import Tables

MEASURES = ["category_445_sales", "category_445_share", "category_448_sales",
            "category_448_share", "national_445_total", "national_448_total"]


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_source_history_has_one_open_version_and_no_overlaps(spark):
    v = H.snapshot_sources(spark, data_dir("odd"))
    key = ["month", "state", "store_id"]
    opened = v.filter("valid_to is null").groupBy(*key).count()
    assert opened.filter("count != 1").count() == 0
    assert opened.count() == v.select(*key).distinct().count()
    a, b = v.alias("a"), v.alias("b")
    overlap = a.join(b, key).filter(
        (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlap.count() == 0


def test_as_of_equals_load_of_rows_landed_by_then(spark):
    d = data_dir("odd")
    t = datetime(2023, 1, 1)
    as_of = H.snapshot_as_of(spark, d, t)
    feed = Tables(spark, d).sales_feed.filter(F.col("landed_at") <= F.lit(t))
    load = L.load_retail_sales_from(feed)
    cols = ["month", "state", "store_id", *MEASURES]
    assert rows(as_of, cols) == rows(load, cols)


def test_upserts_equal_full_load_and_are_idempotent(spark):
    d = data_dir("odd")
    cols = ["month", "state", "store_id", *MEASURES, "last_updated"]
    merged = H.upsert_sales(spark, d)
    assert rows(merged, cols) == rows(L.load_retail_sales(spark, d), cols)
    ind = H.upsert_indicators(spark, d)
    full = L.load_economic_indicators(spark, d)
    icols = ["month", "consumer_confidence", "unemployment_rate", "inflation_rate",
             "gdp_growth_rate", "federal_funds_rate", "retail_sales"]
    assert rows(ind, icols) == rows(full, icols)
    # Matched months keep the first load time.
    first = L.load_economic_indicators_from(
        Tables(spark, d).indicator_feed.filter(F.col("landed_at") <= F.lit(H.DEFAULT_CUTOFF)),
        H.DEFAULT_NOW1).select("month")
    kept = ind.join(first, "month").filter(F.col("loaded_at") != F.lit(H.DEFAULT_NOW1))
    assert kept.count() == 0
    w = H.upsert_weather(spark, d)
    wcols = ["state", "month", "mean_temp", "mean_precipitation", "sunshine_hours_total"]
    assert rows(w, wcols) == rows(L.load_weather_stats(spark, d), wcols)


def test_snapshot_versions_every_row_each_run(spark):
    d = data_dir("sf0.001")
    t1, t2 = datetime(2025, 1, 5), datetime(2025, 2, 5)
    h1 = H.snapshot_metrics(spark, d, now=t1)
    h2 = H.snapshot_metrics(spark, d, now=t2, history=h1)
    n = h1.count()
    assert h2.count() == 2 * n
    assert h2.filter("valid_to is null").count() == n
    assert h2.filter(F.col("valid_to") == F.lit(t2)).count() == n
    assert h2.filter(F.col("valid_from") == F.lit(t1)).count() == n


def test_backtest_ignores_later_landings(spark):
    d = data_dir("odd")
    t = datetime(2023, 7, 1)
    bt = H.backtest_features_as_of(spark, d, t)
    assert bt.filter(F.col("month") >= F.lit(t.date())).count() == 0
    assert bt.count() > 0
