"""Held-out accuracy of the demand forecaster: July-December 2024 are never
seen in training."""

from datetime import date, datetime
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillwise.plans import forecasts


def test_forecast_beats_baseline_and_target(spark):
    d = data_dir("sf0.01")
    fc = forecasts.demand_forecast(spark, d)
    base = forecasts.naive_forecast_baseline(spark, d).filter(
        F.col("month").between("2024-07-01", "2024-12-01"))
    j = base.join(fc, ["month", "state", "store_id"])
    assert j.count() == base.count() == fc.count()
    for c in ("445", "448"):
        a = F.col(f"actual_{c}_sales")
        rows = j.filter(a > 0)
        err = rows.agg(
            (100 * F.avg(F.abs(a - fc[f"forecast_{c}_sales"]) / a)).alias("m"),
            (100 * F.avg(F.abs(a - base[f"forecast_{c}_sales"]) / a)).alias("b")).first()
        assert err["m"] < 15 and err["m"] <= err["b"], (c, err)
    feats = forecasts.models(spark, d).feature_engineering.filter(
        F.col("month").between("2024-07-01", "2024-12-01"))
    missing = feats.join(fc, ["month", "state", "store_id"]).filter(
        (F.col("prev_month_445").isNotNull() & F.col("forecast_445_sales").isNull())
        | (F.col("prev_month_448").isNotNull() & F.col("forecast_448_sales").isNull()))
    assert missing.count() == 0


def test_stores_with_little_history_still_get_a_forecast(spark):
    # Made-up stores: one sold food once, one is in no valid state.
    sales = spark.createDataFrame(
        [(date(2024, 5, 1), "TX", 1, 80.0, None), (date(2024, 5, 1), "ZZ", 2, 5.0, 5.0)],
        "month date, state string, store_id bigint, category_445_sales double, "
        "category_448_sales double")
    states = spark.createDataFrame([("TX",)], "state string")
    out = forecasts.monthly_forecasts_from(sales, states, datetime(2024, 12, 2), 7).collect()
    assert sorted((r.forecast_id, r.month, r.store_id) for r in out) == [
        (7, date(2024, 12, 1), 1), (8, date(2025, 1, 1), 1), (9, date(2025, 2, 1), 1)]
    assert all(r.forecast_445_sales > 0 and r.forecast_448_sales == 0 for r in out)
