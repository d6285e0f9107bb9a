"""Model formulas on small hand-checked series (values worked out by hand)."""

from datetime import date, datetime

import pytest

from tillwise.plans import models as M

NOW = datetime(2025, 1, 5, 8, 0)
SALES_SCHEMA = (
    "month date, state string, store_id bigint, category_445_sales double, "
    "category_445_share double, category_448_sales double, category_448_share double, "
    "national_445_total double, national_448_total double, last_updated timestamp_ntz, "
    "loaded_at timestamp_ntz")
IND_SCHEMA = (
    "month date, consumer_confidence double, unemployment_rate double, "
    "inflation_rate double, gdp_growth_rate double, federal_funds_rate double, "
    "retail_sales double, last_updated timestamp_ntz, loaded_at timestamp_ntz")
WEATHER_SCHEMA = (
    "state string, month string, mean_temp double, mean_pressure double, "
    "mean_humidity double, mean_wind double, mean_precipitation double, "
    "mean_clouds double, sunshine_hours_total double, loaded_at timestamp_ntz")

SALES_445 = [100.0, 120.0, 110.0, 0.0, -5.0, 400.0]


def approx(v, rel=1e-4):
    return None if v is None else pytest.approx(v, rel=rel, abs=1e-4)


@pytest.fixture()
def sales(spark):
    rows = [(date(2021, i + 1, 1), "TX", 1, v, 0.1, 50.0, 0.1, 1e6, 1e6, NOW, NOW)
            for i, v in enumerate(SALES_445)]
    return spark.createDataFrame(rows, SALES_SCHEMA)


@pytest.fixture()
def indicators(spark):
    conf = [100.0, None, None, 90.0, 110.0, 100.0]
    rows = [(date(2021, i + 1, 1), c, 4.0, 2.0, None, 1.0, 3.0, NOW, NOW)
            for i, c in enumerate(conf)]
    return spark.createDataFrame(rows, IND_SCHEMA)


def by_month(df):
    return {r["month"].month: r for r in df.collect()}


def test_retail_metrics(sales):
    stg = M.stg_census_retail_sales_from(sales)
    labels = by_month(stg)
    assert labels[5]["data_quality_check"] == "Invalid negative sales"
    r = by_month(M.int_retail_metrics_from(stg))
    assert 5 not in r
    assert r[1]["mom_growth_445"] is None and r[2]["mom_growth_445"] == approx(0.2)
    assert r[3]["mom_growth_445"] == approx(-0.0833333)
    assert r[4]["mom_growth_445"] == approx(-1.0)
    assert r[6]["mom_growth_445"] is None          # previous valid row has 0 sales
    assert r[4]["moving_avg_445_3m"] == approx(76.66667)
    assert r[6]["moving_avg_445_3m"] == approx(170.0)
    assert r[2]["seasonal_index_445"] == approx(1.090909)
    assert r[6]["seasonal_index_445"] == approx(2.352941)


def test_inventory_metrics_and_recommendation(sales, indicators, spark):
    stg = M.stg_census_retail_sales_from(sales)
    inv = by_month(M.int_inventory_metrics_from(stg))
    assert inv[1]["avg_monthly_445_sales"] is None
    assert inv[2]["std_monthly_445_sales"] is None
    assert inv[3]["std_monthly_445_sales"] == approx(14.1421)
    assert inv[3]["safety_stock_445"] == approx(27.7186)
    assert inv[5]["avg_monthly_445_sales"] == approx(82.5)
    assert inv[6]["safety_stock_445"] == approx(121.6148)
    weather = spark.createDataFrame([], WEATHER_SCHEMA)
    trends = M.int_economic_trends_from(M.stg_fred_economic_from(indicators))
    mart = by_month(M.mart_inventory_planning_from(
        M.int_inventory_metrics_from(stg), trends, M.stg_weather_stats_from(weather)))
    recs = [mart[m]["stock_recommendation_445"] for m in range(1, 7)]
    assert recs == ["Maintain", "Maintain", "Maintain", "Decrease", "Maintain", "Increase"]
    assert mart[4]["adjusted_safety_stock_445"] == approx(17.64)
    assert mart[6]["adjusted_safety_stock_445"] == approx(mart[6]["safety_stock_445"])
    assert mart[1]["temp_category"] is None


def test_indicator_fill_trend_and_zscore(indicators):
    stg = by_month(M.stg_fred_economic_from(indicators))
    assert [stg[m]["consumer_confidence"] for m in range(1, 7)] == \
        [100.0, 100.0, None, 90.0, 110.0, 100.0]
    tr = by_month(M.int_economic_trends_from(M.stg_fred_economic_from(indicators)))
    assert [tr[m]["consumer_sentiment_trend"] for m in range(1, 7)] == \
        ["Stable", "Stable", "Stable", "Declining", "Improving", "Stable"]
    assert tr[4]["confidence_3m_avg"] == approx(96.66667)


def test_features(sales, indicators, spark):
    weather = spark.createDataFrame(
        [("TX", f"{m:02d}", t, 1010.0, 50.0, 3.0, p, 30.0, 100.0, NOW)
         for m, t, p in [(1, -0.1, 0.0), (2, 15.0, 75.0), (3, 30.0, 100.0)]],
        WEATHER_SCHEMA)
    stg = M.stg_census_retail_sales_from(sales)
    f = by_month(M.feature_engineering_from(
        stg, M.stg_fred_economic_from(indicators), M.stg_weather_stats_from(weather)))
    assert len(f) == 6
    assert f[6]["mom_growth_445"] == approx(-81.0)
    assert f[6]["moving_avg_3m_445"] == approx(35.0)
    assert f[5]["moving_avg_3m_445"] == approx(76.66667)
    assert f[4]["normalized_confidence"] == approx(-1.41421)
    assert f[3]["normalized_confidence"] is None
    assert (f[1]["is_freezing"], f[1]["is_dry"]) == (1, 1)
    assert (f[2]["is_cold"], f[2]["is_mild"], f[2]["is_heavy_rain"]) == (1, 1, 1)
    assert f[3]["is_hot"] == 1 and f[4]["is_hot"] is None
    assert f[12 if 12 in f else 1]["is_winter"] == 1
    assert f[1]["month_sin"] == approx(0.5, rel=1e-3)


def test_weather_labels(spark):
    temps = [-0.1, 0.0, 10.0, 15.0, 20.0, 25.0, 30.0, None]
    precs = [-1.0, 0.0, 49.9, 50.0, 75.0, 100.0, None, 10.0]
    rows = [("TX", f"{i + 1:02d}", t, 1.0, 1.0, 1.0, p, 1.0, 1.0, NOW)
            for i, (t, p) in enumerate(zip(temps, precs))]
    out = M.stg_weather_stats_from(spark.createDataFrame(rows, WEATHER_SCHEMA)).orderBy("month")
    got = [(r["temp_category"], r["precipitation_category"]) for r in out.collect()]
    assert got == [("Very Cold", "Light"), ("Cold", "None"), ("Mild", "Light"),
                   ("Mild", "Moderate"), ("Warm", "Moderate"), ("Warm", "Heavy"),
                   ("Hot", "Heavy"), ("Hot", "Light")]
