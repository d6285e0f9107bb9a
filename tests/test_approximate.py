"""Approximate queries stay within their promised error of exact answers."""

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillwise.plans import reports, weather


def test_station_coverage_within_five_percent(spark):
    d = data_dir("sf0.01")
    approx = weather.approx_station_coverage(spark, d)
    clean = weather.clean_weather_observations(spark, d)
    exact = clean.groupBy("state", F.trunc(F.col("observed_at").cast("date"), "month")
                          .alias("month")).agg(F.countDistinct("station_id").alias("exact"),
                                               F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, ["state", "month"]).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r["n_readings"] == r["n"]
        if r["exact"] <= 10:
            assert r["approx_stations"] == r["exact"]
        else:
            assert abs(r["approx_stations"] - r["exact"]) <= 0.05 * r["exact"]


def _rank_ok(values, got, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_temperature_quantile_ranks(spark):
    d = data_dir("sf0.01")
    approx = {(r["state"], r["month"]): r for r in
              weather.approx_temperature_quantiles(spark, d).collect()}
    clean = weather.clean_weather_observations(spark, d).filter(F.col("temp_c").isNotNull())
    groups = clean.groupBy("state", F.trunc(F.col("observed_at").cast("date"), "month")
                           .alias("month")).agg(F.sort_array(F.collect_list("temp_c")).alias("v"))
    checked = 0
    for g in groups.collect():
        r = approx[(g["state"], g["month"])]
        assert r["n"] == len(g["v"])
        for q, name in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            assert _rank_ok(g["v"], r[name], q)
        checked += 1
    assert checked == len(approx)


def test_seasonal_quartiles_approx(spark):
    d = data_dir("sf0.01")
    exact = {(r["category_code"], r["season"]): r
             for r in reports.seasonal_distribution(spark, d).collect()}
    approx = reports.seasonal_distribution_approx(spark, d).collect()
    assert len(approx) == len(exact)
    mart = reports.models(spark, d).mart_retail_analysis.withColumn("season", reports.season())
    for r in approx:
        e = exact[(r["category_code"], r["season"])]
        assert (r["n"], r["min_sales"], r["max_sales"]) == (e["n"], e["min_sales"], e["max_sales"])
        col = f"category_{r['category_code']}_sales"
        vals = sorted(x[0] for x in mart.filter(F.col("season") == r["season"])
                      .select(col).dropna().collect())
        for q, name in [(0.25, "p25"), (0.5, "median"), (0.75, "p75")]:
            assert _rank_ok(vals, r[name], q)
