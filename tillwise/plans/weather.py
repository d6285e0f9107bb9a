"""Station observations: cleaning, monthly rollups and coverage reports.

``weather_observations`` is the largest input and grows with the number of
stations.  Cleaning shuffles it once on the reading key (station, observation
time); every rollup after that is a combining aggregate on (state, month), so
a hot state such as TX is reduced on the map side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import clean_state
from tillwise.operators.latest import latest_per_key
from tillwise.operators.quantiles import approx_quantiles
from tillwise.sources.tables import Tables

READING_KEY = ["station_id", "observed_at"]
CLEAN_COLUMNS = [
    "station_id", "observed_at", "state", "received_at", "temp_c",
    "pressure_hpa", "humidity_pct", "wind_ms", "precipitation_mm",
    "clouds_pct", "sunshine_hours",
]
ROLLUP_COLUMNS = [
    "state", "month", "mean_temp", "mean_pressure", "mean_humidity",
    "mean_wind", "mean_precipitation", "mean_clouds", "sunshine_hours_total",
    "n_readings", "n_stations",
]


def _valid_or_null(c: str, ok: Column) -> Column:
    return F.when(ok, F.col(c)).alias(c)


def blank_faults(df: DataFrame) -> DataFrame:
    """Sensor-fault values become NULL; everything else passes unchanged."""
    t, p = F.col("temp_c"), F.col("pressure_hpa")
    fixes = {
        "temp_c": t.between(-90, 60),
        "pressure_hpa": (p > 0) & (p <= 1100),
        "humidity_pct": F.col("humidity_pct").between(0, 100),
        "clouds_pct": F.col("clouds_pct").between(0, 100),
        "wind_ms": F.col("wind_ms") >= 0,
        "precipitation_mm": F.col("precipitation_mm") >= 0,
        "sunshine_hours": F.col("sunshine_hours") >= 0,
    }
    return df.select(*[_valid_or_null(c, fixes[c]) if c in fixes else F.col(c)
                       for c in df.columns])


def clean_observations_from(raw: DataFrame) -> DataFrame:
    """One row per reading: the latest resend (ties: greatest temp_c, NULL
    lowest; exact copies count once), state normalised, faults blanked."""
    latest = latest_per_key(raw.select(*CLEAN_COLUMNS), READING_KEY,
                            ["received_at", "temp_c"])
    latest = latest.withColumn("state", clean_state(F.col("state")))
    return blank_faults(latest).select(*CLEAN_COLUMNS)


def monthly_rollup_from(clean: DataFrame) -> DataFrame:
    """Six means, sunshine total and counts per (state, calendar month)."""
    month = F.trunc(F.col("observed_at").cast("date"), "month")
    return clean.groupBy("state", month.alias("month")).agg(
        F.avg("temp_c").alias("mean_temp"),
        F.avg("pressure_hpa").alias("mean_pressure"),
        F.avg("humidity_pct").alias("mean_humidity"),
        F.avg("wind_ms").alias("mean_wind"),
        F.avg("precipitation_mm").alias("mean_precipitation"),
        F.avg("clouds_pct").alias("mean_clouds"),
        F.sum("sunshine_hours").alias("sunshine_hours_total"),
        F.count(F.lit(1)).alias("n_readings"),
        F.countDistinct("station_id").alias("n_stations"),
    ).select(*ROLLUP_COLUMNS)


def observation_stats_from(rollup: DataFrame) -> DataFrame:
    """Per state and month of year: means over the years of the rollup."""
    moy = F.lpad(F.month("month").cast("string"), 2, "0")
    measures = ["mean_temp", "mean_pressure", "mean_humidity", "mean_wind",
                "mean_precipitation", "mean_clouds", "sunshine_hours_total"]
    return rollup.groupBy("state", moy.alias("month")).agg(
        *[F.avg(c).alias(c) for c in measures],
        F.count(F.lit(1)).alias("n_years"))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_observations_from(Tables(spark, data_dir).weather_observations)


def clean_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated station readings, latest resend kept, faults blanked."""
    return _clean(spark, data_dir)


def monthly_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weather per state from cleaned station readings."""
    return monthly_rollup_from(_clean(spark, data_dir))


def observation_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-state, month-of-year weather table built from observations."""
    return observation_stats_from(monthly_rollup_from(_clean(spark, data_dir)))


def late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late readings arrive per state and month."""
    clean = _clean(spark, data_dir)
    delay_h = (F.timestamp_diff("MICROSECOND", F.col("observed_at"), F.col("received_at"))
               / F.lit(3.6e9))
    month = F.trunc(F.col("observed_at").cast("date"), "month")
    agg = clean.groupBy("state", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(delay_h > 24).alias("n_late"),
        F.max(delay_h).alias("max_delay_hours"))
    return agg.select("state", "month", "n_readings", "n_late",
                      (F.col("n_late") / F.col("n_readings")).alias("late_share"),
                      "max_delay_hours")


def station_coverage_from(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct stations per state and month.

    An HLL sketch per group (``hll_sketch_agg``) is a fixed-size, mergeable
    summary, so the count combines across partitions and across runs.  With
    lgConfigK = 14 the relative standard error is about 0.8 %, and small
    groups are held as exact coupon lists.
    """
    month = F.trunc(F.col("observed_at").cast("date"), "month")
    return clean.groupBy("state", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_config_k))
        .alias("approx_stations"))


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of reporting stations per state and month."""
    return station_coverage_from(_clean(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile temperature per state-month."""
    clean = _clean(spark, data_dir).withColumn(
        "month", F.trunc(F.col("observed_at").cast("date"), "month"))
    q = approx_quantiles(clean, ["state", "month"], "temp_c", [0.05, 0.5, 0.95],
                         ["p05", "p50", "p95"])
    return q.select("state", "month", "n", "p05", "p50", "p95")


def feature_engineering_observed_weather(spark: SparkSession, data_dir: str,
                                         now=None) -> DataFrame:
    """The feature view with weather flags from the state's observed weather
    in that very month (year included)."""
    from tillwise.plans import loads as L
    from tillwise.plans.models import feature_engineering_observed_from, models

    m = models(spark, data_dir, now or L.DEFAULT_NOW)
    rollup = monthly_rollup_from(_clean(spark, data_dir))
    return feature_engineering_observed_from(m.stg_census_retail_sales,
                                             m.stg_fred_economic, rollup)
