"""Staging, intermediate, mart and feature models.

Lineage (each arrow is a function below)::

    sales      -> stg_census_retail_sales -> int_retail_metrics (valid rows)
                                          -> int_inventory_metrics (all rows)
    indicators -> stg_fred_economic -> int_economic_trends
    weather    -> stg_weather_stats
    int_retail_metrics + stg_fred_economic + stg_weather_stats -> mart_retail_analysis
    int_inventory_metrics + int_economic_trends + stg_weather_stats
                                          -> mart_inventory_planning
    stg_census_retail_sales + stg_fred_economic + stg_weather_stats
                                          -> feature_engineering

Physical plan.  Store panels are windowed per (state, store_id): the number
of series grows with the data, so window partitions stay small and spread
over the cluster.  Indicator windows run over one row per month; that table
is bounded by the calendar (a few hundred rows for decades), so its
unpartitioned window is cheap.  Indicators and weather reach the panel by
broadcast: their keys bound their size (one row per month; at most one row
per two-letter state and month of year).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import (calendar_columns, cyclical_month,
                                        precipitation_band, safe_divide,
                                        temperature_band, weather_flags)
from tillwise.operators import timeseries as ts
from tillwise.plans import loads as L
from tillwise.sources.tables import Tables

SERIES = ["state", "store_id"]
CATS = ("445", "448")
SAFETY_Z = 1.96


# ---------------------------------------------------------------------------
# inputs


@dataclass
class Inputs:
    """The three stored tables (and the operations table) of one run.

    ``landed_by`` restricts every feed to rows landed at or before that time,
    which rebuilds the tables as they were known then (for backtests).  The
    filter reaches the Parquet scans.
    """

    spark: SparkSession
    data_dir: str
    now: datetime = L.DEFAULT_NOW
    landed_by: datetime | None = None

    def _feed(self, name: str) -> DataFrame:
        df = Tables(self.spark, self.data_dir).__getattr__(name)
        if self.landed_by is not None:
            df = df.filter(F.col("landed_at") <= F.lit(self.landed_by).cast("timestamp_ntz"))
        return df

    def with_tables(self, **tables: DataFrame) -> "Inputs":
        """Use already stored tables (sales, indicators, weather, operations)
        instead of loading them from the feeds."""
        self.__dict__.update(tables)
        return self

    @cached_property
    def sales(self) -> DataFrame:
        return L.load_retail_sales_from(self._feed("sales_feed"), self.now)

    @cached_property
    def indicators(self) -> DataFrame:
        return L.load_economic_indicators_from(self._feed("indicator_feed"), self.now)

    @cached_property
    def weather(self) -> DataFrame:
        return L.load_weather_stats_from(self._feed("weather_feed"), self.now)

    @cached_property
    def operations(self) -> DataFrame:
        return L.load_business_performance_from(
            Tables(self.spark, self.data_dir).business_performance)


# ---------------------------------------------------------------------------
# staging


def stg_census_retail_sales_from(sales: DataFrame) -> DataFrame:
    """Every stored sales row plus its data-quality label."""
    neg = (F.col("category_445_sales") < 0) | (F.col("category_448_sales") < 0)
    share = (F.col("category_445_share") > 1) | (F.col("category_448_share") > 1)
    label = (F.when(neg, "Invalid negative sales")
             .when(share, "Invalid share > 1").otherwise("Valid"))
    return sales.withColumn("data_quality_check", label)


def stg_fred_economic_from(indicators: DataFrame) -> DataFrame:
    """Indicators with confidence and unemployment filled one month back."""
    g = ts.series_window([])
    cols = []
    for c in indicators.columns:
        if c in ("consumer_confidence", "unemployment_rate"):
            cols.append(ts.fill_from_previous(c, g).alias(c))
        else:
            cols.append(F.col(c))
    return indicators.select(*cols)


def stg_weather_stats_from(weather: DataFrame) -> DataFrame:
    """Weather rows with temperature and precipitation labels."""
    return weather.select(
        "*", temperature_band("mean_temp").alias("temp_category"),
        precipitation_band("mean_precipitation").alias("precipitation_category"))


# ---------------------------------------------------------------------------
# intermediate


def int_retail_metrics_from(stg_sales: DataFrame) -> DataFrame:
    """Growth, 3-row moving averages and seasonal indices over valid rows."""
    valid = stg_sales.filter(F.col("data_quality_check") == "Valid")
    w = ts.series_window(SERIES)
    x = {c: f"category_{c}_sales" for c in CATS}
    ma = {c: ts.rolling_mean(x[c], w, -2, 0) for c in CATS}
    out = valid.select(
        "month", "state", "store_id",
        "category_445_sales", "category_445_share",
        ts.lag(x["445"], 1, w).alias("prev_month_445_sales"),
        "category_448_sales", "category_448_share",
        ts.lag(x["448"], 1, w).alias("prev_month_448_sales"),
        ts.growth(x["445"], w).alias("mom_growth_445"),
        ts.growth(x["448"], w).alias("mom_growth_448"),
        ma["445"].alias("moving_avg_445_3m"),
        ma["448"].alias("moving_avg_448_3m"),
    )
    return out.select(
        "*",
        safe_divide("category_445_sales", "moving_avg_445_3m").alias("seasonal_index_445"),
        safe_divide("category_448_sales", "moving_avg_448_3m").alias("seasonal_index_448"))


def int_economic_trends_from(stg_fred: DataFrame) -> DataFrame:
    """Four-row rolling means and the three-month sentiment trend."""
    g = ts.series_window([])
    return stg_fred.select(
        "month", "consumer_confidence", "unemployment_rate", "inflation_rate",
        ts.rolling_mean("consumer_confidence", g, -3, 0).alias("confidence_3m_avg"),
        ts.rolling_mean("unemployment_rate", g, -3, 0).alias("unemployment_3m_avg"),
        ts.trend_label("consumer_confidence", g, 3).alias("consumer_sentiment_trend"))


def int_inventory_metrics_from(stg_sales: DataFrame, z: float = SAFETY_Z) -> DataFrame:
    """Trailing 12-row demand mean and deviation and safety stock, all rows."""
    w = ts.series_window(SERIES)
    cols = ["month", "state", "store_id"]
    for c in CATS:
        x = f"category_{c}_sales"
        cols += [F.col(x),
                 ts.rolling_mean(x, w, -12, -1).alias(f"avg_monthly_{c}_sales"),
                 ts.rolling_std(x, w, -12, -1).alias(f"std_monthly_{c}_sales")]
    out = stg_sales.select(*cols)
    return out.select(
        "*", *[(F.lit(z) * F.col(f"std_monthly_{c}_sales")).alias(f"safety_stock_{c}")
               for c in CATS])


# ---------------------------------------------------------------------------
# marts


def _with_indicators(panel: DataFrame, ind: DataFrame, cols: list[str]) -> DataFrame:
    """Left join on month; the indicator side is one row per month."""
    return panel.join(F.broadcast(ind.select("month", *cols)), "month", "left")


def _with_seasonal_weather(panel: DataFrame, stg_weather: DataFrame,
                           cols: list[str]) -> DataFrame:
    """Left join on state and month of year; each weather row serves every
    year.  The weather side has at most one row per state and month."""
    w = stg_weather.select(F.col("state").alias("_w_state"),
                           F.col("month").cast("int").alias("_w_month"), *cols)
    cond = ((panel["state"] == w["_w_state"])
            & (F.month(panel["month"]) == w["_w_month"]))
    return panel.join(F.broadcast(w), cond, "left").drop("_w_state", "_w_month")


def mart_retail_analysis_from(int_retail: DataFrame, stg_fred: DataFrame,
                              stg_weather: DataFrame) -> DataFrame:
    panel = int_retail.select(
        "month", "state", "store_id", "category_445_sales", "category_448_sales",
        "mom_growth_445", "mom_growth_448", "seasonal_index_445", "seasonal_index_448")
    panel = _with_indicators(panel, stg_fred,
                             ["consumer_confidence", "unemployment_rate", "inflation_rate"])
    panel = _with_seasonal_weather(panel, stg_weather, [
        "mean_temp", "mean_precipitation", "temp_category", "precipitation_category"])
    return panel.select(*MART_RETAIL_COLUMNS)


MART_RETAIL_COLUMNS = [
    "month", "state", "store_id", "category_445_sales", "category_448_sales",
    "mom_growth_445", "mom_growth_448", "seasonal_index_445", "seasonal_index_448",
    "consumer_confidence", "unemployment_rate", "inflation_rate", "mean_temp",
    "mean_precipitation", "temp_category", "precipitation_category",
]


def adjusted_stock(stock: str, trend: str = "consumer_sentiment_trend"):
    s, t = F.col(stock), F.col(trend)
    return (F.when(t == "Improving", s * 1.1).when(t == "Declining", s * 0.9)
            .otherwise(s))


def stock_recommendation(sales: str, mean: str, stock: str):
    x, m, s = F.col(sales), F.col(mean), F.col(stock)
    return (F.when(x > m + s, "Increase").when(x < m - s, "Decrease")
            .otherwise("Maintain"))


def mart_inventory_planning_from(int_inv: DataFrame, int_econ: DataFrame,
                                 stg_weather: DataFrame) -> DataFrame:
    panel = _with_indicators(int_inv, int_econ,
                             ["consumer_confidence", "consumer_sentiment_trend"])
    panel = _with_seasonal_weather(panel, stg_weather,
                                   ["temp_category", "precipitation_category"])
    base = [c for c in int_inv.columns] + [
        "consumer_confidence", "consumer_sentiment_trend", "temp_category",
        "precipitation_category"]
    return panel.select(
        *base,
        *[adjusted_stock(f"safety_stock_{c}").alias(f"adjusted_safety_stock_{c}")
          for c in CATS],
        *[stock_recommendation(f"category_{c}_sales", f"avg_monthly_{c}_sales",
                               f"safety_stock_{c}").alias(f"stock_recommendation_{c}")
          for c in CATS])


# ---------------------------------------------------------------------------
# features

FEATURE_COLUMNS = [
    "month", "state", "store_id", "target_445", "target_448",
    "prev_month_445", "prev_2month_445", "prev_year_445", "moving_avg_3m_445",
    "mom_growth_445", "prev_month_448", "prev_2month_448", "prev_year_448",
    "moving_avg_3m_448", "mom_growth_448", "normalized_confidence",
    "normalized_unemployment", "inflation_rate", "is_freezing", "is_cold",
    "is_mild", "is_hot", "is_dry", "is_heavy_rain", "month_number", "year",
    "is_winter", "is_summer", "is_holiday_season", "month_sin", "month_cos",
    "holiday_confidence_interaction", "hot_weather_clothing_growth",
    "winter_food_growth",
]


#: Rows of a store before its current one that a feature may look at.
FEATURE_ROWS_BACK = 12


def sales_features_from(stg_sales: DataFrame, *more: Column) -> DataFrame:
    """The features that need a store's earlier rows, with ``more`` columns."""
    w = ts.series_window(SERIES)
    cols = ["month", "state", "store_id"]
    for c in CATS:
        x = f"category_{c}_sales"
        cols.append(F.col(x).alias(f"target_{c}"))
    for c in CATS:
        x = f"category_{c}_sales"
        cols += [ts.lag(x, 1, w).alias(f"prev_month_{c}"),
                 ts.lag(x, 2, w).alias(f"prev_2month_{c}"),
                 ts.lag(x, FEATURE_ROWS_BACK, w).alias(f"prev_year_{c}"),
                 ts.rolling_mean(x, w, -3, -1).alias(f"moving_avg_3m_{c}"),
                 ts.growth(x, w).alias(f"mom_growth_{c}")]
    return stg_sales.select(*cols, *more)


def _economic_features(stg_fred: DataFrame) -> DataFrame:
    """z-scores over all indicator rows.

    The statistics are a window over the whole indicator table, which holds
    one row per month and so stays small; no join is needed.
    """
    everything = Window.partitionBy()
    out = []
    for col, name in [("consumer_confidence", "normalized_confidence"),
                      ("unemployment_rate", "normalized_unemployment")]:
        mean = F.avg(col).over(everything)
        std = F.stddev_samp(col).over(everything)
        out.append(safe_divide(F.col(col) - mean, std).alias(name))
    return stg_fred.select("month", *out, "inflation_rate")


def feature_engineering_from(stg_sales: DataFrame, stg_fred: DataFrame,
                             stg_weather: DataFrame) -> DataFrame:
    """Model-ready features per store and month (climate weather)."""
    return feature_view_from(sales_features_from(stg_sales), stg_fred, stg_weather)


def feature_view_from(sales_features: DataFrame, stg_fred: DataFrame,
                      stg_weather: DataFrame) -> DataFrame:
    """Add indicators, weather and calendar to a panel of sales features.

    Needs no shuffle of the panel.  Weather applies to a row only when the row's year has indicator rows:
    the panel joins the distinct indicator years on its year, so each feature
    row appears exactly once.
    """
    years = stg_fred.select(F.year("month").alias("_year")).distinct() \
        .withColumn("_has_year", F.lit(True))
    w = stg_weather.select(
        F.col("state").alias("_w_state"), F.col("month").cast("int").alias("_w_month"),
        *weather_flags("mean_temp", "mean_precipitation"))

    def with_weather(panel: DataFrame) -> DataFrame:
        # Indicator years and weather rows are both bounded by the calendar
        # and the two-letter state codes, so both sides are broadcast.
        panel = panel.join(F.broadcast(years), F.year(panel["month"]) == years["_year"],
                           "left")
        panel = panel.join(F.broadcast(w), (panel["state"] == w["_w_state"])
                           & (F.month(panel["month"]) == w["_w_month"]), "left")
        flags = ["is_freezing", "is_cold", "is_mild", "is_hot", "is_dry", "is_heavy_rain"]
        return panel.select(*[F.when(F.col("_has_year"), F.col(c)).alias(c) if c in flags
                              else F.col(c) for c in panel.columns])

    return _features_with_weather(sales_features, stg_fred, with_weather)


def _features_with_weather(sales_f: DataFrame, stg_fred: DataFrame,
                           add_weather) -> DataFrame:
    econ_f = _economic_features(stg_fred)
    panel = sales_f.join(F.broadcast(econ_f), "month", "left")
    panel = add_weather(panel)
    panel = panel.select("*", *calendar_columns(F.col("month")))
    panel = panel.select("*", *cyclical_month(F.col("month_number")))
    panel = panel.select(
        "*",
        (F.col("is_holiday_season") * F.col("normalized_confidence"))
        .alias("holiday_confidence_interaction"),
        (F.col("is_hot") * F.col("mom_growth_448")).alias("hot_weather_clothing_growth"),
        (F.col("is_winter") * F.col("mom_growth_445")).alias("winter_food_growth"))
    return panel.select(*FEATURE_COLUMNS)


def feature_engineering_observed_from(stg_sales: DataFrame, stg_fred: DataFrame,
                                      rollup: DataFrame) -> DataFrame:
    """Features with weather flags from the state's observed weather in that
    very month (year included) instead of climate averages."""
    temp, rain = F.col("mean_temp"), F.col("mean_precipitation")
    flags = []
    for name, cond, src in [
            ("is_freezing", temp < 0, temp), ("is_cold", temp.between(0, 15), temp),
            ("is_mild", temp.between(15, 25), temp), ("is_hot", temp > 25, temp),
            ("is_dry", rain == 0, rain), ("is_heavy_rain", rain > 50, rain)]:
        flags.append(F.when(src.isNotNull(), F.when(cond, 1).otherwise(0))
                     .cast("int").alias(name))
    # One row per state and month, but nothing bounds the state codes of raw
    # reports, so Spark chooses the join by the measured size.
    obs = rollup.select(F.col("state").alias("_w_state"),
                        F.col("month").alias("_w_date"), *flags)
    return _features_with_weather(
        sales_features_from(stg_sales), stg_fred,
        lambda p: p.join(obs, (p["state"] == obs["_w_state"])
                         & (p["month"] == obs["_w_date"]), "left"))


# ---------------------------------------------------------------------------
# the whole model graph of one run


class Models:
    """Every model of one run, built lazily from :class:`Inputs`."""

    def __init__(self, inputs: Inputs, **built: DataFrame):
        """``built`` supplies models already materialised (for example read
        back from published tables); the rest are derived on demand."""
        self.inputs = inputs
        self.__dict__.update(built)

    @cached_property
    def stg_census_retail_sales(self):
        return stg_census_retail_sales_from(self.inputs.sales)

    @cached_property
    def stg_fred_economic(self):
        return stg_fred_economic_from(self.inputs.indicators)

    @cached_property
    def stg_weather_stats(self):
        return stg_weather_stats_from(self.inputs.weather)

    @cached_property
    def int_retail_metrics(self):
        return int_retail_metrics_from(self.stg_census_retail_sales)

    @cached_property
    def int_economic_trends(self):
        return int_economic_trends_from(self.stg_fred_economic)

    @cached_property
    def int_inventory_metrics(self):
        return int_inventory_metrics_from(self.stg_census_retail_sales)

    @cached_property
    def mart_retail_analysis(self):
        return mart_retail_analysis_from(self.int_retail_metrics,
                                         self.stg_fred_economic, self.stg_weather_stats)

    @cached_property
    def mart_inventory_planning(self):
        return mart_inventory_planning_from(self.int_inventory_metrics,
                                            self.int_economic_trends,
                                            self.stg_weather_stats)

    @cached_property
    def feature_engineering(self):
        return feature_engineering_from(self.stg_census_retail_sales,
                                        self.stg_fred_economic, self.stg_weather_stats)


def models(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW,
           landed_by: datetime | None = None) -> Models:
    return Models(Inputs(spark, data_dir, now, landed_by))


# ---------------------------------------------------------------------------
# named queries


def stg_census_retail_sales(spark, data_dir, now=L.DEFAULT_NOW):
    """Stored sales rows labelled Valid / Invalid negative sales / share > 1."""
    return models(spark, data_dir, now).stg_census_retail_sales


def stg_fred_economic(spark, data_dir, now=L.DEFAULT_NOW):
    """Indicators with confidence and unemployment filled one month back."""
    return models(spark, data_dir, now).stg_fred_economic


def stg_weather_stats(spark, data_dir, now=L.DEFAULT_NOW):
    """Weather rows with temperature and precipitation labels."""
    return models(spark, data_dir, now).stg_weather_stats


def int_retail_metrics(spark, data_dir, now=L.DEFAULT_NOW):
    """Per-store growth, moving averages and seasonal indices (valid rows)."""
    return models(spark, data_dir, now).int_retail_metrics


def int_economic_trends(spark, data_dir, now=L.DEFAULT_NOW):
    """Four-row rolling indicator means and the sentiment trend label."""
    return models(spark, data_dir, now).int_economic_trends


def int_inventory_metrics(spark, data_dir, now=L.DEFAULT_NOW):
    """Trailing 12-row demand mean, deviation and safety stock per store."""
    return models(spark, data_dir, now).int_inventory_metrics


def mart_retail_analysis(spark, data_dir, now=L.DEFAULT_NOW):
    """Valid store-month metrics with indicators and seasonal weather."""
    return models(spark, data_dir, now).mart_retail_analysis


def mart_inventory_planning(spark, data_dir, now=L.DEFAULT_NOW):
    """Which stores should raise or cut stock, with trend-adjusted stock."""
    return models(spark, data_dir, now).mart_inventory_planning


def feature_engineering(spark, data_dir, now=L.DEFAULT_NOW):
    """Model-ready features per store and month."""
    return models(spark, data_dir, now).feature_engineering


def select_period_from(sales: DataFrame, start, end) -> DataFrame:
    """Rows whose month lies in [start, end]; the filter reaches the scan of a
    stored table and must run before the models' windows."""
    return sales.filter(F.col("month").between(F.lit(start).cast("date"),
                                               F.lit(end).cast("date")))


def select_period(spark, data_dir, start="2020-01-01", end="2024-12-01",
                  now=L.DEFAULT_NOW):
    """The stored sales table restricted to a closed range of months."""
    return select_period_from(Inputs(spark, data_dir, now).sales, start, end)
