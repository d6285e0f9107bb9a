"""Reports behind the planning and accuracy dashboards.

Each report is a query over the marts, the stored tables or the forecast
log.  Statistics (correlations, regressions, quantiles) are computed with
combining aggregates over unpivoted rows, so every group is reduced inside
each partition before it is shuffled; nothing is gathered on the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import indicator_bands as _indicator_bands
from tillwise.functions.columns import clean_state, safe_divide
from tillwise.operators.quantiles import approx_quantiles, cumulative_counts, exact_quantiles
from tillwise.plans import loads as L
from tillwise.plans.forecasts import forecast_vs_actual, latest_forecasts, mape_by
from tillwise.plans.models import CATS, SAFETY_Z, models
from tillwise.sources.tables import Tables


def _by_category(df: DataFrame, keep: list[str], fields: dict[str, str]) -> DataFrame:
    """Unpivot per-category columns into one row per (row, category_code).

    ``fields`` maps an output name to a pattern with ``{c}`` for the code.
    """
    structs = [F.struct(F.lit(c).alias("category_code"),
                        *[F.col(p.format(c=c)).alias(name) for name, p in fields.items()])
               for c in CATS]
    return df.select(*keep, F.explode(F.array(*structs)).alias("_u")) \
        .select(*keep, "_u.*")


# ---------------------------------------------------------------------------
# inventory


def inventory_report(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Each store-month's recommendations and adjusted safety stocks."""
    mart = models(spark, data_dir, now).mart_inventory_planning
    return mart.select("month", "state", "store_id", "stock_recommendation_445",
                       "stock_recommendation_448", "adjusted_safety_stock_445",
                       "adjusted_safety_stock_448")


def stock_status_matrix(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """How often each recommendation was given per state and category."""
    mart = models(spark, data_dir, now).mart_inventory_planning
    long = _by_category(mart, ["state"], {"rec": "stock_recommendation_{c}"})
    return long.groupBy("state", "category_code").agg(
        F.count_if(F.col("rec") == "Increase").alias("increase_count"),
        F.count_if(F.col("rec") == "Decrease").alias("decrease_count"),
        F.count_if(F.col("rec") == "Maintain").alias("maintain_count"))


def safety_stock_comparison(spark: SparkSession, data_dir: str,
                            now: datetime = L.DEFAULT_NOW):
    """Latest month per store: stock on hand beside safety and adjusted stock."""
    m = models(spark, data_dir, now)
    mart = m.mart_inventory_planning
    cols = [f"{p}_{c}" for c in CATS for p in ("safety_stock", "adjusted_safety_stock")]
    latest = mart.groupBy("state", "store_id").agg(
        F.max_by(F.struct("month", *cols), F.col("month")).alias("_l")) \
        .select("state", "store_id", "_l.*")
    long = _by_category(latest, ["state", "store_id", "month"], {
        "safety_stock": "safety_stock_{c}",
        "adjusted_safety_stock": "adjusted_safety_stock_{c}"})
    ops = m.inputs.operations.select("month", "store_id", "category_code",
                                     "inventory_value")
    return long.join(ops, ["month", "store_id", "category_code"], "left").select(
        "state", "store_id", "category_code", "month", "inventory_value",
        "safety_stock", "adjusted_safety_stock")


def recommendation_outcomes(spark: SparkSession, data_dir: str,
                            now: datetime = L.DEFAULT_NOW):
    """Stockouts and lost sales that followed each recommendation."""
    m = models(spark, data_dir, now)
    long = _by_category(m.mart_inventory_planning, ["month", "state", "store_id"],
                        {"recommendation": "stock_recommendation_{c}"})
    ops = m.inputs.operations.select("month", "state", "store_id", "category_code",
                                     "stockout_events", "lost_sales_value")
    j = long.join(ops, ["month", "state", "store_id", "category_code"])
    return j.groupBy("category_code", "recommendation").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("stockout_events") > 0).alias("stockout_rows"),
        F.avg("stockout_events").alias("mean_stockout_events"),
        F.sum("lost_sales_value").alias("lost_sales_value"))


def inventory_turnover(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Sales over stock on hand per month, store and category."""
    i = models(spark, data_dir, now).inputs
    sales = i.sales.select("month", "state", "store_id", "category_445_sales",
                           "category_448_sales")
    ops = i.operations.select("month", "state", "store_id", "category_code",
                              "inventory_value")
    j = ops.join(sales, ["month", "state", "store_id"])
    sales_c = F.when(F.col("category_code") == "445", F.col("category_445_sales")) \
        .otherwise(F.col("category_448_sales"))
    return j.select("month", "state", "store_id", "category_code",
                    sales_c.alias("sales"), "inventory_value",
                    safe_divide(sales_c, F.col("inventory_value")).alias("turnover"))


def stockout_risk(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Share of the last 12 rows where sales beat mean plus safety stock."""
    inv = models(spark, data_dir, now).int_inventory_metrics
    w = Window.partitionBy("state", "store_id").orderBy("month").rowsBetween(-11, 0)
    out = ["month", "state", "store_id"]
    for c in CATS:
        bound = F.col(f"avg_monthly_{c}_sales") + F.col(f"safety_stock_{c}")
        flag = F.when(bound.isNotNull(),
                      F.when(F.col(f"category_{c}_sales") > bound, 1.0).otherwise(0.0))
        out.append(F.avg(flag).over(w).alias(f"stockout_risk_{c}"))
    return inv.select(*out)


def stockout_risk_by_state(spark: SparkSession, data_dir: str,
                           now: datetime = L.DEFAULT_NOW):
    """Mean stockout risk of the stores per month, for states and regions."""
    codes = Tables(spark, data_dir).state_codes
    rows = stockout_risk(spark, data_dir, now).join(codes, "state")
    areas = F.explode(F.array(
        F.struct(F.lit("state").alias("level"), F.col("state").alias("area")),
        F.struct(F.lit("region").alias("level"), F.col("region").alias("area"))))
    return rows.select("month", areas.alias("_a"), *[f"stockout_risk_{c}" for c in CATS]) \
        .groupBy("month", F.col("_a.level").alias("level"), F.col("_a.area").alias("area")) \
        .agg(*[f(f"stockout_risk_{c}").alias(f"{name}_{c}") for c in CATS
               for f, name in ((F.avg, "stockout_risk"), (F.count, "stores"))])


def service_level_calibration(spark: SparkSession, data_dir: str, level_percent: int = 95,
                              now: datetime = L.DEFAULT_NOW):
    """How often the safety stock covered a month's sales, per state and category.

    A month's need is the factor with which its safety stock would just have
    covered its sales.  ``factor_needed`` is the smallest need that covers at
    least ``level_percent`` of the group's rows.
    """
    long = _by_category(models(spark, data_dir, now).int_inventory_metrics, ["state"], {
        "sales": "category_{c}_sales", "mean": "avg_monthly_{c}_sales",
        "std": "std_monthly_{c}_sales"})
    needs = long.filter(F.col("std") > 0).select(
        "state", "category_code", ((F.col("sales") - F.col("mean")) / F.col("std")).alias("need"))
    # The group's key may be null, which a join would lose.
    known = cumulative_counts(needs.withColumn("state", F.struct("state")),
                              ["state", "category_code"], "need")
    covered = F.sum(F.when(F.col("need") <= SAFETY_Z, F.col("rows")).otherwise(0))
    enough = 100 * F.col("rows_upto") >= level_percent * F.col("n")
    return known.groupBy("state.state", "category_code").agg(
        F.sum("rows").alias("n_rows"), (covered / F.sum("rows")).alias("achieved_level"),
        F.min(F.when(enough, F.col("need"))).alias("factor_needed"))


def replenishment_plan(spark: SparkSession, data_dir: str, model_name: str = "gbm_v3",
                       now: datetime = L.DEFAULT_NOW):
    """What each store should order per month and category: forecast sales plus
    last month's safety stock, less last month's closing stock."""
    m = models(spark, data_dir, now)
    forecasts = latest_forecasts(spark, data_dir).filter(F.col("model_name") == model_name)
    plan = _by_category(forecasts, ["month", "state", "store_id"],
                        {"expected_sales": "forecast_{c}_sales"})
    next_month = F.add_months("month", 1).alias("month")
    safety = _by_category(m.mart_inventory_planning, ["month", "state", "store_id"],
                          {"safety_stock": "adjusted_safety_stock_{c}"}) \
        .select(next_month, "state", "store_id", "category_code", "safety_stock")
    stock = m.inputs.operations.select(next_month, "store_id", "category_code",
                                       F.col("inventory_value").alias("stock_on_hand"))
    order = F.col("expected_sales") + F.col("safety_stock") - F.col("stock_on_hand")
    return plan.join(safety, ["month", "state", "store_id", "category_code"], "left") \
        .join(stock, ["month", "store_id", "category_code"], "left") \
        .select("month", "state", "store_id", "category_code", "expected_sales",
                "safety_stock", "stock_on_hand",
                F.when(order < 0, 0.0).otherwise(order).alias("order_value"))


def stock_transfers_from(plan: DataFrame) -> DataFrame:
    """Who sends how much surplus stock to whom, within a state.

    Senders and receivers of a month, state and category each stand in a row, as
    long as their surplus or need.  Laid side by side, every stretch between two
    ends belongs to one sender and one receiver, which gives the transfers without
    pairing stores.
    """
    group = ["month", "state", "category_code"]
    balance = F.col("stock_on_hand") - F.col("expected_sales") - F.col("safety_stock")
    stores = plan.select(*group, "store_id", balance.alias("balance")).filter("balance <> 0") \
        .withColumn("sends", F.col("balance") > 0)
    row = Window.partitionBy(*group, "sends").orderBy("store_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = stores.withColumn("end", F.sum(F.abs("balance")).over(row))
    along = Window.partitionBy(*group).orderBy("end", "sends", "store_id")
    back = Window.partitionBy(*group).orderBy(F.col("end").desc(), F.col("sends").desc(), F.col("store_id").desc())
    nearest = lambda which: F.last(F.when(which, F.col("store_id")), ignorenulls=True).over(back)
    return ends.select(
        *group, nearest(F.col("sends")).alias("from_store"), nearest(~F.col("sends")).alias("to_store"),
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0.0))).alias("value")) \
        .filter("from_store is not null and to_store is not null and value > 0")


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus stock that stores of a state can pass on before anything is ordered."""
    return stock_transfers_from(replenishment_plan(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Each month's sales, growth, forecast error, stock advice, stockouts, costs
    and economic setting in one row."""
    m = models(spark, data_dir, now)
    sales = m.mart_retail_analysis.groupBy("month").agg(
        *[F.sum(f"category_{c}_sales").alias(f"total_{c}_sales") for c in CATS],
        *[F.max(x).alias(x) for x in ("consumer_confidence", "unemployment_rate")])
    earlier = sales.select(F.add_months("month", 12).alias("month"),
                           *[F.col(f"total_{c}_sales").alias(f"_before_{c}") for c in CATS])
    errors = mape_by(forecast_vs_actual(spark, data_dir, now), ["month"])
    advice = m.mart_inventory_planning.groupBy("month").agg(*[
        F.count_if(F.col(f"stock_recommendation_{c}") == word).alias(f"{word.lower()}_{c}")
        for c in CATS for word in ("Increase", "Decrease")])
    costs = m.inputs.operations.groupBy("month").agg(
        F.sum("stockout_events").alias("stockout_events"),
        F.sum("lost_sales_value").alias("lost_sales_value"),
        F.sum("total_carrying_cost").alias("carrying_cost"))
    out = sales
    for part in (earlier, errors, advice, costs):
        out = out.join(part, "month", "left")
    total, before = (lambda c: F.col(f"total_{c}_sales")), (lambda c: F.col(f"_before_{c}"))
    return out.select(
        "month", *[f"total_{c}_sales" for c in CATS],
        *[safe_divide(total(c) - before(c), before(c)).alias(f"yoy_growth_{c}") for c in CATS],
        *[f"mape_{c}" for c in CATS],
        *[F.coalesce(f"{word}_{c}", F.lit(0)).alias(f"{word}_{c}")
          for c in CATS for word in ("increase", "decrease")],
        "stockout_events", "lost_sales_value", "carrying_cost", "consumer_confidence",
        "unemployment_rate")


def sales_outliers(spark: SparkSession, data_dir: str, k: float = 3.0,
                   now: datetime = L.DEFAULT_NOW):
    """Store-months more than k trailing deviations from the trailing mean."""
    inv = models(spark, data_dir, now).int_inventory_metrics
    long = _by_category(inv, ["month", "state", "store_id"], {
        "sales": "category_{c}_sales", "trailing_mean": "avg_monthly_{c}_sales",
        "trailing_std": "std_monthly_{c}_sales"})
    dev = F.col("sales") - F.col("trailing_mean")
    return long.filter((F.col("trailing_std") > 0) & (F.abs(dev) > k * F.col("trailing_std"))) \
        .select("month", "state", "store_id", "category_code", "sales", "trailing_mean",
                "trailing_std", (dev / F.col("trailing_std")).alias("z"))


# ---------------------------------------------------------------------------
# sales panels


def state_sales_panel_from(sales: DataFrame) -> DataFrame:
    """Store rows summed to one row per (month, state)."""
    agg = sales.groupBy("month", "state").agg(
        F.sum("category_445_sales").alias("category_445_sales"),
        F.sum("category_448_sales").alias("category_448_sales"),
        F.max("national_445_total").alias("national_445_total"),
        F.max("national_448_total").alias("national_448_total"),
        F.count("store_id").alias("n_stores"))
    return agg.select(
        "month", "state", "category_445_sales",
        safe_divide("category_445_sales", "national_445_total").alias("category_445_share"),
        "category_448_sales",
        safe_divide("category_448_sales", "national_448_total").alias("category_448_share"),
        "national_445_total", "national_448_total", "n_stores")


def state_sales_panel(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """State-level monthly sales with shares of the national totals."""
    return state_sales_panel_from(models(spark, data_dir, now).inputs.sales)


def market_share(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Each state's national share per month and its change from the
    state's previous row."""
    panel = state_sales_panel(spark, data_dir, now)
    w = Window.partitionBy("state").orderBy("month")
    return panel.select(
        "month", "state",
        F.col("category_445_share").alias("share_445"),
        F.col("category_448_share").alias("share_448"),
        (F.col("category_445_share") - F.lag("category_445_share").over(w))
        .alias("share_change_445"),
        (F.col("category_448_share") - F.lag("category_448_share").over(w))
        .alias("share_change_448"))


def region_sales_summary(spark: SparkSession, data_dir: str,
                         now: datetime = L.DEFAULT_NOW):
    """Monthly sales, store counts and growth per census region."""
    panel = state_sales_panel(spark, data_dir, now)
    # Region codes are keyed by two-letter state: at most 676 rows.
    codes = F.broadcast(Tables(spark, data_dir).state_codes.select("state", "region"))
    agg = panel.join(codes, "state").groupBy("month", "region").agg(
        F.sum("category_445_sales").alias("category_445_sales"),
        F.sum("category_448_sales").alias("category_448_sales"),
        F.sum("n_stores").alias("n_stores"))
    w = Window.partitionBy("region").orderBy("month")
    out = ["month", "region", "category_445_sales", "category_448_sales", "n_stores"]
    for c in CATS:
        x = F.col(f"category_{c}_sales")
        prev = F.lag(x).over(w)
        out.append(safe_divide(x - prev, prev).alias(f"mom_growth_{c}"))
    return agg.select(*out)


def sales_gaps(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Months missing inside each store's sales history."""
    sales = models(spark, data_dir, now).inputs.sales.select("state", "store_id", "month")
    span = sales.groupBy("state", "store_id").agg(
        F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    # One row per month of each store's own span: bounded by its history.
    every = span.select("state", "store_id", F.explode(
        F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month"))
    return every.join(sales, ["state", "store_id", "month"], "left_anti") \
        .select("state", "store_id", "month")


# ---------------------------------------------------------------------------
# analysis mart reports


def economic_impact(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Analysis-mart sales beside the month's indicators (months with
    indicator rows only)."""
    m = models(spark, data_dir, now)
    ind = m.stg_fred_economic.select("month", "consumer_confidence",
                                     "unemployment_rate", "inflation_rate")
    mart = m.mart_retail_analysis.select("month", "state", "store_id",
                                         "category_445_sales", "category_448_sales")
    return mart.join(F.broadcast(ind), "month", "inner")


def sales_index_vs_confidence(spark: SparkSession, data_dir: str,
                              now: datetime = L.DEFAULT_NOW):
    """Monthly total sales as an index (first month = 100) with indicators."""
    mart = models(spark, data_dir, now).mart_retail_analysis
    monthly = mart.groupBy("month").agg(
        F.sum("category_445_sales").alias("total_445_sales"),
        F.sum("category_448_sales").alias("total_448_sales"),
        F.max("consumer_confidence").alias("consumer_confidence"),
        F.max("unemployment_rate").alias("unemployment_rate"))
    # One row per month: a window over the whole table stays small.
    first = Window.orderBy("month").rowsBetween(Window.unboundedPreceding,
                                                Window.unboundedFollowing)
    j = monthly.select("*", F.first("total_445_sales").over(first).alias("_b445"),
                       F.first("total_448_sales").over(first).alias("_b448"))
    return j.select(
        "month", "total_445_sales", "total_448_sales",
        (F.lit(100.0) * safe_divide("total_445_sales", "_b445")).alias("sales_index_445"),
        (F.lit(100.0) * safe_divide("total_448_sales", "_b448")).alias("sales_index_448"),
        "consumer_confidence", "unemployment_rate")


CORRELATION_VARIABLES = ["category_445_sales", "category_448_sales",
                         "consumer_confidence", "unemployment_rate", "inflation_rate"]


def _pair_stats(y: Column, x: Column, prefix: str) -> list[Column]:
    """count, covariance and both variances over rows where both are present."""
    both = y.isNotNull() & x.isNotNull()
    yy, xx = F.when(both, y), F.when(both, x)
    return [F.count_if(both).alias(f"{prefix}_n"),
            F.covar_samp(yy, xx).alias(f"{prefix}_cov"),
            F.var_samp(yy).alias(f"{prefix}_vy"),
            F.var_samp(xx).alias(f"{prefix}_vx")]


def indicator_correlation(spark: SparkSession, data_dir: str,
                          now: datetime = L.DEFAULT_NOW):
    """Pearson r for each pair of sales and indicator columns of the mart."""
    mart = models(spark, data_dir, now).mart_retail_analysis
    v = CORRELATION_VARIABLES
    pairs = [(a, b) for i, a in enumerate(v) for b in v[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        aggs += _pair_stats(F.col(a), F.col(b), f"p{k}")
    row = mart.agg(*aggs)
    parts = []
    for k, (a, b) in enumerate(pairs):
        vy, vx, cov = F.col(f"p{k}_vy"), F.col(f"p{k}_vx"), F.col(f"p{k}_cov")
        r = F.when((vy > 0) & (vx > 0), cov / F.sqrt(vy * vx))
        parts.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                              F.col(f"p{k}_n").cast("bigint").alias("n"),
                              r.cast("double").alias("r")))
    return row.select(F.explode(F.array(*parts)).alias("_p")).select("_p.*")


def _regression(long: DataFrame, groups: list[str]) -> DataFrame:
    y, x = F.col("y"), F.col("x")
    agg = long.groupBy(*groups).agg(*_pair_stats(y, x, "s"))
    vy, vx, cov = F.col("s_vy"), F.col("s_vx"), F.col("s_cov")
    return agg.select(
        *groups, F.col("s_n").cast("bigint").alias("n"),
        F.when(vx > 0, cov / vx).alias("slope"),
        F.when((vx > 0) & (vy > 0), cov * cov / (vx * vy)).alias("r2"))


def _weather_long(mart: DataFrame, keep: list[str]) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("category_code"), F.lit(r).alias("regressor"),
                        F.col(f"category_{c}_sales").alias("y"), F.col(r).alias("x"))
               for c in CATS for r in ("mean_temp", "mean_precipitation")]
    return mart.select(*keep, F.explode(F.array(*structs)).alias("_u")).select(*keep, "_u.*")


def weather_effect(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Count, slope and r-squared of sales on temperature and precipitation."""
    mart = models(spark, data_dir, now).mart_retail_analysis
    return _regression(_weather_long(mart, []), ["category_code", "regressor"])


def state_weather_effect(spark: SparkSession, data_dir: str,
                         now: datetime = L.DEFAULT_NOW):
    """The weather regression estimated separately for every state."""
    mart = models(spark, data_dir, now).mart_retail_analysis
    return _regression(_weather_long(mart, ["state"]),
                       ["state", "category_code", "regressor"])


def season(month: str = "month") -> Column:
    """Meteorological season of a month: winter starts in December."""
    m = F.month(month)
    return (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer").otherwise("autumn"))

QUARTILES = ([0.25, 0.5, 0.75], ["p25", "median", "p75"])
DIST_COLUMNS = ["category_code", "season", "n", "min_sales", "p25", "median", "p75",
                "max_sales"]


def _seasonal_long(spark, data_dir, now):
    mart = models(spark, data_dir, now).mart_retail_analysis
    long = _by_category(mart.withColumn("season", season()), ["season"],
                        {"sales": "category_{c}_sales"})
    return long


def seasonal_distribution(spark: SparkSession, data_dir: str,
                          now: datetime = L.DEFAULT_NOW):
    """Exact minimum, quartiles and maximum of sales per category and season."""
    q = exact_quantiles(_seasonal_long(spark, data_dir, now),
                        ["category_code", "season"], "sales", *QUARTILES)
    return q.withColumnRenamed("min", "min_sales").withColumnRenamed("max", "max_sales") \
        .select(*DIST_COLUMNS)


def seasonal_distribution_approx(spark: SparkSession, data_dir: str,
                                 now: datetime = L.DEFAULT_NOW):
    """The seasonal quartiles from bounded-size summaries, for huge panels."""
    q = approx_quantiles(_seasonal_long(spark, data_dir, now),
                         ["category_code", "season"], "sales", *QUARTILES)
    return q.withColumnRenamed("min", "min_sales").withColumnRenamed("max", "max_sales") \
        .select(*DIST_COLUMNS)


# ---------------------------------------------------------------------------
# indicators and weather


def trend_changes(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Months whose sentiment trend label differs from the previous month's."""
    trends = models(spark, data_dir, now).int_economic_trends
    g = Window.orderBy("month")
    prev = F.lag("consumer_sentiment_trend").over(g)
    return trends.select("month", prev.alias("previous_trend"),
                         "consumer_sentiment_trend") \
        .filter(F.col("previous_trend").isNotNull()
                & (F.col("previous_trend") != F.col("consumer_sentiment_trend")))


def indicator_bands(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Each month's indicators labelled by the documented bands."""
    stg = models(spark, data_dir, now).stg_fred_economic
    return stg.select("month", *_indicator_bands())


def state_weather_profile(spark: SparkSession, data_dir: str, state: str = "TX",
                          now: datetime = L.DEFAULT_NOW):
    """One state's climate profile, months in order."""
    w = models(spark, data_dir, now).inputs.weather
    return w.filter(F.col("state") == clean_state(F.lit(state))) \
        .select("state", "month", "mean_temp", "mean_precipitation").orderBy("month")


# ---------------------------------------------------------------------------
# operations


def business_kpis(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Yearly carrying cost, stockouts, labour efficiency, lost sales and
    decision time per state and category, with falls against the prior year."""
    ops = models(spark, data_dir, now).inputs.operations
    hours = F.timestamp_diff("MICROSECOND", F.col("decision_request_time"),
                             F.col("decision_made_time")) / F.lit(3.6e9)
    yearly = ops.groupBy(F.year("month").cast("int").alias("year"), "state",
                         "category_code").agg(
        F.sum("total_carrying_cost").alias("carrying_cost"),
        F.sum("stockout_events").alias("stockout_events"),
        F.sum("lost_sales_value").alias("lost_sales_value"),
        F.sum("labor_hours_planned").alias("_planned"),
        F.sum("labor_hours_actual").alias("_actual"),
        F.avg(hours).alias("mean_decision_hours"))
    w = Window.partitionBy("state", "category_code").orderBy("year")
    prev = F.lag(F.struct("year", "carrying_cost", "stockout_events")).over(w)
    y = yearly.withColumn("_prev", prev)
    is_prior = F.col("_prev.year") == F.col("year") - 1

    def fall(cur, before):
        return F.when(is_prior, 1 - safe_divide(F.col(cur).cast("double"),
                                                F.col(before).cast("double")))
    return y.select(
        "year", "state", "category_code", "carrying_cost",
        fall("carrying_cost", "_prev.carrying_cost").alias("carrying_cost_reduction"),
        "stockout_events",
        fall("stockout_events", "_prev.stockout_events").alias("stockout_reduction"),
        (1 - safe_divide("_actual", "_planned")).alias("labor_efficiency"),
        "lost_sales_value", "mean_decision_hours")


# ---------------------------------------------------------------------------
# landings


def duplicate_landings(spark: SparkSession, data_dir: str):
    """Files landed more than once per feed, and whether the copies agree."""
    t = Tables(spark, data_dir)
    parts = []
    for feed, df in [("sales", t.sales_feed), ("indicators", t.indicator_feed),
                     ("weather", t.weather_feed)]:
        # Bodies are compared by a 256-bit digest so the aggregate state stays
        # small however large the files are.
        digest = F.sha2(F.col("body"), 256)
        agg = df.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("landed_at").alias("landings"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count_if(F.col("body").isNull()).alias("_nulls"),
            F.min(digest).alias("_lo"), F.max(digest).alias("_hi"))
        same = (F.col("_nulls") == F.col("copies")) | (
            (F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi")))
        parts.append(agg.filter(F.col("copies") > 1).select(
            F.lit(feed).alias("feed"), "file_name", "copies", "landings",
            "first_landed_at", "last_landed_at", same.alias("same_body")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
