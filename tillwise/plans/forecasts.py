"""Forecast accuracy, baselines and the demand forecaster.

The forecast log is joined to the stored sales table on (month, state,
store_id) -- a shuffle join of two tables that both grow with the number of
stores.  Error metrics are combining aggregates.

``demand_forecast`` learns, with Spark MLlib, how to weigh several simple
forecasts of a store-month (previous month, three-month mean, last year,
last year adjusted by the recent year-over-year change), each scaled by the
seasonal-naive baseline so one model serves stores of every size.  Only
values from earlier months enter.  Training and scoring are distributed.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import safe_divide
from tillwise.operators import storage
from tillwise.operators.latest import latest_per_key
from tillwise.plans import loads as L
from tillwise.plans.models import CATS, models
from tillwise.session import fresh_location, materialize
from tillwise.sources.tables import Tables

TARGET_PERCENT = 15.0


def forecast_vs_actual_from(log: DataFrame, sales: DataFrame) -> DataFrame:
    actual = sales.select("month", "state", "store_id",
                          F.col("category_445_sales").alias("actual_445_sales"),
                          F.col("category_448_sales").alias("actual_448_sales"))
    return log.join(actual, ["month", "state", "store_id"], "left").select(
        "forecast_id", "model_name", "horizon_months", "run_at", "month", "state",
        "store_id", "actual_445_sales", "forecast_445_sales", "actual_448_sales",
        "forecast_448_sales")


def forecast_vs_actual(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Every logged forecast beside the actual sales of its target month."""
    return forecast_vs_actual_from(Tables(spark, data_dir).forecast_log,
                                   models(spark, data_dir, now).inputs.sales)


def _ape(c: str):
    """abs(actual - forecast) / actual with the signed denominator; NULL when
    either is missing or the actual is 0."""
    a, f = F.col(f"actual_{c}_sales"), F.col(f"forecast_{c}_sales")
    return F.when(a.isNotNull() & f.isNotNull() & (a != 0), F.abs(a - f) / a)


def mape_by(pairs: DataFrame, groups: list[str]) -> DataFrame:
    aggs = []
    for c in CATS:
        aggs += [(F.lit(100.0) * F.avg(_ape(c))).alias(f"mape_{c}"),
                 F.count(_ape(c)).alias(f"n_{c}")]
    return pairs.groupBy(*groups).agg(*aggs)


def forecast_mape(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """MAPE per model, month and state."""
    return mape_by(forecast_vs_actual(spark, data_dir, now),
                   ["model_name", "month", "state"]).select(
        "model_name", "month", "state", "mape_445", "n_445", "mape_448", "n_448")


def forecast_accuracy_gauge(spark: SparkSession, data_dir: str,
                            now: datetime = L.DEFAULT_NOW):
    """Overall MAPE per model and horizon against the 15 percent target."""
    m = mape_by(forecast_vs_actual(spark, data_dir, now), ["model_name", "horizon_months"])
    return m.select("model_name", "horizon_months", "mape_445", "mape_448",
                    *[F.when(F.col(f"mape_{c}").isNotNull(),
                             F.col(f"mape_{c}") < TARGET_PERCENT).alias(f"meets_target_{c}")
                      for c in CATS])


def latest_forecasts(spark: SparkSession, data_dir: str):
    """Most recent logged forecast per model, target month and store."""
    log = Tables(spark, data_dir).forecast_log
    ranked = log.withColumn("_neg_h", -F.col("horizon_months"))
    out = latest_per_key(ranked, ["model_name", "month", "store_id"],
                         ["run_at", "_neg_h", "forecast_id"])
    return out.select("model_name", "month", "store_id", "forecast_id", "run_at",
                      "horizon_months", "state", "forecast_445_sales",
                      "forecast_448_sales")


def best_model_per_store(spark: SparkSession, data_dir: str,
                         now: datetime = L.DEFAULT_NOW):
    """Per store and category, the model with the lowest 1-month-ahead MAPE."""
    pairs = forecast_vs_actual(spark, data_dir, now).filter(F.col("horizon_months") == 1)
    structs = [F.struct(F.lit(c).alias("category_code"),
                        F.col(f"actual_{c}_sales").alias("a"),
                        F.col(f"forecast_{c}_sales").alias("f")) for c in CATS]
    long = pairs.select("store_id", "model_name", F.explode(F.array(*structs)).alias("_u")) \
        .select("store_id", "model_name", "_u.*")
    a, f = F.col("a"), F.col("f")
    ape = F.when(a.isNotNull() & f.isNotNull() & (a != 0), F.abs(a - f) / F.abs(a))
    per_model = long.groupBy("store_id", "category_code", "model_name").agg(
        (F.lit(100.0) * F.avg(ape)).alias("mape"), F.count(ape).alias("n")) \
        .filter(F.col("n") > 0)
    # Least mape; ties to the alphabetically first model name.
    best = per_model.groupBy("store_id", "category_code").agg(
        F.min_by(F.struct("model_name", "mape", "n"),
                 F.struct("mape", "model_name")).alias("_b"))
    return best.select("store_id", "category_code", "_b.model_name", "_b.mape", "_b.n")


def naive_baseline_from(features: DataFrame) -> DataFrame:
    """Last year's same month, else the mean of the three previous months."""
    return features.select(
        "month", "state", "store_id",
        F.col("target_445").alias("actual_445_sales"),
        F.coalesce("prev_year_445", "moving_avg_3m_445").alias("forecast_445_sales"),
        F.col("target_448").alias("actual_448_sales"),
        F.coalesce("prev_year_448", "moving_avg_3m_448").alias("forecast_448_sales"))


def naive_forecast_baseline(spark: SparkSession, data_dir: str,
                            now: datetime = L.DEFAULT_NOW):
    """A seasonal-naive baseline forecast for every feature row."""
    return naive_baseline_from(models(spark, data_dir, now).feature_engineering)


# ---------------------------------------------------------------------------
# the trained forecaster

TRAIN_CUTOFF = date(2024, 7, 1)
SCORE_END = date(2024, 12, 1)
CANDIDATES = ["c_seasonal", "c_prev_month", "c_moving_avg", "c_prev_year"]


def _design(features: DataFrame) -> DataFrame:
    """Candidate forecasts of both categories, each divided by the baseline.

    The baseline is last year's same month, else the mean of the three
    previous months.  Candidates use only earlier rows of the store's series:
    the previous month, the three-month mean, last year's value, and last
    year's value scaled by the year-over-year change of the last three
    months (lags 1-3 over lags 13-15).  Dividing by the baseline lets stores
    of every size share one model.  Columns are suffixed with the category.
    """
    w = Window.partitionBy("state", "store_id").orderBy("month")
    cols = ["month", "state", "store_id"]
    for c in CATS:
        t = F.col(f"target_{c}")
        p1, p2, p3 = F.col(f"prev_month_{c}"), F.col(f"prev_2month_{c}"), F.lag(t, 3).over(w)
        p12, ma = F.col(f"prev_year_{c}"), F.col(f"moving_avg_3m_{c}")
        p13, p14, p15 = (F.lag(t, k).over(w) for k in (13, 14, 15))
        base = F.coalesce(p12, ma)
        yoy = safe_divide(p1 + p2 + p3, p13 + p14 + p15)
        cands = {"c_seasonal": p12 * yoy, "c_prev_month": p1, "c_moving_avg": ma,
                 "c_prev_year": p12}
        cols += [t.alias(f"y_{c}"), base.alias(f"base_{c}")]
        # A missing candidate stands in as the baseline itself (ratio 1).
        cols += [F.coalesce(safe_divide(v, base), F.lit(1.0)).alias(f"{k}_{c}")
                 for k, v in cands.items()]
    return features.select(*cols)


def _assembler(c: str):
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=[f"{k}_{c}" for k in CANDIDATES], outputCol="features")


#: Name of these forecasts in the forecast log.
DEMAND_MODEL = "feature_stack"


def fit_forecaster(design: DataFrame, cutoff: date = TRAIN_CUTOFF):
    """Fit one linear stack of the candidates per category (MLlib, Huber
    loss, so a few extreme months do not dominate) on rows before
    ``cutoff``.  ``design`` comes from :func:`_design`."""
    from pyspark.ml.regression import LinearRegression

    fitted = {}
    for c in CATS:
        label = safe_divide(F.col(f"y_{c}"), F.col(f"base_{c}"))
        train = design.filter((F.col("month") < F.lit(cutoff)) & (F.col(f"base_{c}") > 0)
                              & label.isNotNull()) \
            .withColumn("label", label)
        fitted[c] = LinearRegression(featuresCol="features", labelCol="label",
                                     loss="huber").fit(_assembler(c).transform(train))
    return fitted


def score_forecaster(fitted, design: DataFrame, start: date = TRAIN_CUTOFF,
                     end: date = SCORE_END) -> DataFrame:
    """Forecasts for design rows with month in [start, end]: the fitted ratio
    times the baseline (the baseline itself when it is not positive)."""
    out = design.filter(F.col("month").between(F.lit(start), F.lit(end)))
    for c in CATS:
        base = F.col(f"base_{c}")
        out = fitted[c].transform(_assembler(c).transform(out)).select(
            *[x for x in out.columns],
            F.when(base > 0, F.greatest(F.col("prediction"), F.lit(0.0)) * base)
            .otherwise(base).alias(f"forecast_{c}_sales"))
    return out.select("month", "state", "store_id", "forecast_445_sales",
                      "forecast_448_sales")


def demand_forecast(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW,
                    cutoff: date = TRAIN_CUTOFF, end: date = SCORE_END,
                    root: str | None = None) -> DataFrame:
    """Next-month food and clothing forecasts for July to December 2024.

    The design rows are computed once and materialised: the fit passes over
    them many times and the scoring reads them again.  The models are saved under
    their training cutoff, and the forecasts join the forecast log below ``root``
    (a new shared folder if none is given); a retry at the same ``now`` adds none.
    """
    root = root or fresh_location(spark, "forecasts")
    design = materialize(_design(models(spark, data_dir, now).feature_engineering))
    fitted = fit_forecaster(design, cutoff)
    for c, model in fitted.items():
        model.write().overwrite().save(f"{root}/models/trained-before-{cutoff}/category_{c}")
    found = materialize(score_forecaster(fitted, design, cutoff, end), "forecasts")
    stored = storage.read_current(spark, root, "forecast_log")
    ids = Tables(spark, data_dir).forecast_log.select("forecast_id")
    if stored is not None:
        ids = ids.unionByName(stored.select("forecast_id"))
    first_id = (ids.agg(F.max("forecast_id")).first()[0] or 0) + 1
    storage.append_run(found.select(
        (F.monotonically_increasing_id() + first_id).alias("forecast_id"),
        F.lit(now).cast("timestamp_ntz").alias("run_at"), F.lit(DEMAND_MODEL).alias("model_name"),
        F.lit(1).alias("horizon_months"), *found.columns), root, "forecast_log", now)
    return found


# ---------------------------------------------------------------------------
# the monthly forecast run

MONTHLY_MODEL = "monthly_stack"
HORIZONS = (1, 2, 3)
# Months between a store's last known month and the forecast month on which the
# model learns.  Sales land up to a quarter late.
TRAIN_GAPS = range(1, 7)
RATIOS = ["recent", "last_year", "trend", "trend_two_years", "slow_trend"]


def _store_series(sales: DataFrame, state_codes: DataFrame) -> DataFrame:
    """One row per store: its state, last month and sales by month number.

    A store's series has one entry per month, so it is small however many
    stores there are.  Months are counted from year 0.
    """
    number = (F.year("month") * 12 + F.month("month")).cast("int")
    values = [f"category_{c}_sales" for c in CATS]
    monthly = sales.join(state_codes.select("state"), "state", "left_semi") \
        .groupBy("store_id", number.alias("n")).agg(
            F.min(F.struct("state", *values)).alias("row"))
    return monthly.groupBy("store_id").agg(
        F.max_by("row.state", "n").alias("state"), F.max("n").alias("last"),
        *[F.map_from_entries(F.collect_list(F.when(
            F.col(f"row.category_{c}_sales").isNotNull(),
            F.struct("n", f"row.category_{c}_sales")))).alias(f"sales_{c}") for c in CATS])


def _ratios(rows: DataFrame, c: str) -> DataFrame:
    """Simple forecasts of month ``target`` from what was known in month ``last``.

    ``base`` is last year's value, else the mean of the last three months; the
    others are divided by it, so that stores of every size share one model.
    """
    at = lambda month: F.try_element_at(F.col(f"sales_{c}"), month.cast("int"))
    last, target = F.col("last"), F.col("target")

    def mean(first: int, months: int):
        known = F.filter(F.array(*[at(last - first - k) for k in range(months)]),
                         lambda v: v.isNotNull())
        return safe_divide(F.aggregate(known, F.lit(0.0), lambda a, v: a + v),
                           F.size(known).cast("double"))

    rows = rows.withColumns({
        "m3": mean(0, 3), "m3_1": mean(12, 3), "m3_2": mean(24, 3),
        "m12": mean(0, 12), "m12_1": mean(12, 12),
        "y1": F.when(target - 12 <= last, at(target - 12)),
        "y2": F.when(target - 24 <= last, at(target - 24))})
    base = F.coalesce("y1", "m3")
    simple = {
        "recent": F.col("m3"), "last_year": F.col("y1"),
        "trend": F.col("y1") * safe_divide("m3", "m3_1"),
        "trend_two_years": F.col("y2") * safe_divide("m3", "m3_2"),
        "slow_trend": F.col("y1") * safe_divide("m12", "m12_1")}
    fallback = F.coalesce(simple["trend"], base)
    return rows.withColumns({
        "base": base, "actual": at(target),
        **{k: F.coalesce(safe_divide(F.coalesce(v, fallback), base), F.lit(1.0))
           for k, v in simple.items()}})


def _fit_monthly(series: DataFrame, c: str):
    """Weights of the simple forecasts, learnt on every known store-month as seen
    from one to six months before.  None without a usable row."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    past = series.select("store_id", f"sales_{c}", F.explode(
        F.map_keys(f"sales_{c}")).alias("target")) \
        .select("*", F.explode(F.array(*map(F.lit, TRAIN_GAPS))).alias("gap")) \
        .withColumn("last", F.col("target") - F.col("gap"))
    rows = _ratios(past, c).filter(F.col("base") > 0).select(
        *RATIOS, (F.col("actual") / F.col("base")).alias("label"))
    train = materialize(VectorAssembler(inputCols=RATIOS, outputCol="features")
                        .transform(rows).select("features", "label"), "forecast-training")
    if train.isEmpty():
        return None
    return LinearRegression(loss="huber", regParam=1e-4).fit(train)


def monthly_forecasts_from(sales: DataFrame, state_codes: DataFrame, run_at: datetime,
                           first_id: int, model_root: str | None = None) -> DataFrame:
    """Forecasts of the run month and the two after it for every known store.

    ``sales`` is the stored table as known at ``run_at``.  A store without a
    usable model input gets the mean of its known sales, and 0 in a category it
    never sold.  The fitted models are saved below ``model_root`` if given.
    """
    series = materialize(_store_series(sales, state_codes), "store-series")
    start = run_at.year * 12 + run_at.month
    out = series.withColumn("horizon_months", F.explode(F.array(*map(F.lit, HORIZONS)))) \
        .withColumn("target", F.lit(start - 1) + F.col("horizon_months"))
    for c in CATS:
        model = _fit_monthly(series, c)
        kept = [x for x in out.columns]
        scored = _ratios(out, c)
        ratio = F.lit(1.0)
        if model is not None:
            if model_root:
                model.write().overwrite().save(f"{model_root}/category_{c}")
            ratio = F.lit(float(model.intercept)) + sum(
                F.lit(float(w)) * F.col(r) for w, r in zip(model.coefficients, RATIOS))
        known = F.map_values(f"sales_{c}")
        mean = safe_divide(F.aggregate(known, F.lit(0.0), lambda a, v: a + v),
                           F.size(known).cast("double"))
        out = scored.select(*kept, F.coalesce(
            F.when(F.col("base") > 0, F.greatest(ratio, F.lit(0.0)) * F.col("base")),
            mean, F.lit(0.0)).alias(f"forecast_{c}_sales"))
    lowest = series.agg(F.min("store_id")).first()[0] or 0
    year = F.floor((F.col("target") - 1) / 12).cast("int")
    return out.select(
        (F.lit(first_id) + (F.col("store_id") - F.lit(lowest)) * len(HORIZONS)
         + F.col("horizon_months") - 1).cast("bigint").alias("forecast_id"),
        F.lit(run_at).cast("timestamp_ntz").alias("run_at"),
        F.lit(MONTHLY_MODEL).alias("model_name"), "horizon_months",
        F.make_date(year, F.col("target") - year * 12, F.lit(1)).alias("month"),
        "state", "store_id", "forecast_445_sales", "forecast_448_sales")


def log_monthly_forecasts(spark: SparkSession, data_dir: str,
                          run_at: datetime = datetime(2024, 10, 2, 6, 0, 0),
                          root: str | None = None) -> DataFrame:
    """The monthly forecast run: forecast every store's next three months from
    what had landed by ``run_at`` and append them to the stored forecast log.

    Returns the run's rows.  A retry adds none.  The log below ``root`` has the
    columns of ``forecast_log``, so the accuracy reports read it as it is.
    Without a ``root`` it is made in a new shared folder.
    """
    root = root or fresh_location(spark, "forecasts")
    at = F.lit(run_at).cast("timestamp_ntz")
    stored = storage.read_current(spark, root, "forecast_log")
    if stored is None or stored.filter(F.col("run_at") == at).isEmpty():
        t = Tables(spark, data_dir)
        logs = t.forecast_log.select("forecast_id")
        if stored is not None:
            logs = logs.unionByName(stored.select("forecast_id"))
        first_id = (logs.agg(F.max("forecast_id")).first()[0] or 0) + 1
        known = models(spark, data_dir, run_at, landed_by=run_at).inputs.sales
        rows = monthly_forecasts_from(known, t.state_codes, run_at, first_id,
                                      f"{root}/models/run-{run_at:%Y%m%dT%H%M%S}")
        storage.append_run(rows, root, "forecast_log", run_at)
        stored = storage.read_current(spark, root, "forecast_log")
    return stored.filter(F.col("run_at") == at)


def forecast_bias(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Signed forecast error per model, horizon and category: positive means
    the model over-forecasts.  ``mean_error`` is in sales units over rows
    with both values; ``mean_pct_error`` is 100 x (forecast - actual) /
    actual over those rows whose actual is not 0."""
    pairs = forecast_vs_actual(spark, data_dir, now)
    structs = [F.struct(F.lit(c).alias("category_code"),
                        F.col(f"actual_{c}_sales").alias("a"),
                        F.col(f"forecast_{c}_sales").alias("f")) for c in CATS]
    long = pairs.select("model_name", "horizon_months",
                        F.explode(F.array(*structs)).alias("_u")) \
        .select("model_name", "horizon_months", "_u.*") \
        .filter(F.col("a").isNotNull() & F.col("f").isNotNull())
    err = F.col("f") - F.col("a")
    return long.groupBy("model_name", "horizon_months", "category_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mean_error"),
        (F.lit(100.0) * F.avg(F.when(F.col("a") != 0, err / F.col("a"))))
        .alias("mean_pct_error"))
