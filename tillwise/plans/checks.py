"""The declared data tests, freshness, key, range, relationship and
business-rule checks, and the quality gate that guards the history snapshot.

The 35 declared tests (31 not-null, 4 accepted-values) run against the
loaded tables and published models; ``quality_gate`` turns their report into
a pass / fail verdict.  Freshness and range checks are warnings and never
block the gate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import clean_state
from tillwise.operators import quality as Q
from tillwise.operators.warehouse import counted
from tillwise.plans import loads as L
from tillwise.plans.models import Models, models
from tillwise.sources.tables import Tables

TEMPERATURE_LABELS = ["Very Cold", "Cold", "Mild", "Warm", "Hot"]
RECOMMENDATIONS = ["Increase", "Decrease", "Maintain"]
WEATHER_MONTHS = [f"{m:02d}" for m in range(1, 13)]

# Staleness limits in hours (warn, error) per source.
FRESHNESS_LIMITS = {
    "sales": (24, 48),
    "indicators": (24, 48),
    "weather": (12, 24),
    "business_performance": (24, 48),
}

# Documented typical ranges (inclusive) of indicators and weather.
INDICATOR_RANGES = [
    ("consumer_confidence", 0, 150), ("unemployment_rate", 0, 100),
    ("inflation_rate", -2, 10), ("gdp_growth_rate", -10, 10),
    ("federal_funds_rate", 0, 20), ("retail_sales", -20, 20),
]
WEATHER_RANGES = [
    ("mean_temp", -30, 45), ("mean_pressure", 970, 1050),
    ("mean_humidity", 0, 100), ("mean_clouds", 0, 100), ("mean_wind", 0, 30),
    ("mean_precipitation", 0, 500), ("sunshine_hours_total", 0, 400),
]


#: Columns that must not be null, per table.
NOT_NULL = {
    "load_retail_sales": ["month", "state"],
    "load_economic_indicators": ["month"],
    "load_weather_stats": ["state", "month", "mean_temp"],
    "business_performance": ["month", "state"],
    "stg_census_retail_sales": ["month", "state", "category_445_sales", "category_448_sales",
                                "category_445_share", "category_448_share"],
    "stg_weather_stats": ["state", "month", "mean_temp", "mean_precipitation"],
    "int_retail_metrics": ["month", "state", "category_445_sales", "category_448_sales"],
    "mart_retail_analysis": ["state", "category_445_sales", "category_448_sales"],
    "mart_inventory_planning": ["month", "state"],
    "feature_engineering": ["month", "state", "target_445", "target_448"],
}

#: The values a column may have, per table (all five temperature labels that the
#: staging model emits are accepted).
ACCEPTED_VALUES = {
    "stg_weather_stats": {"month": WEATHER_MONTHS, "temp_category": TEMPERATURE_LABELS},
    "mart_inventory_planning": {"stock_recommendation_445": RECOMMENDATIONS,
                                "stock_recommendation_448": RECOMMENDATIONS},
}

REPORT_COLUMNS = ["table_name", "column_name", "rule", "failures"]


def _tested_tables(m: Models, raw_operations: DataFrame) -> dict[str, DataFrame]:
    i = m.inputs
    loaded = {"load_retail_sales": i.sales, "load_economic_indicators": i.indicators,
              "load_weather_stats": i.weather, "business_performance": raw_operations}
    return loaded | {name: getattr(m, name) for name in NOT_NULL if name not in loaded}


def declared_tests(table: str) -> list[tuple[tuple[str, str, str], Column]]:
    """The declared tests of a table: labels and the condition of a failing row."""
    return [*[((table, c, "not_null"), F.col(c).isNull()) for c in NOT_NULL[table]],
            *[((table, c, "accepted_values"), F.col(c).isNotNull() & ~F.col(c).isin(*values))
              for c, values in ACCEPTED_VALUES.get(table, {}).items()]]


class FailureCounts:
    """Failures of declared tests, counted while the tested rows pass by.

    ``watch`` marks a table within a job that writes it, or something made from
    it; once that job is done, ``rows`` has the counts, and no test needs a scan
    of its own.
    """

    def __init__(self) -> None:
        self.seen: dict[str, Observation] = {}

    def watch(self, table: str, df: DataFrame) -> DataFrame:
        df, self.seen[table] = counted(df, **{
            f"test_{i}": F.count_if(failing) for i, (_, failing) in enumerate(declared_tests(table))})
        return df

    def rows(self) -> list[tuple[str, str, str, int]]:
        # A table without rows may leave no counts.
        return [(*labels, seen.get.get(f"test_{i}", 0)) for table, seen in self.seen.items()
                for i, (labels, _) in enumerate(declared_tests(table))]


def not_null_report(m: Models, raw_operations: DataFrame) -> DataFrame:
    """The 31 declared not-null tests, one row each."""
    tables = _tested_tables(m, raw_operations)
    return Q.union_all([Q.not_null(tables[t], t, columns) for t, columns in NOT_NULL.items()])


def accepted_values_report(m: Models) -> DataFrame:
    """The four declared accepted-value tests."""
    return Q.union_all([Q.accepted_values(getattr(m, t), t, column, values)
                        for t, columns in ACCEPTED_VALUES.items() for column, values in columns.items()])


def data_tests_report(m: Models, raw_operations: DataFrame, counts: FailureCounts | None = None) -> DataFrame:
    """All 35 declared tests with pass / fail.

    Each table is scanned once for all its tests, and not at all if ``counts``
    has watched it.
    """
    watched = counts.seen if counts else {}
    parts = [Q.rule_counts(df, declared_tests(t)).toDF(*REPORT_COLUMNS)
             for t, df in _tested_tables(m, raw_operations).items() if t not in watched]
    if watched:
        parts.append(raw_operations.sparkSession.createDataFrame(
            counts.rows(), "table_name string, column_name string, rule string, failures bigint"))
    return Q.union_all(parts).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def gate_from(report: DataFrame) -> DataFrame:
    failed = report.agg(F.count_if(F.col("status") == "fail").alias("failed_tests"))
    return failed.select(
        F.col("failed_tests").cast("bigint"),
        F.when(F.col("failed_tests") == 0, "pass").otherwise("fail").alias("verdict"))


# ---------------------------------------------------------------------------
# named queries


def check_not_null(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Null counts of the 31 declared not-null tests."""
    return not_null_report(models(spark, data_dir, now),
                           Tables(spark, data_dir).business_performance)


def check_accepted_values(spark: SparkSession, data_dir: str,
                          now: datetime = L.DEFAULT_NOW):
    """Counts of values outside the four declared accepted lists."""
    return accepted_values_report(models(spark, data_dir, now))


def run_data_tests(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """The test step: all 35 declared tests with pass or fail."""
    return data_tests_report(models(spark, data_dir, now),
                             Tables(spark, data_dir).business_performance)


def quality_gate(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """One row: number of failed declared tests and the verdict."""
    return gate_from(run_data_tests(spark, data_dir, now))


def check_freshness(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Staleness of each source's newest landing or load against its limits."""
    t = Tables(spark, data_dir)
    newest = {
        "sales": t.sales_feed.agg(F.max("landed_at").alias("newest")),
        "indicators": t.indicator_feed.agg(F.max("landed_at").alias("newest")),
        "weather": t.weather_feed.agg(F.max("landed_at").alias("newest")),
        "business_performance": t.business_performance.agg(
            F.max("loaded_at").alias("newest")),
    }
    return Q.union_all([
        Q.freshness(spark, src, newest[src], now, *FRESHNESS_LIMITS[src])
        for src in FRESHNESS_LIMITS])


def check_unique_key(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Key values carried by more than one row, per keyed table."""
    t = Tables(spark, data_dir)
    i = models(spark, data_dir, now).inputs
    ops = t.business_performance.select(
        "month", "store_id", F.trim("category_code").alias("category_code"))
    return Q.union_all([
        Q.duplicate_keys(i.sales, "load_retail_sales", ["month", "state", "store_id"]),
        Q.duplicate_keys(i.indicators, "load_economic_indicators", ["month"]),
        Q.duplicate_keys(i.weather, "load_weather_stats", ["state", "month"]),
        Q.duplicate_keys(ops, "business_performance",
                         ["month", "store_id", "category_code"]),
        Q.duplicate_keys(t.weather_observations, "weather_observations",
                         ["station_id", "observed_at"]),
    ])


def check_value_ranges(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Indicator and weather values outside their documented typical ranges."""
    m = models(spark, data_dir, now)
    return Q.value_ranges(m.stg_fred_economic, "stg_fred_economic", INDICATOR_RANGES) \
        .unionByName(Q.value_ranges(m.stg_weather_stats, "stg_weather_stats",
                                    WEATHER_RANGES))


def check_relationships(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Child keys with no parent: unknown states, operations and forecasts
    for store-months without sales, sales without seasonal weather."""
    t = Tables(spark, data_dir)
    i = models(spark, data_dir, now).inputs
    codes = t.state_codes.select("state")
    ops = t.business_performance
    sales = i.sales
    weather_keys = i.weather.select("state", F.col("month").cast("int").alias("month_number"))
    return Q.union_all([
        Q.orphans(sales, codes, ["state"], "sales_state", broadcast_parent=True),
        Q.orphans(i.weather, codes, ["state"], "weather_state", broadcast_parent=True),
        Q.orphans(ops.select(clean_state("state").alias("state")), codes, ["state"],
                  "operations_state", broadcast_parent=True),
        Q.orphans(ops, sales, ["month", "store_id"], "operations_sales"),
        Q.orphans(t.forecast_log, sales, ["month", "store_id"], "forecast_sales"),
        Q.orphans(sales.select("state", F.month("month").alias("month_number")),
                  weather_keys, ["state", "month_number"], "sales_weather",
                  broadcast_parent=True),
    ])


def check_business_rule(spark: SparkSession, data_dir: str, now: datetime = L.DEFAULT_NOW):
    """Rows breaking business rules; rows with a NULL operand are skipped."""
    t = Tables(spark, data_dir)
    sales = models(spark, data_dir, now).inputs.sales
    s_rules = [(("sales_within_national_" + c,),
                F.col(f"category_{c}_sales") > F.col(f"national_{c}_total"))
               for c in ("445", "448")]
    parts = (F.col("storage_cost") + F.col("insurance_cost") + F.col("obsolescence_cost"))
    lost, stockouts = F.col("lost_sales_value"), F.col("stockout_events")
    o_rules = [
        (("carrying_cost_sum",), F.abs(F.col("total_carrying_cost") - parts) > 0.011),
        (("decision_order",), F.col("decision_made_time") < F.col("decision_request_time")),
        (("lost_sales_need_stockout",),
         lost.isNotNull() & stockouts.isNotNull() & ~((lost == 0) | (stockouts > 0))),
    ]
    return Q.rule_counts(sales, s_rules).unionByName(
        Q.rule_counts(t.business_performance, o_rules)).toDF("rule", "failures")
