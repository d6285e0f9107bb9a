"""Sales panels made ready for training and comparison: histories without gaps,
series without the yearly pattern, and how far features have drifted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillwise.functions.columns import safe_divide
from tillwise.operators.quantiles import distribution_distance
from tillwise.plans.models import CATS, models
from tillwise.sources.tables import Tables

SERIES = ["state", "store_id"]
SALES = [f"category_{c}_sales" for c in CATS]
#: Features that only encode the calendar.
CALENDAR = ("month_sin", "month_cos")


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def repaired_history_from(staged: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Every month of each store between its first and last valid one.

    Invalid and missing months lie on the straight line between the valid months
    around them.  One shuffle by store serves all windows: a row finds the valid
    months around it, and each row adds the months missing after it.
    """
    number = _month_number(F.col("month")).cast("int")
    good = F.when(F.col("data_quality_check") == "Valid", F.struct(number.alias("n"), *SALES))
    forward = Window.partitionBy(*SERIES).orderBy("month")
    backward = Window.partitionBy(*SERIES).orderBy(F.col("month").desc())
    rows = (staged.join(F.broadcast(state_codes.select("state")), "state", "left_semi")
            .select(*SERIES, "month", number.alias("at"), good.alias("good"))
            .withColumn("before", F.last("good", ignorenulls=True).over(forward))
            .withColumn("after", F.last("good", ignorenulls=True).over(backward))
            .withColumn("next", F.coalesce(F.lead("at").over(forward), F.col("at") + 1))
            .withColumn("after_next", F.lead("after").over(forward))
            .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("next") - F.col("at") - 1))))
    own = F.col("step") == 0
    rows = rows.withColumn("after", F.when(own, F.col("after")).otherwise(F.col("after_next"))) \
        .filter("before is not null and after is not null")
    passed, span = F.col("at") + F.col("step") - F.col("before.n"), F.col("after.n") - F.col("before.n")

    def value(c: str) -> Column:
        a, b = F.col(f"before.{c}"), F.col(f"after.{c}")
        return F.when(span == 0, a).otherwise(a + (b - a) * passed / F.nullif(span, F.lit(0))).alias(c)

    return rows.select(
        F.add_months("month", F.col("step")).alias("month"), *SERIES, *[value(c) for c in SALES],
        F.when(~own, "missing").when(F.col("good").isNull(), "invalid").otherwise("reported").alias("status"))


def repaired_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per store without gaps; filled months are marked."""
    return repaired_history_from(models(spark, data_dir).stg_census_retail_sales,
                                 Tables(spark, data_dir).state_codes)


def seasonally_adjusted_from(history: DataFrame) -> DataFrame:
    """Classical multiplicative decomposition per state and category.

    A month's trend is the centred average of 13 months, the outer two at half
    weight.  The factor of a month of the year is its mean ratio to the trend,
    scaled so that the twelve factors average one.
    """
    values = F.array(*[F.struct(F.lit(c).alias("category_code"), F.col(f"category_{c}_sales").alias("sales"))
                       for c in CATS])
    monthly = (history.select("month", "state", F.explode(values).alias("v"))
               .groupBy("month", "state", "v.category_code").agg(F.sum("v.sales").alias("sales")))
    series, season = ["state", "category_code"], F.month("month")
    around = Window.partitionBy(*series).orderBy(_month_number(F.col("month")))
    wide, narrow = around.rangeBetween(-6, 6), around.rangeBetween(-5, 5)
    trend = F.when(F.count("sales").over(wide) == 13, (F.sum("sales").over(wide) + F.sum("sales").over(narrow)) / 24)
    rows = monthly.withColumn("ratio", safe_divide(F.col("sales"), trend)) \
        .withColumn("mean_ratio", F.avg("ratio").over(Window.partitionBy(*series, season)))
    whole = Window.partitionBy(*series)
    # Each month of the year counts once, however many years it has.
    means = F.map_values(F.map_from_entries(F.collect_set(F.when(
        F.col("mean_ratio").isNotNull(), F.struct(season, "mean_ratio"))).over(whole)))
    mean = F.when(F.size(means) == 12, F.aggregate(means, F.lit(0.0), lambda a, x: a + x) / 12)
    factor = safe_divide(F.col("mean_ratio"), mean)
    return rows.withColumn("seasonal_factor", factor).select(
        "month", *series, "sales", "seasonal_factor",
        safe_divide(F.col("sales"), F.col("seasonal_factor")).alias("adjusted_sales"))


def seasonally_adjusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per state and category with the yearly pattern removed."""
    return seasonally_adjusted_from(repaired_sales_history(spark, data_dir))


def feature_drift_from(features: DataFrame, since: date) -> DataFrame:
    """How the distribution of each numeric feature from ``since`` on differs from
    the one before: shares of nulls, and the largest distance between the two
    cumulative distributions."""
    names = [f.name for f in features.schema if isinstance(f.dataType, DoubleType) and f.name not in CALENDAR]
    recent = F.col("month") >= F.lit(since).cast("date")
    # Adding zero makes -0 and 0 one value.
    entries = F.array(*[F.struct(F.lit(n).alias("feature"), (F.col(f"`{n}`") + 0.0).alias("value")) for n in names])
    rows = features.select(recent.alias("recent"), F.explode(entries).alias("e")).select("recent", "e.*")
    nulls = lambda side: F.avg(F.when(side, F.col("value").isNull().cast("double")))
    shares = rows.groupBy("feature").agg(nulls(~F.col("recent")).alias("baseline_nulls"),
                                         nulls(F.col("recent")).alias("recent_nulls"))
    return shares.join(distribution_distance(rows, ["feature"], "value", "recent"), "feature", "left") \
        .select("feature", "baseline_nulls", "recent_nulls", F.col("distance").alias("drift"))


def feature_drift(spark: SparkSession, data_dir: str, t: date = date(2024, 1, 1)) -> DataFrame:
    """Which model features have shifted since the training period."""
    return feature_drift_from(models(spark, data_dir).feature_engineering, t)
